"""Chart tables, fitted clusters and sketches against plain calculations on made-up trips."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cabwise.plans import approximate
from cabwise.plans import reference_analyses as ra
from cabwise.sources.tables import TRIP_COLUMNS, TRIP_SCHEMA, trips


def test_cluster_scatter_trims_and_scales(spark):
    rows = [(1.0, 60, 5.0, 0), (299.9, 11_999, 20.0, 4), (300.0, 60, 900.0, 1), (1.0, 12_000, 900.0, 2), (2.0, 70, None, 9)]
    assigned = spark.createDataFrame(rows, "trip_miles double, trip_seconds int, fare double, cluster int")
    got = {r["cluster"]: (r["size"], r["color"]) for r in ra.cluster_scatter_points(assigned, fraction=1.0).collect()}
    assert got == {0: (9.0, "yellow"), 4: (24.0, "magenta"), 9: (None, None)}


def test_tip_scatter_has_two_marks_for_a_whole_row(spark):
    rows = [(1.0, 2.0, 30), (None, 2.0, 30), (3.0, None, 40)]
    frame = spark.createDataFrame(rows, "tips double, trip_miles double, trip_seconds int")
    got = {tuple(r) for r in ra.tip_scatter_points(frame).collect()}
    assert got == {("miles", 1.0, 2.0, 5.0, "black"), ("seconds", 1.0, 30.0, 5.0, "red"), ("seconds", 3.0, 40.0, 5.0, "red")}
    assert ra.tip_scatter_points(spark.range(9000).select(*(F.col("id").alias(c) for c in frame.columns)), n=100).count() == 200


def test_prediction_scatter_keeps_rows_aligned(spark):
    scored = spark.createDataFrame([(1.0, 0.0, "Cash", "Cash"), (60.0, 8.0, "Cash", "Card"), (2.0, 4.0, "Card", "Cash")], "trip_miles double, tips double, payment_type string, predicted string")
    codes = spark.createDataFrame([("Cash", 0), ("Card", 1)], "value string, code int")
    got = {(r["series"], r["trip_miles"], r["class_index"], r["size"], r["color"]) for r in ra.prediction_points(scored, codes).collect()}
    # The largest tip is that of the row that the bound on miles leaves out.
    assert got == {("predicted", 1.0, 0.0, 4.0, "red"), ("actual", 1.0, 0.0, 4.0, "black"), ("predicted", 2.0, 0.0, 14.0, "red"), ("actual", 2.0, 1.0, 14.0, "black")}


@pytest.fixture(scope="module")
def table(data_dir):
    return pd.read_parquet(f"{data_dir}/sf0.01/trip_records.parquet")


def test_sketches_stay_within_their_errors(spark, data_dir, table):
    source = f"{data_dir}/sf0.01"
    exact = table.groupby(table["start_ts"].dt.to_period("M"))["taxi_id"].agg(["nunique", "size"])
    for r in approximate.approx_taxis_by_month(spark, source).collect():
        taxis, rows = exact.loc[pd.Period(r["month"], "M")]
        assert abs(r["taxis_approx"] - taxis) <= 0.05 * taxis and r["trips"] == rows
    fares = table.dropna(subset=["fare", "pickup_community_area"]).groupby("pickup_community_area")["fare"]
    for r in approximate.approx_fare_quantiles_by_area(spark, source).collect():
        values = np.sort(fares.get_group(r["pickup_community_area"]))
        for share, value in ((0.5, r["fare_p50"]), (0.9, r["fare_p90"])):
            low, high = np.searchsorted(values, value), np.searchsorted(values, value, side="right")
            assert value in values and low - 1 - 0.01 * len(values) <= share * len(values) <= high + 1 + 0.01 * len(values)
    points = table.dropna(subset=["pickup_centroid_latitude", "pickup_centroid_longitude"]).groupby(["pickup_centroid_latitude", "pickup_centroid_longitude"]).size()
    busy = points[points >= 0.01 * points.sum()]
    assert {(r["lat"], r["lon"]): r["n_approx"] for r in approximate.approx_busy_pickup_points(spark, source).collect()} == busy.to_dict()


def test_fitted_map_covers_every_point(spark, data_dir, table):
    marks = ra.fitted_cluster_map(spark, f"{data_dir}/sf0.01").toPandas()
    eligible = table.dropna(subset=["trip_miles", "fare", "trip_seconds", "pickup_centroid_latitude", "pickup_centroid_longitude"])
    totals = eligible.groupby(["pickup_centroid_latitude", "pickup_centroid_longitude"]).size().to_dict()
    assert marks.groupby(["lat", "lon"])["total"].first().to_dict() == totals
    assert ((marks["n"] <= marks["total"]) & (marks["n"] * 5 >= marks["total"])).all() and marks["size"].max() == 24
