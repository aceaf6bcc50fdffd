"""Operator checks on small inputs built here, against brute-force references."""

import math
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from cabwise.operators.sampling import random_sample, split_sides
from cabwise.sources import tables
from cabwise.sources.csv_io import csv_scan, csv_sink
from cabwise.sources.tables import TRIP_COLUMNS, TRIP_SCHEMA


# ----------------------------------------------------------------------------- export lines

HEADER = (
    "Trip ID,Taxi ID,Trip Start Timestamp,Trip End Timestamp,Trip Seconds,Trip Miles,Pickup Census Tract,"
    "Dropoff Census Tract,Pickup Community Area,Dropoff Community Area,Fare,Tips,Tolls,Extras,Trip Total,"
    "Payment Type,Company,Pickup Centroid Latitude,Pickup Centroid Longitude,Pickup Centroid Location,"
    "Dropoff Centroid Latitude,Dropoff Centroid Longitude,Dropoff Centroid  Location"
)


def _line(trip="t1", start="07/25/2021 08:00:00 PM", seconds="600", fare='"$1,234.50"', miles="2.5", company="A Cab, Inc."):
    return (
        f'{trip},x1,{start},07/25/2021 08:15:00 PM,{seconds},{miles},,17031081500,8,32,{fare},0.00,,1.00,1235.50,'
        f'Cash,"{company}",41.9,-87.6,POINT (-87.6 41.9),41.8,-87.7,POINT (-87.7 41.8)'
    )


# ----------------------------------------------------------------------------- proximity


# ----------------------------------------------------------------------------- shifts


# ----------------------------------------------------------------------------- clustering


# ----------------------------------------------------------------------------- regression


# ----------------------------------------------------------------------------- sampling


def test_sample_and_split_bounds(spark, data_dir):
    trips = tables.trips(spark, f"{data_dir}/sf0.01")
    n = trips.count()
    kept = random_sample(trips, 0.05, 42)
    k = kept.count()
    assert abs(k - 0.05 * n) <= 5 * math.sqrt(0.0475 * n) + 1
    assert k == random_sample(trips, 0.05, 42).count()
    sides = split_sides(trips, (0.7, 0.3), 42).groupBy("side").count().collect()
    counts = {r["side"]: r["count"] for r in sides}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["train"] - 0.7 * n) <= 5 * math.sqrt(0.21 * n) + 1


# ----------------------------------------------------------------------------- CSV and company keys


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # Made-up trip rows with awkward text: blanks at the ends, commas, quotes, NaN.
    row = {c: None for c in TRIP_COLUMNS}
    row.update(trip_id="t1", taxi_id="x", start_ts=datetime(2021, 1, 2, 3, 4), company=' Cab, "Co" ', fare=float("nan"),
               tips=0.1 + 0.2, payment_type="", trip_seconds=7)
    df = spark.createDataFrame([tuple(row[c] for c in TRIP_COLUMNS)], TRIP_SCHEMA)
    out = str(tmp_path / "sample")
    csv_sink(df, out)
    back = csv_scan(spark, out, schema=TRIP_SCHEMA).first()
    assert back["company"] == ' Cab, "Co" ' and back["tips"] == 0.1 + 0.2 and math.isnan(back["fare"])
    assert back["start_ts"] == datetime(2021, 1, 2, 3, 4) and back["payment_type"] == "" and back["pickup_census_tract"] is None
    with pytest.raises(Exception):
        csv_sink(df, out)
