"""Refreshing the trip table, scoring with saved models, idle time and the forecast's backtest, on made-up trips."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cabwise.plans import trip_refresh, trip_scoring
from cabwise.sources import tables
from cabwise.sources.versions import current_version


def trip_rows(spark, rows):
    """Trips from dicts; what a dict lacks is null."""
    return spark.createDataFrame([tuple(row.get(c) for c in tables.TRIP_COLUMNS) for row in rows], tables.TRIP_SCHEMA)


def test_refresh_survives_a_failed_run_and_repeats_nothing(spark, data_dir, tmp_path, monkeypatch):
    path, source = str(tmp_path / "table"), f"{data_dir}/sf0.001"
    first = sorted(trip_refresh.refresh_trip_table(spark, source, path).collect())
    version = current_version(spark, path)
    files = sorted(tmp_path.rglob("*.parquet"))
    assert sorted(trip_refresh.refresh_trip_table(spark, source, path).collect()) == first
    assert sorted(tmp_path.rglob("*.parquet")) == files

    trips, lines, revisions = tables.trips(spark, source), tables.export_lines(spark, source), tables.revisions(spark, source)
    with monkeypatch.context() as broken:
        broken.setattr(trip_refresh, "month_report", lambda merged: merged.select(F.raise_error(F.lit("stopped")).cast("int").alias("x")))
        with pytest.raises(Exception, match="stopped"):
            trip_refresh.refresh(trips.limit(50), lines, revisions, path)
    assert current_version(spark, path) == version

    folder = trip_refresh.refresh(trips.where("pickup_community_area = 32"), lines, revisions, path)
    assert current_version(spark, path)["number"] == 2 and folder != version["folder"]
    published = spark.read.parquet(f"{folder}/trips/state=current")
    assert published.count() == published.select("trip_id").distinct().count() == spark.read.parquet(f"{folder}/months").agg(F.sum("trips")).first()[0]


def test_refresh_quarantines_rows_without_a_key(spark, tmp_path):
    header = "Trip ID,Taxi ID,Trip Start Timestamp," + ",".join(f"Column {k}" for k in range(20))
    lines = [header, "t1,x,01/02/2021 03:04:05 PM" + "," * 20, ",x,01/02/2021 03:04:05 PM" + "," * 20, "t3,x," + "," * 20, "short"]
    feed = spark.createDataFrame([("trips_20210105_000001.csv", n, line) for n, line in enumerate(lines, 1)], tables.EXPORT_LINE_SCHEMA)
    folder = trip_refresh.refresh(trip_rows(spark, []), feed, spark.createDataFrame([], tables.REVISION_SCHEMA), str(tmp_path / "table"))
    found = {(r["line_no"], r["reason"], r["bad_column"], r["line"]) for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert found == {(3, "no_key", "trip_id", lines[2]), (4, "no_key", "start_ts", lines[3]), (5, "field_count", None, "short")}
    assert [r["trip_id"] for r in spark.read.parquet(f"{folder}/trips").collect()] == ["t1"]


@pytest.fixture(scope="module")
def models(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    trip_scoring.fit_trip_models(tables.trips(spark, f"{data_dir}/sf0.01"), path)
    return path


def test_scores_are_null_where_an_input_is_missing(spark, models):
    whole = dict(trip_miles=2.0, trip_seconds=600, fare=9.0, tips=0.0, extras=0.0)
    gaps = [{}, {"trip_miles": float("nan")}, {"trip_seconds": None}, {"fare": None}, {"tips": None}, {"extras": float("nan")}]
    rows = trip_rows(spark, [{**whole, **gap, "trip_id": str(k)} for k, gap in enumerate(gaps)]).withColumn("cluster", F.lit("clash"))
    got = {r["trip_id"]: [r[c] is not None for c in ("predicted_tips", "predicted_payment_type", "cluster")] for r in trip_scoring.score_trips(rows, models).collect()}
    assert got == {"0": [True] * 3, "1": [False] * 3, "2": [False] * 3, "3": [True, True, False], "4": [True, False, True], "5": [True, False, True]}


def idle_by_sweep(trips):
    """Minute by minute: between a shift's first and last start, count the minutes in which no trip is under way."""
    found = {}
    for taxi in {t for t, _, _ in trips}:
        shifts = []
        for start, end in sorted(((s, e) for t, s, e in trips if t == taxi), key=lambda trip: trip[0]):
            if not shifts or start - shifts[-1][-1][0] > timedelta(hours=6):
                shifts.append([])
            shifts[-1].append((start, end if end and end > start else start))
        for shift in shifts:
            minutes = int((shift[-1][0] - shift[0][0]).total_seconds() // 60)
            idle = sum(not any(s <= shift[0][0] + timedelta(minutes=m) < e for s, e in shift) for m in range(minutes))
            n, trips_in, total = found.get((taxi, shift[0][0].date()), (0, 0, 0.0))
            found[taxi, shift[0][0].date()] = (n + 1, trips_in + len(shift), total + 60.0 * idle)
    return found
