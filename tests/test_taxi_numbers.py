"""Taxi ids are replaced by numbers while trips are shuffled, and stand side by side in written tables; trips are made up."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cabwise.operators.cleaning import distinct_rows, narrow_rows
from cabwise.plans import record_quality, trip_refresh
from cabwise.sources import tables
from cabwise.streaming import revision_stream


def _trips(spark):
    """Sixty trips of five taxis, in turn."""
    start = datetime(2021, 3, 1)
    rows = [dict(trip_id=f"t{k}", taxi_id="dbeca"[k % 5] * 8, start_ts=start + timedelta(hours=k), end_ts=start + timedelta(hours=k + 1), trip_total=1.0) for k in range(60)]
    return spark.createDataFrame([tuple(row.get(c) for c in tables.TRIP_COLUMNS) for row in rows], tables.TRIP_SCHEMA)


def _side_by_side(spark, path):
    """Whether each written file has its taxis in order."""
    files = spark.read.parquet(path).select("taxi_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    found = {}
    for r in files.orderBy("file", "row").collect():
        found.setdefault(r["file"], []).append(r["taxi_id"])
    return sum(map(len, found.values())) == 60 and all(ids == sorted(ids) for ids in found.values())


def _kind_of_taxi(monkeypatch, spark, tmp_path, module, step, query):
    """The type of taxi_id that a step of a query gets."""
    _trips(spark).write.parquet(str(tmp_path / "trip_records.parquet"))
    seen, made = [], getattr(module, step)
    monkeypatch.setattr(module, step, lambda rows: seen.append(dict(rows.dtypes)["taxi_id"]) or made(rows))
    rows = query(spark, str(tmp_path))
    assert dict(rows.dtypes).get("taxi_id", "string") == "string"
    return seen


def test_narrow_rows_differ_as_whole_rows_do(spark):
    nan = float("nan")
    rows = [("a", 1, None, "x", 0.0), ("a", 1, None, "x", -0.0), ("a", None, 1, "x", 0.0), ("a", 1, 1, "x", 0.0), ("a", 1, 1, None, nan), ("a", 1, 1, None, nan), ("b", 1, 1, None, nan), (None, 1, 1, None, nan)]
    table = spark.createDataFrame(rows, "taxi_id string, pickup int, dropoff int, company string, fare double")
    got = distinct_rows(narrow_rows(table, ["taxi_id"]))
    assert sorted(r["taxi_id"] or "" for r in got.collect()) == sorted(r["taxi_id"] or "" for r in distinct_rows(table).collect()) == ["", "a", "a", "a", "a", "b"]


def test_distinct_trips_keep_taxis_side_by_side(spark, tmp_path):
    record_quality.write_distinct_trips(_trips(spark).union(_trips(spark)), str(tmp_path / "distinct"))
    assert _side_by_side(spark, str(tmp_path / "distinct"))


def test_months_keep_taxis_side_by_side(spark, tmp_path):
    record_quality.write_by_start_month(_trips(spark), str(tmp_path / "months"))
    assert _side_by_side(spark, str(tmp_path / "months"))


def test_a_small_month_is_one_file_with_any_broadcast_limit(spark, tmp_path):
    options = {"spark.sql.autoBroadcastJoinThreshold": "10b", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        record_quality.write_by_start_month(_trips(spark), str(tmp_path / "months"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(list((tmp_path / "months").glob("start_month=*/*.parquet"))) == 1


def test_months_shuffle_whole_trips_once(spark, capsys):
    record_quality.distinct_by_month(_trips(spark)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange rangepartitioning(start_month") == 1 and "Exchange hashpartitioning(trip_id" not in plan


def test_months_of_many_parts_and_copies(spark, monkeypatch):
    """Two months, one trip with very many copies and another version of it."""
    monkeypatch.setattr(record_quality, "TRIPS_PER_FILE", 7)
    trips = _trips(spark)
    trips = trips.unionByName(trips.withColumn("start_ts", F.expr("start_ts + interval 1 month")))
    first = trips.where("trip_id = 't0'").limit(1)
    copies = first.crossJoin(spark.range(3000)).drop("id")
    rows = trips.unionByName(trips).unionByName(copies).unionByName(first.withColumn("fare", F.lit(-0.0))).unionByName(first.withColumn("fare", F.lit(0.0)))
    assert record_quality._copies_combined(rows).count() < 300
    got = record_quality.distinct_by_month(rows)
    assert got.count() == 121 and got.drop("start_month").exceptAll(rows.distinct()).isEmpty()
    assert got.where("start_month != trunc(start_ts, 'month')").isEmpty()


def test_refreshed_table_keeps_taxis_side_by_side(spark, tmp_path):
    nothing = [spark.createDataFrame([], schema) for schema in (tables.EXPORT_LINE_SCHEMA, tables.REVISION_SCHEMA)]
    assert _side_by_side(spark, trip_refresh.refresh(_trips(spark), *nothing, str(tmp_path / "table")) + "/trips")


def test_base_table_keeps_taxis_side_by_side(spark, tmp_path):
    revision_stream.write_base_table(_trips(spark), str(tmp_path / "base"), buckets=2)
    assert _side_by_side(spark, str(tmp_path / "base"))
