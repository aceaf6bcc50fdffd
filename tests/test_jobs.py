"""Jobs that write tables: restarts, replays, splits and CSV input, on made-up rows."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cabwise.plans import reference_analyses as ra
from cabwise.plans import run_report
from cabwise.sources.csv_io import csv_scan, csv_sink, load_trip_csv
from cabwise.sources.tables import REVISION_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA, trips
from cabwise.streaming import export_stream as es
from cabwise.streaming import revision_stream as rs
from cabwise.streaming import tables as st


def test_sides_are_disjoint_and_complete_without_broadcasts(spark, data_dir):
    rows = trips(spark, f"{data_dir}/sf0.01")
    complete = ra.complete_cases(rows).count()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, report, scored = ra.train_payment_classifier(rows, standardize=True)
        report = report.first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert report["train_rows"] + report["test_rows"] == complete
    assert scored.count() == report["test_rows"] and scored.where("predicted_payment_type is null").isEmpty()
    assert report["accuracy"] > report["majority_rate"]


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    st.write_batch(spark.range(3), path, 0)
    files = sorted(f.name for f in tmp_path.rglob("*.parquet"))
    st.write_batch(spark.range(5), path, 0)
    st.write_batch(spark.range(2), path, 1)
    assert spark.read.parquet(path).count() == 5
    assert set(files) <= {f.name for f in tmp_path.rglob("*.parquet")}


def _delivered(start: datetime, delivery: date, n: int):
    row = {f.name: None for f in es.PARSED_SCHEMA.fields}
    row.update(trip_id=f"t{n}", start_ts=start, delivery_date=delivery, pickup_community_area=8, fare=2.0, batch_id=n)
    return tuple(row.values())


def test_daily_pickups_survive_a_start_date_in_the_future(spark, tmp_path):
    rows = [
        _delivered(datetime(2099, 1, 1), date(2020, 5, 1), 0),
        _delivered(datetime(2020, 4, 30), date(2020, 5, 1), 1),
        _delivered(datetime(2020, 4, 30), date(2020, 5, 30), 2),
        _delivered(datetime(2020, 4, 30), date(2020, 6, 20), 3),
    ]
    source, work = str(tmp_path / "trips"), str(tmp_path)
    for n, row in enumerate(rows):
        spark.createDataFrame([row], es.PARSED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(es.PARSED_SCHEMA).parquet(source)
        for query in es.daily_pickups_stream(stream, f"{work}/counts", f"{work}/days", f"{work}/late", f"{work}/check", trigger={"availableNow": True}):
            query.awaitTermination()
    es.finish_daily_pickups(spark, f"{work}/counts", f"{work}/days")
    got = {(r["day"], r["trips"], r["fare_sum"]) for r in spark.read.parquet(f"{work}/days").collect()}
    assert got == {(date(2020, 4, 30), 2, 4.0), (date(2099, 1, 1), 1, 2.0)}
    assert [r["trip_id"] for r in spark.read.parquet(f"{work}/late").collect()] == ["t3"]


def test_daily_pickups_start_with_late_rows_only(spark, tmp_path):
    source, work = str(tmp_path / "trips"), str(tmp_path)
    rows = [_delivered(datetime(2020, 1, 1), date(2020, 5, 1), 0), _delivered(datetime(2020, 5, 1), date(2020, 5, 2), 1)]
    for row in rows:
        spark.createDataFrame([row], es.PARSED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(es.PARSED_SCHEMA).parquet(source)
        for query in es.daily_pickups_stream(stream, f"{work}/counts", f"{work}/days", f"{work}/late", f"{work}/check", trigger={"availableNow": True}):
            query.awaitTermination()
    es.finish_daily_pickups(spark, f"{work}/counts", f"{work}/days")
    assert [(r["day"], r["trips"]) for r in spark.read.parquet(f"{work}/days").collect()] == [(date(2020, 5, 1), 1)]


def test_repeated_deliveries_are_taken_once(spark, tmp_path):
    delivered, work = str(tmp_path / "delivered"), str(tmp_path)
    batches = [[("a", "f1", 2), ("b", "f1", 3)], [("b", "f2", 2), ("c", "f2", 3)], [], [("a", "f4", 2), ("c", "f4", 3)], [("d", "f5", 2), ("d", "f6", 2)]]
    for n, batch in enumerate(batches):
        blank = {f.name: None for f in es.PARSED_SCHEMA.fields if f.name != "batch_id"}
        rows = [tuple((blank | {"trip_id": key, "row_key": key, "file_name": file, "line_no": line}).values()) for key, file, line in batch]
        st.write_batch(spark.createDataFrame(rows, es.PARSED_SCHEMA[:-1]), delivered, n)
        if n != 1:
            es.first_rows_stream(spark, delivered, f"{work}/trips", f"{work}/check", trigger={"availableNow": True}).awaitTermination()
    got = sorted((r["trip_id"], r["file_name"], r["line_no"]) for r in es.trip_table(spark, f"{work}/trips").collect())
    assert got == [("a", "f1", 2), ("b", "f1", 3), ("c", "f2", 3), ("d", "f5", 2)]


def test_revisions_read_only_the_buckets_they_touch(spark, data_dir, tmp_path):
    table = trips(spark, f"{data_dir}/sf0.001")
    base, changes = str(tmp_path / "base"), str(tmp_path / "changes")
    rs.write_base_table(table, base, buckets=8)
    one = table.select("trip_id").first()[0]
    bucket = spark.read.parquet(base).where(F.col("trip_id") == one).first()["bucket"]
    for other in (p for p in (tmp_path / "base").glob("bucket=*") if p.name != f"bucket={bucket}"):
        # Files of other buckets can't be read any more.
        for file in other.glob("*.parquet"):
            file.write_bytes(b"damaged for the test")
    revision = {f.name: None for f in REVISION_SCHEMA.fields} | {"revision_id": 1, "trip_id": one, "revised_at": datetime(2024, 1, 1), "fare": 1.5, "is_void": False}
    spark.createDataFrame([tuple(revision.values())], REVISION_SCHEMA).write.parquet(str(tmp_path / "landing"))
    rs.revisions_merge_stream(rs.revision_stream(spark, str(tmp_path / "landing")), base, changes, str(tmp_path / "check"), {"availableNow": True}, buckets=8).awaitTermination()
    assert [(r["trip_id"], r["fare"]) for r in spark.read.parquet(changes).collect()] == [(one, 1.5)]


def test_run_report_resumes_after_a_stop(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(run_report, "ANALYSES", ["export_sample", "activity_map"])
    table, out = f"{data_dir}/sf0.001/trip_records.parquet", str(tmp_path / "run")
    # As if a run had stopped after the sample was written and before its result was.
    csv_sink(spark.range(1), f"{out}/export_sample/rows")
    first = run_report.run_analyses(spark, table, out).collect()
    assert [r["status"] for r in first] == ["ok", "ok"]
    done = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("result/*.parquet")}
    assert run_report.run_analyses(spark, table, out).collect() == first
    assert {f: f.stat().st_mtime_ns for f in tmp_path.rglob("result/*.parquet")} == done


def test_csv_files_bind_by_heading(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Trip ID,Company,Trip Start Timestamp,Fare\nt1,"A, ""B""\nC\\",01/02/2021 03:04:05 PM,1.5\n')
    (tmp_path / "b.csv").write_text("fare,TRIP  START timestamp,company, Trip ID \n,12/31/2020 12:00:00 AM, x ,t2\n")
    got = {r["trip_id"]: r for r in load_trip_csv(spark, str(tmp_path), line_breaks=True).collect()}
    assert set(got) == {"t1", "t2"} and list(got["t1"].asDict()) == TRIP_COLUMNS
    assert (got["t1"]["company"], got["t1"]["start_ts"], got["t1"]["fare"]) == ('A, "B"\nC\\', datetime(2021, 1, 2, 15, 4, 5), 1.5)
    assert (got["t2"]["company"], got["t2"]["start_ts"], got["t2"]["fare"]) == (" x ", datetime(2020, 12, 31), None)


def test_csv_round_trip_keeps_line_breaks(spark, tmp_path):
    row = tuple("a\nb" if c == "company" else None for c in TRIP_COLUMNS)
    csv_sink(spark.createDataFrame([row], TRIP_SCHEMA), str(tmp_path / "out"))
    assert [r["company"] for r in csv_scan(spark, str(tmp_path / "out"), schema=TRIP_SCHEMA, line_breaks=True).collect()] == ["a\nb"]


def test_csv_files_with_different_columns_all_load(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Trip ID,Fare\nt1,1.5\n")
    (tmp_path / "b.csv").write_text("Zone,Extra,Note,Fare,Company,Trip ID\n1,2,3,2.5,X,t2\n,,,,,t3\n")
    got = {r["trip_id"]: (r["fare"], r["company"]) for r in load_trip_csv(spark, str(tmp_path)).collect()}
    assert got == {"t1": (1.5, None), "t2": (2.5, "X"), "t3": (None, None)}


def test_only_the_heading_of_the_id_marks_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Fare,Company,Trip ID\n1.5,Trip ID,t1\nFare,Company,Trip ID\n2.5,X,t2\n")
    got = {r["trip_id"]: (r["fare"], r["company"]) for r in load_trip_csv(spark, str(tmp_path)).collect()}
    assert got == {"t1": (1.5, "Trip ID"), "t2": (2.5, "X")}


def test_a_large_csv_file_is_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Trip ID,Fare\n" + "".join(f"t{k},1.5\n" for k in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        for rows in (load_trip_csv(spark, str(tmp_path)), csv_scan(spark, str(tmp_path))):
            assert rows.select(F.spark_partition_id()).distinct().count() > 3 and rows.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
