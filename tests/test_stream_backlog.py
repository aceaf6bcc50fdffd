"""A feed that has waited for a while: many small export files (made up for the test) are taken in few batches."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cabwise.sources.tables import EXPORT_LINE_SCHEMA
from cabwise.streaming import export_stream as es
from cabwise.streaming import tables as st

ONCE = {"availableNow": True}
HEADER = "Trip ID,Taxi ID,Trip Start Timestamp,Pickup Community Area,Fare,Tips," + ",".join(f"Column {k}" for k in range(17))


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory):
    """Ten exports of one new and one repeated trip each, ingested."""
    work = tmp_path_factory.mktemp("backlog")
    for k in range(1, 11):
        trips = [f"t{k},x,03/{k:02d}/2021 10:00:00 AM,8,2.5,1", "again,x,03/01/2021 09:00:00 AM,8,1,0"]
        lines = [(f"trips_202103{k:02d}.csv", n, line) for n, line in enumerate([HEADER, *(trip + "," * 17 for trip in trips)], 1)]
        spark.createDataFrame(lines, EXPORT_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
    es.ingest_export_stream(es.export_line_stream(spark, f"{work}/landing"), f"{work}/delivered", f"{work}/quarantine", f"{work}/check", ONCE).awaitTermination()
    es.first_rows_stream(spark, f"{work}/delivered", f"{work}/trips", f"{work}/check-first", ONCE).awaitTermination()
    assert len(list(work.glob("delivered/batch_id=*"))) == 1
    return str(work)


def test_days_of_a_backlog(spark, backlog):
    for query in es.daily_pickups_stream(es.trip_stream(spark, f"{backlog}/trips"), f"{backlog}/counts", f"{backlog}/days", f"{backlog}/late", f"{backlog}/check-days", trigger=ONCE):
        query.awaitTermination()
    es.finish_daily_pickups(spark, f"{backlog}/counts", f"{backlog}/days")
    got = {r["day"]: (r["trips"], r["fare_sum"]) for r in spark.read.parquet(f"{backlog}/days").collect()}
    assert got == {date(2021, 3, k): (1, 2.5) if k > 1 else (2, 3.5) for k in range(1, 11)}


def test_a_batch_of_very_many_files_is_taken_whole(spark, tmp_path):
    fields = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in es.PARSED_SCHEMA.fields if f.name != "batch_id"}
    fields |= {"row_key": F.col("id").cast("string").alias("row_key"), "file_name": F.lit("f").alias("file_name"), "line_no": F.col("id").alias("line_no")}
    st.write_batch(spark.range(1100, numPartitions=1100).select(*fields.values()), str(tmp_path / "delivered"), 0)
    es.first_rows_stream(spark, str(tmp_path / "delivered"), str(tmp_path / "trips"), str(tmp_path / "check"), ONCE).awaitTermination()
    assert es.trip_table(spark, str(tmp_path / "trips")).count() == 1100


def test_first_trip_ids_of_a_backlog(spark, backlog):
    es.first_trip_ids_stream(es.trip_stream(spark, f"{backlog}/trips"), f"{backlog}/first", f"{backlog}/check-ids", ONCE).awaitTermination()
    got = {r["trip_id"]: (r["file_name"], r["line_no"], r["deliveries"]) for r in es.current_first_trip_ids(spark, f"{backlog}/first").collect()}
    assert got == {f"t{k}": (f"trips_202103{k:02d}.csv", 2, 1) for k in range(1, 11)} | {"again": ("trips_20210301.csv", 3, 1)}


def test_area_totals_of_a_backlog(spark, backlog):
    es.area_totals_stream(es.trip_stream(spark, f"{backlog}/trips"), f"{backlog}/totals", f"{backlog}/check-totals", ONCE).awaitTermination()
    assert [tuple(r) for r in es.current_totals(spark, f"{backlog}/totals").collect()] == [(8, 11, 26.0, 10, datetime(2021, 3, 10, 10))]
