"""Streaming ingestion of export files and the aggregates fed by it.

``ingest_export_stream`` reads export lines as files arrive in a landing
folder (each holding whole exports), classifies and parses them per
micro-batch, and appends accepted rows to the table of delivered rows and
rejects to the quarantine -- exactly once, because each batch owns its
partition and replays leave it as it is. ``first_rows_stream`` reads the
delivered rows and appends those not met before to the trip table. What has
been met is kept by row digest in the state store, so that a batch costs the
same however long the feed has run; for a long feed, have the session use the
RocksDB state store, which keeps the digests on disk.

The downstream jobs read the trip table as a stream:

* ``daily_pickups_stream`` -- appends each (day, area) once deliveries have passed
  the day by 30 days, so that it can no longer change, and sends rows starting
  more than 30 days before delivery to a side table.
* ``area_totals_stream`` -- running totals per area kept in the state store;
  each batch's changed areas are upserted into a small totals table.
* ``first_trip_ids_stream`` -- per trip id, the first delivery (smallest file
  and line) and the number of deliveries, kept in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabwise.sources import export_lines as ex
from cabwise.sources.tables import EXPORT_LINE_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from cabwise.streaming import tables as st

PARSED_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("bad_column", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def export_line_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """Export lines from Parquet files arriving in ``landing_dir`` (declared schema).

    A batch takes files up to a total size, so that a backlog of many small
    files takes a few batches.
    """
    return st.arriving_files(spark, EXPORT_LINE_SCHEMA, landing_dir, bytes_per_batch)


def _ingest_batch(delivered_path: str, quarantine_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        classified = ex.classify_lines(batch).persist()
        try:
            rows = ex.accepted_rows(classified).withColumn("row_key", st.row_key(TRIP_COLUMNS))
            st.write_batch(rows, delivered_path, batch_id)
            st.write_batch(ex.rejected_lines(classified), quarantine_path, batch_id)
        finally:
            classified.unpersist()

    return run


def ingest_export_stream(lines: DataFrame, delivered_path: str, quarantine_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Start the ingestion query; progress lives in ``checkpoint``."""
    writer = lines.writeStream.foreachBatch(_ingest_batch(delivered_path, quarantine_path)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _append_first_rows(delivered_path: str, trips_path: str, progress_path: str):
    def run(met: DataFrame, batch_id: int) -> None:
        spark = met.sparkSession
        met = met.select("row_key", "first.*", "latest").persist()
        try:
            progress = st.read_batches(spark, progress_path, "latest long, batch_id long", before=batch_id)
            done = progress.agg(F.max("latest")).first()[0] if progress is not None else None
            done = -1 if done is None else done
            # A key whose first row was delivered earlier has been written then.
            new = met.where(F.col("delivered") > done)
            rows = trip_table(spark, delivered_path).where(F.col("batch_id") > done).drop("batch_id")
            st.write_batch(rows.join(new, ["row_key", "file_name", "line_no"], "left_semi"), trips_path, batch_id)
            st.write_batch(met.agg(F.max("latest").alias("latest")), progress_path, batch_id)
        finally:
            met.unpersist()

    return run


def first_rows_stream(spark: SparkSession, delivered_path: str, trips_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append each distinct delivered row to ``trips_path`` once, as first delivered.

    Files must be delivered in the order of their names. ``checkpoint`` also
    holds a row per batch with the last delivery it has seen.
    """
    met = trip_stream(spark, delivered_path).groupBy("row_key").agg(
        F.min(F.struct("file_name", "line_no", F.col("batch_id").alias("delivered"))).alias("first"), F.max("batch_id").alias("latest")
    )
    writer = met.writeStream.outputMode("update").foreachBatch(_append_first_rows(delivered_path, trips_path, f"{checkpoint}/progress"))
    writer = writer.option("checkpointLocation", f"{checkpoint}/query")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def trip_table(spark: SparkSession, trips_path: str) -> DataFrame:
    """The ingested trip rows (batch read)."""
    return spark.read.schema(PARSED_SCHEMA).parquet(trips_path)


def trip_stream(spark: SparkSession, trips_path: str) -> DataFrame:
    """The ingested trip table read as a stream.

    All new files are taken at once: the jobs below need each written batch
    whole, as its files come in no particular order.
    """
    return spark.readStream.schema(PARSED_SCHEMA).parquet(trips_path)


# --------------------------------------------------------------------------- daily pickups


_COUNTS = "day date, pickup_community_area int, trips long, fare_sum double, delivered date, batch_id long"


def _late(late_after_days: int):
    return ex.lag_days(F.col("start_ts"), F.col("delivery_date")) > late_after_days


def _days_up_to(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "pickup_community_area").agg(F.sum("trips").alias("trips"), F.sum("fare_sum").alias("fare_sum"))


def _count_and_append(counts_path: str, out_path: str, late_after_days: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = (
            batch.where(~_late(late_after_days))
            .groupBy(F.to_date("start_ts").alias("day"), F.col("pickup_community_area").cast("int"))
            .agg(
                F.count(F.lit(1)).alias("trips"),
                F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fare_sum"),
                F.max("delivery_date").alias("delivered"),
            )
        )
        st.write_batch(counts, counts_path, batch_id)
        known = spark.read.schema(_COUNTS).parquet(counts_path).where(F.col("batch_id") <= batch_id)
        before, now = known.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("delivered"))), F.max("delivered")).first()
        if now is not None:
            end = F.date_add("day", late_after_days)
            closed = (end < F.lit(now)) & (F.lit(True) if before is None else end >= F.lit(before))
            st.write_batch(_days_up_to(known.where(closed)), out_path, batch_id)

    return run


def daily_pickups_stream(trips: DataFrame, counts_path: str, out_path: str, late_path: str, checkpoint: str, late_after_days: int = 30,
                         trigger=None) -> tuple[StreamingQuery, StreamingQuery]:
    """Append finished (day, area) pickup counts to ``out_path``; set late rows aside.

    Rows come in the order of delivery. A day is finished when deliveries have
    passed it by ``late_after_days``, as later rows of that day are late; a
    start date in the future closes nothing. ``counts_path`` keeps the counts
    of each batch. Returns the counting query and the late-row query.
    """
    writer = trips.writeStream.foreachBatch(_count_and_append(counts_path, out_path, late_after_days)).option("checkpointLocation", f"{checkpoint}/counts")
    late = trips.where(_late(late_after_days)).select(
        "file_name", "line_no", "trip_id", "start_ts", "delivery_date", ex.lag_days(F.col("start_ts"), F.col("delivery_date")).alias("lag_days")
    )
    late_writer = late.writeStream.outputMode("append").format("parquet").option("path", late_path).option("checkpointLocation", f"{checkpoint}/late")
    if trigger:
        writer, late_writer = writer.trigger(**trigger), late_writer.trigger(**trigger)
    return writer.start(), late_writer.start()


def finish_daily_pickups(spark: SparkSession, counts_path: str, out_path: str, late_after_days: int = 30) -> None:
    """Append the days that are still open when the feed has ended."""
    known = spark.read.schema(_COUNTS).parquet(counts_path)
    last, now = known.agg(F.max("batch_id"), F.max("delivered")).first()
    if now is not None:
        st.write_batch(_days_up_to(known.where(F.date_add("day", late_after_days) >= F.lit(now))), out_path, last + 1)


# --------------------------------------------------------------------------- area totals


def _upsert_totals(totals_path: str, key: str):
    def run(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        previous = st.read_batches(spark, totals_path, before=batch_id)
        current = changed.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        if previous is not None:
            prev = st.latest_per_key(previous, key)
            kept = prev.join(changed.select(key), prev[key].eqNullSafe(changed[key]), "left_anti")
            current = current.unionByName(kept.withColumn("batch_id", F.lit(int(batch_id)).cast("long")))
        st.write_batch(current.drop("batch_id"), totals_path, batch_id)

    return run


def area_totals_stream(trips: DataFrame, totals_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Running per-area totals in the state store; each batch upserts the
    areas it changed into ``totals_path`` (a new full version per batch)."""
    totals = trips.groupBy("pickup_community_area").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("fare"), F.lit(0.0)).alias("fare_sum"),
        F.count(F.when(F.col("tips") > 0, F.lit(1))).alias("tipped"),
        F.max("start_ts").alias("last_start"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_upsert_totals(totals_path, "pickup_community_area"))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The newest version of the totals table."""
    df = spark.read.parquet(totals_path)
    newest = df.agg(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == newest).drop("batch_id")


# --------------------------------------------------------------------------- first deliveries


def _append_updates(path: str):
    def run(changed: DataFrame, batch_id: int) -> None:
        st.write_batch(changed, path, batch_id)

    return run


def first_trip_ids_stream(trips: DataFrame, out_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Per trip id: first delivery (smallest file_name, line_no) and deliveries.

    The state store keeps one small row per trip id; each batch writes the
    trip ids it changed, and readers take each id's newest row.
    """
    first = trips.groupBy("trip_id").agg(
        F.min(F.struct("file_name", "line_no", "start_ts", "trip_total")).alias("f"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(
        "trip_id", "f.file_name", "f.line_no", "f.start_ts", "f.trip_total", F.col("deliveries").cast("long")
    )
    writer = first.writeStream.outputMode("update").foreachBatch(_append_updates(out_path)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_first_trip_ids(spark: SparkSession, out_path: str) -> DataFrame:
    return st.latest_per_key(spark.read.parquet(out_path), "trip_id").drop("batch_id")
