"""Apply trip revisions arriving as a stream, in any order.

The latest revision of each trip (``max`` of ``(revised_at, revision_id,
payload)``) is a streaming aggregate held in the state store, so arrival order
and repeats do not matter: an older revision arriving late never wins, and a
copy changes nothing. Each micro-batch turns the trips whose latest revision
changed into change rows (the revised values, or a deletion for a void) and
writes them as its own partition; the current table is the base trips with
each trip's newest change applied. The base table lies in buckets by trip id,
of which a batch reads those that its trips fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabwise.operators.taxis import taxi_numbers, with_ids, with_numbers
from cabwise.plans.revisions import REVISABLE, REVISION_PAYLOAD, base_trips
from cabwise.sources.tables import REVISION_SCHEMA, TRIP_SCHEMA
from cabwise.streaming import tables as st

# Folders of the base table. A table of many terabytes takes thousands.
BUCKETS = 64

_BASE_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])

MERGED_COLUMNS = ["trip_id", *[c for c in REVISABLE], "revision_id", "revised_at"]


def revision_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = 256 << 20) -> DataFrame:
    return st.arriving_files(spark, REVISION_SCHEMA, landing_dir, bytes_per_batch)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("trip_id"), F.lit(buckets)).cast("int").alias("bucket")


def write_base_table(trips: DataFrame, base_path: str, buckets: int = BUCKETS) -> None:
    """The starting trip table: one base version per trip id, a folder per bucket of ids."""
    taxis = taxi_numbers(trips)
    base = base_trips(with_numbers(trips, taxis)).select("*", _bucket(buckets))
    with_ids(base.hint("rebalance", "bucket"), taxis).sortWithinPartitions("bucket", "taxi_id").write.mode("errorifexists").partitionBy("bucket").parquet(base_path)


def _merge_changes(base_path: str, changes_path: str, buckets: int):
    def run(latest: DataFrame, batch_id: int) -> None:
        latest = latest.select("*", _bucket(buckets)).persist()
        try:
            touched = [r["bucket"] for r in latest.select("bucket").distinct().collect()]
            base = latest.sparkSession.read.schema(_BASE_SCHEMA).parquet(base_path).where(F.col("bucket").isin(touched))
            joined = base.join(latest, ["bucket", "trip_id"])
            values = [F.coalesce(f"r.{c}", c).alias(c) for c in REVISABLE]
            changes = joined.select("trip_id", *values, "r.revision_id", "r.revised_at", F.col("r.is_void").alias("deleted"))
            st.write_batch(changes, changes_path, batch_id)
        finally:
            latest.unpersist()

    return run


def revisions_merge_stream(revisions: DataFrame, base_path: str, changes_path: str, checkpoint: str, trigger=None, buckets: int = BUCKETS) -> StreamingQuery:
    """Merge revisions as they arrive; ``buckets`` is the number that the base table was written with."""
    latest = revisions.groupBy("trip_id").agg(F.max(F.struct(*[F.col(c) for c in REVISION_PAYLOAD])).alias("r"))
    writer = latest.writeStream.outputMode("update").foreachBatch(_merge_changes(base_path, changes_path, buckets)).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_trip_table(spark: SparkSession, base_path: str, changes_path: str) -> DataFrame:
    """Base trips with each trip's newest change applied; deleted trips left out."""
    base = spark.read.parquet(base_path).select(
        "trip_id", *REVISABLE, F.lit(None).cast("long").alias("revision_id"), F.lit(None).cast("timestamp_ntz").alias("revised_at")
    )
    if not st.exists(spark, changes_path):
        return base
    changes = st.latest_per_key(spark.read.parquet(changes_path), "trip_id")
    untouched = base.join(changes.select("trip_id"), "trip_id", "left_anti")
    live = changes.where(~F.col("deleted")).select(*MERGED_COLUMNS)
    return untouched.unionByName(live)
