"""The regular refresh of the trip table: records, delivered export lines and revisions become one current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.scalar import round_doubles
from cabwise.operators.taxis import taxi_numbers, with_ids, with_numbers
from cabwise.plans.export_feed import PARSE_EXPORT_LINES_SQL, land_export_lines
from cabwise.plans.revisions import REVISABLE, latest_revisions, orphans
from cabwise.plans.time_profiles import wall_clock_micros
from cabwise.sources import tables
from cabwise.sources.tables import TRIP_COLUMNS
from cabwise.sources.versions import publish, rows_digest
from cabwise.storage import fresh_folder

CURRENT, REMOVED = "current", "removed"


def merged_trips(trips: DataFrame, delivered: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per trip id of both tables, with its latest revision applied.

    Of several versions the one with the largest total counts, then the largest
    fare, then the earliest start. `recorded` tells whether the id is in
    `trips`, `state` whether the trip is current or was voided.
    """
    both = trips.select(*TRIP_COLUMNS, F.lit(True).alias("recorded")).unionByName(delivered.select(*TRIP_COLUMNS, F.lit(False).alias("recorded")))
    rest = [c for c in TRIP_COLUMNS if c not in ("trip_id", "trip_total", "fare")]
    version = F.struct("trip_total", "fare", (-wall_clock_micros("start_ts")).alias("earliness"), *rest)
    base = both.groupBy("trip_id").agg(F.max(version).alias("trip"), F.max("recorded").alias("recorded"))
    revised = base.join(latest_revisions(revisions), "trip_id", "left")
    values = {c: F.col(f"trip.{c}") for c in TRIP_COLUMNS if c != "trip_id"} | {c: F.coalesce(f"rev_{c}", f"trip.{c}") for c in REVISABLE}
    return revised.select(
        "trip_id",
        *(value.alias(c) for c, value in values.items()),
        F.col("rev_revision_id").alias("revision_id"),
        F.col("rev_revised_at").alias("revised_at"),
        "recorded",
        F.when(F.col("rev_is_void"), REMOVED).otherwise(CURRENT).alias("state"),
        F.trunc("trip.start_ts", "month").alias("month"),
    )


def month_report(merged: DataFrame) -> DataFrame:
    """Current, added, revised and voided trips and the revenue of each start month."""
    current = F.col("state") == CURRENT
    return merged.groupBy(F.col("month").cast("date")).agg(
        F.count_if(current).alias("trips"),
        F.coalesce(F.sum(F.when(current, F.col("trip_total"))), F.lit(0.0)).alias("revenue"),
        F.count_if(current & ~F.col("recorded")).alias("added"),
        F.count_if(current & F.col("revised_at").isNotNull()).alias("revised"),
        F.count_if(~current).alias("voided"),
    )


def refresh(trips: DataFrame, lines: DataFrame, revisions: DataFrame, table_path: str) -> str:
    """Publish a new version of the trip table at `table_path`; return its folder.

    The folder holds `trips` (by state and start month), `months` (the report),
    `quarantine` (export lines that were not taken, with the reason) and
    `orphans` (revisions of unknown trips). With the inputs of the current
    version nothing is done; a run that fails leaves that version in place.
    """
    spark = trips.sparkSession

    def write(folder: str) -> None:
        parsed = land_export_lines(lines, f"{folder}/delivered", f"{folder}/quarantine")
        missing = F.when(F.col("trip_id").isNull(), "trip_id").when(F.col("start_ts").isNull(), "start_ts")
        unusable = parsed.select("file_name", "line_no", F.lit("no_key").alias("reason"), missing.alias("bad_column")).where("bad_column is not null")
        unusable.join(lines, ["file_name", "line_no"]).select("file_name", "line_no", "reason", "bad_column", "line").write.mode("append").parquet(f"{folder}/quarantine")
        taxis = taxi_numbers(trips.select("taxi_id").union(parsed.select("taxi_id")))
        merged = merged_trips(with_numbers(trips, taxis), with_numbers(parsed, taxis).where(missing.isNull()), revisions)
        # Large months are spread over several tasks, small ones share one.
        merged = with_ids(merged.hint("rebalance", "state", "month"), taxis)
        merged.sortWithinPartitions("state", "month", "taxi_id").write.partitionBy("state", "month").parquet(f"{folder}/trips")
        written = spark.read.schema(merged.schema).parquet(f"{folder}/trips")
        month_report(written).write.parquet(f"{folder}/months")
        orphans(written, revisions).write.parquet(f"{folder}/orphans")

    return publish(spark, table_path, write, rows_digest(trips, lines, revisions))


def refresh_trip_table(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Refresh the trip table and report each month."""
    table_path = table_path or fresh_folder(spark, "trip-table")
    folder = refresh(tables.trips(spark, tables_dir), tables.export_lines(spark, tables_dir), tables.revisions(spark, tables_dir), table_path)
    return round_doubles(spark.read.parquet(f"{folder}/months"), 6)


REFRESH_TRIP_TABLE_SQL = f"""
WITH parsed AS ({PARSE_EXPORT_LINES_SQL}),
delivered AS (
    SELECT {", ".join(TRIP_COLUMNS)}, true AS recorded FROM trip_records
    UNION ALL
    SELECT {", ".join(TRIP_COLUMNS)}, false FROM parsed WHERE trip_id IS NOT NULL AND start_ts IS NOT NULL
), base AS (
    SELECT * FROM (
        SELECT trip_id, start_ts, trip_total, max(recorded) OVER (PARTITION BY trip_id) AS recorded,
               row_number() OVER (PARTITION BY trip_id ORDER BY trip_total DESC NULLS LAST, fare DESC NULLS LAST, start_ts) AS place
        FROM delivered) WHERE place = 1
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY revised_at DESC, revision_id DESC) AS place
        FROM trip_revisions) WHERE place = 1
), merged AS (
    SELECT CAST(date_trunc('month', b.start_ts) AS DATE) AS month, coalesce(l.trip_total, b.trip_total) AS trip_total,
           b.recorded, l.trip_id IS NOT NULL AS revised, coalesce(l.is_void, false) AS void
    FROM base b LEFT JOIN latest l ON b.trip_id = l.trip_id
)
SELECT month, count(*) FILTER (NOT void) AS trips, round(coalesce(sum(trip_total) FILTER (NOT void), 0), 6) AS revenue,
       count(*) FILTER (NOT void AND NOT recorded) AS added, count(*) FILTER (NOT void AND revised) AS revised,
       count(*) FILTER (void) AS voided
FROM merged GROUP BY month
"""
