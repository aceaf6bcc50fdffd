"""Trip-record hygiene: repeats, conflicting versions, monthly layout and
validation reports (nulls, totals, outliers, centroids, point text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.functions.scalar import round_doubles
from cabwise.operators.cleaning import distinct_rows
from cabwise.operators.spatial import stack_endpoints
from cabwise.operators.taxis import taxi_numbers, with_ids, with_numbers
from cabwise.sources import tables
from cabwise.sources.tables import TRIP_COLUMNS, TRIP_SCHEMA
from cabwise.storage import fresh_folder


# --------------------------------------------------------------------------- repeats


def write_distinct_trips(trips: DataFrame, out_path: str) -> DataFrame:
    """Write one row per distinct trip record and return the written table.

    Within a file, rows are in the order of their taxis, as equal ids side by
    side take little space.
    """
    taxis = taxi_numbers(trips)
    rows = with_ids(distinct_rows(with_numbers(trips, taxis)), taxis)
    rows.sortWithinPartitions("taxi_id").write.mode("errorifexists").parquet(out_path)
    return tables.read_trips(trips.sparkSession, out_path)


def dedupe_trip_records(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    out_path = out_path or fresh_folder(spark, "distinct-trips")
    return write_distinct_trips(tables.trips(spark, tables_dir), out_path)


DEDUPE_TRIP_RECORDS_SQL = "SELECT DISTINCT * FROM trip_records"


def id_conflicts(trips: DataFrame) -> DataFrame:
    """Trip ids with two or more distinct versions.

    One aggregate over whole rows (copies counted map-side), then one per
    trip id over the versions.
    """
    versions = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    per_id = versions.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("__copies").alias("rows"),
        F.min("fare").alias("min_fare"),
        F.max("fare").alias("max_fare"),
        F.min("trip_total").alias("min_total"),
        F.max("trip_total").alias("max_total"),
    )
    return per_id.where(F.col("versions") >= 2)


def trip_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return id_conflicts(tables.trips(spark, tables_dir))


TRIP_ID_CONFLICTS_SQL = """
WITH versions AS (
    SELECT trip_id, fare, trip_total, count(*) AS copies FROM trip_records GROUP BY ALL_COLUMNS
)
SELECT trip_id, count(*) AS versions, sum(copies) AS rows, min(fare) AS min_fare, max(fare) AS max_fare,
       min(trip_total) AS min_total, max(trip_total) AS max_total
FROM versions GROUP BY trip_id HAVING count(*) >= 2
""".replace(
    "SELECT trip_id, fare, trip_total, count(*) AS copies FROM trip_records GROUP BY ALL_COLUMNS",
    "SELECT trip_id, fare, trip_total, count(*) AS copies FROM trip_records GROUP BY " + ", ".join(TRIP_COLUMNS),
)


# --------------------------------------------------------------------------- monthly layout


# A month is dealt over one task for every so many trips (about 40 MB when written).
TRIPS_PER_FILE = 500_000

# Copies of a trip are first combined where they are read if the trip has more than this share of the rows.
MANY_COPIES = 0.001


def _copies_combined(trips: DataFrame) -> DataFrame:
    """The same trips, with those that have very many copies only once."""
    found = trips.stat.freqItems(["trip_id"], MANY_COPIES).first()[0] or []
    rows = trips.where(F.col("trip_id").isin(found)).groupBy("trip_id").count()
    ids = [r["trip_id"] for r in rows.where(F.col("count") > max(1000, MANY_COPIES * trips.count())).collect()]
    if not ids:
        return trips
    many = F.coalesce(F.col("trip_id").isin(ids), F.lit(False))
    return trips.where(~many).unionByName(distinct_rows(trips.where(many)))


def distinct_by_month(trips: DataFrame) -> DataFrame:
    """Distinct trips with their start month, each month in as few partitions as its size asks for.

    Trips are dealt to their months first and repeats dropped there, so that
    whole rows are shuffled once. Equal rows get the same part of a month.
    """
    month = F.trunc("start_ts", "month").cast("date")
    sizes = trips.groupBy(month.alias("__month")).agg(F.ceil(F.count(F.lit(1)) / TRIPS_PER_FILE).alias("__parts"))
    rows = _copies_combined(trips).withColumn("start_month", month)
    parts = rows.join(F.broadcast(sizes), F.col("start_month").eqNullSafe(F.col("__month")), "left")
    parts = parts.select(*rows.columns, F.pmod(F.xxhash64(*trips.columns), "__parts").alias("__part"))
    return distinct_rows(parts.repartitionByRange("start_month", "__part")).drop("__part")


def write_by_start_month(trips: DataFrame, out_path: str) -> DataFrame:
    """Write distinct trips partitioned by start month; report each partition.

    Partition overwrite is dynamic, so rewriting a month replaces only that
    month's folder. Small months are written by one task each, large ones by
    several.
    """
    taxis = taxi_numbers(trips)
    (
        with_ids(distinct_by_month(with_numbers(trips, taxis)), taxis)
        .sortWithinPartitions("start_month", "taxi_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("start_month")
        .parquet(out_path)
    )
    written = trips.sparkSession.read.parquet(out_path)
    return written.groupBy("start_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_id").alias("distinct_trip_ids"),
        F.sum("fare").alias("fare_sum"),
    )


def write_trips_by_month(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    out_path = out_path or fresh_folder(spark, "trips-by-month")
    return round_doubles(write_by_start_month(tables.trips(spark, tables_dir), out_path), 6)


WRITE_TRIPS_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM trip_records)
SELECT CAST(date_trunc('month', start_ts) AS DATE) AS start_month, count(*) AS rows,
       count(DISTINCT trip_id) AS distinct_trip_ids, round(sum(fare), 6) AS fare_sum
FROM d GROUP BY 1
"""


# --------------------------------------------------------------------------- column profile


def null_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls, zeros, NaNs and distinct non-null values per column.

    Every row is unpivoted to (column, value) pairs in one scan; counts per
    (column, value) are combined map-side, so the shuffle carries at most one
    row per distinct value per task rather than every cell.
    """
    fields = df.schema.fields
    cells = []
    for f in fields:
        numeric = isinstance(f.dataType, T.NumericType)
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        v = F.col(f.name)
        cells.append(
            F.struct(
                F.lit(f.name).alias("column"),
                v.cast("string").alias("value"),
                (v.isNull()).alias("is_null"),
                (F.when(F.lit(numeric), v.cast("double") == 0) if numeric else F.lit(None).cast("boolean")).alias("is_zero"),
                (F.isnan(v) if floating else F.lit(None).cast("boolean")).alias("is_nan"),
            )
        )
    per_value = df.select(F.inline(F.array(*cells))).groupBy("column", "value", "is_null", "is_zero", "is_nan").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_col = per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("is_null"), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("is_zero"), F.col("n")).otherwise(0)).alias("zeros"),
        F.sum(F.when(F.col("is_nan"), F.col("n")).otherwise(0)).alias("nan_values"),
        F.count(F.when(~F.col("is_null"), F.lit(1))).alias("distinct_values"),
    )
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    floating = [f.name for f in fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return per_col.select(
        "column",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.when(F.col("column").isin(numeric), F.col("zeros")).cast("long").alias("zeros"),
        F.when(F.col("column").isin(floating), F.col("nan_values")).cast("long").alias("nan_values"),
        F.col("distinct_values").cast("long"),
    )


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(tables.trips(spark, tables_dir))


def _profile_sql() -> str:
    parts = []
    for f in TRIP_SCHEMA.fields:
        numeric = isinstance(f.dataType, T.NumericType)
        floating = isinstance(f.dataType, T.DoubleType)
        c = f.name
        zeros = f"count(*) FILTER (WHERE {c} = 0)" if numeric else "CAST(NULL AS BIGINT)"
        nans = f"count(*) FILTER (WHERE isnan({c}))" if floating else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS nulls, {zeros} AS zeros, "
            f"{nans} AS nan_values, count(DISTINCT {c}) AS distinct_values FROM trip_records"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()


# --------------------------------------------------------------------------- totals and outliers


def total_mismatches(trips: DataFrame, tolerance: float = 0.005) -> DataFrame:
    rows = distinct_rows(trips.select(*TRIP_COLUMNS)).where(F.col("trip_total").isNotNull() & F.col("fare").isNotNull())
    parts = F.col("fare") + F.coalesce("tips", F.lit(0.0)) + F.coalesce("tolls", F.lit(0.0)) + F.coalesce("extras", F.lit(0.0))
    out = rows.select(
        "trip_id",
        "fare",
        "trip_total",
        parts.alias("parts"),
        (F.col("trip_total") - parts).alias("difference"),
        (F.col("tips").isNull() | F.col("tolls").isNull() | F.col("extras").isNull()).alias("any_part_null"),
    )
    return out.where(F.abs("difference") > F.lit(tolerance))


def fare_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_doubles(total_mismatches(tables.trips(spark, tables_dir)), 6)


FARE_TOTAL_MISMATCH_SQL = """
WITH d AS (SELECT DISTINCT * FROM trip_records WHERE trip_total IS NOT NULL AND fare IS NOT NULL),
p AS (SELECT trip_id, fare, trip_total, fare + coalesce(tips, 0) + coalesce(tolls, 0) + coalesce(extras, 0) AS parts,
             tips IS NULL OR tolls IS NULL OR extras IS NULL AS any_part_null FROM d)
SELECT trip_id, round(fare, 6) AS fare, round(trip_total, 6) AS trip_total, round(parts, 6) AS parts,
       round(trip_total - parts, 6) AS difference, any_part_null
FROM p WHERE abs(trip_total - parts) > 0.005
"""


def outlier_flags(trips: DataFrame) -> DataFrame:
    rows = distinct_rows(trips.select(*TRIP_COLUMNS))
    m, s, f = F.col("trip_miles"), F.col("trip_seconds"), F.col("fare")
    flags = {
        "long_miles": m >= 300,
        "long_seconds": s >= 12000,
        "odd_fare": (f == 0) | (f > 1000),
        "fast": (s > 0) & (m * 3600 / s > 80),
        "ends_early": F.col("end_ts") < F.col("start_ts"),
    }
    out = rows.select("trip_id", "trip_miles", "trip_seconds", "fare", *[F.coalesce(e, F.lit(False)).alias(k) for k, e in flags.items()])
    any_flag = F.col("long_miles") | F.col("long_seconds") | F.col("odd_fare") | F.col("fast") | F.col("ends_early")
    return out.where(any_flag)


def trip_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlier_flags(tables.trips(spark, tables_dir))


TRIP_OUTLIERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trip_records),
f AS (
    SELECT trip_id, trip_miles, trip_seconds, fare,
           coalesce(trip_miles >= 300, false) AS long_miles,
           coalesce(trip_seconds >= 12000, false) AS long_seconds,
           coalesce(fare = 0 OR fare > 1000, false) AS odd_fare,
           coalesce(trip_seconds > 0 AND trip_miles * 3600 / trip_seconds > 80, false) AS fast,
           coalesce(end_ts < start_ts, false) AS ends_early
    FROM d
)
SELECT * FROM f WHERE long_miles OR long_seconds OR odd_fare OR fast OR ends_early
"""


# --------------------------------------------------------------------------- point checks

_END_COLUMNS = {
    "pickup": {
        "lat": "pickup_centroid_latitude",
        "lon": "pickup_centroid_longitude",
        "tract": "pickup_census_tract",
        "area": "pickup_community_area",
        "location": "pickup_centroid_location",
    },
    "dropoff": {
        "lat": "dropoff_centroid_latitude",
        "lon": "dropoff_centroid_longitude",
        "tract": "dropoff_census_tract",
        "area": "dropoff_community_area",
        "location": "dropoff_centroid_location",
    },
}


def trip_ends(trips: DataFrame) -> DataFrame:
    """One row per end of each distinct trip: trip_id, end, lat, lon, tract, area, location."""
    return stack_endpoints(distinct_rows(trips.select(*TRIP_COLUMNS)), _END_COLUMNS, keep=["trip_id"])


def centroid_mismatches(trips: DataFrame, tracts: DataFrame, areas: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Trip ends whose point is not their tract centroid (or area centroid when
    the tract is hidden or unknown).

    Tracts and areas are fixed-size reference tables (hundreds of rows), so
    they are broadcast.
    """
    ends = trip_ends(trips).where(F.col("area").isNotNull())
    t = F.broadcast(tracts.select(F.col("tract_id"), F.col("centroid_latitude").alias("t_lat"), F.col("centroid_longitude").alias("t_lon")))
    a = F.broadcast(areas.select(F.col("area_id"), F.col("centroid_latitude").alias("a_lat"), F.col("centroid_longitude").alias("a_lon")))
    joined = ends.join(t, ends["tract"] == t["tract_id"], "left").join(a, ends["area"] == a["area_id"], "left")
    use_tract = F.col("tract_id").isNotNull()
    exp_lat = F.when(use_tract, F.col("t_lat")).otherwise(F.col("a_lat"))
    exp_lon = F.when(use_tract, F.col("t_lon")).otherwise(F.col("a_lon"))
    out = joined.select(
        "trip_id",
        "end",
        F.col("lat").alias("stored_lat"),
        F.col("lon").alias("stored_lon"),
        exp_lat.alias("expected_lat"),
        exp_lon.alias("expected_lon"),
    )
    missing = F.col("stored_lat").isNull() | F.col("stored_lon").isNull()
    differs = (F.abs(F.col("stored_lat") - F.col("expected_lat")) > tolerance) | (
        F.abs(F.col("stored_lon") - F.col("expected_lon")) > tolerance
    )
    flagged = out.where(missing | F.coalesce(differs, F.lit(False)))
    reason = (
        F.when(missing, F.lit("missing"))
        .when((F.col("stored_lat") == 0) & (F.col("stored_lon") == 0), F.lit("zero_point"))
        .otherwise(F.lit("mismatch"))
    )
    return flagged.withColumn("reason", reason)


def centroid_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centroid_mismatches(
        tables.trips(spark, tables_dir), tables.census_tracts(spark, tables_dir), tables.community_areas(spark, tables_dir)
    )


CENTROID_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM trip_records),
ends AS (
    SELECT trip_id, 'pickup' AS "end", pickup_centroid_latitude AS lat, pickup_centroid_longitude AS lon,
           pickup_census_tract AS tract, pickup_community_area AS area FROM d
    UNION ALL
    SELECT trip_id, 'dropoff', dropoff_centroid_latitude, dropoff_centroid_longitude,
           dropoff_census_tract, dropoff_community_area FROM d
), e AS (
    SELECT ends.trip_id, ends."end", ends.lat AS stored_lat, ends.lon AS stored_lon,
           CASE WHEN t.tract_id IS NOT NULL THEN t.centroid_latitude ELSE a.centroid_latitude END AS expected_lat,
           CASE WHEN t.tract_id IS NOT NULL THEN t.centroid_longitude ELSE a.centroid_longitude END AS expected_lon
    FROM ends
    LEFT JOIN census_tracts t ON ends.tract = t.tract_id
    LEFT JOIN community_areas a ON ends.area = a.area_id
    WHERE ends.area IS NOT NULL
)
SELECT *, CASE WHEN stored_lat IS NULL OR stored_lon IS NULL THEN 'missing'
               WHEN stored_lat = 0 AND stored_lon = 0 THEN 'zero_point' ELSE 'mismatch' END AS reason
FROM e
WHERE stored_lat IS NULL OR stored_lon IS NULL
   OR coalesce(abs(stored_lat - expected_lat) > 1e-7 OR abs(stored_lon - expected_lon) > 1e-7, false)
"""

_POINT = r"^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"


def location_text_mismatches(trips: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Trip ends whose 'POINT (lon lat)' text disagrees with the coordinate columns."""
    ends = trip_ends(trips)
    text = F.col("location")
    parsed = F.regexp_extract(text, _POINT, 0) != ""
    lon_t = F.regexp_extract(text, _POINT, 1).try_cast("double")
    lat_t = F.regexp_extract(text, _POINT, 2).try_cast("double")
    coords_null = F.col("lat").isNull() | F.col("lon").isNull()
    problem = (
        F.when(text.isNull() & coords_null, F.lit(None))
        .when(text.isNull() | coords_null, F.lit("null_mismatch"))
        .when(~parsed | lon_t.isNull() | lat_t.isNull(), F.lit("unparsable"))
        .when((F.abs(lon_t - F.col("lon")) > tolerance) | (F.abs(lat_t - F.col("lat")) > tolerance), F.lit("differs"))
    )
    return ends.select("trip_id", "end", "location", "lat", "lon", problem.alias("problem")).where(F.col("problem").isNotNull())


def location_text_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_text_mismatches(tables.trips(spark, tables_dir))


def zero_points(trips: DataFrame) -> DataFrame:
    return (
        trips.where((F.col("pickup_centroid_latitude") == 0) & (F.col("pickup_centroid_longitude") == 0))
        .groupBy("company", "pickup_community_area")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def zero_point_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_points(tables.trips(spark, tables_dir))


ZERO_POINT_PICKUPS_SQL = """
SELECT company, pickup_community_area, count(*) AS rows FROM trip_records
WHERE pickup_centroid_latitude = 0 AND pickup_centroid_longitude = 0
GROUP BY company, pickup_community_area
"""


LOCATION_TEXT_CHECK_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM trip_records),
ends AS (
    SELECT trip_id, 'pickup' AS "end", pickup_centroid_location AS location,
           pickup_centroid_latitude AS lat, pickup_centroid_longitude AS lon FROM d
    UNION ALL
    SELECT trip_id, 'dropoff', dropoff_centroid_location, dropoff_centroid_latitude, dropoff_centroid_longitude FROM d
), p AS (
    SELECT *, regexp_matches(location, '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$') AS ok,
           TRY_CAST(regexp_extract(location, '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 1) AS DOUBLE) AS lon_t,
           TRY_CAST(regexp_extract(location, '^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 2) AS DOUBLE) AS lat_t
    FROM ends
), c AS (
    SELECT trip_id, "end", location, lat, lon,
           CASE WHEN location IS NULL AND (lat IS NULL OR lon IS NULL) THEN NULL
                WHEN location IS NULL OR lat IS NULL OR lon IS NULL THEN 'null_mismatch'
                WHEN NOT ok OR lon_t IS NULL OR lat_t IS NULL THEN 'unparsable'
                WHEN abs(lon_t - lon) > 1e-9 OR abs(lat_t - lat) > 1e-9 THEN 'differs' END AS problem
    FROM p
)
SELECT * FROM c WHERE problem IS NOT NULL
"""
