"""The trip data model and table loading.

A trip table has one row per delivered trip record with the 23 columns of
``TRIP_SCHEMA``. Loaders select those columns by name and cast them to the
declared types, so extra columns in a source are ignored and Parquet column
pruning still reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("trip_seconds", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("pickup_census_tract", T.LongType()),
        T.StructField("dropoff_census_tract", T.LongType()),
        T.StructField("pickup_community_area", T.IntegerType()),
        T.StructField("dropoff_community_area", T.IntegerType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("extras", T.DoubleType()),
        T.StructField("trip_total", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("pickup_centroid_latitude", T.DoubleType()),
        T.StructField("pickup_centroid_longitude", T.DoubleType()),
        T.StructField("pickup_centroid_location", T.StringType()),
        T.StructField("dropoff_centroid_latitude", T.DoubleType()),
        T.StructField("dropoff_centroid_longitude", T.DoubleType()),
        T.StructField("dropoff_centroid_location", T.StringType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# The fifteen numeric trip columns, in table order.
NUMERIC_COLUMNS = [
    f.name for f in TRIP_SCHEMA.fields if isinstance(f.dataType, T.NumericType)
]

# The three clustering features, in the order miles, fare, seconds.
CLUSTER_FEATURES = ["trip_miles", "fare", "trip_seconds"]

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("revised_at", T.TimestampNTZType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("extras", T.DoubleType()),
        T.StructField("trip_total", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("is_void", T.BooleanType()),
    ]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trip records from a Parquet path, conformed to ``TRIP_SCHEMA``."""
    return conform(spark.read.parquet(path), TRIP_SCHEMA)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), REVISION_SCHEMA)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), EXPORT_LINE_SCHEMA)


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trips(spark, table_path(tables_dir, "trip_records"))


def revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_revisions(spark, table_path(tables_dir, "trip_revisions"))


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_export_lines(spark, table_path(tables_dir, "trip_export_lines"))


def community_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "community_areas")


def census_tracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_tracts")


def rail_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rail_stops")
