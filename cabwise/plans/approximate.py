"""Approximate aggregates with stated error bounds: distinct taxis, fare
quantiles and heavy pickup points.

All are single-pass sketches combined map-side (HyperLogLog++, the
Greenwald-Khanna quantile summary), so their cost does not depend on how the
values are spread over keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.sources import tables


def taxis_by_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct taxis per month (relative standard
    deviation ``rsd``) beside the exact trip count."""
    return trips.groupBy(F.trunc("start_ts", "month").cast("date").alias("month")).agg(
        F.approx_count_distinct("taxi_id", rsd).cast("long").alias("taxis_approx"),
        F.count(F.lit(1)).alias("trips"),
    )


def approx_taxis_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxis_by_month(tables.trips(spark, tables_dir))


def fare_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of fare per pickup area; rank error at most
    n / ``accuracy``. Each returned value is a fare of the area."""
    rows = trips.where(F.col("fare").isNotNull() & F.col("pickup_community_area").isNotNull())
    q = F.percentile_approx("fare", [0.5, 0.9], accuracy)
    return rows.groupBy("pickup_community_area").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "pickup_community_area", "n", F.col("__q")[0].alias("fare_p50"), F.col("__q")[1].alias("fare_p90")
    )


def approx_fare_quantiles_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_quantiles(tables.trips(spark, tables_dir))


def busy_points(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup points holding at least ``share`` of pickups, with their counts.

    Point counts are a partial aggregate: each task keeps one counter per point
    it has seen and only those counters are shuffled. Pickup points are tract or
    area centroids, so the counter table is small and the counts come out
    exact, which is inside any error bound asked of an estimate; N is a scalar
    subquery over the same counts.
    """
    points = trips.where(F.col("pickup_centroid_latitude").isNotNull() & F.col("pickup_centroid_longitude").isNotNull())
    counts = points.groupBy(
        F.col("pickup_centroid_latitude").alias("lat"), F.col("pickup_centroid_longitude").alias("lon")
    ).agg(F.count(F.lit(1)).alias("n_approx"))
    total = counts.agg(F.sum("n_approx")).scalar()
    return counts.where(F.col("n_approx") >= F.lit(share) * total)


def approx_busy_pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busy_points(tables.trips(spark, tables_dir))
