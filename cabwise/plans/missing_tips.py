"""Fill missing tips with estimates learned from the other trips.

What a total leaves after fare, tolls and extras is close to the tip, and how
the rest relates to it is learned per payment type from medians, which a few
wrong totals don't move. Trips are halved by trip id, and each half gets its
estimates from what the other half taught. So no tip helps to estimate itself,
and the error on known tips is a fair one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.scalar import not_missing, ratio
from cabwise.sources import tables
from cabwise.sources.tables import TRIP_COLUMNS
from cabwise.storage import fresh_folder


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def _evidence(trips: DataFrame) -> DataFrame:
    """`trips` with its half, its finite tip and fare, and what the total leaves for a tip."""
    tolls, extras = (F.coalesce(_finite(F.col(name)), F.lit(0.0)) for name in ("tolls", "extras"))
    return trips.select(
        "*",
        F.pmod(F.xxhash64("trip_id"), F.lit(2)).alias("half"),
        _finite(F.col("tips")).alias("tip"),
        _finite(F.col("fare")).alias("paid"),
        _finite(F.col("trip_total") - F.col("fare") - tolls - extras).alias("left_over"),
    )


def fit_tips(trips: DataFrame, *keys: str) -> DataFrame:
    """Per half and `keys`: median tip, median tip per fare, and median difference between the tip and what the total leaves."""
    median = lambda value: F.percentile_approx(value, 0.5)
    return _evidence(trips).where(F.col("tip").isNotNull()).groupBy("half", *keys).agg(
        median(F.col("tip") - F.col("left_over")).alias("beside"),
        median(F.when(F.col("paid") > 0, ratio("tip", "paid"))).alias("rate"),
        median(F.col("tip")).alias("usual"),
    )


def expected_tips(trips: DataFrame, by_payment: DataFrame, overall: DataFrame) -> DataFrame:
    """`trips` with expected_tips, from the fits of the other half.

    It is the first that the row's values allow: what the total leaves, a share
    of the fare, the usual tip; for the payment type, or for all where the
    other half doesn't know that type. Without any known tip it is 0.
    """
    other = lambda fit, prefix: fit.select(
        (1 - F.col("half")).alias("half"), *[F.col(c) for c in fit.columns if c == "payment_type"], *[F.col(c).alias(prefix + c) for c in ("beside", "rate", "usual")]
    )
    rows = _evidence(trips).join(other(by_payment, "type_"), ["half", "payment_type"], "left").join(other(overall, "all_"), "half", "left")
    guesses = [
        guess
        for prefix in ("type_", "all_")
        for guess in (F.col("left_over") + F.col(f"{prefix}beside"), F.col("paid") * F.col(f"{prefix}rate"), F.col(f"{prefix}usual"))
    ]
    estimate = F.greatest(F.coalesce(*map(_finite, guesses), F.lit(0.0)), F.lit(0.0))
    return rows.select(*[F.col(name) for name in trips.columns], estimate.alias("expected_tips"))


def fill_tips(trips: DataFrame, out_path: str) -> DataFrame:
    """Write all trips under `out_path` with missing tips filled, and marked in tips_estimated; read them back.

    The fits are kept beside them.
    """
    spark = trips.sparkSession
    for name, keys in (("by-payment", ["payment_type"]), ("overall", [])):
        fit_tips(trips, *keys).write.parquet(f"{out_path}/fits/{name}")
    fits = [spark.read.parquet(f"{out_path}/fits/{name}") for name in ("by-payment", "overall")]
    known = not_missing("tips")
    filled = expected_tips(trips, *fits).withColumn("tips_estimated", ~known).withColumn("tips", F.when(known, F.col("tips")).otherwise(F.col("expected_tips")))
    filled.write.parquet(f"{out_path}/trips")
    return spark.read.parquet(f"{out_path}/trips")


def fill_missing_tips(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Stored, expected and filled tip of every trip record."""
    filled = fill_tips(tables.trips(spark, tables_dir).select(*TRIP_COLUMNS), out_path or fresh_folder(spark, "filled-tips"))
    return filled.select("trip_id", F.when(~F.col("tips_estimated"), F.col("tips")).alias("tips"), "expected_tips", F.col("tips").alias("filled_tips"))
