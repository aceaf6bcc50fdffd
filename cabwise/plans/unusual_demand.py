"""Days with far more or far fewer pickups than the same weekday in the weeks around."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.scalar import round_doubles
from cabwise.operators.cleaning import distinct_rows
from cabwise.sources import tables
from cabwise.sources.tables import TRIP_COLUMNS


def unusual_days(trips: DataFrame, weeks: int = 4, deviations: float = 3.0) -> DataFrame:
    """Area, day, pickups and expected pickups of the days that random arrivals don't explain.

    Expected is the median of the same weekday in the `weeks` before and after,
    as far as the table's dates reach. Each day's count is sent to the days that
    compare with it, so days without pickups are found too, and neither a grid
    of all days nor a window over an area's history is needed.
    """
    dates = trips.agg(F.min(F.to_date("start_ts")).alias("first"), F.max(F.to_date("start_ts")).alias("last"))
    first, last = dates.select("first").scalar(), dates.select("last").scalar()
    pickups = distinct_rows(trips.select(*TRIP_COLUMNS)).where(F.col("pickup_community_area").isNotNull()).groupBy(
        "pickup_community_area", F.to_date("start_ts").alias("date")
    ).agg(F.count("*").alias("n"))
    steps = [7 * week for week in range(-weeks, weeks + 1)]
    sent = pickups.select("pickup_community_area", "date", "n", F.explode(F.array(*map(F.lit, steps))).alias("step"))
    sent = sent.select("pickup_community_area", F.date_add("date", F.col("step")).alias("day"), "n", "step").where((F.col("day") >= first) & (F.col("day") <= last))
    near = sent.groupBy("pickup_community_area", "day").agg(
        F.coalesce(F.sum(F.when(F.col("step") == 0, F.col("n"))), F.lit(0)).alias("pickups"),
        F.collect_list(F.when(F.col("step") != 0, F.col("n"))).alias("others"),
    )
    # Days in the range that have no row had no pickups.
    within = sum(F.date_add("day", step).between(first, last).cast("int") for step in steps if step)
    near = near.withColumn("days", within).where("days > 0")
    ordered = near.withColumn("others", F.array_sort(F.concat("others", F.array_repeat(F.lit(0).cast("long"), F.col("days") - F.size("others")))))
    middle = lambda place: F.get("others", F.floor(place / 2).cast("int"))
    expected = (middle(F.col("days") - 1) + middle(F.col("days"))) / F.lit(2.0)
    judged = ordered.select("pickup_community_area", "day", "pickups", expected.alias("expected"))
    return judged.where(F.pow(F.col("pickups") - F.col("expected"), F.lit(2.0)) > deviations**2 * F.greatest("expected", F.lit(1.0)))


def unusual_demand_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_doubles(unusual_days(tables.trips(spark, tables_dir)), 6)


UNUSUAL_DEMAND_DAYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trip_records),
e AS (SELECT CAST(min(start_ts) AS DATE) AS first, CAST(max(start_ts) AS DATE) AS last FROM trip_records),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM e),
areas AS (SELECT DISTINCT pickup_community_area AS area FROM d WHERE pickup_community_area IS NOT NULL),
n AS (SELECT pickup_community_area AS area, CAST(start_ts AS DATE) AS day, count(*) AS n FROM d GROUP BY 1, 2),
g AS (SELECT areas.area, days.day, coalesce(n.n, 0) AS n FROM areas CROSS JOIN days LEFT JOIN n ON n.area = areas.area AND n.day = days.day),
x AS (SELECT g.area, g.day, g.n, median(o.n) AS expected
      FROM g JOIN (SELECT unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS step) s ON true
             JOIN g o ON o.area = g.area AND o.day = g.day + s.step GROUP BY 1, 2, 3)
SELECT area AS pickup_community_area, day, n AS pickups, round(expected, 6) AS expected
FROM x WHERE (n - expected) ** 2 > 9 * greatest(expected, 1)
"""
