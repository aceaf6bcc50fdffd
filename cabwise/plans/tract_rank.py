"""Rank census tracts by how much taxi traffic leads to them, directly and through other busy tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators.cleaning import distinct_rows
from cabwise.sources import tables
from cabwise.sources.tables import TRIP_COLUMNS
from cabwise.storage import saved


def flow_rank(flows: DataFrame, places: DataFrame, follow: float = 0.85, tolerance: float = 2e-5, steps: int = 4) -> DataFrame:
    """(place, score) for every row of `places` (place): where a traveller is in the long run.

    At each step they take one of the trips of their place with probability
    `follow`; `flows` (origin, target, n) counts these. Otherwise, and always in a place
    without trips, they jump to any place. Scores sum to 1, and each is right
    within the share `tolerance`.

    Up to a common factor, a score is 1 plus what flows in from elsewhere. That
    is applied `steps` times in one job, whose result is written. Between jobs
    scores are brought to the sum that they must have in the end, so that only
    their proportions are left to settle.
    """
    trips = flows.groupBy("origin").agg(F.sum("n").alias("all"), F.collect_list(F.struct("target", "n")).alias("targets"))
    share = lambda to: F.struct(to["target"].alias("place"), (to["n"] * follow / F.col("all")).alias("share"))
    onward = saved(trips.select(F.col("origin").alias("place"), F.transform("targets", share).alias("onward")), "onward")
    number = places.count()
    scores = places.select("place", F.lit(1.0).alias("score"))
    while number:
        for _ in range(steps):
            itself = F.array(F.struct("place", F.lit(1.0).alias("part"), F.col("score").alias("before")))
            sent = F.transform("onward", lambda to: F.struct(to["place"].alias("place"), (to["share"] * F.col("score")).alias("part"), F.lit(None).cast("double").alias("before")))
            parts = scores.join(onward, "place", "left").select(F.inline(F.concat(itself, F.coalesce(sent, F.array()))))
            scores = parts.groupBy("place").agg(F.sum("part").alias("score"), F.max("before").alias("before"))
        scores = saved(scores, "scores")
        after, before = scores.agg(F.sum("score"), F.sum("before")).first()
        scale = number / (before - after + number)
        settled = (F.col("score") - 1) * scale + 1
        change = scores.agg(F.sum(F.abs(settled - F.col("before") * scale))).first()[0]
        scores = scores.select("place", settled.alias("score"))
        # No score is below 1, so this bounds the relative error of each.
        if change * follow / (1 - follow) <= tolerance:
            break
    total = scores.agg(F.sum("score")).scalar()
    return scores.select("place", (F.col("score") / total).alias("score"))


def tract_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every census tract, from the distinct trips between known tracts."""
    tracts = tables.census_tracts(spark, tables_dir).select("tract_id", "area_id")
    trips = distinct_rows(tables.trips(spark, tables_dir).select(*TRIP_COLUMNS))
    flows = trips.groupBy(F.col("pickup_census_tract").alias("origin"), F.col("dropoff_census_tract").alias("target")).agg(F.count("*").alias("n"))
    for end in ("origin", "target"):
        flows = flows.join(tracts.select(F.col("tract_id").alias(end)), end, "left_semi")
    ranked = flow_rank(flows, tracts.select(F.col("tract_id").alias("place")))
    return tracts.join(ranked.withColumnRenamed("place", "tract_id"), "tract_id").select("tract_id", "area_id", "score")
