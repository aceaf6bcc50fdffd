"""Seeded sampling and splitting.

Draws are per row and independent (Bernoulli), from Spark's partition-seeded
generator, so sampling is a narrow, shuffle-free filter that scales with the
scan. The same seed over the same input files gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def random_sample(df: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def uniform_draw(seed: int = 42) -> Column:
    """A seeded uniform [0, 1) draw per row."""
    return F.rand(seed)


def stratified_sample(df: DataFrame, stratum: str, fraction: float = 0.01, seed: int = 42, fractions: dict | None = None) -> DataFrame:
    """Sample within each stratum independently.

    Every row of a stratum is kept with that stratum's probability (``fractions``
    by value, else ``fraction``; a NULL stratum is its own group). Each row draws
    once, so the work is a single narrow filter with no shuffle, however
    unevenly rows fall into strata.
    """
    p = F.lit(float(fraction))
    if fractions:
        pairs = []
        for k, v in fractions.items():
            pairs += [F.lit(k), F.lit(float(v))]
        p = F.coalesce(F.create_map(*pairs)[F.col(stratum)], p)
    return df.where(uniform_draw(seed) < p)


def split_sides(df: DataFrame, weights=(0.7, 0.3), seed: int = 42, names=("train", "test"), side_col: str = "side") -> DataFrame:
    """Label each row with one side of a seeded split (disjoint and exhaustive).

    Unlike ``randomSplit`` this needs no sort of each partition: one draw per
    row, compared with the cumulative weights.
    """
    total = float(sum(weights))
    u = uniform_draw(seed)
    expr = None
    acc = 0.0
    for name, w in list(zip(names, weights))[:-1]:
        acc += w / total
        expr = F.when(u < F.lit(acc), F.lit(name)) if expr is None else expr.when(u < F.lit(acc), F.lit(name))
    last = F.lit(names[len(weights) - 1])
    expr = last if expr is None else expr.otherwise(last)
    return df.withColumn(side_col, expr)
