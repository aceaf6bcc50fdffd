"""Row filters and projections that decide which trips an analysis sees.

Each analysis has its own row population (which nulls and NaNs it drops, whether
exact repeats count once), so these are separate, named operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.functions.scalar import not_missing


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns, NULLs equal, doubles exact).

    A hash aggregate on all columns with a map-side partial step, so a key
    repeated many times is combined before the shuffle.
    """
    return df.distinct()


def narrow_rows(df: DataFrame, columns) -> DataFrame:
    """The given columns, and two 64-bit hashes that stand for all others.

    Rows that differ still differ, so that ``distinct_rows`` counts the same
    rows without shuffling their other columns. Hashes skip nulls; the null
    flags tell which column was null.
    """
    others = [F.col(c) for c in df.columns if c not in columns]
    flags = [c.isNull() for c in others]
    return df.select(*columns, *[F.xxhash64(F.lit(k), *others, *flags).alias(f"others_{k}") for k in (1, 2)])


def complete_cases(df: DataFrame, subset=None) -> DataFrame:
    """Drop a row if any of ``subset`` (default: every column) is NULL or NaN.

    Written as one plain predicate per column rather than ``na.drop``: Catalyst
    infers simple not-null constraints from these, which keeps planning fast
    when the complete rows are joined to tables derived from themselves.
    """
    return df.where(all_present(list(subset) if subset is not None else df.columns, df))


def all_present(cols, df: DataFrame | None = None) -> Column:
    """True when every named column is non-NULL and, for floating columns, not NaN."""
    float_cols = set()
    if df is not None:
        float_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    conds = []
    for c in cols:
        if df is None or c in float_cols:
            conds.append(not_missing(c))
        else:
            conds.append(F.col(c).isNotNull())
    return reduce(lambda a, b: a & b, conds)


def geo_filter(df: DataFrame, lat: str = "lat", lon: str = "lon", lat_above: float = 35.0, lon_below: float = -80.0) -> DataFrame:
    """Keep plausible points: strictly north of ``lat_above`` and west of ``lon_below``.

    A NULL fails; NaN compares above every number, as in Spark SQL.
    """
    return df.where((F.col(lat) > F.lit(lat_above)) & (F.col(lon) < F.lit(lon_below)))


def upper_bound_filter(df: DataFrame, bounds: dict) -> DataFrame:
    """Keep rows whose columns are strictly below their bounds (all must hold)."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c) < F.lit(v) for c, v in bounds.items()]))


def numeric_columns(df: DataFrame, exclude=()) -> list:
    """Numeric columns of a table in table order, minus ``exclude``."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)
    ]
