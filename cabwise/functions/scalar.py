"""Scalar column expressions: marker sizes, colour ramps, palettes, ratios.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Divisions use ``try_divide`` so that an undefined value is NULL
instead of an ANSI division error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Colour names of clusters 0 to 4, in cluster order.
CLUSTER_COLOURS = ["yellow", "green", "red", "blue", "magenta"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def max_scale(value, maximum, span: float = 20.0, base: float = 4.0) -> Column:
    """Marker size ``value * span / maximum + base``; NULL when maximum is 0."""
    return F.try_divide(_col(value).cast("double") * F.lit(span), _col(maximum).cast("double")) + F.lit(base)


def activity_gradient(count, maximum, low: float = 1.0) -> Column:
    """Place a count on a three-stop ramp: 0 (low), 1 (medium), 2 (high).

    The stops are ``low``, ``mid = max(low, 0.01 * maximum)`` and
    ``hi = max(mid, 0.97 * maximum)``; values between stops are linear.
    """
    n = _col(count).cast("double")
    m = _col(maximum).cast("double")
    lo = F.lit(float(low))
    mid = F.greatest(lo, m * F.lit(0.01))
    hi = F.greatest(mid, m * F.lit(0.97))
    return (
        F.when(n <= lo, F.lit(0.0))
        .when(n >= hi, F.lit(2.0))
        .when(n <= mid, (n - lo) / (mid - lo))
        .otherwise(F.lit(1.0) + (n - mid) / (hi - mid))
    )


def label_palette(label, palette=CLUSTER_COLOURS) -> Column:
    """Colour name of a 0-based label; NULL outside the palette."""
    return F.get(F.array(*[F.lit(c) for c in palette]), _col(label).cast("int"))


def not_missing(c) -> Column:
    """True when a value is neither NULL nor NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)


def round_doubles(df: DataFrame, places: int = 6, exclude=()) -> DataFrame:
    """Round every double column to ``places`` decimals for reporting."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType) and f.name not in exclude:
            out.append(F.round(F.col(f.name), places).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
