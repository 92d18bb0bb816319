"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    Money and rates are meant as decimal values, but arrive as doubles whose
    binary value of, say, 1.005 lies just below the half. Scaling, adding a
    half plus a tiny tolerance and flooring the magnitude rounds such values
    the way a person reading them would. ``+ 0.0`` turns a negative zero into
    zero. NULL stays NULL.
    """
    x = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    magnitude = F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5 + 1e-7)) / F.lit(scale)
    return (F.signum(x) * magnitude + F.lit(0.0)).cast("double")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is zero or NULL."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))
