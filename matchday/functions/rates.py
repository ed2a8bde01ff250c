"""Percentages with exact half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half-up to ``scale`` decimals, as DOUBLE.

    The rounding is done in integers, ``(2 * 100 * 10^scale * n + d) div (2 * d)``, so the
    result does not depend on how a double happens to represent the quotient. A zero or NULL
    denominator gives NULL instead of a division error, whatever the ANSI setting.
    """
    factor = 2 * 100 * (10**scale)
    n = numerator.cast("long")
    d = F.nullif(denominator.cast("long"), F.lit(0))
    scaled = F.call_function("div", n * F.lit(factor) + d, d * F.lit(2))
    return (scaled.cast("double") / F.lit(float(10**scale))).cast("double")
