"""Exact money and ratio arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"
MONEY_SUM = "decimal(38,2)"


def money(text: Column) -> Column:
    """DECIMAL(16,2) of a numeric text, null when it is not a number."""
    return text.try_cast(MONEY)


def half_up_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half-up (away from zero) to ``scale`` places, exactly.

    Integer arithmetic on DECIMAL(38,0) avoids the double rounding of a decimal
    division followed by ``round``. Returns exactly 0 when the denominator is 0.
    """
    factor = 10**scale
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    a, b = F.abs(num), F.abs(den)
    q = F.floor((a * (2 * factor) + b) / (b * 2))
    out = (sign * q).cast("decimal(38,0)") / F.lit(factor).cast("decimal(38,0)")
    return F.when(den == 0, F.lit(0)).otherwise(out).cast(f"decimal(38,{scale})")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
