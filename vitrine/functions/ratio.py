"""Sums and ratios with the dashboard's NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point ``numerator / denominator``; NULL when the denominator
    is 0 or NULL instead of failing (ANSI mode) or giving infinity."""
    den = denominator.cast("double")
    return F.when(den.isNull() | (den == F.lit(0.0)), F.lit(None).cast("double")).otherwise(
        numerator.cast("double") / den
    )


def sum_or_zero(c: Column, dtype: str = "double") -> Column:
    """Sum with NULL inputs counted as 0, so an all-NULL or empty group gives 0."""
    zero = F.lit(0).cast(dtype)
    return F.coalesce(F.sum(F.coalesce(c.cast(dtype), zero)), zero)
