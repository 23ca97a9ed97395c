"""Normalisation of labels and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_trim_or_null(c: Column) -> Column:
    """``lower(trim(c))``, with the empty string turned into NULL."""
    v = F.lower(F.trim(c))
    return F.when(v == F.lit(""), F.lit(None).cast("string")).otherwise(v)


def upper_trim_or_null(c: Column) -> Column:
    """``upper(trim(c))``, with the empty string turned into NULL."""
    v = F.upper(F.trim(c))
    return F.when(v == F.lit(""), F.lit(None).cast("string")).otherwise(v)
