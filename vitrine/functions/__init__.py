"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from vitrine.functions.time import local_date, local_hour
from vitrine.functions.text import lower_trim_or_null, upper_trim_or_null
from vitrine.functions.ratio import safe_ratio, sum_or_zero

__all__ = [
    "local_date",
    "local_hour",
    "lower_trim_or_null",
    "upper_trim_or_null",
    "safe_ratio",
    "sum_or_zero",
]
