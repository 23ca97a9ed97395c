"""Sums over many periods from blocks of days.

A block is a run of 1, 2, 4, 8 ... days that starts at a multiple of its
length, counted from 1970-01-01. Each block is summed once. A period of any
length up to ``LONGEST`` days is made of at most two blocks of each length, so
thousands of overlapping periods share the same few sums instead of reading
each of their days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Block lengths are 2^0 to 2^(LEVELS - 1) days.
LEVELS = 9
LONGEST = 2**LEVELS - 1


def period_blocks(periods: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """``periods`` with one row for each of their blocks, ``level`` and
    ``block``. A period longer than ``LONGEST`` days raises an error."""
    # At each level the blocks from ``first`` up to ``last`` lie inside the
    # period; all but one at either edge are halves of longer ones inside it.
    levels = []
    for level in range(LEVELS):
        first = F.ceil(F.unix_date(start) / F.lit(1 << level)).cast("int")
        last = F.floor((F.unix_date(end) + 1) / F.lit(1 << level)).cast("int")
        odd = F.pmod(first, F.lit(2))
        levels += [
            F.when((odd == 1) & (first < last), F.struct(F.lit(level).alias("level"), first.alias("block"))),
            F.when((F.pmod(last, F.lit(2)) == 1) & (first + odd < last),
                   F.struct(F.lit(level).alias("level"), (last - 1).alias("block"))),
        ]
    fits = F.datediff(end, start) < F.lit(LONGEST)
    blocks = F.when(fits, F.array_compact(F.array(*levels))).otherwise(
        F.raise_error(F.lit(f"a period is longer than {LONGEST} days"))
    )
    return periods.select("*", F.inline(blocks))


def block_sums(rows: DataFrame, keys: tuple[str, ...], *sums: Column) -> DataFrame:
    """``sums`` over the rows of each block and ``keys``: ``level``, ``block``,
    keys and sums. ``rows`` have a day ``data``."""
    spread = rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).withColumn(
        "block", F.expr("shiftright(unix_date(data), level)")
    )
    return spread.groupBy("level", "block", *keys).agg(*sums)
