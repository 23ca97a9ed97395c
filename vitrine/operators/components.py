"""Connected components of a graph given as a table of links.

Distributed union-find by alternating star contractions: every node is
re-linked to the smallest node it can see, first from the side of its larger
neighbours, then from the side of its smaller ones, until each component is
one star around its smallest node. This takes a number of rounds that grows
with the logarithm of the component, not with its diameter.

A giant component ends as one node with very many links. Nothing here gathers
them: minima are map-side-combined aggregations, and they are written before
they are joined back, so both sides of each join are plain exchanges, which
adaptive execution splits when one node holds many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node that a link joins to another one;
    ``component`` is the smallest node reachable.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in either
    order and with repeats. Links with a NULL end or from a node to itself
    are ignored, so their nodes may be absent. The result is written to
    ``scratch``.
    """
    spark = links.sparkSession
    held = Scratch(spark)
    stars = held.table(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _state(stars)
    while before[0]:
        step = Scratch(spark)
        lowest = step.table(
            stars.union(stars.select(F.col("b"), F.col("a")))
            .groupBy("a").agg(F.min("b").alias("m"))
            .select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        )
        large = step.table(stars.join(lowest, "b").select("a", F.col("m").alias("b")).distinct())
        nearest = step.table(large.groupBy("a").agg(F.min("b").alias("m")))
        stars = step.table(
            large.join(nearest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(nearest).distinct()
        )
        held.drop()
        held, after = step, _state(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    result = scratch.table(stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots))
    held.drop()
    return result
