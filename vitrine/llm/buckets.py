"""Links between similar members of shared buckets.

Near-duplicate search puts rows that may be alike into common buckets. A
bucket can be huge (one text with thousands of variants), so its pairs are
never listed. Large buckets are cut into parts, every two parts meet in one
bounded tile, and each tile returns a spanning forest of the similarity graph
of its rows: fewer links than rows, yet every two rows joined by a chain of
similar rows stay joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

#: Rows of a bucket that one part holds; a tile holds two parts.
PART_ROWS = 1024


def spanning_links(start: int, end: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links of a spanning forest over the rows from ``start`` to ``end``.
    ``near(i, others)`` tells which of ``others`` are similar to ``i``. Rows
    leave the search once they are linked, so a dense group costs few
    comparisons."""
    links: list[tuple[int, int]] = []
    left = np.arange(start, end)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            found = near(at, left)
            if found.any():
                hits = left[found].tolist()
                links += [(at, hit) for hit in hits]
                queue += hits
                left = left[~found]
    return links


def crowded(members: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``members`` (``bucket``, ``node``) whose bucket has more
    than one row, with the bucket's ``size``."""
    with Scratch(members.sparkSession) as work:
        sizes = work.table(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
        # Each bucket has one size, so a hash table of these spares a sort of all rows.
        return scratch.table(members.join(sizes.hint("shuffle_hash"), "bucket"))


def without_repeats(shared: DataFrame, scratch: Scratch) -> DataFrame:
    """``shared`` less the buckets that hold the same nodes as another one.
    Similar rows meet in many buckets, of which one is enough."""
    with Scratch(shared.sparkSession) as work:
        distinct = work.table(
            shared.groupBy("bucket", "size").agg(F.bit_xor(F.xxhash64("node")).alias("nodes"))
            .groupBy("size", "nodes").agg(F.min("bucket").alias("bucket"))
            .select("bucket")
        )
        return scratch.table(shared.join(distinct, "bucket"))


def tiles(shared: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """The rows of ``shared`` once for each tile that holds them, in tasks of
    whole tiles, one after the other. ``low`` and ``high`` are a tile's parts."""
    return (
        shared.withColumn("parts", F.ceil(F.col("size") / part_rows).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("size", "parts", "part", "other")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
    )


def whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """A task's rows in runs of whole tiles, with the end of each tile."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        rest.append(batch)
        first, end = rest[0].iloc[0], batch.iloc[-1]
        if all(first[c] == end[c] for c in ("bucket", "low", "high")):
            continue
        rows = pd.concat(rest, ignore_index=True)
        ends = _ends(rows)[:-1]
        rest = [rows.iloc[ends[-1] :]]
        yield rows.iloc[: ends[-1]], ends
    if rest:
        rows = pd.concat(rest, ignore_index=True)
        yield rows, _ends(rows)


def _ends(rows: pd.DataFrame) -> np.ndarray:
    tile = rows[["bucket", "low", "high"]].to_numpy()
    return np.r_[np.flatnonzero((tile[1:] != tile[:-1]).any(axis=1)) + 1, len(rows)]


def bucket_links(
    shared: DataFrame,
    prepare: Callable[[pd.Series], Callable[[int, np.ndarray], np.ndarray]],
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Links ``(a, b)`` between similar nodes that share a bucket.

    ``shared`` has ``bucket``, ``size``, ``node`` (long) and ``value``;
    ``prepare(values)`` returns the similarity test between rows of a batch,
    which holds whole tiles one after the other.
    """

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, ends in whole_tiles(batches):
            nodes, near, found = rows["node"].to_numpy(), prepare(rows["value"]), []
            for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                if end - start > 1:
                    found += [(nodes[i], nodes[j]) for i, j in spanning_links(start, end, near)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return tiles(shared, part_rows).mapInPandas(links, "a long, b long")
