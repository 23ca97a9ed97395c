"""Removal of lines that repeat, exactly or nearly, across documents.

Lines are compared by the Jaccard similarity of their character shingles.
MinHash signatures cut into bands bring similar lines into common buckets.
Most lines met there are not similar after all, which their whole signatures
show. For the others the real similarity is computed from their texts, and
distributed union-find joins similar lines into components. Each component
keeps its first line, in order of document id and position.

Every distinct line is signed and compared once, however often it occurs.
Lines are identified by their 64-bit XXH64 hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.scratch import Scratch
from .buckets import PART_ROWS, bucket_links, crowded, tiles, whole_tiles, without_repeats

#: A power of two. One changed character alters this many shingles, so short
#: lines need short ones to resemble their near copies.
SHINGLE_CHARS = 4
SIMILARITY = 0.8
#: Lines of the least similarity share a band 996 times in 1,000.
BANDS = 14
BAND_ROWS = 5
#: Equal values in the signatures of lines worth comparing. Lines of the least
#: similarity have 56 of 70 on average and fewer than this about once in
#: 50,000 times.
LEAST_EQUAL = 42
#: Characters hashed at a time: little enough to stay in a core's cache.
CHUNK_CHARS = 1 << 16
SEED = 42


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the values over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``SHINGLE_CHARS`` characters, and where those of
    each line start and end. Hashes between two lines belong to neither. All
    lines have at least ``SHINGLE_CHARS`` characters."""
    rolled, width = np.frombuffer("".join(lines).encode("utf-32-le"), dtype="<u4").astype(np.uint64), 1
    lengths = np.array([len(line) for line in lines])
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    while width < SHINGLE_CHARS:
        rolled = rolled[:-width] * np.uint64(0x100000001B3 + 2 * width) + rolled[width:]
        rolled ^= rolled >> np.uint64(31)
        width *= 2
    return _mixed(rolled), starts, starts + lengths - SHINGLE_CHARS + 1


def signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each line ``BANDS`` bucket keys, and a byte of each of its MinHash
    values."""
    hashes, starts, ends = shingle_hashes(lines)
    inside = np.ones(len(hashes), dtype=bool)
    for k in range(SHINGLE_CHARS - 1):
        inside[ends[:-1] + k] = False
    shingles = (hashes[inside] >> np.uint64(32)).astype(np.uint32)
    starts = starts - (SHINGLE_CHARS - 1) * np.arange(len(lines))
    rng = np.random.default_rng(SEED)
    factors = rng.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)
    lowest = np.empty((BANDS * BAND_ROWS, len(lines)), dtype=np.uint32)
    mixed = np.empty_like(shingles)
    for k, (factor, shift) in enumerate(zip(factors, shifts, strict=True)):
        np.multiply(shingles, factor, out=mixed)
        np.add(mixed, shift, out=mixed)
        np.minimum.reduceat(mixed, starts, out=lowest[k])
    bands = lowest.reshape(BANDS, BAND_ROWS, len(lines))
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(lines), axis=1)
    for row in range(BAND_ROWS):
        keys = _mixed(keys * np.uint64(0xD6E8FEB86659FD93) + bands[:, row])
    sketches = (lowest * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
    return np.ascontiguousarray(keys.T).view(np.int64), np.ascontiguousarray(sketches.T)


def _signed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(node, keys, sketch)`` for each distinct line of a batch that is long
    enough to resemble another one."""
    for batch in batches:
        seen: set[int] = set()
        lines, nodes, size = [], [], 0
        for text in [*batch.column(0), None]:
            for line in dict.fromkeys(text.as_py().split("\n")) if text is not None else ():
                if len(line) >= SHINGLE_CHARS and (node := xxhash.xxh64_intdigest(line.encode(), SEED)) not in seen:
                    seen.add(node)
                    nodes.append(node)
                    lines.append(line)
                    size += len(line)
            if lines and (text is None or size >= CHUNK_CHARS):
                keys, sketches = signatures(lines)
                offsets = np.arange(len(lines) + 1, dtype=np.int32) * BANDS
                columns = [
                    pa.array(np.array(nodes, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(offsets, keys.ravel()),
                    pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["node", "keys", "sketch"])
                lines, nodes, size = [], [], 0


def with_partner(sketches: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which rows resemble another one of their tile by their signatures;
    ``ends`` are those of the tiles."""
    end = np.repeat(ends, np.diff(ends, prepend=0))
    found = np.zeros(len(sketches), dtype=bool)
    rows, step = np.arange(len(sketches)), 1
    while len(rows := rows[rows + step < end[rows]]):
        open_rows = rows[~(found[rows] & found[rows + step])]
        for at in range(0, len(open_rows), CHUNK_CHARS):
            one = open_rows[at : at + CHUNK_CHARS]
            alike = one[np.count_nonzero(sketches[one] == sketches[one + step], axis=1) >= LEAST_EQUAL]
            found[alike] = found[alike + step] = True
        step += 1
    return found


def _promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each tile that resemble another one in it."""
    for rows, ends in whole_tiles(batches):
        sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(len(rows), -1)
        yield rows.loc[with_partner(sketches, ends), ["bucket", "low", "high", "node"]]


def _similar(values: pd.Series) -> Callable[[int, np.ndarray], np.ndarray]:
    """The Jaccard test over the lines' shingles, by their 64-bit hashes."""
    lines = values.tolist()
    made: dict[int, np.ndarray] = {}

    def shingles(at: int) -> np.ndarray:
        """Distinct shingles in order. They are made in runs of lines, as the
        search comes to them, and given up once it has moved on."""
        if at not in made:
            for i in [i for i in made if i < at - 4 * PART_ROWS]:
                del made[i]
            end, size = at, 0
            while end < len(lines) and size < CHUNK_CHARS:
                size += len(lines[end])
                end += 1
            hashes, starts, ends = shingle_hashes(lines[at:end])
            for i, (low, high) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True), at):
                run = np.sort(hashes[low:high])
                made[i] = run[np.r_[True, run[1:] != run[:-1]]]
        return made[at]

    def near(i: int, others: np.ndarray) -> np.ndarray:
        one = shingles(i)
        found = np.zeros(len(others), dtype=bool)
        for k, j in enumerate(others.tolist()):
            other = shingles(j)
            if min(len(one), len(other)) >= SIMILARITY * max(len(one), len(other)):
                common = np.count_nonzero(one[np.minimum(one.searchsorted(other), len(one) - 1)] == other)
                found[k] = common >= SIMILARITY * (len(one) + len(other) - common)
        return found

    return near


def _alike(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Buckets (``bucket``, ``size``, ``node``) of lines that are similar by
    their signatures, of at most two parts each."""
    with Scratch(texts.sparkSession) as work:
        signed = work.table(
            texts.mapInArrow(_signed_lines, "node long, keys array<long>, sketch binary")
            .groupBy("node").agg(F.first("keys").alias("keys"), F.first("sketch").alias("sketch"))
        )
        shared = crowded(signed.select("node", F.explode("keys").alias("bucket")), work)
        promising = work.table(
            tiles(shared.join(signed.select("node", "sketch"), "node"))
            .mapInPandas(_promising, "bucket long, low int, high int, node long")
            .select(F.xxhash64("bucket", "low", "high").alias("bucket"), "node")
        )
        return without_repeats(crowded(promising, work), scratch)


def repeated_lines(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, line, kept_<id_col>, kept_line)`` for every line that goes,
    and the line kept in its stead. ``line`` counts from 0.

    Two lines are alike when they are equal or their character shingles have
    a Jaccard similarity of ``SIMILARITY`` or more; lines shorter than a
    shingle only equal themselves. Blank lines are never repeats. A NULL text
    has no lines. Rows that share an id are one document: the same position
    in each is one line. A NULL id sorts first. Other columns are not read.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = (
        texts.select("id", F.posexplode(F.split("text", "\n", -1)).alias("line", "value"))
        .where(F.trim("value") != "")
        .select("id", "line", F.xxhash64("value").alias("node"), "value")
    )
    with Scratch(docs.sparkSession) as work:
        alike = _alike(texts.select("text"), work)
        wanted = work.table(alike.select("node").distinct())
        values = work.table(lines.select("node", "value").join(wanted, "node", "left_semi").dropDuplicates(["node"]))
        joined = connected_components(bucket_links(alike.join(values, "node"), _similar, 2 * PART_ROWS), work)
        places = lines.groupBy("node").agg(
            F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("times")
        )
        repeated = work.table(
            places.join(joined, "node", "left")
            .where(F.col("component").isNotNull() | (F.col("times") > 1))
            .select("node", F.coalesce("component", "node").alias("component"), "first")
        )
        kept = work.table(repeated.groupBy("component").agg(F.min("first").alias("kept")))
        decided = scratch.table(repeated.join(kept, "component").select("node", "kept"))
    return (
        lines.drop("value").join(decided, "node")
        .where(~F.struct("id", "line").eqNullSafe(F.col("kept")))
        .select(
            F.col("id").alias(id_col),
            "line",
            F.col("kept.id").alias(f"kept_{id_col}"),
            F.col("kept.line").alias("kept_line"),
        )
    )


def document_line_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one."""
    return repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"), Scratch(spark))
