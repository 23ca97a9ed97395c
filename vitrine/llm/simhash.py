"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles, so similar documents differ in few bits. Pairs within the
allowed distance are found by the pigeonhole principle: the bits are cut into
``max_distance + 3`` blocks, differing bits touch at most ``max_distance`` of
them, so every close pair agrees on some three blocks. Fingerprints meet in a
bucket for each choice of three blocks and are then compared bit by bit.

Exact copies share one fingerprint and enter the search once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.scratch import Scratch
from .buckets import bucket_links, crowded, without_repeats

BITS = 64
AGREEING = 3
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The fingerprint as a signed 64-bit integer. ASCII letters are
    lower-cased and words end at ASCII white space; a text with fewer words
    than a shingle is one shingle, and one without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], seed) for i, j in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


def block_masks(max_distance: int) -> list[int]:
    """Bit masks, as signed integers, of every choice of three blocks."""
    edges = np.linspace(0, BITS, max_distance + AGREEING + 1).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, AGREEING)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_duplicate_documents(
    docs: DataFrame,
    scratch: Scratch,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits. Fingerprints that differ in at most
    ``max_distance`` bits are linked, and ``component_id`` is the smallest id
    that a chain of links reaches. NULL and empty texts have fingerprint zero
    and link like any other. Repeated rows each get their row; a NULL id takes
    part but never names a component that has another id. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    with Scratch(docs.sparkSession) as work:
        prints = scratch.table(docs.select(F.col(id_col).alias("id"), signed(F.col(text_col)).alias("node")))
        classes = work.table(prints.groupBy("node").agg(F.min("id").alias("first")))
        masks = F.array(*[F.lit(m).cast("long") for m in block_masks(max_distance)])
        members = classes.select("node", F.posexplode(masks).alias("choice", "mask")).select(
            F.xxhash64("choice", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"), "node"
        )

        def near(values: pd.Series):
            bits = values.to_numpy().view(np.uint64)
            return lambda i, others: np.bitwise_count(bits[others] ^ bits[i]) <= max_distance

        shared = without_repeats(crowded(members, work), work).withColumn("value", F.col("node"))
        joined = connected_components(bucket_links(shared, near), work)
        smallest = work.table(
            joined.join(classes, "node").groupBy("component").agg(F.min("first").alias("component_id"))
        )
        moved = joined.join(smallest, "component").select("node", "component_id")
        labels = scratch.table(
            classes.join(moved, "node", "left").select("node", F.coalesce("component_id", "first").alias("component_id"))
        )
    return prints.join(labels, "node").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_documents(docs, Scratch(spark))
