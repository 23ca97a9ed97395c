"""Exact top-k search by BM25 over all documents.

Texts are turned into term numbers once, and document frequencies and lengths
are counted over the whole table, so a score does not depend on the task that
computes it.

The documents are then searched in rounds, each about as large as all before it
together. A round starts from the k-th best hit that earlier rounds found for
each query and returns only what beats it: about k hits a query, however many
tasks take part. The result is the exact one.

Within a task, the few terms that most postings belong to are added up for many
queries at once, as a product of matrices in single precision; the others are
added from posting lists. Documents whose sum comes near the k-th best are then
scored in full, so rounding decides nothing.

Queries are answered in blocks of bounded size, which are sent to the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.scratch import Scratch

K1 = 1.2
B = 0.75
#: The most different words, and words in all, of queries answered together.
BLOCK_VOCABULARY = 1_000_000
BLOCK_WORDS = 16_000_000
#: Documents of one index within a task, at least.
SHARD_DOCS = 8_192
#: Terms held as rows of a matrix, and queries multiplied with it at once.
COMMON_TERMS = 512
MATRIX_QUERIES = 256
#: Bounds the relative error of a sum in single precision.
SLACK = 1e-4
#: The first round takes one of so many slices of the documents.
SLICES = 64
#: Tasks of the first round, which knows no hits yet and returns k from each.
FIRST_TASKS = 8

_WORD = re.compile(r"\w+")


def terms(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class Queries:
    """A block of queries as rows of term numbers."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    mean_length: float
    #: Per term its row among the common terms, or -1.
    common: np.ndarray


@dataclass
class Known:
    """Per query the score and id of the k-th best hit so far. A score of 0
    stands for fewer than k hits."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def nothing(cls, queries: int) -> Known:
        return cls(np.zeros(queries), np.zeros(queries, dtype=np.int64))


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions of all the ranges, one after the other."""
    return np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())


class Shard:
    """An index over some documents. ``sizes`` are their numbers of different
    terms, ``terms`` and ``counts`` those of all documents in turn."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 queries: Queries):
        self.queries = queries
        self.ids = ids
        self.doc_starts = np.r_[0, np.cumsum(sizes)]
        self.doc_terms = terms
        norm = np.repeat(K1 * (1 - B + B * lengths / queries.mean_length), sizes)
        self.doc_weights = queries.idf[terms] * counts * (K1 + 1) / (counts + norm)

        docs = np.repeat(np.arange(len(ids)), sizes)
        row = queries.common[terms]
        held = row >= 0
        self.matrix = np.zeros((int(queries.common.max(initial=-1)) + 1, len(ids)), dtype=np.float32)
        self.matrix[row[held], docs[held]] = self.doc_weights[held]
        rare = np.flatnonzero(~held)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.postings = docs[rare]
        self.weights = self.doc_weights[rare]
        self.sizes = np.bincount(terms[rare], minlength=len(queries.idf))
        self.starts = np.r_[0, np.cumsum(self.sizes)[:-1]]
        self._asked = np.zeros(len(queries.idf), dtype=bool)

    def _full_scores(self, docs: np.ndarray, query: np.ndarray) -> np.ndarray:
        sizes = self.doc_starts[docs + 1] - self.doc_starts[docs]
        at = _spread(self.doc_starts[docs], sizes)
        self._asked[query] = True
        parts = np.where(self._asked[self.doc_terms[at]], self.doc_weights[at], 0.0)
        self._asked[query] = False
        return np.add.reduceat(parts, np.r_[0, np.cumsum(sizes)[:-1]])

    def _common_sums(self) -> Iterator[np.ndarray]:
        """Per query what the common terms add to each document."""
        starts = self.queries.starts
        for first in range(0, len(self.queries.ids), MATRIX_QUERIES):
            last = min(first + MATRIX_QUERIES, len(self.queries.ids))
            row = self.queries.common[self.queries.terms[starts[first] : starts[last]]]
            query = np.repeat(np.arange(last - first), np.diff(starts[first : last + 1]))
            asked = np.zeros((last - first, len(self.matrix)), dtype=np.float32)
            asked[query[row >= 0], row[row >= 0]] = 1
            yield from asked @ self.matrix

    def better(self, k: int, known: Known) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query the ids and scores of the up to ``k`` best documents that
        beat the known hit, best first."""
        starts = self.queries.starts
        for i, sums in enumerate(self._common_sums()):
            query = self.queries.terms[starts[i] : starts[i + 1]]
            rare = query[self.sizes[query] > 0]
            at = _spread(self.starts[rare], self.sizes[rare])
            sums = sums + np.bincount(self.postings[at], self.weights[at], minlength=len(sums))
            least = known.scores[i]
            if least == 0 and len(sums) > k:
                least = np.partition(sums, -k)[-k] * (1 - SLACK)
            docs = np.flatnonzero((sums >= least * (1 - SLACK)) & (sums > 0))
            if not len(docs):
                yield self.ids[:0], np.empty(0)
                continue
            ids, scores = self.ids[docs], self._full_scores(docs, query)
            beats = (scores > known.scores[i]) | ((scores == known.scores[i]) & (ids < known.ids[i]))
            ids, scores = ids[beats], scores[beats]
            order = np.lexsort((ids, -scores))[:k]
            yield ids[order], scores[order]


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list[int], dict[str, int], list[np.ndarray]]]:
    """Ids, vocabulary and term numbers of each block. ``queries`` has ``id``
    and ``words``, each word once."""
    ids: list[int] = []
    vocabulary: dict[str, int] = {}
    rows: list[np.ndarray] = []
    held = 0
    for row in queries.toLocalIterator():
        ids.append(row["id"])
        rows.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in row["words"]], dtype=np.int32))
        held += len(row["words"])
        if held >= BLOCK_WORDS or len(vocabulary) >= BLOCK_VOCABULARY:
            yield ids, vocabulary, rows
            ids, vocabulary, rows, held = [], {}, [], 0
    if ids:
        yield ids, vocabulary, rows


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.r_[0, np.cumsum([len(r) for r in rows])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows).astype(np.int32)))


def _with_terms(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Per document its id, length, different terms and their counts."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = vocabulary.value
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                lengths.append(len(words))
                known = np.array([t for t in map(numbers.get, words) if t is not None], dtype=np.int32)
                found.append(np.unique(known, return_counts=True))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(lengths, pa.int64()), _lists([t for t, _ in found]), _lists([n for _, n in found])],
                    ["id", "length", "terms", "counts"],
                )

    return texts.mapInArrow(index, "id long, length long, terms array<int>, counts array<int>")


def _document_frequencies(indexed: DataFrame, words: int) -> tuple[np.ndarray, int, int]:
    """Documents by term, all documents and all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.zeros(words, dtype=np.int64)
        for batch in batches:
            frequency += np.bincount(batch.column(0).flatten().to_numpy(), minlength=words)
        held = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(frequency[held])], ["term", "n"])

    counted = indexed.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(words)
    frequency[counted["term"].to_numpy()] = counted["n"]
    total = indexed.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    return frequency, total[0], total[1]


def _searched(indexed: DataFrame, queries: Broadcast, known: Broadcast, k: int) -> DataFrame:
    """``(query_id, id, score)``: each task's best documents that beat the
    known hits."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Queries = queries.value
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0))] * len(asked.ids)
        least = Known(known.value.scores.copy(), known.value.ids.copy())
        held: list[pa.RecordBatch] = []

        def answer() -> None:
            docs = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            sizes = pc.list_value_length(docs["terms"]).to_numpy()
            some = sizes > 0
            shard = Shard(
                docs["id"].to_numpy()[some], docs["length"].to_numpy()[some], sizes[some],
                pc.list_flatten(docs["terms"]).to_numpy(), pc.list_flatten(docs["counts"]).to_numpy(), asked,
            )
            for i, (ids, scores) in enumerate(shard.better(k, least) if some.any() else ()):
                if len(ids):
                    ids, scores = np.r_[best[i][0], ids], np.r_[best[i][1], scores]
                    order = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[order], scores[order]
                    if len(order) == k:
                        least.ids[i], least.scores[i] = ids[order[-1]], scores[order[-1]]

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SHARD_DOCS:
                answer()
        if held:
            answer()
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(asked.ids, [len(ids) for ids, _ in best])),
                pa.array(np.concatenate([ids for ids, _ in best])),
                pa.array(np.concatenate([scores for _, scores in best])),
            ],
            ["query_id", "id", "score"],
        )

    return indexed.mapInArrow(search, _HITS)


_HITS = "query_id long, id long, score double"


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def _known(best: DataFrame, ids: np.ndarray, k: int) -> Known:
    last = best.where(F.col("rank") == k).select("query_id", "id", "score").toPandas()
    at = pd.Index(last["query_id"]).get_indexer(ids)
    known = Known.nothing(len(ids))
    known.scores[at >= 0] = last["score"].to_numpy()[at[at >= 0]]
    known.ids[at >= 0] = last["id"].to_numpy()[at[at >= 0]]
    return known


def _best_of_block(texts: DataFrame, ids: list[int], vocabulary: dict[str, int], rows: list[np.ndarray], k: int,
                   work: Scratch) -> DataFrame:
    """``(query_id, id, score, rank)`` for one block of queries."""
    context = texts.sparkSession.sparkContext
    part = F.pmod(F.xxhash64("id"), F.lit(SLICES))
    rounds = SLICES.bit_length()
    # Round 0 takes slice 0, round 1 slice 1, round 2 slices 2 and 3, and so on.
    number = sum((F.when(part >= 1 << i, 1).otherwise(0) for i in range(rounds - 1)), F.lit(0))
    indexed = work.table(_with_terms(texts, context.broadcast(vocabulary)).withColumn("round", number), "round")
    frequency, documents, words = _document_frequencies(indexed, len(vocabulary))
    common = np.full(len(vocabulary), -1, dtype=np.int32)
    most = np.argsort(-frequency, kind="stable")[:COMMON_TERMS]
    common[most] = np.arange(len(most))
    queries = context.broadcast(Queries(
        np.array(ids, dtype=np.int64), np.r_[0, np.cumsum([len(r) for r in rows])], np.concatenate(rows),
        np.log1p((documents - frequency + 0.5) / (frequency + 0.5)), max(words / max(documents, 1), 1e-9), common,
    ))
    known, best = Known.nothing(len(ids)), None
    for i in range(rounds):
        docs = indexed.where(F.col("round") == i).select("id", "length", "terms", "counts")
        if i == 0:
            docs = docs.coalesce(FIRST_TASKS)
        found = _searched(docs, queries, context.broadcast(known), k)
        best = work.table(_ranked(found if best is None else best.drop("rank").union(found), k))
        known = _known(best, queries.value.ids, k)
    return best


def top_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: for each row of ``queries`` its
    ``k`` best rows of ``docs``.

    Both tables have ``id_col``, an integer, and ``text_col``. A query asks
    for each of its distinct words once. Equal scores are ordered by id.
    Documents that share no word with the query are no hits, so a NULL or
    empty text neither finds nor is found. Rows with a NULL id take no part in
    either table. Repeated rows are documents of their own; repeated queries
    are answered as one. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    @F.udf("array<string>", useArrow=True)
    def distinct_terms(text: str) -> list[str]:
        return list(dict.fromkeys(terms(text)))

    asked = (
        queries.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .distinct().select("id", distinct_terms("text").alias("words")).where(F.size("words") > 0)
    )
    hits = spark.createDataFrame([], _HITS)
    work = Scratch(spark)
    for ids, vocabulary, rows in _query_blocks(asked):
        hits = hits.union(_best_of_block(texts, ids, vocabulary, rows, k, work).drop("rank"))
    return _ranked(hits, k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that best match each fiftieth document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return top_documents(docs, docs.where(F.col("doc_id") % 50 == 0))
