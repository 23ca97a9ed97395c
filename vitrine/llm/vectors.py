"""Embedding vectors as integers, and exact arithmetic on them.

Floating-point sums depend on the order of their terms, so on how Spark deals
the rows to tasks. Whole numbers give the same centroids, codes and distances
on every cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: float64 holds every whole number up to this power of two.
EXACT_BITS = 53


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, *keep: str) -> DataFrame:
    """``(id, vector, *keep)`` with each component ``x`` as the whole number
    ``floor(scale * x)``.

    Rows whose vector is NULL or has a NULL or non-finite component go. A
    vector too large for its squared distances to fit 64 bits stays, as NULL.
    """
    values = F.col(vector_col)
    bound = F.floor(F.sqrt(F.lit(float(2**63)) / F.greatest(F.size(values), F.lit(1))) / 2) - 1
    scaled = F.transform(values, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(values.isNotNull() & finite)
        .select(F.col(id_col).alias("id"), scaled.alias("scaled"), bound.alias("bound"), *keep)
        .select("id", F.when(F.forall("scaled", lambda x: F.abs(x) < F.col("bound")), F.col("scaled")).alias("vector"), *keep)
    )


def first_vectors(vectors: DataFrame, count: int, order: Column) -> np.ndarray:
    """The vectors of the first ``count`` distinct ids by ``order``, one a row.
    If rows share an id, the smallest of their vectors counts. A NULL id is
    none."""
    ids = [r[0] for r in vectors.select("id").dropna().distinct().orderBy(order).limit(count).collect()]
    if not ids:
        return np.empty((0, 0), dtype=np.int64)
    found = vectors.where(F.col("id").isin(ids)).groupBy("id").agg(F.min("vector").alias("vector")).collect()
    by_id = {r["id"]: r["vector"] for r in found}
    return np.array([by_id[i] for i in ids], dtype=np.int64)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Pieces of at most ``bits`` bits, the lowest first; only the last one
    has a sign."""
    pieces = []
    while np.abs(values).max(initial=0) >> bits:
        pieces.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*pieces, values.astype(np.float64)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two integer matrices, exact if it fits 64 bits.

    Integers are broken into limbs so small that every sum of their products
    stays below 2^53, where float64 arithmetic is exact. The fast float64
    product then serves each pair of limbs, and the results are put together
    in 64-bit integers.
    """
    bits = (EXACT_BITS - a.shape[1].bit_length()) // 2
    total = np.zeros((a.shape[0], b.shape[1]), dtype=np.int64)
    right = _limbs(b, bits)
    for i, low in enumerate(_limbs(a, bits)):
        for j, high in enumerate(right):
            if bits * (i + j) < 64:
                total += (low @ high).astype(np.int64) << (bits * (i + j))
    return total


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distance from each row to each point."""
    lengths = np.einsum("ij,ij->i", rows, rows)[:, None] + np.einsum("ij,ij->i", points, points)
    return lengths - 2 * exact_product(rows, points.T)


def group_totals(rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """For each group the sums of its rows' components, then their count."""
    member = (group == np.arange(groups)[:, None]).astype(np.int64)
    return np.c_[exact_product(member, rows), member.sum(axis=1)]


def summed_cells(rows: DataFrame, totals: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum over all batches of ``rows`` of the arrays that ``totals``
    returns. Each task adds up its own first, so what is shuffled does not
    grow with the rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            if len(batch):
                held += totals(batch)
        flat = held.ravel()
        cells = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(flat[cells])], ["cell", "total"])

    found = rows.mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    result = np.zeros(int(np.prod(shape)), dtype=np.int64)
    for cell, total in found:
        result[cell] = total
    return result.reshape(shape)


def means(totals: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Componentwise floor of sum by count, from ``group_totals``; groups
    without rows keep what they had ``before``."""
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), before)
