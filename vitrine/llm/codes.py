"""Compression of vectors to short codes by product quantisation.

A vector is cut into equal parts. Each part position has a codebook of a few
typical parts, and a vector's code names the nearest entry for each of its
parts. Codebooks are trained by rounds of assigning all parts and replacing
every entry by the mean of its parts.

All arithmetic is exact: distances come from float64 matrix products over
limbs of the integers (see ``vectors.exact_product``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..sources.scratch import Scratch
from .vectors import first_vectors, group_totals, integer_vectors, matrix, means, squared_distances, summed_cells


def _nearest(rows: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position the rows' parts, their nearest entries (the
    first of equally near ones) and the squared distances to these."""
    parts, _, width = codebooks.shape
    for part, entries in enumerate(codebooks):
        piece = rows[:, part * width : (part + 1) * width]
        distances = squared_distances(piece, entries)
        nearest = distances.argmin(axis=1)
        yield piece, nearest, distances[np.arange(len(rows)), nearest]


def train_codebooks(vectors: DataFrame, start: np.ndarray, parts: int, rounds: int) -> np.ndarray:
    """Codebooks as an array of part, entry and position, from ``vectors``
    with a column ``vector``. The rows of ``start`` are the first entries."""
    entries, size = start.shape
    codebooks = start.reshape(entries, parts, size // parts).swapaxes(0, 1)

    for _ in range(rounds):

        def totals(batch: pa.RecordBatch, codebooks: np.ndarray = codebooks) -> np.ndarray:
            rows = matrix(batch.column(0), size)
            return np.stack([group_totals(piece, nearest, entries) for piece, nearest, _ in _nearest(rows, codebooks)])

        shape = (parts, entries, size // parts + 1)
        after = means(summed_cells(vectors.select("vector"), totals, shape), codebooks)
        if np.array_equal(after, codebooks):
            break
        codebooks = after
    return codebooks


def compress_vectors(
    vectors: DataFrame,
    scratch: Scratch,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """``(id_col, *keep, code, error)`` for every usable vector, and the
    codebooks.

    ``code`` has two hex digits for each part, the number of its entry, and
    ``error`` is the squared distance between the vector, as whole numbers of
    1 / ``scale``, and what its code stands for. The vectors of the smallest
    ids are the first entries.

    Rows whose vector is NULL or holds a NULL or non-finite component go.
    Vectors of another length than that of the smallest id, or too large for
    64-bit distances, stay with a NULL code and error. Repeated rows are coded
    each time; rows with a NULL id are coded but start no codebook. An empty
    table gives an empty result. Other columns are not read.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    held = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("values"), *held)
    names = [f"kept_{i}" for i in range(len(keep))]
    whole = scratch.table(integer_vectors(source, "id", "values", scale, *names))
    usable = whole.where("vector is not null")
    smallest = usable.where("id is not null").agg(F.min(F.struct("id", F.size("vector")))).first()[0]
    size = smallest[1] if smallest else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    fits = F.col("vector").isNotNull() & (F.size("vector") == size) & F.lit(size > 0)
    start = first_vectors(whole.where(fits), entries, F.col("id"))
    codebooks = train_codebooks(whole.where(fits), start, parts, rounds) if size else np.empty((parts, 0, 0), dtype=np.int64)

    fields = [f for f in whole.schema if f.name != "vector"]
    schema = StructType([*fields, StructField("code", StringType()), StructField("error", LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), size)
            found = list(_nearest(rows, codebooks))
            codes = np.stack([nearest for _, nearest, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, _, distance in found], axis=0)
            columns = [batch.column(f.name) for f in fields]
            columns += [pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    other = whole.where(~fits).drop("vector").withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})
    coded = whole.where(fits).mapInArrow(encode, schema).union(other) if size else other
    return coded.toDF(id_col, *keep, "code", "error"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code and error of every embedding, with the errors summed by label."""
    scratch = Scratch(spark)
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    found, codebooks = compress_vectors(embeddings, scratch, keep=("label",))
    coded = scratch.table(found)
    by_label = scratch.table(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"]), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
