"""Clustering of vectors around centroids, with bounds that save distances.

In each round every vector goes to its nearest centroid, and centroids move to
the mean of their vectors. Most vectors keep their centroid, and bounds prove
it without measuring them again: a vector's distance to a centroid changes by
at most as much as that centroid has moved. All centroids of the past are
remembered, so a stored distance is loosened by the length of the centroid's
whole displacement since it was measured. That is never more, and often far
less, than the sum of its moves. Vectors whose bounds fail are measured against
all centroids again.

Measured distances are stored in one table per round and never rewritten. A
row is out of date once its bounds have failed in a later round, which follows
from the centroids of the past. So a round writes only the vectors that it
measured, and the sums of each cluster change only by the vectors that moved.
Once fewer than half the rows of a table are current, the next round measures
them all, so a round reads at most twice as many rows as there are vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ..sources.scratch import Scratch
from .vectors import first_vectors, group_totals, integer_vectors, matrix, means, squared_distances, summed_cells

#: Covers the rounding of square roots and their sums, with room to spare.
ROUNDING = 1e-12
NO_CLUSTER = -1


def still_nearest(distances: np.ndarray, cluster: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Whether rows surely keep their cluster: ``distances`` are the squared
    ones last measured, ``moved`` how far each centroid has gone since. A
    possible tie counts as a failure."""
    if distances.shape[1] == 1:
        return np.ones(len(distances), dtype=bool)
    measured, rows = np.sqrt(distances), np.arange(len(distances))
    own = measured[rows, cluster] + moved[cluster]
    others = measured - moved
    others[rows, cluster] = np.inf
    return own + ROUNDING * (own + measured.max(axis=1) + moved.max()) < others.min(axis=1)


class _Past:
    """The centroids of all rounds so far; ``[t]`` are those that round ``t``
    assigns vectors to."""

    def __init__(self, first: np.ndarray):
        self.rounds = [first]

    def moved(self, since: int, until: int) -> np.ndarray:
        gone = self.rounds[until] - self.rounds[since]
        return np.sqrt(np.einsum("ij,ij->i", gone, gone))

    def current(self, batch: pa.RecordBatch, measured: int, until: int) -> np.ndarray:
        """Which rows measured in one round have passed all tests up to
        another one."""
        clusters, size = self.rounds[0].shape[0], len(batch)
        distances = matrix(batch.column("distances"), clusters)
        cluster = batch.column("cluster").to_numpy()
        passed = np.ones(size, dtype=bool)
        for at in range(measured + 1, until + 1):
            passed &= still_nearest(distances, cluster, self.moved(measured, at))
        return passed


def _measure(
    past: _Past, measured: int | None, every: bool = False
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Measures the current rows of one round's table whose bounds fail now,
    or ``every`` current one; all rows if they never were measured."""
    now = len(past.rounds) - 1

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = past.rounds[now]
        for batch in batches:
            before = pa.array(np.full(len(batch), NO_CLUSTER), pa.int32())
            if measured is not None:
                failed = past.current(batch, measured, now - 1)
                if not every:
                    failed &= ~past.current(batch, measured, now)
                batch = batch.filter(pa.array(failed))
                before = batch.column("cluster")
            if not len(batch):
                continue
            distances = squared_distances(matrix(batch.column("vector"), centroids.shape[1]), centroids)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(centroids)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("vector"),
                    pa.ListArray.from_arrays(offsets, distances.ravel()),
                    pa.array(distances.argmin(axis=1), pa.int32()),
                    before,
                    pa.array(np.full(len(batch), NO_CLUSTER if measured is None else measured), pa.int32()),
                ],
                ["id", "vector", "distances", "cluster", "before", "measured"],
            )

    return measure


def _changes(past: _Past) -> Callable[[pa.RecordBatch], np.ndarray]:
    """What a batch of newly measured rows adds to the totals of each cluster."""
    clusters, size = past.rounds[0].shape

    def changes(batch: pa.RecordBatch) -> np.ndarray:
        after, before = batch.column("cluster").to_numpy(), batch.column("before").to_numpy()
        moved = after != before
        rows = matrix(batch.column("vector").filter(pa.array(moved)), size)
        return group_totals(rows, after[moved], clusters) - group_totals(rows, before[moved], clusters)

    return changes


def cluster_vectors(
    vectors: DataFrame,
    scratch: Scratch,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = 64,
    clusters: int = 8,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 3,
) -> tuple[DataFrame, np.ndarray]:
    """``(id_col, cluster, distance)`` for every vector of ``size`` finite
    components, and the final centroids.

    Components count as whole numbers of 1 / ``scale``; ``distance`` is the
    squared one to the vector's centroid in these units. The first centroids
    are the vectors whose ids, after ``seed`` and a colon, have the smallest
    SHA-256. Of equally near centroids the one with the smaller number counts,
    and one without vectors stays where it is.

    Rows with a NULL vector, another number of components or a NULL or
    non-finite one go. Vectors too large for 64-bit distances stay with a NULL
    cluster and distance. Repeated rows count each time; a NULL id never
    starts a cluster. An empty table gives an empty result. Other columns are
    not read.
    """
    spark = vectors.sparkSession
    whole = scratch.table(integer_vectors(vectors.where(F.size(vector_col) == size), id_col, vector_col, scale))
    usable = whole.where("vector is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = first_vectors(usable, clusters, order)
    result = StructType([whole.schema["id"], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    unmeasured = whole if not len(first) else whole.where("vector is null")
    left_out = unmeasured.select("id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("long").alias("distance"))
    if not len(first):
        return left_out.toDF(id_col, "cluster", "distance"), first

    past = _Past(first)
    state = StructType([
        whole.schema["id"],
        whole.schema["vector"],
        *StructType.fromDDL("distances array<long>, cluster int, before int, measured int"),
    ])
    totals = np.zeros((len(first), size + 1), dtype=np.int64)
    tables: dict[int, tuple[DataFrame, Scratch]] = {}
    rows: dict[int, int] = {}
    current: dict[int, int] = {}
    for at in range(rounds + 1):
        failed = usable.mapInArrow(_measure(past, None), state) if not at else None
        for measured, (table, _) in tables.items():
            more = table.mapInArrow(_measure(past, measured, 2 * current[measured] < rows[measured]), state)
            failed = more if failed is None else failed.union(more)
        held = Scratch(spark)
        table = held.table(failed)
        totals += summed_cells(table, _changes(past), totals.shape)
        replaced = dict(table.groupBy("measured").count().collect())
        for measured in [*tables]:
            current[measured] -= replaced.get(measured, 0)
            if not current[measured]:
                tables.pop(measured)[1].drop()
        tables[at] = table, held
        rows[at] = current[at] = sum(replaced.values())
        if at == rounds:
            break
        centroids = means(totals, past.rounds[at])
        if np.array_equal(centroids, past.rounds[at]):
            break
        past.rounds.append(centroids)

    last = len(past.rounds) - 1

    def final(measured: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(past.current(batch, measured, last)))
                cluster = batch.column("cluster").to_numpy()
                gap = matrix(batch.column("vector"), size) - past.rounds[last][cluster]
                distance = pa.array(np.einsum("ij,ij->i", gap, gap), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), distance], result.names)

        return distances

    found = left_out
    for measured, (table, _) in tables.items():
        found = found.union(table.mapInArrow(final(measured), result))
    found = scratch.table(found)
    for _, held in tables.values():
        held.drop()
    return found.toDF(id_col, "cluster", "distance"), past.rounds[last]


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every embedding, with how tight its cluster and all are."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    found, centroids = cluster_vectors(embeddings, Scratch(spark))
    sums = dict(found.where("cluster is not null").groupBy("cluster").agg(F.sum("distance")).collect())
    inertia = F.array(*[F.lit(sums.get(c, 0)).cast("long") for c in range(len(centroids))]).cast("array<long>")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(inertia, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"),
    )
