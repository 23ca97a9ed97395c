"""Exact products, vector codes and clusters against plain Python, on vectors
made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from vitrine.llm import clusters, codes
from vitrine.llm.vectors import exact_product
from vitrine.sources.scratch import Scratch

ROWS = "vec_id long, embedding array<double>, label int, id long, vector string, cluster string"


def _nearest(point, centres):
    distances = [sum((a - b) ** 2 for a, b in zip(point, c, strict=True)) for c in centres]
    return distances.index(min(distances)), min(distances)


def _moved(points, found, centres):
    after = []
    for number, centre in enumerate(centres):
        members = [p for p, f in zip(points, found, strict=True) if f == number]
        after.append([sum(x) // len(members) for x in zip(*members, strict=True)] if members else centre)
    return after


@pytest.mark.parametrize("size", [1, 8, 64, 1000])
@pytest.mark.parametrize("high", [10, 2**24, 2**26])
def test_products_of_large_integers_are_exact(size, high):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-high, high, (30, size)), rng.integers(-high, high, (size, 20))
    a[0], b[:, 0] = -high, high
    assert np.array_equal(exact_product(a, b), a @ b)


def _table(spark, vectors, labels=(None, 1, 2)):
    rows = [(i, v, labels[k % len(labels)], k, "x", "y") for k, (i, v) in enumerate(vectors)]
    return spark.createDataFrame(rows, ROWS).repartition(5)


def _odd_vectors(rng, count, size):
    """Vectors around a few centres, some of them unusable or repeated."""
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    good = [(i * 3 + 2, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(count)]
    good += good[:7]
    good.append((9001, good[4][1]))
    bad = [(0, None), (1, [None] * size), (-5, [math.nan] * size), (-6, [math.inf] + [0.0] * (size - 1))]
    return good, bad


def test_codes_equal_those_of_plain_rounds(spark):
    rng = random.Random(1)
    good, bad = _odd_vectors(rng, 300, 16)
    other = [(7000, [1.0] * 8), (7001, [1e300] * 16), (None, good[0][1])]
    found, books = codes.compress_vectors(_table(spark, good + bad + other), Scratch(spark), parts=4, entries=6, rounds=4)
    kept = [*good, other[2]]
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in kept}
    points = [whole[i] for i, _ in kept]
    expected, errors = [""] * len(points), [0] * len(points)
    for part in range(4):
        pieces = [p[part * 4 : part * 4 + 4] for p in points]
        book = [whole[i][part * 4 : part * 4 + 4] for i in sorted(i for i in whole if i is not None)[:6]]
        for _ in range(4):
            book = _moved(pieces, [_nearest(p, book)[0] for p in pieces], book)
        assert books[part].tolist() == book
        for k, piece in enumerate(pieces):
            entry, distance = _nearest(piece, book)
            expected[k] += f"{entry:02x}"
            errors[k] += distance
    want = [(i, c, e) for (i, _), c, e in zip(kept, expected, errors, strict=True)] + [(7000, None, None), (7001, None, None)]
    assert sorted(map(str, found.select("vec_id", "code", "error").toLocalIterator())) == sorted(
        f"Row(vec_id={i}, code={c!r}, error={e})" for i, c, e in want
    )


def _expected_clusters(points, count, rounds, seed):
    ids = sorted({i for i, _ in points}, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:count]
    centres = [dict(points)[i] for i in ids]
    for _ in range(rounds):
        centres = _moved([p for _, p in points], [_nearest(p, centres)[0] for _, p in points], centres)
    return centres, [(i, *_nearest(p, centres)) for i, p in points]


@pytest.mark.parametrize("count", [1, 4, 9])
def test_clusters_equal_those_of_plain_rounds(spark, count):
    rng = random.Random(count)
    good, bad = _odd_vectors(rng, 400, 12)
    other = [(7000, [1.0] * 11), (7001, [1e300] * 12)]
    found, centroids = clusters.cluster_vectors(
        _table(spark, good + bad + other), Scratch(spark), size=12, clusters=count, rounds=9
    )
    centres, want = _expected_clusters([(i, [math.floor(1024 * x) for x in v]) for i, v in good], count, 9, 3)
    assert centroids.tolist() == centres
    got = [tuple(r) for r in found.collect()]
    assert sorted(r for r in got if r[0] != 7001) == sorted(want)
    assert [r for r in got if r[0] == 7001] == [(7001, None, None)]


def test_bounds_prove_only_what_is_certain():
    rng = np.random.default_rng(5)
    points, before = rng.integers(-50, 50, (500, 3)), rng.integers(-50, 50, (6, 3))
    after = before + rng.integers(-4, 5, before.shape)

    def squared(centres):
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    cluster = squared(before).argmin(axis=1)
    sure = clusters.still_nearest(squared(before), cluster, np.sqrt(((after - before) ** 2).sum(axis=1)))
    assert 0 < sure.sum() < len(points)
    assert np.array_equal(cluster[sure], squared(after).argmin(axis=1)[sure])
    tie = np.array([[25, 25]])
    assert not clusters.still_nearest(tie, np.array([0]), np.zeros(2)).any()


def test_tables_without_usable_vectors_give_none(spark):
    for vectors in ([], [(1, None), (2, [math.nan])]):
        table = _table(spark, vectors)
        assert codes.compress_vectors(table, Scratch(spark))[0].count() == 0
        assert clusters.cluster_vectors(table, Scratch(spark))[0].count() == 0


def test_stored_embeddings_get_a_code_and_a_cluster(spark, sf_small):
    vectors = spark.read.parquet(f"{sf_small}/embeddings.parquet").count()
    coded = codes.embedding_codes(spark, sf_small).collect()
    assert len(coded) == vectors and all(len(r["code"]) == 16 for r in coded)
    assert sum(r["error"] for r in coded) == sum({r["label_error"] for r in coded})
    clustered = clusters.embedding_clusters(spark, sf_small).collect()
    assert len(clustered) == vectors
    assert {r["inertia"] for r in clustered} == {sum(r["distance"] for r in clustered)}
