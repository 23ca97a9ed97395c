"""Near-duplicate documents, repeated lines and benchmark passages against
brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import resource
import time

from vitrine.llm import decontaminate, lines
from vitrine.llm.simhash import fingerprint, near_duplicate_documents
from vitrine.sources.scratch import Scratch

DOCS = "doc_id long, text string, node string, ID long, bucket int"


def _components(ids, linked):
    """Smallest id reachable from each of ``ids``."""
    label = dict(enumerate(ids))
    changed = True
    while changed:
        changed = False
        for i in label:
            low = min(label[j] for j in label if i == j or linked(i, j))
            changed |= low < label[i]
            label[i] = min(low, label[i])
    return [label[i] for i in range(len(ids))]


def _words(rng, count):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(count))


def test_documents_link_as_their_fingerprints_do(spark):
    rng = random.Random(1)
    base = _words(rng, 400)
    texts = [None, "", " \t\n", "one", "ONE", "two words", base, base.upper(), base + " end", _words(rng, 60_000)]
    for _ in range(40):
        words = base.split()
        for _ in range(rng.randrange(1, 6)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [_words(rng, 100) for _ in range(20)]
    rows = [(i + 7, t, "x", i, 1) for i, t in enumerate(texts)]
    found = near_duplicate_documents(spark.createDataFrame(rows + rows[:3], DOCS), Scratch(spark)).collect()
    prints = [fingerprint(t) & (2**64 - 1) for t in texts]
    expected = _components([r[0] for r in rows], lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    want = [(r[0], f"{p:016x}", c) for r, p, c in zip(rows, prints, expected, strict=True)]
    assert sorted(map(tuple, found)) == sorted(want + want[:3])
    assert near_duplicate_documents(spark.createDataFrame([], DOCS), Scratch(spark)).count() == 0


def test_each_group_of_similar_lines_keeps_its_first(spark):
    rng = random.Random(2)
    long_lines = [_words(rng, 30) for _ in range(12)]
    variants = [line.replace(line.split()[5], "other") for line in long_lines]
    docs = [
        (1, "\n".join([*long_lines[:6], "", "ab"])),
        (2, "\n".join([*variants[:6], "ab", " ", "ac"])),
        (3, None),
        (4, "\n".join(long_lines[6:] + long_lines[:2])),
        (5, ""),
        (6, variants[7] + "\n" + _words(rng, 50_000)),
    ]
    table = spark.createDataFrame([(i, t, "x", i, 1) for i, t in docs], DOCS)
    found = {tuple(r) for r in lines.repeated_lines(table, Scratch(spark)).collect()}

    def alike(a, b):
        one, two = ({x[i : i + 4] for i in range(len(x) - 3)} for x in (a, b))
        return a == b or bool(one and two) and len(one & two) >= 0.8 * len(one | two)

    places = [(i, k, line) for i, t in docs for k, line in enumerate((t or "").split("\n")) if line.strip()]
    first = _components([p[:2] for p in places], lambda i, j: alike(places[i][2], places[j][2]))
    assert found == {(*p[:2], *f) for p, f in zip(places, first, strict=True) if p[:2] != f}
    assert found
    assert lines.repeated_lines(spark.createDataFrame([], DOCS), Scratch(spark)).count() == 0


def test_short_lines_that_differ_in_one_character_are_alike(spark):
    texts = ["Copyright 2019 by the makers of this small page", "Copyright 2018 by the makers of this small page", "Quite another line of about the same length here"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lines.repeated_lines(table, Scratch(spark)).collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 0)]


def _fewest_edits(window, text):
    costs = [0] * (len(text) + 1)
    for i, a in enumerate(window, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(costs[j - 1] + (a != b), costs[j] + 1, row[j - 1] + 1))
        costs = row
    return min(costs)


def test_benchmark_windows_are_found_exactly_within_their_edit_budget():
    rng = random.Random(3)
    letters = "abcdefgh éß"

    def make(n):
        return "".join(rng.choice(letters) for _ in range(n))

    items = [(i, make(n)) for i, n in enumerate([5, 30, 60, 80, 81, 120, 200])]
    windows = decontaminate.Windows.of(items)
    seen = 0
    for _ in range(80):
        text = list(rng.choice(items)[1])
        for _ in range(rng.randrange(1 + len(text) // 8)):
            text[rng.randrange(len(text))] = rng.choice(["", "x", "yz"])
        points = decontaminate._points(decontaminate.normalised(make(rng.choice([0, 50])) + "".join(text) + make(9)))
        want = {
            k for k, (row, length, budget) in enumerate(zip(windows.texts, windows.lengths, windows.budgets, strict=True))
            if _fewest_edits(row[:length].tolist(), points.tolist()) <= budget
        }
        assert set(windows.search(points)[0].tolist()) == want
        seen += len(want)
    assert seen > 20


def test_documents_with_a_passage_are_named_and_others_are_not(spark):
    rng = random.Random(4)
    items = [(i, _words(rng, 40)) for i in range(5)]
    filler = _words(rng, 300_000)
    docs = [(1, f"{filler}\n{items[2][1].upper()} {filler}"), (2, _words(rng, 90)), (3, None), (4, ""), (5, items[0][1]), (5, items[0][1])]
    table = spark.createDataFrame([(i, t, "x", i, 1) for i, t in docs], DOCS)
    benchmark = spark.createDataFrame([*items, (9, None), (10, "")], "item_id long, text string")
    found = decontaminate.benchmark_passages(table, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 2), (5, 0), (5, 0)]
    start = next(r["start"] for r in found if r["doc_id"] == 1)
    assert abs(start - len(filler) - 1) <= 2 * decontaminate.BAND
    assert decontaminate.benchmark_passages(table, benchmark.limit(0)).count() == 0
    assert decontaminate.benchmark_passages(table.limit(0), benchmark).count() == 0


def test_a_document_before_one_that_starts_with_a_passage_stays_clean(spark):
    rng = random.Random(6)
    passage = _words(rng, 40)
    # Each passage starts one place further within a band than the one before.
    clean = "".join(rng.choice("abcdefgh") for _ in range(200 + (-len(passage) - 201) % decontaminate.BAND))
    docs = list(enumerate([clean, passage] * decontaminate.BAND))
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = decontaminate.benchmark_passages(table, benchmark).collect()
    assert sorted((r["doc_id"], r["start"]) for r in found) == [(2 * i + 1, 0) for i in range(decontaminate.BAND)]


def test_long_runs_of_one_character_take_little_time_and_memory(spark):
    dashes = "-" * 1_000_000
    docs = spark.createDataFrame([(1, dashes), (2, "-" * 40), (3, "-=" * 100_000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "-" * 200), (2, "=-" * 60)], "item_id long, text string")
    started, before = time.monotonic(), resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    windows = decontaminate.Windows.of([(1, "-" * 200), (2, "=-" * 60)])
    for at in range(0, len(dashes), decontaminate.CHUNK_CHARS):
        assert len(windows.search(decontaminate._points(dashes[at : at + decontaminate.CHUNK_CHARS]))[0])
    assert time.monotonic() - started < 20
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 600_000
    found = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (3, 2)]
