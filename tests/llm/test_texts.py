"""Search, packing, licences, chat rendering and the corpus pipeline."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from vitrine.llm import chat, language, licenses, packing, search
from vitrine.sources.scratch import Scratch


def test_search_equals_scoring_every_document(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, "the of")], "doc_id long, text string")
    docs = docs.select("doc_id", "text", F.lit(1).alias("rank")).union(odd.withColumn("rank", F.lit(1)))
    queries = docs.where("doc_id % 20 = 0 or doc_id < 0")
    found: dict[int, list] = {}
    for row in search.top_documents(docs, queries, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["doc_id"], round(row["score"], 6)))
    counts = {r["doc_id"]: Counter(search.terms(r["text"])) for r in docs.collect() if r["doc_id"] is not None}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    mean = sum(sizes.values()) / len(sizes)
    held = Counter(w for c in counts.values() for w in c)

    def score(query, doc):
        return sum(
            math.log1p((len(counts) - held[w] + 0.5) / (held[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * sizes[doc] / mean))
            for w, n in counts[doc].items() if w in counts[query]
        )

    asked = [r["doc_id"] for r in queries.collect() if r["doc_id"] is not None]
    for query in asked:
        scored = sorted((-round(score(query, d), 6), d) for d in counts)
        assert found.get(query, []) == [(d, -s) for s, d in scored[:5] if s < 0]
    assert search.top_documents(docs.limit(0), queries).count() == 0


def test_search_returns_only_documents_that_beat_the_known_hits():
    rng = np.random.default_rng(3)
    docs = [np.unique(rng.integers(0, 900, 60), return_counts=True) for _ in range(4000)]
    asked = [np.unique(rng.integers(0, 900, 40)).astype(np.int32) for _ in range(20)]
    common = np.where(np.arange(900) < 500, np.arange(900), -1)
    queries = search.Queries(
        np.arange(20), np.r_[0, np.cumsum([len(q) for q in asked])], np.concatenate(asked), rng.random(900), 60.0, common
    )

    def best(first, last, known):
        some = docs[first:last]
        shard = search.Shard(
            np.arange(first, last), np.full(len(some), 60), np.array([len(t) for t, _ in some]),
            np.concatenate([t for t, _ in some]), np.concatenate([n for _, n in some]), queries,
        )
        return [list(zip((-scores).tolist(), ids.tolist())) for ids, scores in shard.better(5, known)]

    nothing = search.Known.nothing(20)
    whole, early = best(0, 4000, nothing), best(0, 2000, nothing)
    known = search.Known(np.array([-hits[-1][0] for hits in early]), np.array([hits[-1][1] for hits in early]))
    late = [best(at, at + 100, known) for at in range(2000, 4000, 100)]
    assert [sorted(sum((hits[i] for hits in late), early[i]))[:5] for i in range(20)] == whole
    # Twenty shards that knew nothing would return a hundred hits a query.
    assert sum(len(hits[i]) for hits in late for i in range(20)) < 20 * 20


def test_cuts_cost_as_little_as_any():
    rng = random.Random(5)
    for _ in range(300):
        ends = np.cumsum([rng.randrange(1, 9) for _ in range(rng.randrange(1, 13))]).tolist()
        penalties = [rng.choice([0, 2, 5]) for _ in ends]
        best = {0: 0}
        for end, penalty in zip(ends, penalties, strict=True):
            best[end] = min(cost + 10 - (end - start) + penalty for start, cost in best.items() if end - start <= 10)
        cuts, cost = packing.choose_cuts(ends, penalties, 10, final=True)
        starts = [0, *(ends[c] for c in cuts)]
        assert cost == best[ends[-1]]
        assert all(b - a <= 10 for a, b in zip(starts, starts[1:]))


def test_packed_pieces_give_back_every_document(spark, sf_small):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    stored = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text").collect()
    odd = [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "It's 12,5%... İstanbul e\u0301\u00a0x. No\x01w " * 2000), (-5, "z" * 9000)]
    rows = {i: t or "" for i, t in [*map(tuple, stored), *odd]}
    table = spark.createDataFrame([(i, t, 1) for i, t in rows.items()], "doc_id long, text string, start int")
    pieces = packing.pack_documents(table, path).orderBy("doc_id", "start").collect()
    ids: dict[int, bytes] = {}
    sequences: dict[int, list] = {}
    for p in pieces:
        assert p["start"] * 4 == len(ids.get(p["doc_id"], b""))
        ids[p["doc_id"]] = ids.get(p["doc_id"], b"") + bytes(p["ids"])
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc, text in rows.items():
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(ids[doc], "<u4").tolist() == want
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        assert sum(n for _, n in parts) <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(table.limit(0), path).count() == 0


def test_licences_by_their_sentences(spark):
    mit = "\n\n".join(licenses.SENTENCES[n] for n in ("mit-title", "mit-grant", "mit-notice-kept"))
    cases = {
        "Some prose.\nReleased under the MIT License.\nMore": ["MIT"],
        mit.replace(" of ", "\nof ").upper(): ["MIT"],
        "Title\nLicensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "CC-BY-NC-4.0"],
        " ".join(licenses.SENTENCES[n] for n in ("bsd-source", "bsd-binary")): ["BSD-2-Clause"],
        " ".join(licenses.SENTENCES[n] for n in ("bsd-source", "bsd-binary", "bsd-names")): ["BSD-3-Clause"],
        "We released it under the licence of MIT.": None,
        "": None,
        None: None,
    }
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, names string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(table).collect()}
    assert found == {i: v for i, v in enumerate(cases.values()) if v is not None}
    assert licenses.find_licenses(table.limit(0)).count() == 0


def test_every_known_sentence_and_rule_is_found_where_quoted(spark):
    quotes = [((name,), None) for name in licenses.SENTENCES] + [(run, license_) for license_, run in licenses.RULES]
    texts = ["Some prose.\n\n" + "\n\n".join(licenses.SENTENCES[n] for n in run) + "\n\nMore prose." for run, _ in quotes]
    texts += ["This program is free software: it costs nothing.", "See v. 2.0. This program is free software: enjoy."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.find_licenses(table).collect()}
    assert set(found) == set(range(len(quotes)))
    for i, (run, license_) in enumerate(quotes):
        assert found[i]["sentences"] == list(run)
        assert license_ is None or found[i]["licenses"] == [license_]


def test_every_speaker_gets_the_dialogue_from_their_side(spark):
    # Turns made up for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi<|im_end|>"), (1, 2, "bob", "Hello 😀"), (1, 3, "cid", None),
        (1, 3, "cid", None), (1, None, "ann", "late"), (1, 70, "bob", "much later"), (2, 0, "system", "alone"), (None, 0, None, "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {(r["conv_id"], r["assistant"], r["part"]): r for r in chat.render_perspectives(table, Scratch(spark)).collect()}
    assert set(found) == {(1, s, 0) for s in ("ann", "bob", "cid")} | {(None, "unknown", 0)}
    ann = found[1, "ann", 0]
    assert ann["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<||im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\nHello 😀<|im_end|>\n<|im_start|>user name=cid\n<|im_end|>\n"
        "<|im_start|>user name=bob\nmuch later<|im_end|>\n<|im_start|>assistant\nlate<|im_end|>\n"
    )
    said = {key: [r["text"][s["start"] : s["end"]] for s in r["trained"]] for key, r in found.items()}
    assert said[1, "ann", 0] == ["Hi<||im_end|><|im_end|>", "late<|im_end|>"]
    assert said[1, "bob", 0] == ["Hello 😀<|im_end|>", "much later<|im_end|>"]
    assert said[1, "cid", 0] == ["<|im_end|>"]
    assert chat.render_perspectives(table.limit(0), Scratch(spark)).count() == 0


def test_parts_are_bounded_and_repeat_the_instructions(spark):
    # Turns made up for the test: many share a number or have none.
    turns = [(c, 0, "system", "Be kind.") for c in (None, 1)]
    turns += [(c, t, "user", f"{i:03}") for c in (None, 1) for t, i in [*((1, i) for i in range(150)), *((None, i) for i in range(150, 300))]]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = chat.render_perspectives(table, Scratch(spark)).orderBy("conv_id", "part").collect()
    assert [(r["conv_id"], r["part"]) for r in found] == [(c, p) for c in (None, 1) for p in range(5)]
    assert all(r["text"].startswith("<|im_start|>system\nBe kind.<|im_end|>\n") for r in found)
    assert all(len(r["trained"]) <= chat.PART_TURNS for r in found)
    said = [r["text"][s["start"] : s["start"] + 3] for r in found for s in r["trained"]]
    assert said == [f"{i:03}" for i in range(300)] * 2


def test_pipeline_keeps_columns_and_clean_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    item = spark.read.parquet(os.path.join(sf_small, "benchmark.parquet")).first()["text"]
    clean = " ".join(f"clean{i} prose{i * 7}" for i in range(80))
    # Documents made up for the test: clean, its copy, a leak, one without words.
    extra = [(-4, clean, "en", "s", 1), (-3, clean, None, None, None), (-3, clean, None, None, None), (-2, item + " " + clean[::-1], "en", "s", 1), (-1, "!!! 123", "en", "s", 1)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema)).withColumn("KEY", F.lit("x"))
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = Scratch(spark).table(stage(spark, docs, sf_small))
        assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.where("doc_id < 0").collect()})
    assert kept == [{-4, -3, -2}, {-4, -2}, {-4, -2}, {-4}]
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, sf_small).count() == 0


def test_visible_text_of_broken_pages(spark):
    pages = ["<p>a <b x='1'>b</b> 1 < 2<!-- c --><script>d</script> e", "a<!-- b", "<" * 200_000, "<a " * 200_000, "<!--" * 200_000, "<script>" * 100_000]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    started = time.monotonic()
    found = [r[0].split() for r in table.orderBy("i").select(language.visible_text(F.col("html"))).collect()]
    assert time.monotonic() - started < 30
    assert found == [["a", "b", "1", "<", "2", "e"], ["a"], ["<" * 200_000], [], [], []]
