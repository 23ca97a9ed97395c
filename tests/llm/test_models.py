"""Language identification, class model and URL filter: held-out accuracy,
exact counts and defined results for odd rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import classlm, language, urls
from vitrine.sources.scratch import Scratch


def _documents(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def test_languages_of_held_out_documents(spark, sf_small):
    docs = _documents(spark, sf_small).withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
    model = language.train_language_model(docs.where("not held"))
    found = language.identify_languages(docs.where("held"), model, Scratch(spark), "doc_id", F.col("text"))
    right = found.join(docs, "doc_id").select(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95

    odd = spark.createDataFrame(
        [(1, None, None, "a"), (2, "", "en", None), (3, "12 34 !?", "fr", "a"), (4, "кошка и собака " * 30, None, "a"), (4, "кошка и собака " * 30, None, "a")],
        "id long, text string, share string, host string",
    )
    rows = language.identify_languages(
        odd, model, Scratch(spark), "id", F.col("text"), declared=F.col("share"), host=F.col("host")
    ).collect()
    assert [r["language"] for r in rows] == [language.UNKNOWN] * 5
    assert language.identify_languages(odd.limit(0), model, Scratch(spark), "id", F.col("text")).count() == 0


def test_rare_languages_are_learnt_from_large_tables(spark):
    rows = [(f"plain words number {i}", "en") for i in range(3000)]
    rows += [("кошка и собака", "ru"), ("gato y perro", "es"), ("gato y perro", "en")]
    table = spark.createDataFrame(rows, "text string, lang string")
    model = language.train_language_model(table, max_rows=20)
    assert model.languages == ["en", "es", "ru", language.UNKNOWN]


def test_other_evidence_decides_where_text_says_little(spark, sf_small):
    model = language.train_language_model(_documents(spark, sf_small))
    texts = _documents(spark, sf_small).where("lang = 'fr'").limit(20).select("text").collect()
    rows = [(i, r["text"], "fr", "h") for i, r in enumerate(texts)] + [(99, "a", "fr", "h")]
    table = spark.createDataFrame(rows, "id long, text string, declared string, host string")
    alone = language.identify_languages(table, model, Scratch(spark), "id", F.col("text")).where("id = 99").first()
    fused = language.identify_languages(
        table, model, Scratch(spark), "id", F.col("text"), declared=F.col("declared"), host=F.col("host")
    ).where("id = 99").first()
    assert fused["language"] == "fr"
    assert fused["text_language"] == alone["text_language"]


def test_class_model_counts_and_beats_word_frequencies(spark, sf_small):
    docs = _documents(spark, sf_small)
    held_out = F.col("doc_id") % 5 == 1
    found = {r["doc_id"]: r for r in classlm.score_texts(docs, held_out, Scratch(spark)).collect()}
    texts = {r["doc_id"]: [*classlm.words(r["text"]), classlm.END] for r in docs.collect()}
    counts: dict[bytes, int] = {}
    for doc, tokens in texts.items():
        for token in tokens if doc % 5 != 1 else ():
            counts[token] = counts.get(token, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    for doc, tokens in texts.items():
        row = found[doc]
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(t in counts for t in tokens))
        assert row["train_tokens"] == total
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        assert row["base_score"] == pytest.approx(base, abs=1e-6)
    held = [r for r in found.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_class_model_is_a_distribution(spark):
    texts = [(i, t, "x") for i, t in enumerate(["a b a c", "a b", "b a d", None, "", "a  b\ta"] * 3)]
    table = spark.createDataFrame([*texts, *[(100 + i, w, "x") for i, w in enumerate(["a", "b", "c", "d", "unseen"])]], "doc_id long, text string, word string")
    scores = {r["doc_id"]: r for r in classlm.score_texts(table, F.col("doc_id") >= 100, Scratch(spark)).collect()}
    # A text of one word is the word after an end and an end after the word.
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in scores.values())
    assert sum(10 ** scores[100 + i]["score"] for i in range(5)) + 10 ** scores[3]["score"] < 1
    assert scores[104]["n_known"] == 1
    assert classlm.score_texts(table.limit(0), F.lit(False), Scratch(spark)).count() == 0


def test_class_score_equals_a_plain_count(spark, monkeypatch):
    # With one class for all repeated words, the model can be counted by hand.
    # Two frequent words and small chunks leave the other words to the table.
    monkeypatch.setattr(classlm, "FREQUENT_WORDS", 3)
    monkeypatch.setattr(classlm, "CHUNK_TOKENS", 7)
    monkeypatch.setattr(classlm, "best_classes", lambda near, table: np.zeros(len(near), dtype=int))
    monkeypatch.setattr(classlm, "_cluster", lambda pairs, size: (np.array([64, 0, 0, 65]), np.zeros((66, 66))))
    learnt = ["a b c a d", "b a c d once", None, "", "c d a a b", "b " * 30]
    asked = ["a d new c", "once new new", "d"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(learnt + asked)], "doc_id long, text string")
    # Small batches, so that the rows of a word lie in several.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        found = classlm.score_texts(table, F.col("doc_id") >= len(learnt), Scratch(spark)).orderBy("doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    def tokens(text):
        return [*(text or "").split(), "END"]

    counts = Counter(w for text in learnt for w in tokens(text))

    def kind(word):
        return "END" if word == "END" else "repeated" if counts[word] > 1 else "rest"

    pairs = Counter()
    for text in learnt:
        kinds = [kind(w) for w in tokens(text)]
        pairs.update(zip(["END", *kinds], kinds))
    once = sum(n == 1 for n in counts.values())
    held = Counter(kind(w) for text in learnt for w in tokens(text)) + Counter(rest=once)
    for row, text in zip(found, learnt + asked, strict=True):
        before, score = "END", 0.0
        for word in tokens(text):
            own, n = kind(word), counts[word] or once
            follows = sum(m for (first, _), m in pairs.items() if first == before)
            step = (pairs[before, own] + 0.5) / (follows + 0.5 * 66)
            score += np.log10(0.9 * step * n / held[own] + 0.1 * n / (counts.total() + once))
            before = own
        assert row["score"] == pytest.approx(score, abs=1e-9)


def test_words_outside_the_frequent_ones_join_fitting_classes(spark, monkeypatch):
    monkeypatch.setattr(classlm, "FREQUENT_WORDS", 5)
    # Made-up sentences: things follow "the", deeds follow "they".
    things, deeds = [f"thing{i}" for i in range(30)], [f"deed{i}" for i in range(30)]
    texts = [f"the {t} they {d} " * 2 for t, d in zip(things, deeds)] + ["the house they build"] * 50
    asked = ["the thing3 they deed4", "the deed4 they thing3"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts + asked)], "doc_id long, text string")
    found = classlm.score_texts(table, F.col("doc_id") >= len(texts), Scratch(spark)).where("held_out").orderBy("doc_id").collect()
    assert found[0]["base_score"] == pytest.approx(found[1]["base_score"])
    assert found[0]["score"] > found[1]["score"] + 1


def test_exchange_separates_words_by_their_neighbours():
    # Words 0-3 mostly stand between words of class 1, words 4-7 the reverse.
    after = np.array([[10, 90]] * 4 + [[90, 10]] * 4)
    classes = np.array([0, 0, 0, 1, 1, 1, 1, 0])
    table = np.zeros((2, 2))
    np.add.at(table, classes, after)
    moved = classlm.exchange(classes, after, after, table)
    assert len(set(moved[:4])) == len(set(moved[4:])) == 1


def test_url_rules_and_classifier(spark):
    cases = {
        "http://EXAMPLE.net/en/1?q=/de/": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.b.example.net/en/": ("a.b.example.net", "/en/", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "https://badexample.com/de/x": ("badexample.com", "/de/x", None, None),
        "https://m.example.com/de/x#y": ("m.example.com", "/de/x", "example.com/de/", "block"),
        "http://x.org/fr/a://b": ("x.org", "/fr/a://b", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = urls.filter_urls(table).orderBy("page_id").collect()
    for row, want in zip(found, cases.values(), strict=True):
        assert tuple(row)[1:4] == want[:3]
        assert row["verdict"] == want[3] or want[3] is None and row["verdict"] in ("allow", "block")
    assert urls.filter_urls(table.limit(0)).count() == 0


def test_url_classifier_on_held_out_addresses(spark):
    rows = [(f"http://{h}{i}.example/{p}/{i}", v) for i in range(200) for h, p, v in (("casino", "win", "block"), ("school", "read", "allow"))]
    labelled = spark.createDataFrame(rows[:300], "url string, verdict string")
    pages = spark.createDataFrame([(i, u, v) for i, (u, v) in enumerate(rows[300:])], "page_id long, url string, truth string")
    found = urls.filter_urls(pages, rules=(urls.UrlRule("nowhere", "/", "block"),), labelled=labelled)
    assert found.join(pages, "page_id").where("verdict != truth").count() == 0
