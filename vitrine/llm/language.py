"""Language identification that fuses several kinds of evidence.

For each text the posterior over languages combines, by Bayes' rule,

* the likelihood of its character trigrams,
* the language its markup declares,
* the suffix of its address,
* a prior from the other pages of its host, smoothed towards the host's
  domain and that towards the whole table.

How far declarations, suffixes and hosts can be trusted is learnt from the
table itself: the posteriors from text alone are summed per value, by grouped
aggregation. A page's own share is taken out of the sums it is judged by.

``UNKNOWN`` stands for text in none of the trained languages. It competes as
one more language, under which all trigrams are equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

UNKNOWN = "und"
BUCKETS = 1 << 15
#: Texts of each language that the text model is trained on, about.
TRAINING_ROWS = 8000
#: Overlapping trigrams repeat each other's evidence; this is its weight.
TEXT_WEIGHT = 1 / 3
#: Pages' worth of belief given to the broader group when smoothing.
SMOOTHING = 5.0
CHUNK_CHARS = 1 << 20
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(1 << 16)])


def trigram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of the trigrams of letters and word borders, in bounded
    chunks. A text without letters has none."""
    text = (text or "").lower()
    for at in range(0, len(text), CHUNK_CHARS):
        raw = text[at : at + CHUNK_CHARS + 2].encode("utf-32-le", "surrogatepass")
        points = np.frombuffer(b"\x20\0\0\0" + raw + b"\x20\0\0\0", dtype="<u4")
        letter = _letters()[np.minimum(points, 0xFFFF)] | (points > 0xFFFF)
        points = np.where(letter, points, _SPACE).astype(np.uint64)
        points = points[np.r_[True, letter[1:] | letter[:-1]]]
        if len(points) > 2:
            mixed = (points[:-2] * np.uint64(0x9E3779B1) + points[1:-1]) * np.uint64(0x85EBCA77) + points[2:]
            yield ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets, one row per language; the last
    row is ``UNKNOWN``."""

    languages: list[str]
    table: np.ndarray

    def log_likelihoods(self, text: str | None) -> np.ndarray | None:
        """Per language, or None for a text without letters."""
        total = None
        for buckets in trigram_buckets(text):
            part = self.table[:, buckets].sum(axis=1)
            total = part if total is None else total + part
        return total


def train_language_model(
    labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", max_rows: int = TRAINING_ROWS
) -> LanguageModel:
    """Fit the text model on about ``max_rows`` texts of each label, those of
    smallest hash, or on all if there are fewer; so every label is in the model
    however rare it is. Copies with the same label count once. Rows without a
    label or text are not used. Texts stay where they are until it is known
    which are chosen."""
    usable = (
        labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
        .withColumn("hash", F.xxhash64("text"))
    )
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    # Hashes spread evenly over 64 bits, so their place there tells their rank.
    rank = (F.col("hash") / 2.0**64 + 0.5) * F.col("texts")
    sample = (
        usable.join(F.broadcast(sizes), "lang").where(rank <= max_rows)
        .groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", "text")
        .repartition(8)
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                for buckets in trigram_buckets(text):
                    held = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                    held += np.bincount(buckets, minlength=BUCKETS)
        for lang, held in counts.items():
            at = np.flatnonzero(held)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": held[at]})

    counted = sample.mapInPandas(count, "lang string, bucket long, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages) + 1, BUCKETS), 0.5)
    table[rows["lang"].map(languages.index).to_numpy(dtype=int), rows["bucket"].to_numpy(dtype=int)] += rows["n"].to_numpy()
    return LanguageModel([*languages, UNKNOWN], np.log(table / table.sum(axis=1, keepdims=True)))


def _shares(shares: Column, count: int) -> list[Column]:
    return [shares[i] for i in range(count)]


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    scratch: Scratch,
    id_col: str,
    text: Column,
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    domain: Column | None = None,
) -> DataFrame:
    """``(id_col, language, confidence, text_language)`` for every row.

    ``confidence`` is the posterior of ``language``; ``text_language`` is what
    the text alone says. A NULL or missing kind of evidence says nothing. Text
    without letters is ``UNKNOWN`` with confidence 1. Equal posteriors go to
    the language first in alphabetical order. Repeated rows each get their
    row. Columns not named by the arguments are not read.
    """
    count = len(model.languages)
    sent = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        return pd.Series([
            None if (found := sent.value.log_likelihoods(t)) is None else (found - found.max()) * TEXT_WEIGHT
            for t in texts
        ])

    given = {"declared": declared, "suffix": suffix, "domain": domain, "host": host}
    kinds = {kind: value for kind, value in given.items() if value is not None}
    weights = F.transform("text", F.exp)
    judged = scratch.table(
        rows.select(F.col(id_col).alias("id"), likelihoods(text).alias("text"), *[F.lower(c).alias(k) for k, c in kinds.items()])
        .withColumn("share", F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), add)))
    )

    def summed(by: list[str]) -> DataFrame:
        sums = [F.coalesce(F.sum(s), F.lit(0.0)) for s in _shares(F.col("share"), count)]
        return judged.groupBy(*by).agg(F.array(*sums).alias("sums"))

    total = [x + 1.0 for x in summed([]).first()["sums"]]
    overall = F.array(*[F.lit(x / sum(total)) for x in total])
    nobody = F.array(*[F.lit(0.0)] * count)
    fused = judged
    for kind in given:
        if kind in kinds:
            values = scratch.table(summed([kind]).where(F.col(kind).isNotNull()).withColumnRenamed("sums", f"{kind}_sums"))
            fused = fused.join(values, kind, "left")
        else:
            fused = fused.withColumn(f"{kind}_sums", F.lit(None).cast("array<double>"))

    def smoothed(kind: str, broader: Column) -> Column:
        """Shares of the other rows with this row's value of ``kind``."""
        own = F.coalesce("share", nobody)
        sums = F.coalesce(f"{kind}_sums", own)
        found = F.zip_with(sums, own, lambda s, o: F.greatest(s - o, F.lit(0.0)))
        size = F.aggregate(found, F.lit(0.0), add)
        return F.zip_with(found, broader, lambda n, b: (n + SMOOTHING * b) / (size + SMOOTHING))

    fused = (
        fused.withColumn("domain_prior", smoothed("domain", overall))
        .withColumn("posterior", F.zip_with("text", smoothed("host", F.col("domain_prior")), lambda t, p: t + F.log(p)))
    )
    for kind in ("declared", "suffix"):
        # P(value | language) is, up to a factor common to all languages, the
        # share of the language among rows with the value over its overall share.
        ratio = F.zip_with(smoothed(kind, overall), overall, lambda e, o: F.log(e) - F.log(o))
        fused = fused.withColumn("posterior", F.zip_with("posterior", ratio, add))
    names = F.array(*[F.lit(x) for x in model.languages])

    def best(values: Column) -> Column:
        return names[F.array_position(values, F.array_max(values)).cast("int") - 1]

    scores = fused.select("id", "text", F.col("posterior").alias("scores"))
    spread = F.aggregate("scores", F.lit(0.0), lambda sum_, s: sum_ + F.exp(s - F.array_max("scores")))
    known = F.col("text").isNotNull()
    return scores.select(
        F.col("id").alias(id_col),
        F.when(known, best(F.col("scores"))).otherwise(UNKNOWN).alias("language"),
        F.when(known, 1 / spread).otherwise(1.0).alias("confidence"),
        F.when(known, best(F.col("text"))).otherwise(UNKNOWN).alias("text_language"),
    )


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags. What is
    never closed goes on to the end, so the page is read once."""
    hidden = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<(?=[a-z/!?])[^>]*+(?:>|\z)|&\w+;"
    return F.regexp_replace(html, hidden, " ")


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page, with a text model trained on labelled
    documents."""
    model = train_language_model(spark.read.parquet(f"{source_dir}/documents.parquet"))
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1))
    return identify_languages(
        pages,
        model,
        Scratch(spark),
        "page_id",
        text=visible_text(F.col("html")),
        declared=F.nullif(F.regexp_extract("html", r"""(?i)<html\b[^<>]*\blang\s*=\s*["']?([a-z]+)""", 1), F.lit("")),
        suffix=F.nullif(F.substring_index(host, ".", -1), F.lit("")),
        host=F.nullif(host, F.lit("")),
        domain=F.nullif(F.substring_index(host, ".", -2), F.lit("")),
    )
