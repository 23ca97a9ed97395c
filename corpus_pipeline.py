"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those
it keeps, with the same columns; the last returns the packed sequences.
``run`` writes every stage's result to the cluster's shared folder and starts
the next one from there, so a stage never repeats the work of another.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontaminate import benchmark_passages
from vitrine.llm.language import UNKNOWN, identify_languages, train_language_model
from vitrine.llm.lines import repeated_lines
from vitrine.llm.packing import pack_documents
from vitrine.llm.simhash import near_duplicate_documents
from vitrine.sources.scratch import Scratch


#: Documents that Spark hands to a Python worker at a time. Texts can be long.
BATCH_DOCUMENTS = 500
#: Words whose token ids a packing task remembers.
KNOWN_WORDS = 150_000


def _bound_batches(spark: SparkSession) -> None:
    """Keep the memory of Python workers, which serve one stage after the
    other, well below that of the executor."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart that share an id but not a text."""
    return F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text"))


def _keyed(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(_row_key(docs).alias("key"), *[docs[c] for c in columns])


def _without(docs: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """``docs`` less the rows whose ``key`` is in the one column of ``keys``."""
    return docs.join(keys, key == keys[keys.columns[0]], "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in a language that no labelled
    document has. A wrong or missing label is no reason to go."""
    _bound_batches(spark)
    scratch = Scratch(spark)
    found = identify_languages(
        _keyed(docs, "text", "lang", "source"),
        train_language_model(docs),
        scratch,
        "key",
        text=F.col("text"),
        declared=F.col("lang"),
        host=F.col("source"),
    )
    unknown = scratch.table(found.where(F.col("language") == UNKNOWN).select("key").distinct())
    return _without(docs, unknown, _row_key(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line, or one of several similar ones, in the first document
    that has it. Documents of which nothing is left go."""
    _bound_batches(spark)
    scratch = Scratch(spark)
    repeats = repeated_lines(_keyed(docs, "text"), scratch, "key")
    dropped = scratch.table(repeats.groupBy("key").agg(F.collect_set("line").alias("dropped")))

    @F.pandas_udf("string")
    def remaining(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        def rest(text: str | None, lines: object) -> str | None:
            if text is None or lines is None:
                return text
            gone = set(lines)
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

        return pd.Series([rest(t, d) for t, d in zip(texts, dropped, strict=True)], dtype=object)

    joined = docs.join(dropped, _row_key(docs) == dropped["key"], "left")
    left = joined.select(
        *[remaining(docs["text"], dropped["dropped"]).alias(c) if c == "text" else docs[c] for c in docs.columns]
    ).where(F.trim(F.translate("text", "\r\n\t", "   ")) != "")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    _bound_batches(spark)
    scratch = Scratch(spark)
    groups = near_duplicate_documents(_keyed(docs, "text"), scratch, "key")
    later = scratch.table(groups.where(F.col("key") != F.col("component_id")).select("key").distinct())
    # The first document can itself stand in several equal rows.
    repeated = scratch.table(
        groups.where(F.col("key") == F.col("component_id")).groupBy("key").count().where("count > 1").select("key")
    )
    key = _row_key(docs)
    once = docs.join(repeated, key == repeated["key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(docs, later.union(repeated), key).union(once)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    _bound_batches(spark)
    texts = docs.select(F.xxhash64(docs["text"]).alias("key"), docs["text"])
    found = benchmark_passages(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "key")
    return _without(docs, Scratch(spark).table(found.select("key").distinct()), F.xxhash64(docs["text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    _bound_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, known_words=KNOWN_WORDS)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held: Scratch | None = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.table(stage(spark, docs, sf_dir))
        if held:
            held.drop()
        held = scratch
    return docs
