"""URL filter: fixed rules first, a trained classifier for the rest.

A rule names a host and the start of a path and fits the host with all its
subdomains; of the rules that fit, the longest decides. URLs without a rule
are judged by logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled URLs.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 13
#: Labelled URLs that the classifier is trained on, at most.
TRAINING_URLS = 5000


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower
    case; empty for NULL and for text without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """A struct of the longest fitting rule's ``name`` and ``verdict``, or NULL."""

    def fits(rule: UrlRule) -> Column:
        return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)

    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    found = [
        F.when(fits(r), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in longest_first
    ]
    return F.coalesce(*found)


def _characters(host: Column, path: Column) -> Column:
    """Single characters with marks around host and path."""
    return F.split(F.concat(F.lit("^"), host, F.lit("|"), path, F.lit("$")), "")


def train_url_classifier(labelled: DataFrame, max_urls: int = TRAINING_URLS) -> PipelineModel | None:
    """Fit on at most ``max_urls`` rows of ``labelled`` (``host``, ``path``,
    ``verdict``), picked by hash; None if there are none."""
    sample = (
        labelled.dropDuplicates(["host", "path"]).orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_urls)
        .select(_characters(F.col("host"), F.col("path")).alias("chars"), (F.col("verdict") == BLOCK).cast("double").alias("label"))
        .persist()
    )
    grams = [NGram(n=n, inputCol="chars", outputCol=f"grams{n}") for n in GRAM_LENGTHS]
    hashed = [
        HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"grams{n}", outputCol=f"hashed{n}") for n in GRAM_LENGTHS
    ]
    assembled = VectorAssembler(inputCols=[f"hashed{n}" for n in GRAM_LENGTHS], outputCol="features")
    regression = LogisticRegression(regParam=0.001, maxIter=30)
    try:
        return None if sample.isEmpty() else Pipeline(stages=[*grams, *hashed, assembled, regression]).fit(sample)
    finally:
        sample.unpersist()


def filter_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = RULES,
    labelled: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for every row of ``pages``.

    ``labelled`` (``url``, ``verdict``) trains the classifier; without it, the
    URLs that a rule decides are its labelled examples. If there are no
    examples at all, URLs without a rule are allowed. A NULL or malformed URL
    has an empty host and path and is judged by the classifier. Repeated rows
    each get their row; other columns are not read.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path")).withColumn(
        "rule", deciding_rule(F.col("host"), F.col("path"), rules)
    )
    if labelled is None:
        examples = split.where(F.col("rule").isNotNull()).select("host", "path", "rule.verdict")
    else:
        examples = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "verdict")
    classifier = train_url_classifier(examples)
    judged = F.lit(ALLOW)
    if classifier is not None:
        split = classifier.transform(split.withColumn("chars", _characters(F.col("host"), F.col("path"))))
        judged = F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)
    return split.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", judged).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each web page's address is allowed or blocked."""
    return filter_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))
