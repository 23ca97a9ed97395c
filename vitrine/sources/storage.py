"""Storage of derived tables: marts, clean events, current orders, sessions.

Derived tables are Parquet folders partitioned by a date column. Writes
replace whole partitions (dynamic partition overwrite), so re-running a job
over the same input writes the same table and a rerun after a stop neither
duplicates nor loses days.

Shared working folders come from the cluster's ``spark.checkpoint.dir``; this
module never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """A table about to be written does not match its declared schema."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return value


def shared_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(shared_dir(spark), *parts)


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Spark settings that hold inside the ``with`` block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


#: Stores times as whole numbers. Spark's default, a form of 12 bytes that
#: older readers need, takes about a quarter of the time of writing events.
PLAIN_TIMES = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def conform(df: DataFrame, schema: StructType, what: str) -> DataFrame:
    """Select ``schema``'s columns in order, failing on a missing column or a
    column whose type differs from the declared one."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, not {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))
    return df.select([f.name for f in schema.fields])


def once_by_day(rows: DataFrame, key: str, *partition_cols: str) -> DataFrame:
    """One row per ``key``, dealt out by ranges of ``partition_cols`` so that a
    table partitioned by them is written without another shuffle. Rows that
    share a key must share those columns. A day too big for one task is split
    between several. Rows are sorted and the first of each key is kept, which
    costs much less than an aggregation that copies every column of every row."""
    same_key = Window.partitionBy(*partition_cols, key).orderBy(key)
    dealt = rows.repartitionByRange(*partition_cols, key)
    return dealt.withColumn("_nth", F.row_number().over(same_key)).where(F.col("_nth") == 1).drop("_nth")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str = "data",
    replace_days: list[_dt.date] | None = None,
    large: bool = False,
    fresh_days: set[_dt.date] | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df``.

    Small tables (marts: a day's rows are aggregates) are hash-partitioned
    by day into the shuffle partition count, so each day is one file and the
    files are written in parallel. ``large`` tables
    (events, sessions) use a REBALANCE instead, which adaptive execution
    splits when a day is too big for one task.

    With ``replace_days``, every stored partition among those days that
    ``df`` has no row for is replaced by an empty partition, so a day that
    became empty does not keep its old rows. Unless the caller passes the
    days ``df`` has rows for as ``fresh_days``, ``df`` is evaluated twice
    (rows, then its distinct days); callers pass a persisted or cheap frame.
    """
    wanted = set(replace_days or ())
    # Listed before the write: the days stored then, less the days written
    # now, are the ones to empty. A first write finds no folder to list.
    stored = stored_days(df.sparkSession, path, partition_col) & wanted if wanted else set()
    if large:
        spread = df.hint("rebalance", partition_col)
    else:
        # An explicit partition count is kept by adaptive execution, so the
        # day files are written by parallel tasks instead of one.
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = df.repartition(n, partition_col)
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    if not stored:
        return
    if fresh_days is None:
        fresh_days = {
            r[0]
            for r in df.where(F.col(partition_col).isin(sorted(wanted)))
            .select(partition_col)
            .distinct()
            .collect()
        }
    empty = df.limit(0).drop(partition_col)
    for day in sorted(stored - fresh_days):
        # Overwriting the partition folder with no rows leaves an empty
        # partition behind, which readers see as a day without rows.
        empty.write.mode("overwrite").parquet(
            posixpath.join(path, f"{partition_col}={day.isoformat()}")
        )


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as the cluster resolves them."""
    context = spark.sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(context._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``. Any failure other than a
    missing path raises, so it is never mistaken for an empty table."""
    found, files = _hadoop_path(spark, path)
    return files.exists(found)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder at ``path``; none if it is missing."""
    found, files = _hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(found)] if files.exists(found) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made."""
    found, files = _hadoop_path(spark, path)
    files.delete(found, True)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, or no rows if nothing is stored there yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_days(spark: SparkSession, path: str, partition_col: str = "data") -> set[_dt.date]:
    """Days with a partition folder in the table at ``path``. Only folders are
    listed, not their files."""
    marker = f"{partition_col}="
    names = folder_names(spark, path)
    return {_dt.date.fromisoformat(name[len(marker):]) for name in names
            if name.startswith(marker) and not name.endswith("__HIVE_DEFAULT_PARTITION__")}


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored partitioned table with its declared schema."""
    return spark.read.schema(schema).parquet(path)
