"""Idempotent merges of micro-batches into stored, date-partitioned tables.

Every streaming job here writes through ``foreachBatch``. A micro-batch
touches a few date partitions; the merge reads only those partitions of the
stored table, combines them with the batch and replaces them (dynamic
partition overwrite). Re-applying a batch after a restart gives the same
table, so the sinks are exactly-once together with the stream checkpoint.

Spark replaces a partition by deleting it and then moving the new files in, so
a stop in between would lose its rows. The new partitions are therefore written
beside the table first, and then the days they replace. While such days are
noted, the replacement counts as unfinished, and whoever reads the table next
through this module finishes it. Days that are new to the table have no rows to
lose and are written at once.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.sources.columns import DATE, columns
from vitrine.sources.storage import PLAIN_TIMES, once_by_day, read_or_empty, settings, stored_days, write_partitioned

_DAYS_SCHEMA = columns(day=DATE)


def touched_days(batch: DataFrame, partition_col: str) -> list[_dt.date]:
    """Distinct partition values of a micro-batch (bounded by its days)."""
    return sorted(
        r[0] for r in batch.select(partition_col).distinct().collect() if r[0] is not None
    )


def _note_days(spark: SparkSession, path: str, days: list[_dt.date]) -> None:
    # One file, so the note appears at once or not at all.
    spark.createDataFrame([(d,) for d in days], _DAYS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{path}_staged/days")


def finish_replacement(spark: SparkSession, path: str, partition_col: str, large: bool = False) -> None:
    """Finish a replacement of partitions that was staged but not completed."""
    days = [r[0] for r in read_or_empty(spark, f"{path}_staged/days", _DAYS_SCHEMA).collect()]
    if not days:
        return
    rows = spark.read.parquet(f"{path}_staged/rows")
    write_partitioned(rows, path, partition_col, replace_days=days, large=large)
    _note_days(spark, path, [])


def stored_table(spark: SparkSession, path: str, schema: StructType, partition_col: str) -> DataFrame:
    """The stored table with any unfinished replacement completed."""
    finish_replacement(spark, path, partition_col)
    return read_or_empty(spark, path, schema)


def stored_partitions(
    spark: SparkSession, path: str, schema: StructType, partition_col: str, days: list[_dt.date]
) -> DataFrame:
    """Rows of the stored table in ``days``; empty when nothing is stored."""
    return stored_table(spark, path, schema, partition_col).where(F.col(partition_col).isin(days))


def append_new_keys(
    batch: DataFrame, path: str, schema: StructType, key: str, partition_col: str, epoch: int | None = None,
    once: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append the rows of ``batch`` whose ``key`` is not stored yet, once each,
    and return them as stored. Repeats of a key share its partition value, so
    only the batch's partitions are read. While nothing is stored, the batch is
    not asked for them: each question reads all columns of the batch again.

    Rows are stored with the number of their micro-batch, ``epoch``, in an
    extra ``_epoch`` column (readers with the declared schema skip it). A batch
    replayed after a stop gets back the rows its first attempt appended as well,
    so steps that follow the append see the same input again.

    ``once`` may take the place of ``once_by_day`` in removing repeats. Columns
    that it adds are stored and returned as well."""
    spark = batch.sparkSession
    # Without a number, the call gets a negative one of its own.
    mark = F.lit(-time.time_ns() if epoch is None else epoch).cast("bigint")
    known = stored_days(spark, path, partition_col)
    days = touched_days(batch, partition_col) if known else None
    new_rows = batch
    if known.intersection(days or ()):
        stored = stored_partitions(spark, path, schema, partition_col, sorted(known.intersection(days))).select(key)
        new_rows = batch.join(stored, key, "left_anti")
    new_rows = new_rows.select(*schema.fieldNames())
    rows = once_by_day(new_rows, key, partition_col) if once is None else once(new_rows)
    schema = StructType(schema.fields + [f for f in rows.schema.fields if f.name not in schema.fieldNames()])
    rows = rows.withColumn("_epoch", mark)
    with settings(spark, **PLAIN_TIMES):
        rows.write.mode("append").partitionBy(partition_col).parquet(path)
    marked = StructType(schema.fields + [StructField("_epoch", LongType())])
    appended = read_or_empty(spark, path, marked).where(F.col("_epoch") == mark)
    if days is not None:
        appended = appended.where(F.col(partition_col).isin(days))
    return appended.select(*schema.fieldNames())


def latest_rows(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per ``key`` the row with the greatest ``order`` columns."""
    rest = [c for c in rows.columns if c not in key]
    return (
        rows.groupBy(*key)
        .agg(F.max(F.struct(*order, *[c for c in rest if c not in order])).alias("_w"))
        .select(*key, *[F.col(f"_w.{c}").alias(c) for c in rest])
        .select(*rows.columns)
    )


def merge_latest(
    batch_latest: DataFrame,
    path: str,
    schema: StructType,
    key: list[str],
    order: list[str],
    partition_col: str,
    large: bool = False,
) -> list[_dt.date]:
    """Upsert ``batch_latest`` (one row per key) into the table: per key the
    row with the greatest ``order`` columns wins, whether it is stored or
    arriving. Only the batch's partitions are read and replaced; a row's key
    must always map to the same partition. Returns the replaced days."""
    spark = batch_latest.sparkSession
    days = touched_days(batch_latest, partition_col)
    if not days:
        return days
    cols = [f.name for f in schema.fields]
    stored = stored_partitions(spark, path, schema, partition_col, days)
    merged = latest_rows(stored.select(*cols).unionByName(batch_latest.select(*cols)), key, order)
    replace_partitions(merged, path, partition_col, days, large)
    return days


def replace_partitions(rows: DataFrame, path: str, partition_col: str, days: list[_dt.date],
                       large: bool = False) -> None:
    """Replace ``days`` of the table with ``rows`` (days without rows
    become empty). ``rows`` may be read from the table itself: they are staged
    before the days they come from change."""
    if not days:
        return
    spark = rows.sparkSession
    finish_replacement(spark, path, partition_col, large)
    rows = rows.where(F.col(partition_col).isin(days))
    if not stored_days(spark, path, partition_col) & set(days):
        write_partitioned(rows, path, partition_col, large=large)
        return
    rows.write.mode("overwrite").parquet(f"{path}_staged/rows")
    _note_days(spark, path, days)
    finish_replacement(spark, path, partition_col, large)
