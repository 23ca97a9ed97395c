"""Derived tables kept in the cluster's shared folder.

A job that builds a table writes it here and returns the rows as stored, so
what a caller sees is what later readers will find. Each source folder has
tables of its own.

A table is a folder of versions. Every run writes a new one beside the others,
and the newest complete version is the table. So a result returned earlier
stays readable when its job runs again, and a run that stops half way leaves
the table as it was.
"""

from __future__ import annotations

import atexit
import hashlib
import time
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.sources.storage import conform, delete_folder, folder_names, path_exists, shared_path

_VERSION = "version-"
# Versions that this process wrote, oldest first, by table.
_written: defaultdict[str, list[str]] = defaultdict(list)


def source_key(source_dir: str) -> str:
    """A short name for a source folder, for use in paths."""
    return hashlib.sha1(source_dir.encode()).hexdigest()[:12]


def table_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    return shared_path(spark, "tables", source_key(source_dir), name)


def write_version(path: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill the folder of a new version of the table at
    ``path``, by one Spark write, and return that folder."""
    version = f"{path}/{_VERSION}{time.time_ns():020d}"
    write(version)
    _written[path].append(version)
    return version


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest version that was written to its end."""
    for name in sorted(folder_names(spark, path), reverse=True):
        if name.startswith(_VERSION) and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def remove_old_versions(spark: SparkSession) -> None:
    """Remove the versions that this process wrote and has since replaced.
    Results read from them become unreadable. Runs when the process ends; a
    process that lives long calls it once it needs earlier results no more."""
    if spark.sparkContext._jsc is None:
        return
    for path, versions in _written.items():
        while len(versions) > 1:
            delete_folder(spark, versions.pop(0))


@atexit.register
def _remove_at_exit() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None:
        remove_old_versions(spark)


def replace_table(rows: DataFrame, path: str, schema: StructType, partition_col: str | None = None,
                  large: bool = False) -> DataFrame:
    """Make ``rows``, which must match ``schema``, the new version of the table
    at ``path`` and return the stored rows. They may be read from the version
    before.

    The days of a small table are spread over as many tasks as shuffles have
    partitions, so that their many small files are written side by side. Those
    of a ``large`` one are split by adaptive execution when a day is too big
    for one task."""
    spark = rows.sparkSession
    rows = conform(rows, schema, path)
    if partition_col is None:
        version = write_version(path, rows.write.parquet)
    else:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spread = rows.hint("rebalance", partition_col) if large else rows.repartition(tasks, partition_col)
        version = write_version(path, spread.write.partitionBy(partition_col).parquet)
    return spark.read.schema(schema).parquet(version).select(*schema.fieldNames())
