"""Working tables of a job, written to the cluster's shared folder.

A job that reads an intermediate result more than once writes it here
instead of computing it again. The files lie under ``spark.checkpoint.dir``,
so a lost executor costs a re-read, not a recomputation, and later plans start
from a plain scan, whose exchanges adaptive execution can split when a key is
hot.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from .storage import PLAIN_TIMES, settings, shared_path


#: Makes Spark delete a query's shuffle files as soon as the query ends. Those
#: of a written table have served their purpose; left to themselves they fill
#: the executors' disks until the Spark driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A folder of working tables. ``drop`` removes it, at the latest when
    the Python process ends; as a context manager it drops on leaving."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = shared_path(spark, f"work-{uuid.uuid4().hex}")
        self._tables = 0
        atexit.register(self.drop)

    def table(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Write ``df`` and return it as read back from its files. A reader of
        some values of ``partition_cols`` reads no files of others."""
        path = f"{self._folder}/{self._tables}"
        self._tables += 1
        with settings(self._spark, **{SHUFFLE_CLEANUP: "true"}, **PLAIN_TIMES):
            df.write.partitionBy(*partition_cols).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        atexit.unregister(self.drop)
        context = self._spark.sparkContext
        if not self._tables or context._jsc is None:
            return
        folder = context._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._tables = 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop()
