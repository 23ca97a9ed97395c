"""Readers for the raw input tables.

Each table is one Parquet file or folder named ``<table>.parquet`` under a
source folder. Files are read with the declared schema from
``vitrine.sources.schemas``; only the footer is inspected to check that every
declared column is present, so a renamed or dropped column fails the job
instead of silently turning into NULLs.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.functions.time import instant
from vitrine.sources.schemas import ARRIVAL_COLUMNS, RAW_SCHEMAS


class MissingColumnError(ValueError):
    """A source file lacks a column of its declared schema."""


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def check_columns(found: StructType, declared: StructType, what: str) -> None:
    """Fail when a declared column is absent from ``found``."""
    have = {f.name.lower() for f in found.fields}
    missing = [f.name for f in declared.fields if f.name.lower() not in have]
    if missing:
        raise MissingColumnError(f"{what}: missing declared column(s) {missing}")


def read_declared(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    """Read Parquet at ``path`` as ``schema`` after checking its columns.

    Only the declared columns are selected (extra stored columns are
    ignored) and each is cast to its declared type; a cast to the type
    already stored is removed by the optimizer, so scans stay pruned and
    filters still reach Parquet."""
    stored = spark.read.parquet(path)
    check_columns(stored.schema, schema, what)
    return stored.select(*[stored[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """The raw tables of one source folder, read lazily with declared schemas.
    With ``as_of``, tables that record when a row arrived hold only the rows
    that had arrived by then."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: _dt.datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            rows = read_declared(self.spark, self.path(name), RAW_SCHEMAS[name], name)
            if self.as_of is not None and name in ARRIVAL_COLUMNS:
                rows = rows.where(rows[ARRIVAL_COLUMNS[name]] <= instant(self.as_of, "as_of"))
            self._frames[name] = rows
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
