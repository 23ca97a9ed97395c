"""Sources and sinks: declared schemas, raw readers and derived-table storage."""

from vitrine.sources.raw import MissingColumnError, RawTables, read_declared
from vitrine.sources.schemas import MART_NAMES, MART_SCHEMAS, RAW_SCHEMAS, RAW_TABLES
from vitrine.sources.storage import (
    SchemaMismatchError,
    conform,
    read_partitioned,
    shared_dir,
    shared_path,
    write_partitioned,
)

__all__ = [
    "MissingColumnError",
    "RawTables",
    "read_declared",
    "MART_NAMES",
    "MART_SCHEMAS",
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "SchemaMismatchError",
    "conform",
    "read_partitioned",
    "shared_dir",
    "shared_path",
    "write_partitioned",
]
