"""Short names for declaring table schemas as module constants."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DOUBLE = DoubleType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """A schema with the given columns, in order."""
    return StructType([StructField(name, type_) for name, type_ in types.items()])
