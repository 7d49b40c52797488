"""Helpers for adding result columns to arbitrary DataFrames without name collisions."""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so working columns cannot collide with them."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_columns.items()),
    )


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `pack_rows` and add results computed from working columns."""
    temp_column = f"results_{uuid.uuid4().hex}"
    result_struct = F.struct(*(value.alias(name) for name, value in results.items()))
    unpacked = rows.select("row.*", result_struct.alias(temp_column))
    return unpacked.withColumns(
        {name: F.col(temp_column)[name] for name in results}
    ).drop(temp_column)


def expand_struct(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed = pack_rows(rows, result=struct_column)
    field_names = packed.schema["result"].dataType.names
    return unpack_rows(packed, **{name: F.col("result")[name] for name in field_names})


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal in a single JVM call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def document_key() -> Column:
    """Return a compact join key that identifies documents even with null or duplicate `doc_id`s."""
    return F.concat_ws(" ", "doc_id", F.hex(F.xxhash64("text")))


def draw(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
