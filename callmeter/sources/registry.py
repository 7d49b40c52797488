"""Registry of Avro writer schemas for events, keyed by schema ID."""

import json
from collections.abc import Sequence
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from callmeter.functions.avro import PRIMITIVES, Field
from callmeter.schema import EVENT_SCHEMA, REGISTRY_SCHEMA

# All schemas are sent to every decoding task, so the registry must stay small.
MAX_SCHEMAS = 10_000

# Maps Avro type names to Spark SQL type names where they differ.
_SQL_TYPES = {"long": "bigint", "bytes": "binary"}


class EventSchema(NamedTuple):
    """A registered version of the event schema."""

    schema_id: int
    version: int
    fields: tuple[Field, ...]


def to_sql_type(field: Field) -> str:
    """Return the Spark SQL type of an Avro field."""
    return _SQL_TYPES.get(field.kind, field.kind)


def _build_initial_schema() -> EventSchema:
    sql_to_avro = {
        _SQL_TYPES.get(avro_type, avro_type): avro_type for avro_type in PRIMITIVES
    }
    fields = (
        Field(
            field.name,
            sql_to_avro[field.dataType.simpleString()],
            0 if field.nullable else None,
        )
        for field in EVENT_SCHEMA
    )
    return EventSchema(schema_id=1, version=1, fields=tuple(fields))


INITIAL_SCHEMA = _build_initial_schema()


def _field(declared: dict) -> Field:
    branches = (
        declared["type"] if isinstance(declared["type"], list) else [declared["type"]]
    )
    avro_types = [
        branch["type"] if isinstance(branch, dict) else branch for branch in branches
    ]
    match isinstance(declared["type"], list), avro_types:
        case False, [avro_type] if avro_type in PRIMITIVES:
            return Field(declared["name"], avro_type)
        case True, ["null", avro_type] | [avro_type, "null"] if avro_type in PRIMITIVES:
            return Field(declared["name"], avro_type, avro_types.index("null"))
    raise ValueError(
        f"{declared['name']} is neither a primitive nor a nullable primitive field"
    )


def parse_record_fields(schema_text: str) -> tuple[Field, ...]:
    """Parse the fields of an Avro record schema. Logical types resolve to their underlying type."""
    return tuple(map(_field, json.loads(schema_text)["fields"]))


def load_schemas(schema_versions: DataFrame) -> list[EventSchema]:
    """Collect and parse the schemas in a `schema_versions` DataFrame, oldest version first."""
    schemas_df = schema_versions.select("schema_version", "schema_id", "schema_text")
    rows = schemas_df.take(MAX_SCHEMAS + 1)
    if len(rows) > MAX_SCHEMAS:
        raise ValueError(f"more than {MAX_SCHEMAS} schemas are registered")
    return [
        EventSchema(schema_id, version, parse_record_fields(schema_text))
        for version, schema_id, schema_text in sorted(rows)
    ]


def read_schemas(spark: SparkSession, path: str) -> list[EventSchema]:
    """Read the schemas from the `schema_versions` table at `path`, oldest version first."""
    reader = spark.read.schema(REGISTRY_SCHEMA).option("recursiveFileLookup", True)
    return load_schemas(reader.parquet(path))


# Either the path of a `schema_versions` table, which may grow while a job runs, or a static list.
Registry = str | PathLike | Sequence[EventSchema]


def get_current_schemas(
    spark: SparkSession, registry: Registry
) -> Sequence[EventSchema]:
    """Return the currently registered schemas."""
    return (
        read_schemas(spark, str(registry))
        if isinstance(registry, str | PathLike)
        else registry
    )
