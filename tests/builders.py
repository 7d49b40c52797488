"""Builders for small test inputs: events, framed messages and complete data directories.

The Avro encoder is deliberately simple. It encodes one value at a time and shares no code with the
library.
"""

import json
import struct
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callmeter.schema import EVENT_FIELDS, HISTORY_SCHEMA, MESSAGE_SCHEMA
from callmeter.sources.registry import EventSchema, parse_record_fields
from callmeter.sources.tables import SCHEMAS, table_path

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Avro type of each event field in wire order, including fields added in later schema versions.
AVRO_FIELDS = {
    "event_time": {"type": "long", "logicalType": "timestamp-millis"},
    "agent_id": "string",
    "task_id": "string",
    "trace_id": ["null", "string"],
    "model": "string",
    "tool": ["null", "string"],
    "status": "string",
    "latency_ms": "long",
    "input_tokens": "int",
    "output_tokens": "int",
    "error_code": ["null", "string"],
    "user_id": ["null", "string"],
    "cost_usd": ["null", "double"],
}

# Maps each schema id to the number of leading AVRO_FIELDS it includes.
FIELD_COUNTS = {1: 10, 2: 11, 17: 12, 261: 13}


def parse_utc(value: str | datetime) -> datetime:
    """Parse an ISO string as a UTC datetime. Datetimes are returned unchanged."""
    return (
        value
        if isinstance(value, datetime)
        else datetime.fromisoformat(value).replace(tzinfo=UTC)
    )


def event(time: str | datetime = "2024-01-02 11:30:00", **fields) -> dict:
    """Build a history row for a successful call committed at its event time, with overrides."""
    row = {
        "event_time": (parse_utc(time) - EPOCH) // timedelta(milliseconds=1),
        "agent_id": "a",
        "task_id": "t",
        "trace_id": None,
        "model": "m",
        "tool": None,
        "status": "success",
        "latency_ms": 100,
        "input_tokens": 10,
        "output_tokens": 20,
        "event_timestamp": parse_utc(time),
        "batch_id": 0,
        "committed_at": time,
        **fields,
    }
    return {**row, "committed_at": parse_utc(row["committed_at"])}


def ten_fields(row: Mapping) -> tuple:
    """Return the values of a row's ten event fields."""
    return tuple(row[name] for name in EVENT_FIELDS)


def record(record_id: int, row: Mapping | None = None, **raw: str | None) -> dict:
    """Build a producer record from an event's values cast to strings, with `raw` overrides."""
    string_values = (
        None if value is None else str(value) for value in ten_fields(row or event())
    )
    return {"record_id": record_id, **dict(zip(EVENT_FIELDS, string_values)), **raw}


def encode_varint(number: int) -> bytes:
    """Encode an integer of any size as a zigzag varint."""
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while remaining >= 128:
        remaining, low_bits = divmod(remaining, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, remaining])


def encode_avro_value(avro_type, value) -> bytes:
    """Encode a single value as the given Avro type."""
    if isinstance(avro_type, list):
        null_index = avro_type.index("null")
        return (
            encode_varint(null_index)
            if value is None
            else encode_varint(1 - null_index)
            + encode_avro_value(avro_type[1 - null_index], value)
        )
    if avro_type in ("string", "bytes"):
        raw = value.encode() if isinstance(value, str) else value
        return encode_varint(len(raw)) + raw
    if avro_type in ("double", "float", "boolean"):
        return struct.pack(
            {"double": "<d", "float": "<f", "boolean": "?"}[avro_type], value
        )
    return encode_varint(value)


def get_avro_fields(schema_id: int) -> dict:
    """Return the field names and Avro types for one of the four default schemas."""
    return dict(list(AVRO_FIELDS.items())[: FIELD_COUNTS[schema_id]])


def encode_framed_event(
    row: Mapping, schema_id: int = 1, fields: Mapping | None = None
) -> bytes:
    """Encode an event as a message value: magic byte, schema id and Avro payload."""
    values = (
        encode_avro_value(avro_type, row.get(name))
        for name, avro_type in (fields or get_avro_fields(schema_id)).items()
    )
    return b"\x00" + schema_id.to_bytes(4, "big") + b"".join(values)


def make_message(
    offset: int,
    value: bytes | None,
    sent_at: str | datetime = "2024-01-02 11:30:00",
    **overrides
) -> dict:
    """Build a topic message, by default in partition 0 and keyed by agent 'a'."""
    defaults = {
        "msg_key": b"a",
        "msg_value": value,
        "msg_partition": 0,
        "msg_timestamp": parse_utc(sent_at),
    }
    return {**defaults, "msg_offset": offset, **overrides}


def schema_text(fields: Mapping) -> str:
    """Build an Avro record schema as a JSON string."""
    field_defs = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": "Event", "fields": field_defs})


def make_event_schema(schema_id: int, version: int, fields: Mapping) -> EventSchema:
    """Build a schema registry entry with the given fields."""
    return EventSchema(schema_id, version, parse_record_fields(schema_text(fields)))


REGISTERED_SCHEMAS = [
    make_event_schema(id_, version, get_avro_fields(id_))
    for version, id_ in enumerate(FIELD_COUNTS, 1)
]

SCHEMA_ROWS = [
    {
        "schema_id": schema.schema_id,
        "schema_version": schema.version,
        "schema_text": schema_text(get_avro_fields(schema.schema_id)),
        "registered_at": parse_utc("2023-12-29") + timedelta(days=schema.version),
    }
    for schema in REGISTERED_SCHEMAS
]


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = HISTORY_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, using the history schema by default."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_topic_df(spark: SparkSession, values: Iterable[bytes | None]) -> DataFrame:
    """Create a DataFrame of messages with the given values and offsets starting at 0."""
    return make_df(
        spark,
        (make_message(offset, value) for offset, value in enumerate(values)),
        MESSAGE_SCHEMA,
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the input tables to `data_dir` and return its path.

    Omitted tables are empty, except `schema_versions`, which gets the four default schemas.
    """
    tables.setdefault("schema_versions", SCHEMA_ROWS)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
