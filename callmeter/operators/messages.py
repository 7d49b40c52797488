"""Convert between topic messages and typed events. The transformations also support streaming."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions import avro, framing
from callmeter.functions.measures import event_timestamp
from callmeter.schema import (
    DEAD_LETTER_SCHEMA,
    EVENT_TIME_RANGE,
    MESSAGE_POSITION_COLUMNS,
)
from callmeter.sources.registry import INITIAL_SCHEMA, EventSchema, to_sql_type

# Column holding the reason a message failed to decode.
DECODE_ERROR_COLUMN = "msg_fault"


class MessageDecodeError(ValueError):
    """Raised when a message fails to decode in a job that does not allow dead letters."""


def parse_frames(messages: DataFrame) -> DataFrame:
    """Extract each message's key as text, header fields and payload without decoding the record."""
    value = F.col("msg_value")
    return messages.select(
        *MESSAGE_POSITION_COLUMNS,
        F.try_validate_utf8(F.col("msg_key").cast("string")).alias("key_text"),
        framing.magic_byte(value).alias("magic_byte"),
        framing.schema_id(value).alias("schema_id"),
        framing.extract_payload(value).alias("body"),
    )


def decode(messages: DataFrame, schemas: Sequence[EventSchema]) -> DataFrame:
    """Decode each message using the schema ID in its header.

    Adds `schema_id`, the fields of all schemas and `msg_fault`, which is null on success.
    `msg_value` is retained only for messages that fail to decode. Split the result with
    `get_decoded_events` and `get_dead_letters`.
    """
    value = F.col("msg_value")
    is_known_schema = F.col("schema_id").isin([schema.schema_id for schema in schemas])
    header_fault = F.when(~framing.has_magic(value), "bad_magic").when(
        ~is_known_schema, "unknown_schema"
    )
    with_schema_id = messages.withColumn("schema_id", framing.schema_id(value))
    return _decode(with_schema_id, schemas, header_fault)


def decode_with_schema(
    messages: DataFrame, schema: EventSchema = INITIAL_SCHEMA
) -> DataFrame:
    """Like `decode`, but use one schema for all messages and ignore their headers.

    Later versions only append fields, so the initial schema can read them all without a registry.
    """
    with_schema_id = messages.withColumn(
        "schema_id", F.lit(schema.schema_id).cast("long")
    )
    return _decode(with_schema_id, [schema], header_fault=F.lit(None))


def _decode(
    messages: DataFrame, schemas: Sequence[EventSchema], header_fault: Column
) -> DataFrame:
    # Include the initial schema so that the ten event fields are always present as columns.
    fields_by_id = {
        schema.schema_id: schema.fields for schema in (INITIAL_SCHEMA, *schemas)
    }
    fields = {
        field.name: field
        for schema_fields in fields_by_id.values()
        for field in schema_fields
    }.values()
    value = F.col("msg_value")
    record = F.col("_record")

    string_columns = (
        record[field.name].cast("string") for field in fields if field.kind == "string"
    )
    is_valid = reduce(
        and_,
        (column.isNull() | F.is_valid_utf8(column) for column in string_columns),
        record["event_time"].between(*EVENT_TIME_RANGE),
    )
    decode_error = F.coalesce(
        F.when(value.isNull(), "null_value"),
        F.when(F.length(value) < framing.HEADER_BYTES, "short_frame"),
        header_fault,
        F.when(~is_valid.eqNullSafe(True), "bad_payload"),
    )
    # The explode blocks predicate pushdown. Without it, each filter would rerun the decoder.
    decoded = F.explode(
        F.array(
            avro.decode(
                F.col("schema_id"), framing.extract_payload(value), fields_by_id
            )
        )
    )
    typed_columns = (
        record[field.name].cast(to_sql_type(field)).alias(field.name)
        for field in fields
    )
    return (
        messages.withColumn("_record", decoded)
        .select(
            *messages.columns, *typed_columns, decode_error.alias(DECODE_ERROR_COLUMN)
        )
        .withColumn("msg_value", F.when(F.col(DECODE_ERROR_COLUMN).isNotNull(), value))
    )


def get_decoded_events(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded events with an added `event_timestamp`."""
    events = decoded.filter(F.col(DECODE_ERROR_COLUMN).isNull()).drop(
        DECODE_ERROR_COLUMN, "msg_value"
    )
    return events.withColumn("event_timestamp", event_timestamp())


def get_dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that failed to decode, with the first failed check as `reason`."""
    failed_messages = decoded.filter(F.col(DECODE_ERROR_COLUMN).isNotNull())
    return failed_messages.withColumn("reason", F.col(DECODE_ERROR_COLUMN)).select(
        *DEAD_LETTER_SCHEMA.names
    )


def require_all_decoded(decoded: DataFrame) -> None:
    """Raise `MessageDecodeError` for a batch's first decode failure, by partition and offset."""
    decode_errors = get_dead_letters(decoded).select(
        *MESSAGE_POSITION_COLUMNS, "reason"
    )
    if first_error := decode_errors.orderBy(*MESSAGE_POSITION_COLUMNS).first():
        partition, offset, reason = first_error
        raise MessageDecodeError(
            f"{reason} in partition {partition} at offset {offset}"
        )


def add_missing_fields(events: DataFrame, **field_types: str) -> DataFrame:
    """Add the given fields from later schema versions as typed null columns if they are missing."""
    missing_columns = {
        name: F.lit(None).cast(sql_type)
        for name, sql_type in field_types.items()
        if name not in events.columns
    }
    return events.withColumns(missing_columns)


def encode(events: DataFrame, schema: EventSchema = INITIAL_SCHEMA) -> DataFrame:
    """Add `msg_key` (the agent ID) and `msg_value` (the framed Avro record) to each event.

    Optional schema fields missing from the input are written as null.
    """
    optional_field_types = {
        field.name: to_sql_type(field)
        for field in schema.fields
        if field.null_branch is not None
    }
    values = [F.col(field.name).cast(to_sql_type(field)) for field in schema.fields]
    return add_missing_fields(events, **optional_field_types).select(
        *events.columns,
        F.col("agent_id").cast("binary").alias("msg_key"),
        framing.add_header(avro.encode(schema.fields, values), schema.schema_id).alias(
            "msg_value"
        ),
    )
