"""Explicit schema definitions. The library never infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# A single model call reported by an agent. Field order matches the wire format.
EVENT_SCHEMA = StructType(
    [
        StructField("event_time", LongType(), nullable=False),
        StructField("agent_id", StringType(), nullable=False),
        StructField("task_id", StringType(), nullable=False),
        StructField("trace_id", StringType()),
        StructField("model", StringType(), nullable=False),
        StructField("tool", StringType()),
        StructField("status", StringType(), nullable=False),
        StructField("latency_ms", LongType(), nullable=False),
        StructField("input_tokens", IntegerType(), nullable=False),
        StructField("output_tokens", IntegerType(), nullable=False),
    ]
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.fieldNames())

# Inclusive bounds, in epoch milliseconds, of the UTC years 1 to 9999.
EVENT_TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

TIMESTAMPED_EVENT_SCHEMA = columns(
    **{field.name: field.dataType for field in EVENT_SCHEMA},
    event_timestamp=TimestampType(),
)

HISTORY_SCHEMA = StructType(
    [
        *TIMESTAMPED_EVENT_SCHEMA,
        *columns(batch_id=LongType(), committed_at=TimestampType()),
    ]
)

# The event fields that, together with the minute, form the rollup's grouping key.
DIMENSIONS = ("agent_id", "task_id", "trace_id", "model", "tool", "status")

KPI_SCHEMA = columns(
    total_events=LongType(),
    total_errors=LongType(),
    error_rate_pct=DoubleType(),
    error_rate_24h_pct=DoubleType(),
    error_trend=StringType(),
    avg_latency_ms=LongType(),
    models_tracked=LongType(),
)

MESSAGE_SCHEMA = columns(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
)
MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")

DEAD_LETTER_SCHEMA = columns(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    reason=StringType(),
)

REGISTRY_SCHEMA = columns(
    schema_id=LongType(),
    schema_version=IntegerType(),
    schema_text=StringType(),
    registered_at=TimestampType(),
)

PRODUCER_RECORD_SCHEMA = columns(
    record_id=LongType(), **dict.fromkeys(EVENT_FIELDS, StringType())
)

OFFSET_COMMIT_SCHEMA = columns(
    consumer_group=StringType(),
    msg_partition=IntegerType(),
    consumed_offset=LongType(),
    committed_at=TimestampType(),
)

API_REQUEST_SCHEMA = columns(
    request_id=LongType(),
    requested_at=TimestampType(),
    service=StringType(),
    route=StringType(),
    route_value=StringType(),
    http_status=IntegerType(),
    latency_ms=LongType(),
)

WRITE_ATTEMPT_SCHEMA = columns(
    attempt_id=LongType(),
    batch_id=LongType(),
    attempted_at=TimestampType(),
    ok=BooleanType(),
    error_text=StringType(),
)
