"""Readers for the input tables, each stored as `<name>.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from callmeter import schema

SCHEMAS = {
    "agent_events": schema.HISTORY_SCHEMA,
    "topic_messages": schema.MESSAGE_SCHEMA,
    "schema_versions": schema.REGISTRY_SCHEMA,
    "producer_records": schema.PRODUCER_RECORD_SCHEMA,
    "offset_commits": schema.OFFSET_COMMIT_SCHEMA,
    "api_requests": schema.API_REQUEST_SCHEMA,
    "write_attempts": schema.WRITE_ATTEMPT_SCHEMA,
    "incident_events": schema.TIMESTAMPED_EVENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event history: the ten event fields, `event_timestamp` and batch metadata."""
    return read_table(spark, data_dir, "agent_events")
