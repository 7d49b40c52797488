"""Shared query inputs, derived from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from callmeter.operators.messages import decode, get_decoded_events
from callmeter.sources.registry import EventSchema, read_schemas
from callmeter.sources.tables import read_table, table_path


def read_topic_schemas(spark: SparkSession, data_dir: str) -> list[EventSchema]:
    """Read the topic's registered schemas, oldest first."""
    return read_schemas(spark, table_path(data_dir, "schema_versions"))


def read_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successfully decoded topic events, with their partition and offset."""
    messages = read_table(spark, data_dir, "topic_messages")
    return get_decoded_events(decode(messages, read_topic_schemas(spark, data_dir)))
