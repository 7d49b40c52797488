"""Route topic messages to an events table or a dead-letter table that keeps their raw bytes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from callmeter.functions.utc import utc_date
from callmeter.operators.messages import get_dead_letters, get_decoded_events
from callmeter.schema import DEAD_LETTER_SCHEMA, EVENT_SCHEMA
from callmeter.session import cached
from callmeter.sources.store import JobStep, TableStore


def get_events_with_date(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded events with the `event_date` partition column."""
    return get_decoded_events(decoded_df).withColumn(
        "event_date", utc_date("event_timestamp")
    )


class DeadLetterRouter:
    """Routes each message to `events` or `letters`, with additive schema evolution for `events`."""

    def __init__(self, spark: SparkSession, events: str, letters: str):
        initial_schema = StructType(
            [*EVENT_SCHEMA, StructField("event_date", DateType())]
        )
        self.events = TableStore(spark, events).create(
            initial_schema, partition_by=["event_date"]
        )
        self.letters = TableStore(spark, letters).create(DEAD_LETTER_SCHEMA)

    def add(self, decoded_df: DataFrame, step: JobStep | None = None) -> None:
        """Route the output of `decode` to the tables, skipping any that already applied `step`."""
        with cached(decoded_df):
            events = get_events_with_date(decoded_df)
            self.events.add_columns(events.schema)
            # Skip the shuffle: messages are roughly time-ordered, so each task writes few dates.
            self.events.append(events, step, rebalance=False)
            dead_letters = get_dead_letters(decoded_df)
            if not dead_letters.isEmpty():
                self.letters.append(dead_letters.hint("rebalance"), step)
