"""Sessionization of agent events. More than 30 minutes of inactivity starts a new session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import event_tokens, is_failure, sum_columns
from callmeter.functions.utc import MINUTE, period_number, shift_timestamp

SESSION_GAP = 30 * MINUTE


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one partial session per agent and 30-minute tumbling window.

    No gap within a window can exceed `SESSION_GAP`. This leaves at most 48 rows per agent per day
    to sort, regardless of event volume.
    """
    return (
        events.groupBy(
            "agent_id", period_number("event_timestamp", SESSION_GAP).alias("slot")
        )
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.count_if(is_failure()).alias("failures"),
            F.sum(event_tokens()).alias("total_tokens"),
        )
        .drop("slot")
    )


def with_session_number(partials: DataFrame) -> DataFrame:
    """Add a `session` number shared by an agent's partials that overlap or are within the gap."""
    agent_window = Window.partitionBy("agent_id").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        agent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn(
            "after_pause",
            F.col("started_at") > shift_timestamp(previous_end, SESSION_GAP),
        )
        .withColumn("session", F.count_if("after_pause").over(agent_window))
        .drop("after_pause")
    )


def merge_sessions(numbered_partials: DataFrame) -> DataFrame:
    """Merge numbered partial sessions into one row per session."""
    return (
        numbered_partials.groupBy("agent_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns("event_count", "failures", "total_tokens"),
        )
        .drop("session")
    )
