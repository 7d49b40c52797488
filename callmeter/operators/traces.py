"""Traces and tasks, put together from their events. None of them needs to fit in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import (
    value_at_max_rank,
    value_at_min_rank,
    event_tokens,
    is_failure,
    is_success,
)
from callmeter.operators.ordered import with_previous_values
from callmeter.schema import EVENT_FIELDS

# What a misconfigured agent sends in place of a trace id.
INVALID_TRACE_ID = "0" * 32

# Long traces and tasks are handled in spans of 2**16 milliseconds, about a minute.
_SPAN_BITS = 16


def filter_traced_events(events: DataFrame) -> DataFrame:
    """The events that belong to a real trace."""
    return events.filter(F.col("trace_id") != INVALID_TRACE_ID)


def summarize_traces(events: DataFrame) -> DataFrame:
    """Each trace's size, duration, agents, failures and ending. A resent event counts once."""
    return (
        filter_traced_events(events)
        .select(*EVENT_FIELDS)
        .distinct()
        .groupBy("trace_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("task_id").alias("tasks"),
            F.count_distinct("agent_id").alias("agents"),
            F.count_if(is_failure()).alias("failures"),
            (F.max("event_time") - F.min("event_time")).alias("span_ms"),
            F.sum(event_tokens()).alias("total_tokens"),
            value_at_min_rank("agent_id", "event_time").alias("first_agent"),
            value_at_max_rank("status", "event_time").alias("last_status"),
        )
    )


def count_handoffs(events: DataFrame) -> DataFrame:
    """How often work passed from a `sender` to a different `receiver`, as neighbours in a trace."""
    steps = (
        filter_traced_events(events)
        .select("trace_id", "event_time", "agent_id")
        .distinct()
    )
    span = F.shiftright("event_time", _SPAN_BITS)
    return (
        with_previous_values(steps, ["trace_id"], ["event_time", "agent_id"], span)
        .select(
            F.col("previous_agent_id").alias("sender"),
            F.col("agent_id").alias("receiver"),
        )
        .filter(F.col("sender") != F.col("receiver"))
        .groupBy("sender", "receiver")
        .agg(F.count("*").alias("handoffs"))
    )


def summarize_task_retries(events: DataFrame) -> DataFrame:
    """Per agent, how many tasks failed, were tried again and recovered, and how fast.

    A task is the events that share agent, task id and trace id. It is first cut into spans of about
    a minute, which have 65,536 distinct times at most. Of a span's successes only two can be the
    task's recovery: the first, and the first after the span's own first failure.
    """
    task = ["agent_id", "task_id", "trace_id"]
    time = F.col("event_time")
    failed_at = F.col("failed_at")
    next_success = F.array_min(
        F.filter("successes", lambda success: success > failed_at)
    )
    spans = (
        events.groupBy(*task, F.shiftright(time, _SPAN_BITS))
        .agg(
            F.min(F.when(is_failure(), time)).alias("failed_at"),
            F.max(time).alias("last_at"),
            F.collect_set(F.when(is_success(), time)).alias("successes"),
        )
        .withColumn("successes", F.array(F.array_min("successes"), next_success))
    )
    tasks = (
        spans.withColumn("failed_at", F.min(failed_at).over(Window.partitionBy(*task)))
        .groupBy(*task, "failed_at")
        .agg(
            F.max("last_at").alias("last_at"), F.min(next_success).alias("recovered_at")
        )
    )
    return tasks.groupBy("agent_id").agg(
        F.count("*").alias("tasks"),
        F.count(failed_at).alias("failed_tasks"),
        F.count_if(F.col("last_at") > failed_at).alias("retried_tasks"),
        F.count("recovered_at").alias("recovered_tasks"),
        F.avg(F.col("recovered_at") - failed_at).alias("avg_recovery_ms"),
    )


def find_task_id_collisions(events: DataFrame) -> DataFrame:
    """The task ids that several agents or several traces use."""
    return (
        events.groupBy("task_id")
        .agg(
            F.count_distinct("agent_id").alias("agents"),
            F.count_distinct("trace_id").alias("traces"),
            F.count("*").alias("event_count"),
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
        )
        .filter((F.col("agents") > 1) | (F.col("traces") > 1))
    )
