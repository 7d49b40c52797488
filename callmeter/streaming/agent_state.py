"""Streaming per-agent state that supports out-of-order and arbitrarily late events.

A late success can fall between failures, so a running failure count is not enough. Each agent is
stored as partial states: one row for all events up to its last success, and one for each failure
timestamp since. Partial states can be merged in any order, so a batch only appends rows for its own
agents, and they are aggregated to one row per agent on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from callmeter.functions.measures import (
    value_at_max_rank,
    is_success,
    sum_where,
    sum_columns,
)
from callmeter.operators.joins import null_safe_join
from callmeter.schema import columns
from callmeter.session import cached
from callmeter.sources.registry import Registry
from callmeter.sources.store import JobStep, TableStore
from callmeter.streaming.runner import PROCESSING_TIME_TRIGGER, Trigger, start

# Tiered compaction: this many table pieces in one generation are merged into one in the next. Each
# row is rewritten only O(log n) times, and the oldest, largest pieces are rarely rewritten.
FOLD_PIECES = 16

_PARTS = columns(
    agent_id=StringType(),
    event_count=LongType(),
    last_event_at=TimestampType(),
    last_status=StringType(),
    last_success_at=TimestampType(),
    generation=IntegerType(),
)


def track_state(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    registry: Registry | None = None,
) -> StreamingQuery:
    """Maintain the table read by `read_agent_states` from events, or messages with a `registry`."""
    table = TableStore(stream.sparkSession, target).create(
        _PARTS, ["generation"], ["agent_id"]
    )

    def append_and_compact(events: DataFrame, step: JobStep) -> None:
        with cached(_to_partial_states(events)) as partial_states:
            table.append(
                _merge_partial_states(partial_states).withColumn(
                    "generation", F.lit(0)
                ),
                step,
            )
        generation = 0
        while len(pieces := table.pieces([str(generation)])) >= FOLD_PIECES:
            generation += 1
            compacted = _merge_partial_states(table.read(pieces))
            table.replace(pieces, compacted.withColumn("generation", F.lit(generation)))

    return start(stream, append_and_compact, [table], checkpoint, trigger, registry)


def read_agent_states(spark: SparkSession, target: str) -> DataFrame:
    """Return each agent's last event time, last status and failure count since its last success."""
    failure_count = sum_where(F.col("failed_at").isNotNull(), "event_count")
    by_agent = _with_failed_at(TableStore(spark, target).read()).groupBy("agent_id")
    return by_agent.agg(
        *_state_aggregates(), failure_count.alias("failures_since_success")
    )


def _to_partial_states(events: DataFrame) -> DataFrame:
    return events.select(
        "agent_id",
        F.lit(1).cast("long").alias("event_count"),
        F.col("event_timestamp").alias("last_event_at"),
        F.col("status").alias("last_status"),
        F.when(is_success(), F.col("event_timestamp")).alias("last_success_at"),
    )


def _with_failed_at(partial_states: DataFrame) -> DataFrame:
    """Add `failed_at`: the row's event time if its agent has not succeeded since, otherwise null."""
    last_successes = partial_states.groupBy("agent_id").agg(
        F.max("last_success_at").alias("success")
    )
    is_unresolved_failure = F.col("success").isNull() | (
        F.col("last_event_at") > F.col("success")
    )
    joined = null_safe_join(partial_states, last_successes, ["agent_id"])
    return joined.withColumn(
        "failed_at", F.when(is_unresolved_failure, F.col("last_event_at"))
    )


def _merge_partial_states(partial_states: DataFrame) -> DataFrame:
    return (
        _with_failed_at(partial_states)
        .groupBy("agent_id", "failed_at")
        .agg(*_state_aggregates())
    )


def _state_aggregates() -> list[Column]:
    return [
        *sum_columns("event_count"),
        F.max("last_event_at").alias("last_event_at"),
        value_at_max_rank("last_status", F.unix_micros("last_event_at")).alias(
            "last_status"
        ),
        F.max("last_success_at").alias("last_success_at"),
    ]
