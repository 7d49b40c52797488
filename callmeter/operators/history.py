"""Queries over the history table and its versions.

A load is the set of rows sharing a `batch_id`; its commit time is their latest `committed_at`. The
table is append-only, so each load defines a version containing that load and all earlier ones.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions.measures import event_metrics, is_failure
from callmeter.functions.utc import HOUR, floor_time, timestamp_literal, utc_date
from callmeter.operators.ordered import (
    sort_and_number_rows,
    with_previous_values,
    with_running_aggregates,
)
from callmeter.schema import EVENT_FIELDS
from callmeter.session import materialize

EVENT_COLUMNS = (*EVENT_FIELDS, "event_timestamp")
DEFAULT_ROW_LIMIT = 20


def preview_events(history: DataFrame, limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Return up to `limit` arbitrary events as a preview."""
    return history.select(*EVENT_COLUMNS).limit(limit)


def get_latest_events(history: DataFrame, limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Return the latest events, breaking ties by `task_id` and then by the remaining fields."""
    tiebreakers = ["task_id", *(name for name in EVENT_FIELDS if name != "task_id")]
    order = [F.desc("event_timestamp"), *map(F.asc_nulls_last, tiebreakers)]
    latest_events = history.select(*EVENT_COLUMNS).orderBy(*order).limit(limit)
    return sort_and_number_rows(latest_events, *order).select("row_no", *EVENT_COLUMNS)


def is_committed_as_of(as_of: datetime) -> Column:
    """Return whether a row was committed at or before `as_of`."""
    return F.col("committed_at") <= timestamp_literal(as_of)


def as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the table snapshot at `as_of`, based on commit time rather than event time."""
    return history.filter(is_committed_as_of(as_of))


def aggregate_agent_daily_totals(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate event counts and totals per agent and day."""
    day = utc_date("event_timestamp").alias("event_date")
    return events.groupBy(day, "agent_id", *extra_keys).agg(*event_metrics())


def summarize_loads(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per load with its commit time, `added_rows` and any extra aggregates."""
    return history.groupBy("batch_id").agg(
        F.max("committed_at").alias("committed_at"),
        F.count("*").alias("added_rows"),
        *extra_aggs,
    )


def _batch_id_block() -> Column:
    return F.shiftright("batch_id", 12)


def list_versions(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the output of `summarize_loads` with the cumulative `total_rows` after each load."""
    per_load = materialize(summarize_loads(history, *extra_aggs))
    return with_running_aggregates(
        per_load, [], "batch_id", _batch_id_block(), total_rows=(F.sum, "added_rows")
    )


def build_load_history(history: DataFrame) -> DataFrame:
    """List each version with its parent, row counts and number of distinct event dates loaded."""
    days_touched = F.count_distinct(utc_date("event_timestamp")).alias("days_touched")
    return with_previous_values(
        list_versions(history, days_touched), [], ["batch_id"], _batch_id_block()
    ).select(
        "batch_id",
        "committed_at",
        F.col("previous_batch_id").alias("parent_batch_id"),
        "added_rows",
        "total_rows",
        "days_touched",
    )


def build_expired_load_mapping(history: DataFrame, older_than: datetime) -> DataFrame:
    """Map each load older than the cutoff to a `new_batch_id` and `new_committed_at`.

    The new values come from the first retained load. The latest load is retained regardless of age.
    """
    per_load = materialize(summarize_loads(history))
    load = F.struct("batch_id", F.unix_micros("committed_at").alias("micros"))
    is_before_cutoff = F.col("committed_at") < timestamp_literal(older_than)
    first_recent_load, latest_load = per_load.agg(
        F.min(F.when(~is_before_cutoff, load)), F.max(load)
    ).first()
    retained_id, retained_micros = first_recent_load or latest_load or (None, None)
    return per_load.filter(
        is_before_cutoff
        & (F.col("batch_id") < F.lit(latest_load and latest_load.batch_id))
    ).select(
        "batch_id",
        F.lit(retained_id).cast("long").alias("new_batch_id"),
        F.timestamp_micros(F.lit(retained_micros).cast("long")).alias(
            "new_committed_at"
        ),
    )


def reassign_expired_loads(history: DataFrame, load_mapping: DataFrame) -> DataFrame:
    """Apply the batch IDs and commit times from `build_expired_load_mapping` to expired loads."""
    updates = {
        name: F.coalesce(f"new_{name}", name) for name in ("batch_id", "committed_at")
    }
    return (
        history.join(load_mapping, "batch_id", "left")
        .withColumns(updates)
        .select(history.columns)
    )


def find_restated_hours(history: DataFrame, reported_at: datetime) -> DataFrame:
    """Find the hourly model counts before `reported_at` that were changed by later loads."""
    was_reported = is_committed_as_of(reported_at)
    return (
        history.filter(F.col("event_timestamp") < timestamp_literal(reported_at))
        .groupBy(floor_time("event_timestamp", HOUR).alias("event_hour"), "model")
        .agg(
            F.count_if(was_reported).alias("events_before"),
            F.count("*").alias("events_after"),
            F.count_if(was_reported & is_failure()).alias("errors_before"),
            F.count_if(is_failure()).alias("errors_after"),
        )
        .filter(F.col("events_before") != F.col("events_after"))
    )
