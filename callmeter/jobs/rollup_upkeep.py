"""Incrementally refresh stored aggregates from new loads of the history table."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions.measures import METRICS, event_metrics, sum_columns
from callmeter.functions.utc import (
    DAY,
    EPOCH,
    HOUR,
    timestamp_literal,
    period_number,
    utc_date,
)
from callmeter.operators.history import is_committed_as_of
from callmeter.operators.rollup import roll_up
from callmeter.operators.spans import (
    compute_covering_ranges,
    in_ranges,
    compute_time_ranges,
)
from callmeter.session import collect_bounded, discard, materialize
from callmeter.sources.rollup_table import RollupTable, hour_partition_value, with_hour
from callmeter.sources.store import JobStep, TableStore

_LAST_COMMIT_KEY = "committed_through"


def rebuild_hours(
    table: RollupTable,
    history: DataFrame,
    loaded_after: datetime,
    grain: timedelta | None = None,
) -> list[str]:
    """Recompute hourly partitions with events loaded after `loaded_after`; return those hours.

    Each partition is rebuilt from all its events at the rollup's grain, so rebuilds are idempotent.
    Files in other partitions are untouched. New loads are found using `committed_at` statistics;
    on a history table, the rebuild itself reads only the dates containing the affected hours.
    """
    grain = grain or table.grain
    if HOUR % grain:
        raise ValueError(
            "the grain must divide an hour, so that no cell spans two chunks"
        )
    table.require_grain(grain)
    hour = period_number("event_timestamp", HOUR).alias("hour_number")
    affected_hours = materialize(
        history.filter(~is_committed_as_of(loaded_after)).select(hour).distinct()
    )
    hour_numbers = collect_bounded(affected_hours)
    partitions = [
        hour_partition_value(EPOCH + number * HOUR) for number in hour_numbers
    ]
    if partitions:
        candidates = history.filter(
            in_ranges("event_timestamp", compute_time_ranges(hour_numbers, HOUR))
        )
        if "event_date" in history.columns:
            day_ranges = compute_covering_ranges(
                {number // (DAY // HOUR) for number in hour_numbers}
            )
            date_ranges = (
                [F.date_from_unix_date(F.lit(day)) for day in bounds]
                for bounds in day_ranges
            )
            candidates = candidates.filter(in_ranges("event_date", date_ranges))
        events = candidates.select("*", hour).join(
            affected_hours, "hour_number", "left_semi"
        )
        table.replace(
            table.pieces(partitions),
            with_hour(roll_up(events, table.dimensions, grain)),
        )
    discard(affected_hours)
    return partitions


def upsert_daily_totals(
    history: DataFrame, target_path: str, through: date | None = None
) -> TableStore:
    """Upsert new loads into the per-agent daily totals table, one commit day at a time.

    The table stores the last applied commit as a high watermark, and only later loads are read, in
    a single scan. A day can therefore be applied across several runs and still count as one upsert.
    Each upsert rewrites only the affected event dates. `through` is the last commit day to apply.
    """
    schema_template = _compute_daily_increments(history).drop("last_commit")
    table = TableStore(history.sparkSession, target_path).create(
        schema_template.schema, ["event_date"]
    )
    if (watermark := table.marks.get(_LAST_COMMIT_KEY)) is not None:
        history = history.filter(
            F.col("committed_at") > F.timestamp_micros(F.lit(watermark))
        )
    if through:
        history = history.filter(F.col("committed_at") < _end_of_day(through))

    increments = materialize(
        _compute_daily_increments(history), partition_by="updated_on"
    )
    affected_dates = F.collect_set(F.col("event_date").cast("string"))
    commit_days = increments.groupBy("updated_on").agg(
        F.max("last_commit"), affected_dates
    )
    for commit_day, last_commit, event_days in collect_bounded(
        commit_days.select(F.struct("*"))
    ):
        pieces = table.pieces(event_days)
        updates = increments.filter(F.col("updated_on") == commit_day).drop(
            "last_commit"
        )
        totals = _merge_totals(table.read(pieces).unionByName(updates))
        table.replace(pieces, totals, JobStep(_LAST_COMMIT_KEY, last_commit))
    discard(increments)
    return table


def _end_of_day(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time(), UTC) + DAY)


def _compute_daily_increments(history: DataFrame) -> DataFrame:
    """Aggregate metric increments by event date, commit date and agent."""
    date_columns = {
        "event_date": utc_date("event_timestamp"),
        "updated_on": utc_date("committed_at"),
    }
    by_day = history.withColumns(date_columns).groupBy(*date_columns, "agent_id")
    last_commit = F.unix_micros(F.max("committed_at")).alias("last_commit")
    return by_day.agg(*event_metrics(), last_commit).select(
        "event_date",
        "agent_id",
        *METRICS,
        F.col("updated_on").alias("inserted_on"),
        "updated_on",
        F.lit(1).cast("long").alias("upsert_count"),
        "last_commit",
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    """Merge the stored total and increment for each agent and event date; either may be absent."""
    is_new_day = F.max("updated_on") > F.min("updated_on")
    return totals.groupBy("event_date", "agent_id").agg(
        *sum_columns(*METRICS),
        (F.max("upsert_count") + is_new_day.cast("long")).alias("upsert_count"),
        F.min("inserted_on").alias("inserted_on"),
        F.max("updated_on").alias("updated_on"),
    )
