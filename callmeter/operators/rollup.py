"""Rollups of events, aggregated by time and dimensions.

A cell is one rollup row, covering the events with the same minute and dimension values. All metrics
are additive, so rollups of disjoint events can be merged by summing.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callmeter.functions.measures import (
    METRICS,
    TOTAL_SOURCE_COLUMNS,
    WIDE_DECIMAL_TYPE,
    event_metrics,
    unweighted_mean_latency,
    weighted_mean_latency,
    sum_columns,
)
from callmeter.functions.utc import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    timestamp_literal,
    minute_of_hour,
    window_start,
)
from callmeter.schema import DIMENSIONS

COARSE_DIMENSIONS = ("model", "tool", "status")

# Dimension sets compared by `compute_reduction_ratios`.
DIMENSION_SETS = {
    "model_tool_status": COARSE_DIMENSIONS,
    "with_agent": ("agent_id", *COARSE_DIMENSIONS),
    "all_six": DIMENSIONS,
}

# Column metadata key on `minute_ts` that stores the time grain.
_GRAIN_METADATA_KEY = "grain_seconds"

# Aggregate function used to merge each measure. All other rollup columns are grouping keys.
_MERGE_AGGREGATES = {
    **dict.fromkeys(METRICS, F.sum),
    "partial_count": F.sum,
    "last_committed_at": F.max,
}


def to_partial_aggregates(
    events: DataFrame, dimensions: Sequence[str] = DIMENSIONS, grain: timedelta = MINUTE
) -> DataFrame:
    """Project each event to its own rollup row, without a shuffle.

    Reports that only sum metrics return the same result from these rows as from merged cells.
    """
    types = dict(events.dtypes)
    return events.select(
        floor_time("event_timestamp", grain).alias(
            "minute_ts", metadata={_GRAIN_METADATA_KEY: grain / SECOND}
        ),
        *dimensions,
        F.lit(1).cast("long").alias("event_count"),
        *(
            F.col(field)
            .cast(WIDE_DECIMAL_TYPE if types[field] == WIDE_DECIMAL_TYPE else "long")
            .alias(metric)
            for metric, field in TOTAL_SOURCE_COLUMNS.items()
        ),
    )


def widen_latency_type(events: DataFrame) -> DataFrame:
    """Cast `latency_ms` to a wide decimal so totals beyond 64 bits stay exact without overflow."""
    return events.withColumn("latency_ms", F.col("latency_ms").cast(WIDE_DECIMAL_TYPE))


def get_grain(schema: StructType) -> timedelta:
    """Return a rollup's time grain from its schema metadata, defaulting to one minute."""
    return (
        schema["minute_ts"].metadata.get(_GRAIN_METADATA_KEY, MINUTE / SECOND) * SECOND
    )


def get_cell_keys(rollup: DataFrame) -> list[str]:
    """Return the key columns that identify a cell."""
    return [name for name in rollup.columns if name not in _MERGE_AGGREGATES]


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per cell. The merge is associative and commutative."""
    keys = get_cell_keys(partials)
    measures = [name for name in partials.columns if name in _MERGE_AGGREGATES]
    return partials.groupBy(*keys).agg(
        *(_MERGE_AGGREGATES[name](name).alias(name) for name in measures)
    )


def roll_up(
    events: DataFrame, dimensions: Sequence[str] = DIMENSIONS, grain: timedelta = MINUTE
) -> DataFrame:
    """Aggregate events into one row per cell. `minute_ts` is the period start at any grain."""
    return merge_partials(to_partial_aggregates(events, dimensions, grain))


def filter_events_in_window(
    events: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Filter events to a trailing rollup window, using a predicate that supports pushdown."""
    return events.filter(
        F.col("event_timestamp") >= timestamp_literal(window_start(as_of, lookback))
    )


def roll_up_by_load(history: DataFrame) -> DataFrame:
    """Build a minute rollup per `batch_id`, with lineage columns for merged cells."""
    minute = floor_time("event_timestamp", MINUTE).alias("minute_ts")
    return history.groupBy("batch_id", minute, *DIMENSIONS).agg(
        *event_metrics(),
        F.lit(1).cast("long").alias("partial_count"),
        F.max("committed_at").alias("last_committed_at"),
    )


def downsample_rollup(
    rollup: DataFrame, dimensions: Sequence[str] = COARSE_DIMENSIONS
) -> DataFrame:
    """Downsample to hourly grain and fewer dimensions. `rollup_rows` counts the source cells."""
    return rollup.groupBy(
        floor_time("minute_ts", HOUR).alias("event_hour"), *dimensions
    ).agg(F.count("*").alias("rollup_rows"), *sum_columns(*METRICS))


def compute_reduction_ratios(events: DataFrame) -> DataFrame:
    """Compute rollup row counts and events per row for each grain and dimension set, in one scan.

    Rows are grouped only at hourly grain. Each group tracks its active minutes in a bitmask, and
    the number of set bits gives its row count at minute grain.
    """
    minute_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), minute_of_hour("event_timestamp")
    )
    bucketed = events.withColumns(
        {"hour": floor_time("event_timestamp", HOUR), "bit": minute_bit}
    )
    set_name = (
        F.when(F.grouping("task_id") == 0, "all_six")
        .when(F.grouping("agent_id") == 0, "with_agent")
        .otherwise("model_tool_status")
    )
    grouping_sets = [["hour", *dimensions] for dimensions in DIMENSION_SETS.values()]
    return (
        bucketed.groupingSets(grouping_sets, "hour", *DIMENSIONS)
        .agg(
            set_name.alias("dimension_set"),
            F.bit_or("bit").alias("bits"),
            F.count("*").alias("events"),
        )
        .groupBy("dimension_set")
        .agg(
            F.sum(F.bit_count("bits")).alias("minute"),
            F.count("*").alias("hour"),
            F.sum("events").alias("event_count"),
        )
        .unpivot(
            ["dimension_set", "event_count"], ["minute", "hour"], "grain", "rollup_rows"
        )
        .select(
            "grain",
            "dimension_set",
            "rollup_rows",
            "event_count",
            (F.col("event_count") / F.col("rollup_rows")).alias("events_per_row"),
        )
    )


def compare_latency_averages(rollup: DataFrame) -> DataFrame:
    """Compare each model's true mean latency with two biased, unweighted averages over cells."""
    return rollup.groupBy("model").agg(
        F.sum("event_count").alias("requests"),
        F.count("*").alias("rollup_rows"),
        weighted_mean_latency().alias("weighted_avg_ms"),
        unweighted_mean_latency().alias("mean_of_means_ms"),
        F.avg("total_latency_ms").alias("mean_of_totals_ms"),
    )
