"""Mergeable, bounded-size sketches for non-additive metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import sum_columns
from callmeter.functions.utc import HOUR, floor_time, utc_date

# At this size, a KLL sketch has a rank error below 0.1% with 99% confidence and uses under 100 kB.
KLL_SIZE = 4096

# 2**14 registers give a standard error of 0.8% on distinct counts.
HLL_LOG_REGISTERS = 14

# Maps each approximate distinct count column to its source event field.
DISTINCT_COUNTS = {"agents": "agent_id", "tasks": "task_id", "traces": "trace_id"}

TOP_AGENT_COUNT = 20
AGENT_HASH_BUCKETS = 30

# Tracking this many agents takes 8,192 counters, with an error under 0.05% of the events seen.
MAX_TRACKED_AGENTS = 6000


def _aggregate_by_hour_and_model(events: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        events.groupBy(floor_time("event_timestamp", HOUR).alias("event_hour"), "model")
        .agg(F.count("*").alias("event_count"), *aggregates)
        .withColumn("event_date", utc_date("event_hour"))
    )


def latency_sketch() -> Column:
    """Return an aggregate expression that builds a KLL quantile sketch of `latency_ms`."""
    return F.kll_sketch_agg_bigint("latency_ms", KLL_SIZE).alias("latency_sketch")


def latency_sketch_merge_agg() -> Column:
    """Return an aggregate expression that merges `latency_sketch` values into one sketch."""
    return F.kll_merge_agg_bigint("latency_sketch", KLL_SIZE).alias("latency_sketch")


def estimate_latency_percentiles(percentiles: Mapping[str, float]) -> dict[str, Column]:
    """Estimate the named percentiles from `latency_sketch`. Each is an observed latency value."""
    return {
        name: F.kll_sketch_get_quantile_bigint("latency_sketch", F.lit(fraction)).cast(
            "double"
        )
        for name, fraction in percentiles.items()
    }


def build_hourly_latency_sketches(events: DataFrame) -> DataFrame:
    """Build one latency sketch per hour and model."""
    return _aggregate_by_hour_and_model(events, latency_sketch())


def estimate_latency_from_sketches(
    sketches: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Merge hourly sketches by `keys` and estimate latency percentiles."""
    merged = sketches.groupBy(*keys).agg(
        *sum_columns("event_count"), latency_sketch_merge_agg()
    )
    return merged.withColumns(estimate_latency_percentiles(percentiles)).drop(
        "latency_sketch"
    )


def build_hourly_distinct_sketches(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct agents, tasks and traces per hour and model."""

    def build_sketch(field: str) -> Column:
        # Hash values first, because the sketch ignores empty strings.
        hashed = F.when(F.col(field).isNotNull(), F.xxhash64(field))
        return F.hll_sketch_agg(hashed, HLL_LOG_REGISTERS)

    aggregates = (
        build_sketch(field).alias(name) for name, field in DISTINCT_COUNTS.items()
    )
    return _aggregate_by_hour_and_model(events, *aggregates)


def estimate_distinct_from_sketches(
    sketches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge hourly sketches by `keys` and estimate distinct agent, task and trace counts."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNTS
    )
    return sketches.groupBy(*keys).agg(*sum_columns("event_count"), *estimates)


def estimate_top_agents(events: DataFrame) -> DataFrame:
    """Estimate each day's top agents by event count, in one scan and with bounded memory.

    Agents are hashed into slightly more buckets than `TOP_AGENT_COUNT`, each with a frequent-items
    sketch. A sketch returns no items when no agent's count exceeds its error bound, so each bucket
    also emits a fallback agent to fill the ranking. In that case, the fallback's true count is also
    within the error bound.
    """
    bucket = F.pmod(F.xxhash64("agent_id"), F.lit(AGENT_HASH_BUCKETS))
    top_k = F.expr(f"approx_top_k(agent_id, {TOP_AGENT_COUNT}, {MAX_TRACKED_AGENTS})")
    fallback = F.struct(
        F.min("agent_id").alias("item"), F.lit(1).cast("long").alias("count")
    )
    day_window = Window.partitionBy("event_date")
    rank_window = day_window.orderBy(F.desc("estimated_events"), "agent_id")
    return (
        events.groupBy(utc_date("event_timestamp").alias("event_date"), bucket)
        .agg(
            F.array_append(top_k, fallback).alias("candidates"),
            F.count("*").alias("events"),
        )
        .withColumn("day_events", F.sum("events").over(day_window))
        .select("event_date", "day_events", F.inline("candidates"))
        .groupBy("event_date", F.col("item").alias("agent_id"), "day_events")
        .agg(F.max("count").alias("estimated_events"))
        .withColumn("row_no", F.row_number().over(rank_window))
        .filter(F.col("row_no") <= TOP_AGENT_COUNT)
        .select("event_date", "row_no", "agent_id", "estimated_events", "day_events")
    )
