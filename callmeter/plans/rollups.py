"""Queries that build, merge and refresh rollups and summaries from the history table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.functions.measures import METRICS, sum_columns_exact, zero_if_null
from callmeter.functions.utc import HOUR, floor_time, period_number
from callmeter.jobs.rollup_upkeep import rebuild_hours, upsert_daily_totals
from callmeter.operators import history, rollup, sketches
from callmeter.operators.percentiles import MEDIAN_AND_TAIL_PERCENTILES
from callmeter.plans import shared_sql
from callmeter.plans.defaults import TIME_TRAVEL_AS_OF
from callmeter.plans.shared_sql import CELL_COUNT, EVENT_METRICS, DIMENSIONS_SQL
from callmeter.schema import DIMENSIONS
from callmeter.session import materialize, new_work_dir
from callmeter.sources.rollup_table import RollupTable, write_rollup
from callmeter.sources.serving import replace_table
from callmeter.sources.tables import read_events


def minute_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the full history by minute, write it in hourly partitions and read it back."""
    cells = rollup.roll_up(read_events(spark, data_dir))
    return write_rollup(cells, output or new_work_dir(spark, "rollup")).cells()


MINUTE_ROLLUP_SQL = f"""WITH {shared_sql.cells()}
SELECT * EXCLUDE (cell_mean), date_trunc('hour', minute_ts) AS event_hour FROM cells"""


def merge_late_rollups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a partial rollup per load, then merge the partials into one row per cell."""
    output = output or new_work_dir(spark, "merged-rollup")
    load_rollups = rollup.roll_up_by_load(read_events(spark, data_dir))
    partials = replace_table(load_rollups, f"{output}/partials")
    merged = write_rollup(
        rollup.merge_partials(partials.drop("batch_id")), f"{output}/rollup"
    )
    return merged.cells().drop("event_hour")


MERGE_LATE_ROLLUPS_SQL = f"""
SELECT date_trunc('minute', event_timestamp) AS minute_ts, {DIMENSIONS_SQL}, {EVENT_METRICS},
       count(DISTINCT batch_id) AS partial_count, max(committed_at) AS last_committed_at
FROM agent_events GROUP BY ALL"""


def consolidate_rollup(
    spark: SparkSession, data_dir: str, piece_hours: int = 6
) -> DataFrame:
    """Write a partial rollup per commit period, compact each hour and report before/after stats."""
    period = period_number("committed_at", piece_hours * HOUR).cast("string")
    events = rollup.widen_latency_type(read_events(spark, data_dir)).withColumn(
        "piece", period
    )
    partials = rollup.roll_up(events, [*DIMENSIONS, "piece"])
    table = RollupTable(spark, new_work_dir(spark, "rollup")).declare(
        partials.drop("piece").schema
    )
    table.add(partials)

    def compute_hourly_stats(suffix: str, *extra_aggs: Column) -> DataFrame:
        hour = floor_time("minute_ts", HOUR).alias("event_hour")
        by_hour = table.read(with_piece=True).groupBy(hour)
        row_count = F.count("*").alias(f"rows_{suffix}")
        return by_hour.agg(
            F.count_distinct("piece").alias(f"pieces_{suffix}"), row_count, *extra_aggs
        )

    stats_before = materialize(compute_hourly_stats("before"))
    table.consolidate()
    return stats_before.join(
        compute_hourly_stats("after", *sum_columns_exact(*METRICS)), "event_hour"
    )


CONSOLIDATE_ROLLUP_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS event_hour, count(DISTINCT piece) AS pieces_before,
       count(DISTINCT (piece, date_trunc('minute', event_timestamp), {DIMENSIONS_SQL}))
           AS rows_before,
       1::BIGINT AS pieces_after, {CELL_COUNT} AS rows_after, count(*) AS event_count,
       try_cast(sum(latency_ms) AS BIGINT) AS total_latency_ms,
       sum(input_tokens)::BIGINT AS total_input_tokens,
       sum(output_tokens)::BIGINT AS total_output_tokens
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, committed_at) AS piece FROM agent_events)
GROUP BY event_hour"""


def coarsen_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample the minute rollup to hourly by model, tool and status; save it for reporting."""
    hourly_rollup = rollup.downsample_rollup(
        rollup.roll_up(read_events(spark, data_dir))
    )
    return replace_table(hourly_rollup, output or new_work_dir(spark, "hourly-rollup"))


COARSEN_ROLLUP_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS event_hour, model, tool, status,
       {CELL_COUNT} AS rollup_rows, {EVENT_METRICS}
FROM agent_events GROUP BY ALL"""


def rebuild_rollup_hours(
    spark: SparkSession, data_dir: str, stale_since: datetime = TIME_TRAVEL_AS_OF
) -> DataFrame:
    """Write the rollup as of `stale_since`, rebuild hours with newer loads and report changes."""
    events = read_events(spark, data_dir)
    stale_rollup = rollup.roll_up(history.as_of(events, stale_since))
    table = write_rollup(stale_rollup, new_work_dir(spark, "rollup"))
    by_hour = table.cells().groupBy("event_hour")
    counts_before = materialize(
        by_hour.agg(F.sum("event_count").alias("events_before"))
    )
    rebuild_hours(table, events, loaded_after=stale_since)

    action = (
        F.when(F.col("events_before").isNull(), "added")
        .when(F.col("events_before") == F.col("event_count"), "kept")
        .otherwise("replaced")
    )
    return (
        rollup.downsample_rollup(table.cells(), dimensions=[])
        .join(counts_before, "event_hour", "left")
        .withColumns(
            {"chunk_action": action, "events_before": zero_if_null("events_before")}
        )
        .select("event_hour", "chunk_action", "events_before", "rollup_rows", *METRICS)
    )


REBUILD_ROLLUP_HOURS_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS event_hour,
       CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'replaced' ELSE 'added' END
           AS chunk_action,
       count(*) FILTER (early) AS events_before, {CELL_COUNT} AS rollup_rows, {EVENT_METRICS}
FROM (SELECT *, committed_at <= TIMESTAMPTZ '{TIME_TRAVEL_AS_OF}' AS early FROM agent_events)
GROUP BY event_hour"""


def upsert_agent_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily totals per agent incrementally, with one upsert per load date."""
    output_path = output or new_work_dir(spark, "daily-totals")
    return upsert_daily_totals(read_events(spark, data_dir), output_path).read()


UPSERT_AGENT_DAILY_TOTALS_SQL = f"""
SELECT event_timestamp::DATE AS event_date, agent_id, {EVENT_METRICS},
       min(committed_at)::DATE AS inserted_on, max(committed_at)::DATE AS updated_on,
       count(DISTINCT committed_at::DATE) AS upsert_count
FROM agent_events GROUP BY ALL"""


def rollup_ratio_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduction ratio (events per rollup row) for each time grain and dimension set."""
    return rollup.compute_reduction_ratios(read_events(spark, data_dir))


ROLLUP_RATIO_BY_DIMENSIONS_SQL = " UNION ALL ".join(
    f"""
SELECT '{grain}' AS grain, '{name}' AS dimension_set,
       count(DISTINCT (date_trunc('{grain}', event_timestamp), {", ".join(columns)}))
           AS rollup_rows,
       count(*) AS event_count, event_count / rollup_rows AS events_per_row
FROM agent_events HAVING count(*) > 0"""
    for grain in ("minute", "hour")
    for name, columns in rollup.DIMENSION_SETS.items()
)


def compare_latency_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two services' unweighted cell averages with each model's true mean latency."""
    return rollup.compare_latency_averages(rollup.roll_up(read_events(spark, data_dir)))


COMPARE_LATENCY_AVERAGES_SQL = f"""WITH {shared_sql.cells()}
SELECT model, sum(event_count)::BIGINT AS requests, count(*) AS rollup_rows,
       sum(total_latency_ms) / requests AS weighted_avg_ms, avg(cell_mean) AS mean_of_means_ms,
       avg(total_latency_ms) AS mean_of_totals_ms
FROM cells GROUP BY model"""


def approx_latency_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate latency percentiles per model using only stored hourly sketches."""
    hourly_sketches = sketches.build_hourly_latency_sketches(
        read_events(spark, data_dir)
    )
    stored_sketches = replace_table(
        hourly_sketches, output or new_work_dir(spark, "latency-sketches")
    )
    return sketches.estimate_latency_from_sketches(
        stored_sketches, ["model"], MEDIAN_AND_TAIL_PERCENTILES
    )


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct agents, tasks and traces per day and model from stored hourly sketches."""
    hourly_sketches = sketches.build_hourly_distinct_sketches(
        read_events(spark, data_dir)
    )
    stored_sketches = replace_table(
        hourly_sketches, output or new_work_dir(spark, "distinct-sketches")
    )
    return sketches.estimate_distinct_from_sketches(
        stored_sketches, ["event_date", "model"]
    )


def approx_busiest_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's top 20 agents by event count using fixed-size sketches."""
    return sketches.estimate_top_agents(read_events(spark, data_dir))
