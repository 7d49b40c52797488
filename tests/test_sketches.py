"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from callmeter.operators import sketches
from callmeter.operators.percentiles import (
    MEDIAN_AND_TAIL_PERCENTILES,
    TAIL_PERCENTILES,
)
from callmeter.plans import rollups, streams
from tests.builders import event, make_df
from tests.compare import (
    assert_same_rows,
    group_by_key,
    truncate_to_hour,
    collect_rows,
    read_table_rows,
)


def assert_near_percentile(
    estimate: float, sorted_values: list[int], quantile: float
) -> None:
    """Assert that the rank error is at most 0.5 percentage points. The values must be sorted."""
    lower_bound, upper_bound = (
        sorted_values[math.ceil(len(sorted_values) * (quantile + error)) - 1]
        for error in (-0.005, 0.005)
    )
    assert lower_bound <= estimate <= upper_bound


def assert_near_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def generate_events(spark, num_events: int, **columns):
    """Generate events within a single day, with columns derived from `id`."""
    default_columns = {
        "event_timestamp": F.timestamp_seconds(F.col("id") % 86_400),
        "model": F.lit("m"),
    }
    return spark.range(num_events, numPartitions=4).withColumns(
        {**default_columns, **columns}
    )


def assert_near_percentiles(
    estimated_rows: list[tuple], groups: dict, quantiles: dict
) -> None:
    """Assert that each row has a group key, its exact count and a close estimate per quantile."""
    expected_counts = [(*key, len(rows)) for key, rows in groups.items()]
    assert_same_rows(
        [row[: -len(quantiles)] for row in estimated_rows], expected_counts
    )
    for row in estimated_rows:
        latencies = sorted(
            source_row.latency_ms for source_row in groups[row[: -len(quantiles) - 1]]
        )
        for estimate, quantile in zip(row[-len(quantiles) :], quantiles.values()):
            assert_near_percentile(estimate, latencies, quantile)


def test_approx_latency_rollup_is_within_error_bounds(spark, any_dir):
    events_by_model = group_by_key(read_table_rows(any_dir), lambda row: (row.model,))
    estimated_rows = collect_rows(rollups.approx_latency_rollup(spark, any_dir))
    assert_near_percentiles(
        estimated_rows, events_by_model, MEDIAN_AND_TAIL_PERCENTILES
    )


def test_latency_sketches_stay_compact_and_accurate_beyond_capacity(spark):
    num_events = 1_000_000
    sketches_df = sketches.build_hourly_latency_sketches(
        generate_events(spark, num_events, latency_ms=F.col("id") * 2**20 - 5)
    )
    assert sketches_df.agg(F.max(F.length("latency_sketch"))).first()[0] < 100_000
    ((_, *estimates),) = collect_rows(
        sketches.estimate_latency_from_sketches(
            sketches_df, [], MEDIAN_AND_TAIL_PERCENTILES
        )
    )
    for estimate, quantile in zip(
        estimates, MEDIAN_AND_TAIL_PERCENTILES.values(), strict=True
    ):
        assert_near_percentile(
            estimate, range(-5, num_events * 2**20 - 5, 2**20), quantile
        )


def test_streaming_api_latency_is_within_error_bounds(spark, any_dir):
    timed_requests = {
        row
        for row in read_table_rows(any_dir, "api_requests")
        if row.latency_ms is not None
    }
    groups = group_by_key(
        timed_requests, lambda row: (truncate_to_hour(row.requested_at), row.service)
    )
    assert_near_percentiles(
        collect_rows(streams.approx_api_latency_stream(spark, any_dir)),
        groups,
        TAIL_PERCENTILES,
    )


def test_approx_distinct_rollup_is_within_error_bounds(spark, any_dir):
    groups = group_by_key(
        read_table_rows(any_dir), lambda row: (row.event_timestamp.date(), row.model)
    )
    estimated_rows = collect_rows(rollups.approx_distinct_rollup(spark, any_dir))
    expected_counts = [(*key, len(rows)) for key, rows in groups.items()]
    assert_same_rows([row[:3] for row in estimated_rows], expected_counts)
    for day, model, _, *estimates in estimated_rows:
        for estimate, field in zip(
            estimates, ("agent_id", "task_id", "trace_id"), strict=True
        ):
            distinct_values = {getattr(row, field) for row in groups[day, model]}
            assert_near_count(estimate, len(distinct_values - {None}))


def test_distinct_sketches_count_empty_strings_but_not_nulls(spark):
    sketches_df = sketches.build_hourly_distinct_sketches(
        make_df(spark, [event(agent_id="", task_id="")])
    )
    assert collect_rows(sketches.estimate_distinct_from_sketches(sketches_df, [])) == [
        (1, 1, 1, 0)
    ]


def test_distinct_sketches_deduplicate_values_across_hours(spark):
    id_columns = {
        name: (F.col("id") % cardinality).cast("string")
        for name, cardinality in [("agent_id", 701), ("task_id", 50_021)]
    }
    sketches_df = sketches.build_hourly_distinct_sketches(
        generate_events(spark, 300_000, trace_id=F.hex("id"), **id_columns)
    )
    ((_, *estimates),) = collect_rows(
        sketches.estimate_distinct_from_sketches(sketches_df, [])
    )
    for estimate, exact_count in zip(estimates, (701, 50_021, 300_000), strict=True):
        assert_near_count(estimate, exact_count)


def assert_heavy_hitters(top_rows: list[tuple], exact_counts: Counter) -> None:
    """Check one day's top-agent rows, without the date column, against that day's exact counts."""
    ranked_rows = sorted(top_rows, key=lambda row: (-row[2], row[1]))
    top_agents = {agent for _, agent, _, _ in top_rows}
    assert [row[0] for row in ranked_rows] == list(
        range(1, min(20, len(exact_counts)) + 1)
    )
    assert len(top_agents) == len(top_rows) and top_agents <= set(exact_counts)
    for _, agent, estimate, daily_total in top_rows:
        assert (
            daily_total == exact_counts.total()
            and abs(estimate - exact_counts[agent]) <= 0.001 * daily_total
        )
    max_excluded_count = max(
        (count for agent, count in exact_counts.items() if agent not in top_agents),
        default=0,
    )
    assert (
        max_excluded_count - min(exact_counts[agent] for agent in top_agents)
        <= 0.002 * exact_counts.total()
    )


def test_top_agents_are_within_error_bounds(spark, any_dir):
    events_by_day = group_by_key(
        read_table_rows(any_dir), lambda row: row.event_timestamp.date()
    )
    top_rows_by_day = group_by_key(
        collect_rows(rollups.approx_busiest_agents(spark, any_dir)), lambda row: row[0]
    )
    assert top_rows_by_day.keys() == events_by_day.keys()
    for day, rows in events_by_day.items():
        assert_heavy_hitters(
            [row[1:] for row in top_rows_by_day[day]],
            Counter(row.agent_id for row in rows),
        )


def test_top_agents_returns_full_top_k_when_sketches_exceed_capacity(spark):
    agent_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.col("id").cast("string")
    )
    exact_counts = Counter(
        "hot" if row_id % 3 == 0 else str(row_id) for row_id in range(900_000)
    )
    top_rows = collect_rows(
        sketches.estimate_top_agents(
            generate_events(spark, 900_000, agent_id=agent_col)
        ).drop("event_date")
    )
    assert_heavy_hitters(top_rows, exact_counts)
