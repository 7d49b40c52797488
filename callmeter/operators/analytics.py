"""Analytics service queries, computed from a minute rollup.

The primary service queries a trailing window relative to `as_of`. The secondary service's queries
take no `as_of` and cover all time. Average latency queries require one row per rollup key. The
others are additive, so they also accept partially aggregated rollups.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import (
    is_failure,
    unweighted_mean_latency,
    weighted_mean_latency,
    sum_columns,
)
from callmeter.functions.utc import DAY, HOUR, timestamp_literal, window_start
from callmeter.operators.ordered import sort_and_number_rows

TRAFFIC_LOOKBACK = HOUR
REPORT_LOOKBACK = DAY


def in_window(as_of: datetime, lookback: timedelta) -> Column:
    """Return whether `minute_ts` is at most `lookback` before `as_of`, with no upper bound."""
    return F.col("minute_ts") >= timestamp_literal(window_start(as_of, lookback))


def filter_trailing_window(
    rollup: DataFrame, as_of: datetime, lookback: timedelta = REPORT_LOOKBACK
) -> DataFrame:
    """Filter to a trailing window. It has no upper bound, so future-dated events are included."""
    if "event_hour" in rollup.columns:
        first_hour = window_start(as_of, lookback).replace(minute=0)
        rollup = rollup.filter(F.col("event_hour") >= timestamp_literal(first_hour))
    return rollup.filter(in_window(as_of, lookback))


def _sum_event_count(name: str) -> Column:
    return F.sum("event_count").alias(name)


def _token_totals() -> list[Column]:
    return sum_columns("total_input_tokens", "total_output_tokens")


def _avg_latency(weighted: bool) -> Column:
    return (weighted_mean_latency() if weighted else unweighted_mean_latency()).alias(
        "avg_latency_ms"
    )


def requests_per_minute(rollup: DataFrame) -> DataFrame:
    """Count `requests` per non-empty `time_bucket`. The result is unordered."""
    return rollup.groupBy(F.col("minute_ts").alias("time_bucket")).agg(
        _sum_event_count("requests")
    )


def traffic_per_minute(rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Count requests in each non-empty minute of the last hour, newest first."""
    minute_counts = requests_per_minute(
        filter_trailing_window(rollup, as_of, TRAFFIC_LOOKBACK)
    )
    return sort_and_number_rows(minute_counts, F.desc("time_bucket"))


def errors_by_status_all_time(rollup: DataFrame) -> DataFrame:
    """Count failures by status."""
    return (
        rollup.filter(is_failure())
        .groupBy("status")
        .agg(_sum_event_count("error_count"))
    )


def errors_by_status(rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Count failures by status over the last 24 hours, most frequent first."""
    errors = errors_by_status_all_time(filter_trailing_window(rollup, as_of))
    return sort_and_number_rows(errors, F.desc("error_count"), "status")


def latency_by_model(
    rollup: DataFrame, as_of: datetime, weighted: bool = False
) -> DataFrame:
    """Return average latency and request count per model over the last 24 hours, slowest first.

    By default, each rollup row has equal weight. Set `weighted` to average over events instead.
    """
    by_model = filter_trailing_window(rollup, as_of).groupBy("model")
    model_metrics = by_model.agg(_avg_latency(weighted), _sum_event_count("requests"))
    return sort_and_number_rows(model_metrics, F.desc("avg_latency_ms"), "model")


def latency_by_model_all_time(rollup: DataFrame) -> DataFrame:
    """Average `total_latency_ms` per model. This overstates latency for multi-event rollup rows."""
    return rollup.groupBy("model").agg(
        F.avg("total_latency_ms").alias("avg_latency_ms")
    )


def all_model_breakdowns(
    rollup: DataFrame, as_of: datetime, weighted: bool = False
) -> DataFrame:
    """Aggregate the last 24 hours by model, tool and status.

    `row_no` ranks each model's rows by descending usage.
    """
    order = [F.desc("usage_count"), F.asc_nulls_last("tool"), "status"]
    return (
        filter_trailing_window(rollup, as_of)
        .groupBy("model", "tool", "status")
        .agg(_sum_event_count("usage_count"), *_token_totals(), _avg_latency(weighted))
        .withColumn(
            "row_no", F.row_number().over(Window.partitionBy("model").orderBy(*order))
        )
    )


def model_breakdown(
    rollup: DataFrame, model: str, as_of: datetime, weighted: bool = False
) -> DataFrame:
    """Aggregate one model's last 24 hours by tool and status, most used first."""
    model_rollup = rollup.filter(F.col("model") == model)
    return all_model_breakdowns(model_rollup, as_of, weighted).drop("model")


def tool_usage(rollup: DataFrame) -> DataFrame:
    """Sum usage and tokens by model and tool. Calls without a tool form a separate group."""
    return rollup.groupBy("model", "tool").agg(
        _sum_event_count("usage_count"), *_token_totals()
    )


def model_tool_usage(rollup: DataFrame, model: str) -> DataFrame:
    """Sum one model's usage and tokens by tool."""
    return tool_usage(rollup.filter(F.col("model") == model)).drop("model")


def _aggregate_by_agent(
    rollup: DataFrame, as_of: datetime, weighted: bool
) -> DataFrame:
    by_agent = filter_trailing_window(rollup, as_of).groupBy(
        "agent_id", "model", "status"
    )
    return by_agent.agg(
        _sum_event_count("usage_count"), _avg_latency(weighted), *_token_totals()
    )


def agent_breakdown(
    rollup: DataFrame, agent_id: str, as_of: datetime, weighted: bool = False
) -> DataFrame:
    """Aggregate one agent's last 24 hours by model and status."""
    agent_rollup = rollup.filter(F.col("agent_id") == agent_id)
    return _aggregate_by_agent(agent_rollup, as_of, weighted).drop("agent_id")


def all_agent_breakdowns(
    rollup: DataFrame, as_of: datetime, weighted: bool = False
) -> DataFrame:
    """Return `agent_breakdown` for every agent, with each group's share of its agent's events."""
    share = F.col("usage_count") / F.sum("usage_count").over(
        Window.partitionBy("agent_id")
    )
    return _aggregate_by_agent(rollup, as_of, weighted).select(
        "agent_id",
        "model",
        "status",
        "usage_count",
        share.alias("usage_share"),
        "avg_latency_ms",
        "total_input_tokens",
        "total_output_tokens",
    )


def agent_usage(rollup: DataFrame, agent_id: str) -> DataFrame:
    """Count one agent's events by model and status."""
    agent_rollup = rollup.filter(F.col("agent_id") == agent_id)
    return agent_rollup.groupBy("model", "status").agg(_sum_event_count("usage_count"))
