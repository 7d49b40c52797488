"""Dashboard KPIs and chart series, computed from a minute rollup."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.display import format_with_unit, percent, round_half_up
from callmeter.functions.measures import (
    ERROR_THRESHOLD_PCT,
    WIDE_DECIMAL_TYPE,
    cell_mean_latency,
    is_failure,
    unweighted_mean_latency,
    zero_if_null,
    sum_where,
)
from callmeter.functions.utc import format_time_of_day
from callmeter.operators import analytics
from callmeter.operators.analytics import (
    TRAFFIC_LOOKBACK,
    in_window,
    filter_trailing_window,
)
from callmeter.operators.ordered import sort_and_number_rows

CHART_MINUTES = 30


def kpis(rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the KPIs as one row in a single pass. Undefined metrics default to 0.

    `total_events` covers the last hour and everything else the last 24. `error_rate_pct` divides
    24-hour errors by one-hour events, so it can exceed 100; `error_rate_24h_pct` uses 24 hours for
    both. `avg_latency_ms` gives each model the same weight.
    """
    failures = sum_where(is_failure(), "event_count")
    return _aggregate_kpis(rollup, as_of, failures, unweighted_mean_latency())


def summarise_by_minute(rollup: DataFrame) -> DataFrame:
    """Pre-aggregate the KPI inputs to one row per minute and model."""
    return rollup.groupBy("minute_ts", "model").agg(
        F.sum("event_count").alias("event_count"),
        sum_where(is_failure(), "event_count").alias("failures"),
        F.count("*").alias("cells"),
        F.sum(cell_mean_latency().cast(WIDE_DECIMAL_TYPE)).alias("sum_of_cell_means"),
    )


def compute_kpis_from_summaries(summaries: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the same metrics as `kpis` from the output of `summarise_by_minute`."""
    latency = F.sum("sum_of_cell_means").cast("double") / F.sum("cells")
    return _aggregate_kpis(summaries, as_of, F.sum("failures"), latency)


def _aggregate_kpis(
    df: DataFrame, as_of: datetime, failures: Column, latency: Column
) -> DataFrame:
    model_metrics = (
        filter_trailing_window(df, as_of)
        .groupBy("model")
        .agg(
            F.sum("event_count").alias("day_events"),
            sum_where(in_window(as_of, TRAFFIC_LOOKBACK), "event_count").alias(
                "hour_events"
            ),
            failures.alias("errors"),
            latency.alias("latency"),
        )
    )
    hour_events = zero_if_null(F.sum("hour_events"))
    errors = zero_if_null(F.sum("errors"))
    error_rate = percent(errors, hour_events)
    return model_metrics.agg(
        hour_events.alias("total_events"),
        errors.alias("total_errors"),
        error_rate.alias("error_rate_pct"),
        percent(errors, F.sum("day_events")).alias("error_rate_24h_pct"),
        F.when(error_rate > ERROR_THRESHOLD_PCT, "up")
        .otherwise("down")
        .alias("error_trend"),
        zero_if_null(round_half_up(F.avg("latency"))).alias("avg_latency_ms"),
        F.count("*").alias("models_tracked"),
    )


def format_kpi_cards(kpi_df: DataFrame) -> DataFrame:
    """Format the output of `kpis` as display text and unpivot it to one row per `card`."""
    formatted = kpi_df.select(
        format_with_unit("total_events").alias("total_events"),
        format_with_unit("total_errors").alias("total_errors"),
        format_with_unit("error_rate_pct", decimals=1, unit="%").alias("error_rate"),
        format_with_unit("error_rate_24h_pct", decimals=1, unit="%").alias(
            "error_rate_24h"
        ),
        "error_trend",
        format_with_unit("avg_latency_ms", unit=" ms").alias("avg_latency"),
        format_with_unit("models_tracked").alias("models_tracked"),
    )
    return formatted.unpivot([], formatted.columns, "card", "display_text")


def recent_traffic(
    rollup: DataFrame, as_of: datetime, minutes: int = CHART_MINUTES
) -> DataFrame:
    """Return the latest non-empty minutes of the last hour, oldest first. Gaps are not filled."""
    traffic = analytics.requests_per_minute(
        filter_trailing_window(rollup, as_of, TRAFFIC_LOOKBACK)
    )
    latest_minutes = traffic.orderBy(F.desc("time_bucket")).limit(minutes)
    series = latest_minutes.select(
        "time_bucket", format_time_of_day("time_bucket").alias("time_label"), "requests"
    )
    return sort_and_number_rows(series, "time_bucket")


def error_distribution(rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each status's share of failures over the last 24 hours."""
    status_counts = analytics.errors_by_status_all_time(
        filter_trailing_window(rollup, as_of)
    )
    total_errors = F.sum("error_count").over(Window.partitionBy())
    return status_counts.withColumn("share", F.col("error_count") / total_errors)


def model_latency_table(rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Round and format latency and request count per model, ordered by unrounded latency."""
    rounded_latency = round_half_up(F.col("avg_latency_ms"))
    return analytics.latency_by_model(rollup, as_of).select(
        "model",
        rounded_latency.alias("avg_latency_ms"),
        "requests",
        format_with_unit(rounded_latency, unit=" ms").alias("latency_text"),
        format_with_unit("requests").alias("requests_text"),
        "row_no",
    )
