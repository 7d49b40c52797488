"""Reconstruct point-in-time dashboard and service results from the rows committed at the time.

A row counts from its commit until it leaves the trailing window. Each row therefore contributes one
positive and one negative delta, and a running sum gives the metrics at any point in time without a
range join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.display import percent
from callmeter.functions.measures import is_failure, zero_if_null, sum_columns
from callmeter.functions.utc import (
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    period_number,
    period_start,
    shift_timestamp,
)
from callmeter.operators.analytics import REPORT_LOOKBACK, TRAFFIC_LOOKBACK
from callmeter.operators.ordered import with_running_aggregates

AGENT_ROUTE = "/analytics/agents/{agent_id}"

# The service with a 24-hour lookback. All other services query the full history.
WINDOWED_SERVICE = "primary"

_KPI_COUNT_COLUMNS = ("hour_events", "day_events", "day_errors")
_USAGE_COLUMNS = (
    "usage_count",
    "error_count",
    "total_input_tokens",
    "total_output_tokens",
)


def compute_kpi_history(history: DataFrame) -> DataFrame:
    """Compute the dashboard counts as of the end of each hour in which a load was committed.

    The window functions run over one row per model and hour, and then one row per hour.
    """
    running_model_events = F.sum("day_events").over(
        Window.partitionBy("model").orderBy("hour")
    )
    was_tracked = running_model_events - F.col("day_events") > 0
    is_tracked = running_model_events > 0
    running_window = Window.orderBy("hour")
    return (
        _compute_kpi_deltas(history)
        .groupBy("model", "hour")
        .agg(*sum_columns(*_KPI_COUNT_COLUMNS), F.bool_or("shown").alias("shown"))
        .withColumn("models", is_tracked.cast("long") - was_tracked.cast("long"))
        .groupBy("hour")
        .agg(
            *sum_columns(*_KPI_COUNT_COLUMNS, "models"),
            F.bool_or("shown").alias("shown"),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in (*_KPI_COUNT_COLUMNS, "models")
            }
        )
        .filter("shown")
        .select(
            period_start(F.col("hour"), HOUR).alias("as_of"),
            F.col("hour_events").alias("total_events"),
            F.col("day_errors").alias("total_errors"),
            percent(F.col("day_errors"), F.col("hour_events")).alias("error_rate_pct"),
            percent(F.col("day_errors"), F.col("day_events")).alias(
                "error_rate_24h_pct"
            ),
            F.col("models").alias("models_tracked"),
        )
    )


def _compute_kpi_deltas(history: DataFrame) -> DataFrame:
    """Compute per-model count deltas at each hour boundary. `shown` flags the hours to report."""
    hourly_counts = history.groupBy(
        "model",
        (period_number("committed_at", HOUR) + 1).alias("shown_at"),
        (period_number(shift_timestamp("committed_at", -MICROSECOND), HOUR) + 1).alias(
            "visible_at"
        ),
        period_number("event_timestamp", HOUR).alias("happened_in"),
    ).agg(F.count("*").alias("events"), F.count_if(is_failure()).alias("errors"))

    def build_delta(hour: Column, shown: bool = False, **increments: Column) -> Column:
        counts = (
            increments.get(name, F.lit(0)).cast("long").alias(name)
            for name in _KPI_COUNT_COLUMNS
        )
        return F.struct(hour.alias("hour"), F.lit(shown).alias("shown"), *counts)

    # A row already outside the window when loaded enters and exits in the same hour.
    entry_hour = F.col("visible_at")
    events = F.col("events")
    errors = F.col("errors")
    traffic_exit_hour, report_exit_hour = (
        F.greatest(entry_hour, F.col("happened_in") + lookback // HOUR + 1)
        for lookback in (TRAFFIC_LOOKBACK, REPORT_LOOKBACK)
    )
    deltas = F.array(
        build_delta(
            entry_hour, hour_events=events, day_events=events, day_errors=errors
        ),
        build_delta(traffic_exit_hour, hour_events=-events),
        build_delta(report_exit_hour, day_events=-events, day_errors=-errors),
        build_delta(F.col("shown_at"), shown=True),
    )
    return hourly_counts.select("model", F.inline(deltas))


def replay_agent_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the totals each logged agent drill-down would have returned at request time."""
    agent_requests = (
        requests.filter(F.col("route") == AGENT_ROUTE)
        .select(
            "request_id",
            F.col("route_value").alias("agent_id"),
            F.col("requested_at").alias("moment"),
            (F.col("service") == WINDOWED_SERVICE).alias("windowed"),
        )
        .distinct()
    )
    timeline = _compute_usage_deltas(history).unionByName(
        agent_requests, allowMissingColumns=True
    )
    delta_columns = [
        f"{delta_type}_{name}"
        for delta_type in ("loaded", "aged")
        for name in _USAGE_COLUMNS
    ]
    running_totals = with_running_aggregates(
        timeline,
        ["agent_id"],
        "moment",
        period_number("moment", HOUR),
        **{name: (F.sum, name) for name in delta_columns},
    )

    def compute_net_total(name: str) -> Column:
        expired_total = F.when(F.col("windowed"), F.col(f"aged_{name}"))
        return (zero_if_null(f"loaded_{name}") - zero_if_null(expired_total)).alias(
            name
        )

    return running_totals.filter(F.col("request_id").isNotNull()).select(
        "request_id", *map(compute_net_total, _USAGE_COLUMNS)
    )


def _compute_usage_deltas(history: DataFrame) -> DataFrame:
    """Sum the usage loaded and the usage leaving the trailing window, per agent and timestamp."""
    expires_at = shift_timestamp(
        floor_time("event_timestamp", MINUTE), REPORT_LOOKBACK + MICROSECOND
    )
    delta_times = F.array("committed_at", F.greatest("committed_at", expires_at))
    usage = (
        F.lit(1),
        is_failure().cast("int"),
        F.col("input_tokens"),
        F.col("output_tokens"),
    )
    delta_aggs = (
        F.sum(F.when(F.col("side") == index, amount)).alias(f"{delta_type}_{name}")
        for index, delta_type in enumerate(("loaded", "aged"))
        for name, amount in zip(_USAGE_COLUMNS, usage)
    )
    exploded = history.select("*", F.posexplode(delta_times).alias("side", "moment"))
    return exploded.groupBy("agent_id", "moment").agg(*delta_aggs)
