"""Analytics API and dashboard queries, computed directly from the history table.

Each query rolls up only the events in its window, and skips merging cells when its metrics are
additive. To query a stored rollup, pass `RollupTable.cells()` to the operator of the same name.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.operators import analytics, dashboard, past_answers
from callmeter.operators.analytics import REPORT_LOOKBACK, TRAFFIC_LOOKBACK
from callmeter.operators.rollup import (
    to_partial_aggregates,
    filter_events_in_window,
    roll_up,
)
from callmeter.plans import shared_sql
from callmeter.plans.defaults import AGENT, HISTORY_AS_OF, MODEL
from callmeter.session import new_work_dir
from callmeter.sources.serving import export_json, replace_table
from callmeter.sources.tables import read_events, read_table

_DAY_CELLS = f"""WITH {shared_sql.cells()},
day AS (FROM cells WHERE minute_ts >= TIMESTAMPTZ '{HISTORY_AS_OF}' - INTERVAL 24 HOUR)"""

_USAGE = "sum(event_count)::BIGINT AS usage_count"
_TOKENS = """sum(total_input_tokens)::BIGINT AS total_input_tokens,
       sum(total_output_tokens)::BIGINT AS total_output_tokens"""


def _read_recent_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    lookback: timedelta = REPORT_LOOKBACK,
) -> DataFrame:
    return filter_events_in_window(read_events(spark, data_dir), as_of, lookback)


def traffic_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Count requests per minute over the last hour, newest first."""
    events = _read_recent_events(spark, data_dir, as_of, TRAFFIC_LOOKBACK)
    return analytics.traffic_per_minute(to_partial_aggregates(events), as_of)


TRAFFIC_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', event_timestamp) AS time_bucket, count(*) AS requests,
       row_number() OVER (ORDER BY time_bucket DESC)::INTEGER AS row_no
FROM agent_events
WHERE time_bucket >= TIMESTAMPTZ '{HISTORY_AS_OF}' - INTERVAL 1 HOUR
GROUP BY time_bucket"""


def errors_by_status(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Count errors by status over the last 24 hours, most frequent first."""
    return analytics.errors_by_status(
        to_partial_aggregates(_read_recent_events(spark, data_dir, as_of)), as_of
    )


ERRORS_BY_STATUS_SQL = f"""{_DAY_CELLS}
SELECT status, sum(event_count)::BIGINT AS error_count,
       row_number() OVER (ORDER BY error_count DESC, status)::INTEGER AS row_no
FROM day WHERE status <> 'success' GROUP BY status"""


def errors_by_status_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by status over the full history."""
    return analytics.errors_by_status_all_time(
        to_partial_aggregates(read_events(spark, data_dir))
    )


ERRORS_BY_STATUS_ALL_TIME_SQL = """
SELECT status, count(*) AS error_count FROM agent_events
WHERE status <> 'success' GROUP BY status"""


def latency_by_model(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Rank models by average latency over the last 24 hours, including request counts."""
    return analytics.latency_by_model(
        roll_up(_read_recent_events(spark, data_dir, as_of)), as_of
    )


LATENCY_BY_MODEL_SQL = f"""{_DAY_CELLS}
SELECT model, avg(cell_mean) AS avg_latency_ms, sum(event_count)::BIGINT AS requests,
       row_number() OVER (ORDER BY avg_latency_ms DESC, model)::INTEGER AS row_no
FROM day GROUP BY model"""


def latency_by_model_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latency totals of each model's rollup cells over the full history."""
    return analytics.latency_by_model_all_time(roll_up(read_events(spark, data_dir)))


LATENCY_BY_MODEL_ALL_TIME_SQL = f"""WITH {shared_sql.cells()}
SELECT model, avg(total_latency_ms) AS avg_latency_ms FROM cells GROUP BY model"""


def model_breakdown(
    spark: SparkSession,
    data_dir: str,
    model: str = MODEL,
    as_of: datetime = HISTORY_AS_OF,
) -> DataFrame:
    """Aggregate a model's calls, tokens and latency by tool and status over the last 24 hours."""
    return analytics.model_breakdown(
        roll_up(_read_recent_events(spark, data_dir, as_of)), model, as_of
    )


MODEL_BREAKDOWN_SQL = f"""{_DAY_CELLS}
SELECT tool, status, {_USAGE}, {_TOKENS}, avg(cell_mean) AS avg_latency_ms,
       row_number() OVER (ORDER BY usage_count DESC, tool NULLS LAST, status)::INTEGER AS row_no
FROM day WHERE model = '{MODEL}' GROUP BY tool, status"""


def all_model_breakdowns(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Compute the 24-hour breakdown for every model and overwrite the serving table."""
    breakdowns = analytics.all_model_breakdowns(
        roll_up(_read_recent_events(spark, data_dir, as_of)), as_of
    )
    return replace_table(breakdowns, output or new_work_dir(spark, "model-breakdowns"))


ALL_MODEL_BREAKDOWNS_SQL = f"""{_DAY_CELLS}
SELECT model, tool, status, {_USAGE}, {_TOKENS}, avg(cell_mean) AS avg_latency_ms,
       row_number() OVER (
           PARTITION BY model ORDER BY usage_count DESC, tool NULLS LAST, status)::INTEGER AS row_no
FROM day GROUP BY model, tool, status"""


def model_tool_usage(
    spark: SparkSession, data_dir: str, model: str = MODEL
) -> DataFrame:
    """Aggregate a model's calls and tokens by tool over the full history."""
    return analytics.model_tool_usage(
        to_partial_aggregates(read_events(spark, data_dir)), model
    )


MODEL_TOOL_USAGE_SQL = f"""WITH {shared_sql.cells()}
SELECT tool, {_USAGE}, {_TOKENS} FROM cells WHERE model = '{MODEL}' GROUP BY tool"""


def agent_breakdown(
    spark: SparkSession,
    data_dir: str,
    agent_id: str = AGENT,
    as_of: datetime = HISTORY_AS_OF,
) -> DataFrame:
    """Aggregate an agent's calls, latency and tokens by model and status over the last 24 hours."""
    return analytics.agent_breakdown(
        roll_up(_read_recent_events(spark, data_dir, as_of)), agent_id, as_of
    )


AGENT_BREAKDOWN_SQL = f"""{_DAY_CELLS}
SELECT model, status, {_USAGE}, avg(cell_mean) AS avg_latency_ms, {_TOKENS}
FROM day WHERE agent_id = '{AGENT}' GROUP BY model, status"""


def agent_usage(spark: SparkSession, data_dir: str, agent_id: str = AGENT) -> DataFrame:
    """Count an agent's calls by model and status over the full history."""
    return analytics.agent_usage(
        to_partial_aggregates(read_events(spark, data_dir)), agent_id
    )


AGENT_USAGE_SQL = f"""
SELECT model, status, count(*) AS usage_count
FROM agent_events WHERE agent_id = '{AGENT}' GROUP BY model, status"""


def all_agent_breakdowns(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Compute the 24-hour breakdown for every agent and overwrite the serving table."""
    breakdowns = analytics.all_agent_breakdowns(
        roll_up(_read_recent_events(spark, data_dir, as_of)), as_of
    )
    return replace_table(breakdowns, output or new_work_dir(spark, "agent-breakdowns"))


ALL_AGENT_BREAKDOWNS_SQL = f"""{_DAY_CELLS}
SELECT agent_id, model, status, {_USAGE},
       usage_count / sum(usage_count) OVER (PARTITION BY agent_id) AS usage_share,
       avg(cell_mean) AS avg_latency_ms, {_TOKENS}
FROM day GROUP BY agent_id, model, status"""


def export_api_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export tool usage for every model as JSON Lines and read the files back."""
    usage = analytics.tool_usage(to_partial_aggregates(read_events(spark, data_dir)))
    lines = export_json(usage, output or new_work_dir(spark, "tool-usage")).lines()
    keys = F.from_json("json_text", "model string, tool string")
    return lines.select(
        keys["model"].alias("model"), keys["tool"].alias("tool"), "json_text"
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    return dashboard.kpis(roll_up(_read_recent_events(spark, data_dir, as_of)), as_of)


DASHBOARD_KPIS_SQL = (
    f"WITH {shared_sql.cells()}, {shared_sql.build_kpis_sql(HISTORY_AS_OF)}"
)


def dashboard_cards(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Format the dashboard KPIs for display, with thousands separators and units."""
    return dashboard.format_kpi_cards(dashboard_kpis(spark, data_dir, as_of))


DASHBOARD_CARDS_SQL = f"""
UNPIVOT (
    SELECT format('{{:,}}', total_events) AS total_events,
           format('{{:,}}', total_errors) AS total_errors,
           format('{{:,.1f}}%', error_rate_pct) AS error_rate,
           format('{{:,.1f}}%', error_rate_24h_pct) AS error_rate_24h,
           error_trend,
           format('{{:,}} ms', avg_latency_ms) AS avg_latency,
           format('{{:,}}', models_tracked) AS models_tracked
    FROM ({DASHBOARD_KPIS_SQL}))
ON COLUMNS(*) INTO NAME card VALUE display_text"""


def recent_traffic(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return up to 30 labelled per-minute counts for the traffic chart, oldest first."""
    events = _read_recent_events(spark, data_dir, as_of, TRAFFIC_LOOKBACK)
    return dashboard.recent_traffic(to_partial_aggregates(events), as_of)


RECENT_TRAFFIC_SQL = f"""
SELECT time_bucket, strftime(time_bucket, '%H:%M') AS time_label, requests,
       row_number() OVER (ORDER BY time_bucket)::INTEGER AS row_no
FROM ({TRAFFIC_PER_MINUTE_SQL}) AS minutes WHERE minutes.row_no <= 30"""


def error_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return each status's share of errors over the last 24 hours, for the error chart."""
    return dashboard.error_distribution(
        to_partial_aggregates(_read_recent_events(spark, data_dir, as_of)), as_of
    )


ERROR_DISTRIBUTION_SQL = f"""
SELECT status, error_count, error_count / sum(error_count) OVER () AS share
FROM ({ERRORS_BY_STATUS_SQL})"""


def model_latency_table(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Format the model latency ranking for the dashboard, slowest first."""
    return dashboard.model_latency_table(
        roll_up(_read_recent_events(spark, data_dir, as_of)), as_of
    )


MODEL_LATENCY_TABLE_SQL = f"""
SELECT model, rounded AS avg_latency_ms, requests, format('{{:,}} ms', rounded) AS latency_text,
       format('{{:,}}', requests) AS requests_text, row_no
FROM (SELECT *, floor(avg_latency_ms + 0.5)::BIGINT AS rounded FROM ({LATENCY_BY_MODEL_SQL}))"""


def dashboard_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time KPIs for each past hour, using only the events committed by then."""
    return past_answers.compute_kpi_history(read_events(spark, data_dir))


DASHBOARD_KPI_HISTORY_SQL = """
SELECT as_of, count(*) FILTER (event_timestamp >= as_of - INTERVAL 1 HOUR) AS total_events,
       count(*) FILTER (status <> 'success') AS total_errors,
       coalesce(floor(1000 * total_errors / nullif(total_events, 0) + 0.5) / 10, 0)
           AS error_rate_pct,
       coalesce(floor(1000 * total_errors / nullif(count(model), 0) + 0.5) / 10, 0)
           AS error_rate_24h_pct,
       count(DISTINCT model) AS models_tracked
FROM (SELECT DISTINCT date_trunc('hour', committed_at) + INTERVAL 1 HOUR AS as_of FROM agent_events)
LEFT JOIN agent_events ON committed_at <= as_of AND event_timestamp >= as_of - INTERVAL 24 HOUR
GROUP BY as_of"""


def replay_agent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected response to each logged agent request, as of its request time."""
    requests = read_table(spark, data_dir, "api_requests")
    return past_answers.replay_agent_requests(requests, read_events(spark, data_dir))


REPLAY_AGENT_REQUESTS_SQL = """
SELECT request_id, count(agent_id) AS usage_count,
       count(*) FILTER (status <> 'success') AS error_count,
       coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens
FROM (SELECT DISTINCT * FROM api_requests WHERE route = '/analytics/agents/{agent_id}')
LEFT JOIN agent_events ON agent_id = route_value AND committed_at <= requested_at AND (
    service <> 'primary'
        OR date_trunc('minute', event_timestamp) >= requested_at - INTERVAL 24 HOUR)
GROUP BY request_id"""
