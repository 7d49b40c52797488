"""Reports on models, tools, tokens, spend and incidents."""

from pyspark.sql import DataFrame, SparkSession

from callmeter.operators import incidents, usage
from callmeter.plans.inputs import read_topic_events
from callmeter.plans.shared_sql import DECODED_EVENTS_CTE
from callmeter.sources.tables import read_events

_TOTAL_TOKENS = "sum(input_tokens::BIGINT + output_tokens)::BIGINT AS total_tokens"


def model_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p95 and p99 latency per model and day."""
    return usage.model_latency_percentiles(read_events(spark, data_dir))


MODEL_LATENCY_PERCENTILES_SQL = """
SELECT event_timestamp::DATE AS event_date, model, count(*) AS event_count,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM agent_events GROUP BY ALL"""


def failure_rates_by_model_and_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates and wasted input tokens by model, tool and model-tool pair."""
    return usage.compute_failure_rates(read_events(spark, data_dir))


FAILURE_RATES_BY_MODEL_AND_TOOL_SQL = """
SELECT ['model_tool', 'model', 'tool', 'all'][grouping(model, tool) + 1] AS group_level,
       model, tool,
       count(*) AS event_count, count(*) FILTER (status <> 'success') AS failures,
       count(*) FILTER (status = 'timeout') AS timeouts, failures / event_count AS failure_rate,
       sum(if(status <> 'success', input_tokens, 0))::BIGINT AS wasted_input_tokens
FROM agent_events GROUP BY CUBE (model, tool) HAVING count(*) > 0"""


def token_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily token usage, share, day-over-day change and running total."""
    return usage.compute_token_usage_trend(read_events(spark, data_dir))


TOKEN_USAGE_TREND_SQL = f"""
WITH days AS (
    SELECT event_timestamp::DATE AS event_date, model, {_TOTAL_TOKENS}
    FROM agent_events GROUP BY ALL)
SELECT *, total_tokens / nullif(sum(total_tokens) OVER (PARTITION BY event_date), 0) AS day_share,
       total_tokens - (
           SELECT total_tokens FROM days AS earlier
           WHERE earlier.model = days.model AND earlier.event_date = days.event_date - 1
       ) AS token_change,
       (sum(total_tokens) OVER (PARTITION BY model ORDER BY event_date))::BIGINT AS running_tokens
FROM days"""


def top_agents_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agents by token usage for each model."""
    return usage.top_agents_per_model(read_events(spark, data_dir))


TOP_AGENTS_PER_MODEL_SQL = f"""
SELECT model,
       row_number() OVER (PARTITION BY model ORDER BY total_tokens DESC, agent_id)::INTEGER
           AS row_no,
       agent_id, total_tokens, event_count
FROM (SELECT model, agent_id, {_TOTAL_TOKENS}, count(*) AS event_count
      FROM agent_events GROUP BY ALL)
QUALIFY row_no <= 10"""


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a model's error rate exceeded 5% and count the affected agents."""
    return incidents.detect_error_incidents(read_events(spark, data_dir))


ERROR_INCIDENTS_SQL = """
WITH events AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS slot FROM agent_events),
bad AS (
    SELECT model, slot, lag(slot) OVER (PARTITION BY model ORDER BY slot)
               IS DISTINCT FROM slot - INTERVAL 15 MINUTE AS opens
    FROM events GROUP BY model, slot HAVING count(*) FILTER (status <> 'success') * 20 > count(*)),
runs AS (
    SELECT *, max(slot) FILTER (opens) OVER (PARTITION BY model ORDER BY slot) AS started_at
    FROM bad)
SELECT model, started_at, max(slot) + INTERVAL 15 MINUTE AS ended_at, count(*) AS event_count,
       count(*) FILTER (status <> 'success') AS failures,
       count(DISTINCT agent_id) FILTER (status <> 'success') AS agents_affected
FROM events JOIN runs USING (model, slot) GROUP BY model, started_at"""


def cost_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily cost per user and count the events that have a valid cost."""
    return usage.aggregate_cost_by_user(read_topic_events(spark, data_dir))


COST_BY_USER_SQL = f"""{DECODED_EVENTS_CTE}
SELECT event_timestamp::DATE AS event_date, user_id, count(*) AS event_count,
       count(*) FILTER (isfinite(cost_usd)) AS priced_events,
       sum(cost_usd) FILTER (isfinite(cost_usd)) AS total_cost_usd, {_TOTAL_TOKENS}
FROM topic_events GROUP BY ALL"""


def error_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's failures by error code, which only newer schema versions include."""
    return usage.error_code_breakdown(read_topic_events(spark, data_dir))


ERROR_CODE_BREAKDOWN_SQL = f"""{DECODED_EVENTS_CTE}
SELECT model, status, error_code, count(*) AS error_count, count(DISTINCT agent_id) AS agents,
       error_count / sum(error_count) OVER (PARTITION BY model) AS share
FROM topic_events WHERE status <> 'success' GROUP BY model, status, error_code"""
