"""Train models on events before a cutoff and score the remaining events."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.functions.measures import is_failure, is_success
from callmeter.functions.utc import timestamp_literal
from callmeter.models import calls, forecast, outliers, profiles, spikes
from callmeter.plans.defaults import CUTOFF
from callmeter.session import materialize, new_work_dir
from callmeter.sources.serving import export_json, replace_table
from callmeter.sources.tables import read_events, read_table

log = logging.getLogger(__name__)

_CALL = ("event_time", "agent_id", "task_id", "model", "tool")


def _split(events: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("event_timestamp") < timestamp_literal(cutoff)
    return events.filter(is_before_cutoff), events.filter(~is_before_cutoff)


def _log_model_quality(quality: DataFrame, output: str) -> None:
    report = export_json(quality, f"{output}/quality")
    log.info("quality of the model in %s: %s", output, report.lines().first().json_text)


def predict_failures(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict failure probability for calls from `cutoff` on. Save the model and its metrics."""
    output = output or new_work_dir(spark, "failure-model")
    train_events, test_events = _split(read_events(spark, data_dir), cutoff)
    calls.train_failure_model(train_events, f"{output}/model")
    predictions = calls.score_failures(test_events, f"{output}/model")
    _log_model_quality(calls.evaluate_failure_model(predictions), output)
    return predictions.select(
        *_CALL, is_failure().alias("failed"), "failure_probability"
    )


def predict_latency(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict latency for successful calls from `cutoff` on. Save the model and its metrics."""
    output = output or new_work_dir(spark, "latency-model")
    train_events, test_events = _split(
        read_events(spark, data_dir).filter(is_success()), cutoff
    )
    calls.train_latency_model(train_events, f"{output}/model")
    predictions = calls.score_latency(test_events, f"{output}/model")
    _log_model_quality(calls.evaluate_latency_model(predictions), output)
    return predictions.select(*_CALL, "latency_ms", "predicted_ms")


def forecast_model_traffic(
    spark: SparkSession, data_dir: str, day: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly request counts per model for the given day."""
    return forecast.backtest(read_events(spark, data_dir), day)


def cluster_agents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each agent's features and usage profile. Save the scaling parameters and centroids."""
    agent_features = materialize(
        profiles.compute_agent_features(read_events(spark, data_dir))
    )
    output_path = output or new_work_dir(spark, "agent-profiles")
    model = replace_table(profiles.train_profiles(agent_features), output_path)
    return profiles.assign_profiles(agent_features, model)


def slow_call_outliers(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Find high-latency outliers from `cutoff` on, using stored baselines per model and tool."""
    train_events, test_events = _split(
        read_events(spark, data_dir).filter(is_success()), cutoff
    )
    output_path = output or new_work_dir(spark, "latency-baselines")
    baselines = replace_table(
        outliers.compute_latency_baselines(train_events), output_path
    )
    return outliers.find_slow_calls(test_events.select(*_CALL, "latency_ms"), baselines)


SLOW_CALL_OUTLIERS_SQL = f"""
WITH calls AS (
    SELECT *, event_timestamp < TIMESTAMPTZ '{CUTOFF}' AS early
    FROM agent_events WHERE status = 'success'),
baselines AS (
    SELECT model, tool, median_ms, median(abs(latency_ms - median_ms)) AS deviation_ms
    FROM (SELECT *, median(latency_ms) OVER (PARTITION BY model, tool) AS median_ms
          FROM calls WHERE early)
    GROUP BY model, tool, median_ms)
SELECT event_time, agent_id, task_id, calls.model, calls.tool, latency_ms, median_ms, deviation_ms,
       (latency_ms - median_ms) / deviation_ms AS score
FROM calls JOIN baselines
    ON calls.model = baselines.model AND calls.tool IS NOT DISTINCT FROM baselines.tool
WHERE NOT early AND deviation_ms > 0 AND latency_ms > median_ms + 6 * deviation_ms"""


def explain_error_spikes(
    spark: SparkSession,
    data_dir: str,
    min_share: float = spikes.AnomalyThresholds().share,
) -> DataFrame:
    """Detect error spikes and find the models, tools and agents that best explain each one."""
    thresholds = spikes.AnomalyThresholds(share=min_share)
    return spikes.explain_error_spikes(read_events(spark, data_dir), least=thresholds)


def explain_incidents(
    spark: SparkSession, data_dir: str, explanations: int = 5, min_share: float = 0.0
) -> DataFrame:
    """Run root cause analysis on `incident_events`, down to individual tools and agents."""
    events = read_table(spark, data_dir, "incident_events")
    return spikes.explain_error_spikes(
        events, explanations, spikes.AnomalyThresholds(share=min_share)
    )
