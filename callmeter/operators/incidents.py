"""Detect periods in which a model's failure rate exceeds the error threshold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import above_error_threshold, is_failure
from callmeter.functions.utc import QUARTER_HOUR, period_number, period_start
from callmeter.operators.joins import null_safe_join


def _event_and_failure_counts() -> list[Column]:
    return [
        F.count("*").alias("event_count"),
        F.count_if(is_failure()).alias("failures"),
    ]


def detect_error_incidents(events: DataFrame) -> DataFrame:
    """Merge each model's consecutive 15-minute buckets above the error threshold into incidents.

    Detection runs on one row per model and bucket. Only the failed events are read again, to count
    the affected agents.
    """
    bucketed_events = events.withColumn(
        "quarter", period_number("event_timestamp", QUARTER_HOUR)
    )
    # Gaps and islands: bucket number minus row number is constant across consecutive buckets.
    incident_id = F.col("quarter") - F.row_number().over(
        Window.partitionBy("model").orderBy("quarter")
    )
    incident_window = Window.partitionBy("model", "run")
    incident_metrics = {
        "started_at": period_start(
            F.min("quarter").over(incident_window), QUARTER_HOUR
        ),
        "ended_at": period_start(
            F.max("quarter").over(incident_window) + 1, QUARTER_HOUR
        ),
        "event_count": F.sum("event_count").over(incident_window),
        "failures": F.sum("failures").over(incident_window),
    }
    incident_buckets = (
        bucketed_events.groupBy("model", "quarter")
        .agg(*_event_and_failure_counts())
        .filter(above_error_threshold())
        .withColumn("run", incident_id)
        .withColumns(incident_metrics)
    )
    failing_agents = (
        bucketed_events.filter(is_failure())
        .select("model", "quarter", "agent_id")
        .distinct()
    )
    return (
        null_safe_join(failing_agents, incident_buckets, ["model", "quarter"])
        .groupBy("model", *incident_metrics)
        .agg(F.count_distinct("agent_id").alias("agents_affected"))
    )


def compute_sliding_failure_rates(events: DataFrame) -> DataFrame:
    """Compute each model's failure rate over one-hour windows sliding every 15 minutes.

    Supports streaming DataFrames.
    """
    return (
        events.groupBy(F.window("event_timestamp", "1 hour", "15 minutes"), "model")
        .agg(*_event_and_failure_counts())
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "model",
            "event_count",
            "failures",
            (F.col("failures") / F.col("event_count")).alias("failure_rate"),
        )
    )
