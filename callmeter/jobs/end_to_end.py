"""End-to-end pipeline, from raw records to a reconciliation report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.functions.measures import (
    TOTAL_SOURCE_COLUMNS,
    sum_columns_exact,
    is_failure,
    sum_where,
)
from callmeter.jobs.publish import publish_records
from callmeter.sources.history_table import HistoryTable
from callmeter.sources.registry import INITIAL_SCHEMA
from callmeter.sources.rollup_table import RollupTable
from callmeter.sources.serving import export_json
from callmeter.streaming.ingest import ingest_history, ingest_rollup
from callmeter.streaming.runner import AVAILABLE_NOW_TRIGGER, finish, start_all


def run_end_to_end(records: DataFrame, output_dir: str) -> DataFrame:
    """Publish records, ingest them into the history and rollup tables, and report on both.

    All output is written under `output_dir`: topic, rejected, history, quarantine, rollup,
    checkpoints and report. Each stage tracks its progress, so a rerun processes only new records.
    """
    spark = records.sparkSession
    topic, history, quarantine, rollup, checkpoints = (
        f"{output_dir}/{name}"
        for name in ("topic", "history", "quarantine", "rollup", "checkpoints")
    )
    publish_records(records, topic, f"{output_dir}/rejected")
    queries = start_all(
        lambda: ingest_history(
            spark,
            topic,
            history,
            quarantine,
            f"{checkpoints}/history",
            AVAILABLE_NOW_TRIGGER,
        ),
        lambda: ingest_rollup(
            spark,
            topic,
            [INITIAL_SCHEMA],
            rollup,
            f"{checkpoints}/rollup",
            AVAILABLE_NOW_TRIGGER,
        ),
    )
    finish(*queries)
    report = build_model_report(
        HistoryTable(spark, history).read(), RollupTable(spark, rollup).read()
    )
    return spark.read.schema(report.schema).json(
        export_json(report, f"{output_dir}/report").path
    )


def build_model_report(history: DataFrame, rollup: DataFrame) -> DataFrame:
    """Join history and rollup metrics by model for reconciliation. Event counts should match."""
    history_metrics = history.groupBy("model").agg(
        F.count("*").alias("history_events"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    rollup_metrics = rollup.groupBy("model").agg(
        F.sum("event_count").alias("requests"),
        sum_where(is_failure(), "event_count").alias("error_count"),
        *sum_columns_exact(*TOTAL_SOURCE_COLUMNS),
    )
    return history_metrics.join(rollup_metrics, "model", "full")
