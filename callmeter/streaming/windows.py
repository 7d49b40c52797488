"""Streaming aggregations over event-time windows, upserted to a table after each micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callmeter.functions.measures import (
    METRICS,
    above_error_threshold,
    event_metrics,
    sum_columns,
)
from callmeter.functions.utc import MINUTE, SECOND, shift_timestamp, utc_date
from callmeter.operators.incidents import compute_sliding_failure_rates
from callmeter.operators.joins import null_safe_join
from callmeter.operators.rollup import COARSE_DIMENSIONS
from callmeter.session import collect_bounded, cached, settings
from callmeter.sources.registry import Registry
from callmeter.sources.rollup_table import RollupTable, with_hour
from callmeter.sources.store import JobStep, TableStore
from callmeter.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    to_event_stream,
    start,
)

CLOCK_SKEW_TOLERANCE = 10 * MINUTE


def start_bounded_rollup(
    history: DataFrame,
    target: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    tolerance: timedelta = CLOCK_SKEW_TOLERANCE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a per-minute rollup by model, tool and status over a stream ordered by `committed_at`.

    Events whose timestamp differs from their commit time by more than `tolerance` are routed to
    `quarantine_path` before they can advance the watermark. Accepted events are therefore out of
    order by at most twice the tolerance, so a watermark with that delay evicts old state without
    data loss. If an out-of-order stream does cause events to be dropped, `finish` reports it.

    Events are partially aggregated before the shuffle, so state stays small at any traffic volume.
    The checkpoint fixes the number of state partitions: `state_partitions` if given, otherwise the
    session's shuffle partition count.
    """
    spark = history.sparkSession
    within_tolerance = F.col("event_timestamp").between(
        shift_timestamp("committed_at", -tolerance),
        shift_timestamp("committed_at", tolerance),
    )
    keys = ["minute_ts", *COARSE_DIMENSIONS]
    aggregates_df = (
        history.filter(within_tolerance)
        .withWatermark("event_timestamp", f"{2 * tolerance // SECOND} seconds")
        .groupBy(F.window("event_timestamp", "1 minute"), *COARSE_DIMENSIONS)
        .agg(*event_metrics())
        .withColumn("minute_ts", F.col("window.start"))
        .select(*keys, *METRICS)
    )
    rollup = RollupTable(spark, target).declare(aggregates_df.schema)
    quarantine = TableStore(spark, quarantine_path).create(history.schema)

    def write_batch(batch_df: DataFrame, step: JobStep) -> None:
        # Spark commits state as the batch is consumed, so read it in full once, even on a replay.
        with cached(batch_df):
            update_count, quarantine_count = batch_df.agg(
                F.count("cell"), F.count("stray")
            ).first()
            if quarantine_count:
                quarantine.append(
                    _extract_struct_rows(batch_df, "stray").hint("rebalance"), step
                )
            if update_count:
                updates_df = with_hour(_extract_struct_rows(batch_df, "cell"))
                partitions = rollup.pieces_touched_by(updates_df)
                unchanged_df = null_safe_join(
                    rollup.read(partitions), updates_df.select(*keys), keys, "left_anti"
                )
                rollup.replace(partitions, unchanged_df.unionByName(updates_df), step)

    combined_df = aggregates_df.select(F.struct("*").alias("cell")).unionByName(
        history.filter(~within_tolerance).select(F.struct("*").alias("stray")),
        allowMissingColumns=True,
    )
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with settings(spark, shuffle_conf):
        return start(
            combined_df,
            write_batch,
            [rollup, quarantine],
            checkpoint,
            trigger,
            output_mode="update",
        )


def _extract_struct_rows(batch_df: DataFrame, struct_col: str) -> DataFrame:
    return batch_df.filter(F.col(struct_col).isNotNull()).select(f"{struct_col}.*")


def error_rate_alerts(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    registry: Registry | None = None,
) -> StreamingQuery:
    """Maintain alerts for one-hour sliding windows in which a model exceeds the error threshold.

    Accepts a stream of events or messages. An alert is retracted when later events bring its rate
    back down. Late events are always counted: the counts for every window are stored alongside the
    checkpoint (only 96 rows per model per day), and each batch overwrites the affected date
    partitions.
    """

    def aggregate_windows(events: DataFrame) -> DataFrame:
        return compute_sliding_failure_rates(events).withColumn(
            "window_date", utc_date("window_start")
        )

    schema = aggregate_windows(to_event_stream(stream, registry)).schema
    alerts, counts = (
        TableStore(stream.sparkSession, path).create(
            schema, partition_by=["window_date"]
        )
        for path in (target, f"{checkpoint}/windows")
    )

    def update_alerts(events: DataFrame, step: JobStep) -> None:
        with cached(aggregate_windows(events)) as batch_counts_df:
            dates = collect_bounded(
                batch_counts_df.select(F.col("window_date").cast("string")).distinct()
            )
            totals_df = (
                batch_counts_df.unionByName(counts.read(counts.pieces(dates)))
                .groupBy("window_date", "window_start", "window_end", "model")
                .agg(*sum_columns("event_count", "failures"))
                .withColumn("failure_rate", F.col("failures") / F.col("event_count"))
            )
            counts.replace(counts.pieces(dates), totals_df, step)
        active_alerts_df = counts.read(counts.pieces(dates)).filter(
            above_error_threshold()
        )
        alerts.replace(alerts.pieces(dates), active_alerts_df, step)

    return start(stream, update_alerts, [alerts, counts], checkpoint, trigger, registry)
