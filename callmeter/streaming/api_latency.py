"""Streaming tail latency metrics for the analytics services."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callmeter.functions.measures import sum_columns
from callmeter.functions.utc import HOUR, floor_time, utc_date
from callmeter.operators.percentiles import TAIL_PERCENTILES
from callmeter.operators.sketches import (
    estimate_latency_percentiles,
    latency_sketch,
    latency_sketch_merge_agg,
)
from callmeter.sources.store import JobStep, TableStore
from callmeter.streaming.deduplicate import DeduplicationStore
from callmeter.streaming.runner import PROCESSING_TIME_TRIGGER, Trigger, start

INPUT_COLUMNS = ("request_id", "requested_at", "service", "latency_ms")


def _build_hourly_sketches(requests: DataFrame) -> DataFrame:
    hour = floor_time("requested_at", HOUR).alias("request_hour")
    by_hour = requests.groupBy("request_date", hour, "service")
    return by_hour.agg(F.count("*").alias("timed_requests"), latency_sketch())


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return (
        sketches.groupBy("request_date", "request_hour", "service")
        .agg(*sum_columns("timed_requests"), latency_sketch_merge_agg())
        .withColumns(estimate_latency_percentiles(TAIL_PERCENTILES))
    )


def watch_api_latency(
    requests: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Maintain approximate p95 and p99 latency using one bounded sketch per hour and service.

    Each request is counted once, however late it arrives. Processed request IDs are stored under
    the checkpoint directory, partitioned by hour. They are written after the metrics so that a
    replayed batch does not drop its own requests as duplicates.
    """
    spark = requests.sparkSession
    timed_requests = requests.filter(F.col("latency_ms").isNotNull())
    timed_requests = timed_requests.select(
        *INPUT_COLUMNS, utc_date("requested_at").alias("request_date")
    )
    table = TableStore(spark, target)
    table.create(
        _merge_sketches(_build_hourly_sketches(timed_requests)).schema,
        partition_by=["request_date"],
    )
    key_fields = [timed_requests.schema["request_id"]]
    dedup_store = DeduplicationStore(
        spark, f"{checkpoint}/seen-requests", key_fields, "requested_at"
    )

    def upsert_sketches(batch_df: DataFrame, step: JobStep) -> None:
        with dedup_store.first_arrivals(batch_df) as new_rows:
            pieces = table.pieces_touched_by(new_rows)
            sketches = _build_hourly_sketches(new_rows).unionByName(
                table.read(pieces).drop(*TAIL_PERCENTILES)
            )
            table.replace(pieces, _merge_sketches(sketches), step)
            dedup_store.append(new_rows, step)

    return start(
        timed_requests, upsert_sketches, [table, dedup_store], checkpoint, trigger
    )
