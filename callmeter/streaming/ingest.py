"""The topic's producer and its consumers: history, rollup, dashboard and dead-letter routing."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callmeter.functions.utc import EPOCH, MINUTE, period_number
from callmeter.jobs.publish import publish_records
from callmeter.jobs.recovery import insert_missing, quarantine_new_dead_letters
from callmeter.operators import dashboard
from callmeter.operators.analytics import REPORT_LOOKBACK, filter_trailing_window
from callmeter.operators.messages import (
    DECODE_ERROR_COLUMN,
    get_dead_letters,
    decode,
    decode_with_schema,
    get_decoded_events,
    require_all_decoded,
)
from callmeter.operators.rollup import (
    to_partial_aggregates,
    roll_up,
    widen_latency_type,
)
from callmeter.operators.spans import in_ranges, compute_time_ranges
from callmeter.schema import (
    DEAD_LETTER_SCHEMA,
    DIMENSIONS,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    KPI_SCHEMA,
    PRODUCER_RECORD_SCHEMA,
)
from callmeter.session import collect_bounded, cached
from callmeter.sources.catalog_history import CatalogHistory
from callmeter.sources.history_table import HistoryTable, with_partition_columns
from callmeter.sources.registry import (
    INITIAL_SCHEMA,
    EventSchema,
    Registry,
    get_current_schemas,
)
from callmeter.sources.rollup_table import RollupTable, hour_partition_value
from callmeter.sources.split_topic import DeadLetterRouter
from callmeter.sources.store import JobStep, TableStore
from callmeter.sources.topic import read_file_stream, read_message_stream
from callmeter.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    BatchHandler,
    CheckpointMismatchError,
    Trigger,
    to_event_stream,
    finish,
    get_job_name,
    start,
)


def publish_continuously(
    spark: SparkSession,
    source: str,
    topic: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    schema: EventSchema = INITIAL_SCHEMA,
) -> StreamingQuery:
    """Run `publish_records` on the record files at `source` in arrival order."""

    def publish_batch(batch_df: DataFrame, step: JobStep) -> None:
        publish_records(batch_df, topic, quarantine_path, schema)

    return start(
        read_file_stream(spark, source, PRODUCER_RECORD_SCHEMA),
        publish_batch,
        [],
        checkpoint,
        trigger,
    )


def ingest_history(
    spark: SparkSession,
    source: str,
    history_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    strict: bool = False,
) -> StreamingQuery:
    """Append each micro-batch of the topic to the history table as one load.

    Every valid record is written regardless of its header, including duplicate, late and
    future-dated events. Invalid messages go to `quarantine_path`. With `strict`, they instead fail
    the job before their batch is written.
    """
    history = HistoryTable(spark, history_path).declare()
    quarantine = TableStore(spark, quarantine_path).create(DEAD_LETTER_SCHEMA)
    load_batch = _make_load_handler(history.append_load, quarantine, strict)
    messages = read_message_stream(spark, source)
    return start(messages, load_batch, [history, quarantine], checkpoint, trigger)


def ingest_catalog_table(
    spark: SparkSession,
    source: str,
    table_name: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    location: str | None = None,
) -> StreamingQuery:
    """Like `ingest_history`, but write to a catalog table that any SQL session can query by name.

    Only the first batch after a restart may already have been fully or partially written, so only
    that batch is deduplicated against existing rows with the same batch ID.
    """
    table, job_name = CatalogHistory(spark, table_name).declare(location), get_job_name(
        spark, checkpoint
    )
    may_be_replayed = table.writer is not None
    if not may_be_replayed:
        table.writer = f"{job_name} {table.next_load()}"
    writer_name, first_batch_id = table.writer.split()
    if writer_name != job_name:
        raise CheckpointMismatchError(
            f"{table_name} was filled under another checkpoint"
        )

    def append_events(events: DataFrame, step: JobStep) -> None:
        nonlocal may_be_replayed
        batch_id, new_rows = int(first_batch_id) + step.number, events.select(
            *EVENT_FIELDS
        )
        if may_be_replayed:
            event_dates = collect_bounded(
                with_partition_columns(events).select("event_date").distinct()
            )
            batch_filter = F.col("event_date").isin(event_dates) & (
                F.col("batch_id") == batch_id
            )
            new_rows = new_rows.exceptAll(
                table.read().filter(batch_filter).select(*EVENT_FIELDS)
            )
        table.append_load(new_rows, batch_id)
        may_be_replayed = False

    quarantine = TableStore(spark, quarantine_path).create(DEAD_LETTER_SCHEMA)
    messages = read_message_stream(spark, source)
    return start(
        messages,
        _make_load_handler(append_events, quarantine),
        [quarantine],
        checkpoint,
        trigger,
    )


def _make_load_handler(
    append_events: BatchHandler, quarantine: TableStore, strict: bool = False
) -> BatchHandler:
    def load_batch(batch_df: DataFrame, step: JobStep) -> None:
        with cached(decode_with_schema(batch_df)) as decoded:
            if strict:
                require_all_decoded(decoded)
            message_count, error_count = decoded.agg(
                F.count("*"), F.count(DECODE_ERROR_COLUMN)
            ).first()
            if error_count:
                quarantine.append(get_dead_letters(decoded).hint("rebalance"), step)
            if message_count > error_count:
                append_events(get_decoded_events(decoded), step)

    return load_batch


def rejoin_history(
    spark: SparkSession,
    source: str,
    history_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> int:
    """Recover from a lost checkpoint: replay the topic, insert missing rows and return their count.

    Each event ends up in the table at least as many times as it appears in the topic, so producer
    duplicates are preserved. Duplicates can be any number of batches apart, so the backlog is
    staged under the new checkpoint and compared with the table as a whole. `ingest_history` can
    then resume from that checkpoint.
    """
    history = HistoryTable(spark, history_path).declare()
    job_name = get_job_name(spark, checkpoint)
    if job_name in history.marks:
        return 0
    quarantine = TableStore(spark, quarantine_path).create(DEAD_LETTER_SCHEMA)
    backlog = TableStore(spark, f"{checkpoint}/backlog").create(EVENT_SCHEMA)

    def stage_batch(batch_df: DataFrame, step: JobStep) -> None:
        with cached(decode_with_schema(batch_df)) as decoded:
            quarantine_new_dead_letters(get_dead_letters(decoded), quarantine, step)
            backlog.append(get_decoded_events(decoded), step)

    finish(
        start(
            read_message_stream(spark, source),
            stage_batch,
            [backlog],
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    last_step = JobStep(job_name, backlog.marks.get(job_name, -1))
    quarantine.append(quarantine.read([]), last_step)
    inserted_count = insert_missing(backlog.read(), history, last_step, every_copy=True)
    backlog.overwrite(backlog.read([]))
    return inserted_count


def ingest_rollup(
    spark: SparkSession,
    source: str,
    registry: Registry,
    target: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    dimensions: Sequence[str] = DIMENSIONS,
    grain: timedelta = MINUTE,
) -> StreamingQuery:
    """Maintain a rollup of the topic, counting undecodable messages in `skipped_messages`.

    The job is stateless and has no watermark, so late events are never dropped. With near-unique
    dimensions, a streaming aggregation would need about one state row per event. Batches are
    append-only. Closed hours are compacted by `consolidate`, which can run concurrently.
    """
    messages = read_message_stream(spark, source)
    table = _declare_rollup_table(messages, registry, target, dimensions, grain)

    def append_batch(events: DataFrame, step: JobStep) -> None:
        table.add(roll_up(widen_latency_type(events), dimensions, grain), step)

    return start(messages, append_batch, [table], checkpoint, trigger, registry)


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    registry: Registry,
    rollup_path: str,
    target: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Maintain a per-minute rollup and overwrite the single-row KPI table after every batch.

    KPIs are computed from a summary with one row per minute and model, which is rebuilt from the
    rollup on startup. Each batch then rereads only the minutes it affects. Without `as_of`, the
    lookback window ends at the time of each refresh.
    """
    messages = read_message_stream(spark, source)
    rollup_table = _declare_rollup_table(
        messages, registry, rollup_path, DIMENSIONS, MINUTE
    )
    kpi_table = TableStore(spark, target).create(KPI_SCHEMA)
    summary_table = TableStore(spark, f"{checkpoint}/minutes")
    summary_table.create(dashboard.summarise_by_minute(rollup_table.read([])).schema)

    def publish_kpis(summaries: DataFrame, window_end: datetime) -> None:
        summary_table.overwrite(
            filter_trailing_window(summaries, window_end).hint("rebalance")
        )
        kpi_table.overwrite(
            dashboard.compute_kpis_from_summaries(summary_table.read(), window_end)
        )

    def process_batch(events: DataFrame, step: JobStep) -> None:
        rollup_table.add(roll_up(widen_latency_type(events)), step)
        window_end = as_of or datetime.now(UTC)
        recent_rows = filter_trailing_window(to_partial_aggregates(events), window_end)
        minutes = collect_bounded(
            recent_rows.select(period_number("minute_ts", MINUTE)).distinct()
        )
        range_filter = in_ranges("minute_ts", compute_time_ranges(minutes, MINUTE))
        rollup_df = rollup_table.merged(
            {hour_partition_value(EPOCH + minute * MINUTE) for minute in minutes}
        )
        is_affected_minute = period_number("minute_ts", MINUTE).isin(minutes)
        recomputed = dashboard.summarise_by_minute(
            rollup_df.filter(range_filter & is_affected_minute)
        )
        publish_kpis(
            summary_table.read().filter(~is_affected_minute).unionByName(recomputed),
            window_end,
        )

    started_at = as_of or datetime.now(UTC)
    hours = [
        hour
        for hour in rollup_table.chunks()
        if hour >= hour_partition_value(started_at - REPORT_LOOKBACK)
    ]
    publish_kpis(dashboard.summarise_by_minute(rollup_table.merged(hours)), started_at)
    return start(messages, process_batch, [rollup_table], checkpoint, trigger, registry)


def _declare_rollup_table(
    messages: DataFrame,
    registry: Registry,
    path: str,
    dimensions: Sequence[str],
    grain: timedelta,
) -> RollupTable:
    rollup_df = roll_up(
        widen_latency_type(to_event_stream(messages, registry)), dimensions, grain
    )
    return RollupTable(messages.sparkSession, path).declare(rollup_df.schema)


def route_dead_letters(
    spark: SparkSession,
    source: str,
    registry: Registry,
    events_path: str,
    dead_letters_path: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Write each message once: as a decoded event, or unchanged as a dead letter with a reason."""
    router = DeadLetterRouter(spark, events_path, dead_letters_path)

    def route_batch(batch_df: DataFrame, step: JobStep) -> None:
        router.add(decode(batch_df, get_current_schemas(spark, registry)), step)

    messages = read_message_stream(spark, source)
    return start(
        messages, route_batch, [router.events, router.letters], checkpoint, trigger
    )
