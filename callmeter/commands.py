"""CLI wrappers for the jobs. Every option is a path or a scalar value.

`topic` is `kafka://host:port/name` or a directory of message files. `schemas` is the path to a
schema_versions table, which streams reload for each micro-batch. Streaming jobs run indefinitely
unless `drain` is set, in which case they process the backlog and stop.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callmeter.functions.utc import MINUTE
from callmeter.jobs import history_upkeep, recovery, rollup_upkeep
from callmeter.jobs.end_to_end import run_end_to_end
from callmeter.jobs.publish import (
    TOPIC_PARTITIONS,
    PublishResult,
    read_delivery_log,
    publish_records,
)
from callmeter.operators import history
from callmeter.operators.messages import decode, get_decoded_events
from callmeter.operators.rollup import roll_up
from callmeter.schema import (
    API_REQUEST_SCHEMA,
    DIMENSIONS,
    HISTORY_SCHEMA,
    PRODUCER_RECORD_SCHEMA,
)
from callmeter.sources.history_table import HistoryTable
from callmeter.sources.registry import INITIAL_SCHEMA, read_schemas
from callmeter.sources.rollup_table import (
    RollupTable,
    hour_partition_value,
    write_rollup,
)
from callmeter.sources.split_topic import DeadLetterRouter
from callmeter.sources.store import TableStore
from callmeter.sources.topic import (
    LandingDirectory,
    read_file_stream,
    read_message_stream,
    read_messages,
)
from callmeter.streaming import (
    agent_state,
    api_latency,
    ingest,
    load_delay,
    sessions,
    windows,
)
from callmeter.streaming.deduplicate import deduplicate_events
from callmeter.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    Trigger,
    finish,
)

_ALL_DIMENSIONS = ",".join(DIMENSIONS)


def _get_trigger(drain: bool) -> Trigger:
    return AVAILABLE_NOW_TRIGGER if drain else PROCESSING_TIME_TRIGGER


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCER_RECORD_SCHEMA).parquet(path)


def publish(
    spark: SparkSession,
    records: str,
    topic: str,
    quarantine: str,
    schemas: str | None = None,
) -> PublishResult:
    """Validate records and publish the valid ones using the latest of `schemas` (default: v1)."""
    schema = read_schemas(spark, schemas)[-1] if schemas else INITIAL_SCHEMA
    return publish_records(_read_records(spark, records), topic, quarantine, schema)


def publish_continuously(
    spark: SparkSession,
    records: str,
    topic: str,
    quarantine: str,
    checkpoint: str,
    schemas: str | None = None,
    drain: bool = False,
) -> None:
    """Publish record files as they arrive in a directory, preserving per-agent ordering."""
    schema = read_schemas(spark, schemas)[-1] if schemas else INITIAL_SCHEMA
    paths = records, topic, quarantine, checkpoint
    finish(ingest.publish_continuously(spark, *paths, _get_trigger(drain), schema))


def deliveries(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the per-record delivery log of the source that uses this quarantine path."""
    return read_delivery_log(spark, quarantine)


def end_to_end(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Publish records, ingest them into the history and rollup tables, and report on both."""
    return run_end_to_end(_read_records(spark, records), output)


def ingest_history(
    spark: SparkSession,
    topic: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    drain: bool = False,
    strict: bool = False,
) -> None:
    """Stream the topic into the history table. `strict` stops at the first undecodable message."""
    finish(
        ingest.ingest_history(
            spark, topic, table, quarantine, checkpoint, _get_trigger(drain), strict
        )
    )


def ingest_catalog_table(
    spark: SparkSession,
    topic: str,
    name: str,
    quarantine: str,
    checkpoint: str,
    location: str | None = None,
    drain: bool = False,
) -> None:
    """Stream the topic into a catalog table that any SQL session can query by name."""
    paths = quarantine, checkpoint
    finish(
        ingest.ingest_catalog_table(
            spark, topic, name, *paths, _get_trigger(drain), location
        )
    )


def rejoin_history(
    spark: SparkSession, topic: str, table: str, quarantine: str, checkpoint: str
) -> int:
    """Rebuild the history ingestion checkpoint and print the number of missing events inserted."""
    return ingest.rejoin_history(spark, topic, table, quarantine, checkpoint)


def ingest_rollup(
    spark: SparkSession,
    topic: str,
    schemas: str,
    rollup: str,
    checkpoint: str,
    dimensions: str = _ALL_DIMENSIONS,
    grain_minutes: int = 1,
    drain: bool = False,
) -> None:
    """Stream the topic into a rollup."""
    rollup_spec = dimensions.split(","), grain_minutes * MINUTE
    finish(
        ingest.ingest_rollup(
            spark, topic, schemas, rollup, checkpoint, _get_trigger(drain), *rollup_spec
        )
    )


def refresh_dashboard(
    spark: SparkSession,
    topic: str,
    schemas: str,
    rollup: str,
    target: str,
    checkpoint: str,
    as_of: datetime | None = None,
    drain: bool = False,
) -> None:
    """Stream the topic into the minute rollup, refreshing dashboard KPIs on each micro-batch."""
    paths = rollup, target, checkpoint
    finish(
        ingest.refresh_dashboard(
            spark, topic, schemas, *paths, _get_trigger(drain), as_of
        )
    )


def route_dead_letters(
    spark: SparkSession,
    topic: str,
    schemas: str,
    events: str,
    letters: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Split the topic into decoded events and dead letters."""
    paths = events, letters, checkpoint
    finish(
        ingest.route_dead_letters(spark, topic, schemas, *paths, _get_trigger(drain))
    )


def retry_dead_letters(
    spark: SparkSession, schemas: str, events: str, letters: str
) -> int:
    """Move dead letters that can now be decoded to the events table and print the count."""
    return recovery.retry_dead_letters(
        DeadLetterRouter(spark, events, letters), read_schemas(spark, schemas)
    )


def deduplicate(
    spark: SparkSession,
    topic: str,
    schemas: str,
    target: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Stream the topic into a table of deduplicated events."""
    finish(
        deduplicate_events(
            spark, topic, schemas, target, checkpoint, _get_trigger(drain)
        )
    )


def error_rate_alerts(
    spark: SparkSession,
    topic: str,
    schemas: str,
    target: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Record the one-hour sliding windows in which a model's error rate exceeds the threshold."""
    messages = read_message_stream(spark, topic)
    finish(
        windows.error_rate_alerts(
            messages, target, checkpoint, _get_trigger(drain), schemas
        )
    )


def track_sessions(
    spark: SparkSession,
    topic: str,
    schemas: str,
    target: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Maintain a table of sessions per agent."""
    messages = read_message_stream(spark, topic)
    finish(
        sessions.track_sessions(
            messages, target, checkpoint, _get_trigger(drain), schemas
        )
    )


def track_state(
    spark: SparkSession,
    topic: str,
    schemas: str,
    target: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Maintain a current-state table with one row per agent."""
    messages = read_message_stream(spark, topic)
    finish(
        agent_state.track_state(
            messages, target, checkpoint, _get_trigger(drain), schemas
        )
    )


def agent_states(spark: SparkSession, target: str) -> DataFrame:
    """Read the current state of each agent, as maintained by `track_state`."""
    return agent_state.read_agent_states(spark, target)


def feed_loads(spark: SparkSession, table: str, feed: str) -> None:
    """Copy new history table loads to the `feed` directory read by downstream streaming jobs."""
    history_upkeep.append_new_loads_to_feed(
        HistoryTable(spark, table), LandingDirectory(spark, feed)
    )


def bounded_rollup(
    spark: SparkSession,
    feed: str,
    rollup: str,
    set_aside: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Maintain a rollup by model, tool and status, excluding late-arriving events."""
    loads = read_file_stream(spark, feed, HISTORY_SCHEMA)
    finish(
        windows.start_bounded_rollup(
            loads, rollup, set_aside, checkpoint, _get_trigger(drain)
        )
    )


def watch_load_delay(
    spark: SparkSession,
    topic: str,
    schemas: str,
    feed: str,
    target: str,
    checkpoint: str,
    partitions: int = TOPIC_PARTITIONS,
    disorder_minutes: int = load_delay.MAX_OUT_OF_ORDERNESS // MINUTE,
    drain: bool = False,
) -> None:
    """Track whether each message was loaded within ten minutes or is overdue."""
    inputs = (
        read_message_stream(spark, topic),
        schemas,
        read_file_stream(spark, feed, HISTORY_SCHEMA),
    )
    options = {"partitions": partitions, "disorder": disorder_minutes * MINUTE}
    finish(
        load_delay.monitor_load_delay(
            *inputs, target, checkpoint, _get_trigger(drain), **options
        )
    )


def watch_api_latency(
    spark: SparkSession,
    requests: str,
    target: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Track hourly p95 and p99 service latency from a directory of access logs."""
    access_logs = read_file_stream(spark, requests, API_REQUEST_SCHEMA)
    finish(
        api_latency.watch_api_latency(
            access_logs, target, checkpoint, _get_trigger(drain)
        )
    )


def bulk_load(spark: SparkSession, events: str, table: str) -> None:
    """Append Parquet files of history rows to the history table, creating it if needed."""
    HistoryTable(spark, table).declare().bulk_load(
        spark.read.schema(HISTORY_SCHEMA).parquet(events)
    )


def merge_topic(
    spark: SparkSession, topic: str, schemas: str, table: str, quarantine: str
) -> int:
    """Insert topic events that are missing from the history table and print the count."""
    messages = read_messages(spark, topic)
    schema_versions = read_schemas(spark, schemas)
    return recovery.merge_topic(
        messages, schema_versions, HistoryTable(spark, table), quarantine
    )


def scan(
    spark: SparkSession,
    table: str,
    start: datetime,
    end: datetime,
    agent_id: str | None = None,
    loaded_by: datetime | None = None,
) -> DataFrame:
    """Read a time range from the history table, optionally as of `loaded_by`."""
    events = HistoryTable(spark, table).scan(start, end, agent_id)
    return history.as_of(events, loaded_by) if loaded_by else events


def sql(
    spark: SparkSession, table: str, statement: str, loaded_by: datetime | None = None
) -> DataFrame:
    """Run Spark SQL on the history table (view `agent_events`), optionally as of `loaded_by`."""
    events = HistoryTable(spark, table).read()
    snapshot = history.as_of(events, loaded_by) if loaded_by else events
    snapshot.createOrReplaceTempView("agent_events")
    return spark.sql(statement)


def versions(spark: SparkSession, table: str) -> DataFrame:
    """List the history table's loads, newest first."""
    return history.build_load_history(HistoryTable(spark, table).read()).orderBy(
        "batch_id", ascending=False
    )


def add_columns(spark: SparkSession, table: str, columns: str) -> None:
    """Add nullable columns, such as 'user_id string, cost_usd double', without rewriting a file."""
    TableStore(spark, table).add_columns(StructType.fromDDL(columns))


def backfill_columns(
    spark: SparkSession, topic: str, schemas: str, table: str, columns: str
) -> str:
    """Backfill added columns, such as 'user_id,cost_usd', from the topic; print updated dates."""
    events = get_decoded_events(
        decode(read_messages(spark, topic), read_schemas(spark, schemas))
    )
    history_table = HistoryTable(spark, table)
    column_names = columns.split(",")
    return "\n".join(
        history_upkeep.backfill_columns(history_table, events, column_names)
    )


def compact(
    spark: SparkSession, table: str, file_bytes: int = history_upkeep.TARGET_FILE_BYTES
) -> int:
    """Compact the history table's small files and print the number of files rewritten."""
    return history_upkeep.compact(HistoryTable(spark, table), file_bytes)


def expire(spark: SparkSession, table: str, older_than: datetime) -> None:
    """Expire history table versions before `older_than` without deleting any events."""
    history_upkeep.expire(HistoryTable(spark, table), older_than)


def backfill_rollup(
    spark: SparkSession,
    table: str,
    rollup: str,
    dimensions: str = _ALL_DIMENSIONS,
    grain_minutes: int = 1,
) -> None:
    """Compute a rollup from the full history table."""
    events = HistoryTable(spark, table).read()
    write_rollup(roll_up(events, dimensions.split(","), grain_minutes * MINUTE), rollup)


def rebuild_hours(
    spark: SparkSession, table: str, rollup: str, loaded_after: datetime
) -> str:
    """Recompute and print the rollup hours that have events loaded after `loaded_after`."""
    rollup_table = RollupTable(spark, rollup)
    events = HistoryTable(spark, table).read()
    return "\n".join(rollup_upkeep.rebuild_hours(rollup_table, events, loaded_after))


def consolidate(
    spark: SparkSession,
    table: str,
    closed_by: datetime | None = None,
    max_pieces: int = 1,
) -> None:
    """Compact each table partition that has more than `max_pieces` pieces into a single piece.

    While a stream is writing to a rollup, set `closed_by` to the current time to skip the open
    hour, and raise `max_pieces` so that a few late events do not trigger a rewrite of a whole hour.
    """
    store = TableStore(spark, table)
    if {"minute_ts", "hour"} <= set(store.schema.names):
        store = RollupTable(spark, table)
    closed_chunks = closed_by and [
        chunk for chunk in store.chunks() if chunk < hour_partition_value(closed_by)
    ]
    store.consolidate(closed_chunks, max_pieces)


def upsert_daily_totals(
    spark: SparkSession, table: str, target: str, through: date | None = None
) -> None:
    """Upsert new loads into the daily totals per agent, optionally up to the `through` date."""
    rollup_upkeep.upsert_daily_totals(
        HistoryTable(spark, table).read(), target, through
    )


def show(spark: SparkSession, table: str) -> DataFrame:
    """Read any table maintained by a job, completing an interrupted write if there is one."""
    return TableStore(spark, table).read()


def leftovers(spark: SparkSession, table: str) -> str:
    """Print hidden directories that contain superseded or incomplete data from earlier runs."""
    return "\n".join(TableStore(spark, table).leftovers())
