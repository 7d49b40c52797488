"""Queries that write, read and maintain the history table."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from callmeter.functions.measures import event_timestamp, event_metrics
from callmeter.functions.utc import utc_date
from callmeter.jobs.history_upkeep import (
    TARGET_FILE_BYTES,
    backfill_columns,
    compact,
    expire,
)
from callmeter.jobs.recovery import merge_topic
from callmeter.operators import history
from callmeter.operators.history import EVENT_COLUMNS
from callmeter.operators.messages import add_missing_fields
from callmeter.operators.spans import compute_range_boundaries
from callmeter.plans.defaults import (
    AGENT,
    CUTOFF,
    TIME_TRAVEL_AS_OF,
    SCAN_END,
    SCAN_START,
)
from callmeter.plans.inputs import read_topic_events, read_topic_schemas
from callmeter.plans.shared_sql import DECODED_EVENTS_CTE, EVENT_FIELDS_SQL
from callmeter.schema import EVENT_FIELDS, columns
from callmeter.session import materialize, new_work_dir
from callmeter.sources.catalog_history import CatalogHistory
from callmeter.sources.history_table import HistoryTable
from callmeter.sources.tables import read_events, read_table

_ADDED = columns(user_id=StringType(), cost_usd=DoubleType())


def _create_history_table(spark: SparkSession) -> HistoryTable:
    return HistoryTable(spark, new_work_dir(spark, "history")).declare()


def write_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load events into a history table and return each agent's daily totals and bucket."""
    table = _create_history_table(spark).bulk_load(read_events(spark, data_dir))
    return history.aggregate_agent_daily_totals(table.read(), "agent_bucket")


def scan_events(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SCAN_START,
    end: datetime = SCAN_END,
    agent_id: str | None = AGENT,
) -> DataFrame:
    """Load a history table, then scan it by agent and time range with date and bucket pruning."""
    table = _create_history_table(spark).bulk_load(read_events(spark, data_dir))
    return table.scan(start, end, agent_id).select(*EVENT_COLUMNS)


SCAN_EVENTS_SQL = f"""
SELECT {EVENT_FIELDS_SQL}, event_timestamp FROM agent_events
WHERE agent_id = '{AGENT}'
    AND event_timestamp >= TIMESTAMPTZ '{SCAN_START}'
    AND event_timestamp < TIMESTAMPTZ '{SCAN_END}'"""


def browse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview 20 events from the history table, in no particular order."""
    return history.preview_events(read_events(spark, data_dir))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent events by event time."""
    return history.get_latest_events(read_events(spark, data_dir))


LATEST_EVENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY event_timestamp DESC, task_id, {EVENT_FIELDS_SQL})::INTEGER AS row_no,
       {EVENT_FIELDS_SQL}, event_timestamp
FROM agent_events QUALIFY row_no <= 20"""


def events_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = TIME_TRAVEL_AS_OF
) -> DataFrame:
    """Return the events committed at or before `moment` (time travel)."""
    return history.as_of(read_events(spark, data_dir), moment).select(*EVENT_COLUMNS)


EVENTS_AS_OF_SQL = f"""
SELECT {EVENT_FIELDS_SQL}, event_timestamp
FROM agent_events WHERE committed_at <= TIMESTAMPTZ '{TIME_TRAVEL_AS_OF}'"""


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loads, showing table growth and the commit times available for time travel."""
    return history.build_load_history(read_events(spark, data_dir))


LOAD_HISTORY_SQL = """
SELECT batch_id, max(committed_at) AS committed_at,
       lag(batch_id) OVER (ORDER BY batch_id) AS parent_batch_id, count(*) AS added_rows,
       (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS total_rows,
       count(DISTINCT event_timestamp::DATE) AS days_touched
FROM agent_events GROUP BY batch_id"""


def restated_hours(
    spark: SparkSession, data_dir: str, reported_at: datetime = TIME_TRAVEL_AS_OF
) -> DataFrame:
    """Find the hours whose counts changed after `reported_at` due to late-arriving events."""
    return history.find_restated_hours(read_events(spark, data_dir), reported_at)


RESTATED_HOURS_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS event_hour, model,
       count(*) FILTER (early) AS events_before, count(*) AS events_after,
       count(*) FILTER (early AND status <> 'success') AS errors_before,
       count(*) FILTER (status <> 'success') AS errors_after
FROM (SELECT *, committed_at <= TIMESTAMPTZ '{TIME_TRAVEL_AS_OF}' AS early FROM agent_events)
WHERE event_timestamp < TIMESTAMPTZ '{TIME_TRAVEL_AS_OF}'
GROUP BY event_hour, model HAVING events_before <> events_after"""


def _count_files_per_day(table: HistoryTable, name: str) -> DataFrame:
    return table.data_files().groupBy("event_date").agg(F.count("*").alias(name))


def compact_events(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Load events in three appends, compact their shared date partitions and return daily stats."""
    events = read_events(spark, data_dir)
    table = _create_history_table(spark)
    for boundary in compute_range_boundaries(events, F.col("batch_id"), 3):
        table.bulk_load(events.filter(F.col("batch_id") <= boundary))
        events = events.filter(F.col("batch_id") > boundary)
    table.bulk_load(events)
    files_before = materialize(_count_files_per_day(table, "files_before"))
    compact(table, file_bytes)
    return (
        table.read()
        .groupBy("event_date")
        .agg(*event_metrics(), F.count_distinct("batch_id").alias("load_count"))
        .join(files_before, "event_date")
        .join(_count_files_per_day(table, "files_after"), "event_date")
    )


def expire_history(
    spark: SparkSession, data_dir: str, older_than: datetime = CUTOFF
) -> DataFrame:
    """Load a history table, expire versions older than the cutoff and list those retained."""
    table = _create_history_table(spark).bulk_load(read_events(spark, data_dir))
    expire(table, older_than)
    return history.list_versions(table.read())


EXPIRE_HISTORY_SQL = f"""
WITH loads AS (
    SELECT batch_id, max(committed_at) AS committed_at, count(*) AS own_rows,
           max(committed_at) >= TIMESTAMPTZ '{CUTOFF}' OR batch_id = max(batch_id) OVER () AS kept
    FROM agent_events GROUP BY batch_id),
grown AS (
    SELECT batch_id, committed_at,
           own_rows + if(batch_id = min(batch_id) OVER (),
                         (SELECT coalesce(sum(own_rows), 0) FROM loads WHERE NOT kept), 0) AS added
    FROM loads WHERE kept)
SELECT batch_id, committed_at, added::BIGINT AS added_rows,
       (sum(added) OVER (ORDER BY batch_id))::BIGINT AS total_rows
FROM grown"""


def add_history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `user_id` and `cost_usd` to a catalog table, append topic events and return all rows."""
    events = read_events(spark, data_dir)
    table_name = f"default.agent_events_{uuid.uuid4().hex}"
    table = (
        CatalogHistory(spark, table_name)
        .declare(new_work_dir(spark, "history"))
        .bulk_load(events)
    )
    table.add_columns(_ADDED)
    table.append_load(read_topic_events(spark, data_dir), table.next_load())
    return table.read().select(*EVENT_FIELDS, *_ADDED.names)


ADD_HISTORY_COLUMNS_SQL = f"""{DECODED_EVENTS_CTE}
SELECT {EVENT_FIELDS_SQL}, user_id, cost_usd FROM topic_events
UNION ALL SELECT {EVENT_FIELDS_SQL}, NULL, NULL FROM agent_events"""


def backfill_history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill `user_id` and `cost_usd` on stored rows from the topic and return all rows."""
    table = _create_history_table(spark)
    table.add_columns(_ADDED)
    table.bulk_load(read_events(spark, data_dir))
    column_types = {column.name: column.dataType.simpleString() for column in _ADDED}
    backfill_columns(
        table,
        add_missing_fields(read_topic_events(spark, data_dir), **column_types),
        _ADDED.names,
    )
    return table.read().select(*EVENT_FIELDS, *_ADDED.names)


BACKFILL_HISTORY_COLUMNS_SQL = f"""{DECODED_EVENTS_CTE},
latest AS (
    SELECT ({EVENT_FIELDS_SQL}) AS sent,
           arg_max(user_id, (msg_timestamp, msg_partition, msg_offset)) AS user_id,
           arg_max(cost_usd, (msg_timestamp, msg_partition, msg_offset)) AS cost_usd
    FROM topic_events GROUP BY sent)
SELECT {EVENT_FIELDS_SQL}, user_id, cost_usd
FROM agent_events LEFT JOIN latest ON sent IS NOT DISTINCT FROM ({EVENT_FIELDS_SQL})"""


def merge_topic_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert topic events missing from the history table and return stats per day and agent."""
    table = _create_history_table(spark).bulk_load(read_events(spark, data_dir))
    is_existing_row = F.col("batch_id") <= table.last_load
    messages = read_table(spark, data_dir, "topic_messages")
    merge_topic(
        messages,
        read_topic_schemas(spark, data_dir),
        table,
        new_work_dir(spark, "quarantine"),
    )
    return (
        table.read()
        .groupBy(utc_date(event_timestamp()).alias("event_date"), "agent_id")
        .agg(
            F.count_if(is_existing_row).alias("rows_before"),
            F.count_if(~is_existing_row).alias("rows_inserted"),
            F.count("*").alias("rows_after"),
            F.sum("latency_ms").alias("total_latency_ms"),
        )
    )


MERGE_TOPIC_INTO_HISTORY_SQL = f"""{DECODED_EVENTS_CTE},
missing AS (SELECT {EVENT_FIELDS_SQL} FROM topic_events EXCEPT SELECT {EVENT_FIELDS_SQL} FROM agent_events)
SELECT epoch_ms(event_time)::DATE AS event_date, agent_id, count(*) FILTER (stored) AS rows_before,
       count(*) FILTER (NOT stored) AS rows_inserted, count(*) AS rows_after,
       sum(latency_ms)::BIGINT AS total_latency_ms
FROM (SELECT {EVENT_FIELDS_SQL}, true AS stored FROM agent_events UNION ALL SELECT *, false FROM missing)
GROUP BY ALL"""
