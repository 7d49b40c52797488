"""Streaming jobs, run to completion over the tables in a data directory.

Most jobs read a table in place. Those that need ordered input or a mid-stream restart replay its
rows unchanged in `spans` batches and restart from their checkpoint after each batch.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.functions import framing
from callmeter.functions.measures import is_failure, sum_where, sum_columns
from callmeter.functions.utc import HOUR, floor_time, timestamp_literal
from callmeter.jobs import end_to_end
from callmeter.jobs.publish import read_delivery_log
from callmeter.operators.history import aggregate_agent_daily_totals
from callmeter.operators.rollup import downsample_rollup
from callmeter.plans import shared_sql
from callmeter.plans.defaults import (
    REJOINED_AT,
    REPLAY_SPANS,
    ROLLOUT_START,
    TOPIC_AS_OF,
)
from callmeter.plans.shared_sql import (
    CELL_COUNT,
    EVENT_METRICS,
    DECODED_EVENTS_CTE,
    DECODED_EVENTS_V1_CTE,
    VALIDATION_ERRORS_CTE,
    EVENT_FIELDS_SQL,
)
from callmeter.schema import DIMENSIONS, EVENT_FIELDS
from callmeter.session import collect_bounded, new_work_dir
from callmeter.sources.history_table import HistoryTable
from callmeter.sources.rollup_table import RollupTable
from callmeter.sources.serving import replace_table
from callmeter.sources.store import TableStore
from callmeter.sources.tables import SCHEMAS, read_events, read_table, table_path
from callmeter.sources.topic import MAX_BATCH_BYTES, LandingDirectory, read_file_stream
from callmeter.streaming import (
    agent_state,
    api_latency,
    deduplicate,
    ingest,
    load_delay,
    sessions,
    windows,
)
from callmeter.streaming.replay import TableReplay, deliveries, replay_spans
from callmeter.streaming.runner import AVAILABLE_NOW_TRIGGER, finish


def _make_work_paths(spark: SparkSession, *names: str) -> list[str]:
    work_dir = new_work_dir(spark, names[0])
    return [f"{work_dir}/{name}" for name in names]


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str = "agent_events"
) -> DataFrame:
    path = table_path(data_dir, name)
    return read_file_stream(
        spark, path, SCHEMAS[name], maxBytesPerTrigger=MAX_BATCH_BYTES
    )


def _registry_path(data_dir: str) -> str:
    return table_path(data_dir, "schema_versions")


def _create_replay(rows: DataFrame, order: str) -> TableReplay:
    return TableReplay(rows, order, new_work_dir(rows.sparkSession, "replay"))


def _create_topic_replay(spark: SparkSession, data_dir: str) -> TableReplay:
    return _create_replay(
        read_table(spark, data_dir, "topic_messages"), "msg_timestamp"
    )


def ingest_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into a new history table, and read the table back."""
    history_path, quarantine_path, checkpoint = _make_work_paths(
        spark, "history", "quarantine", "checkpoint"
    )
    topic_path = table_path(data_dir, "topic_messages")
    finish(
        ingest.ingest_history(
            spark,
            topic_path,
            history_path,
            quarantine_path,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return HistoryTable(spark, history_path).read().drop("batch_id", "committed_at")


def resume_history_ingest(
    spark: SparkSession, data_dir: str, spans: int = REPLAY_SPANS
) -> DataFrame:
    """Ingest the topic across checkpoint restarts and return daily totals per agent."""
    history_path, quarantine_path, checkpoint = _make_work_paths(
        spark, "history", "quarantine", "checkpoint"
    )
    topic = _create_topic_replay(spark, data_dir)
    for _ in deliveries([topic], spans):
        finish(
            ingest.ingest_history(
                spark,
                topic.path,
                history_path,
                quarantine_path,
                checkpoint,
                AVAILABLE_NOW_TRIGGER,
            )
        )
    return aggregate_agent_daily_totals(HistoryTable(spark, history_path).read())


RESUME_HISTORY_INGEST_SQL = f"""{DECODED_EVENTS_V1_CTE}
SELECT event_timestamp::DATE AS event_date, agent_id, {EVENT_METRICS}
FROM topic_events GROUP BY ALL"""


def rejoin_history_ingest(
    spark: SparkSession, data_dir: str, rejoined_at: datetime = REJOINED_AT
) -> DataFrame:
    """Recover from a lost checkpoint, resume streaming and return every row with its origin."""
    paths = _make_work_paths(spark, "history", "quarantine", "checkpoint")
    table = (
        HistoryTable(spark, paths[0]).declare().bulk_load(read_events(spark, data_dir))
    )
    messages = read_table(spark, data_dir, "topic_messages")
    topic = LandingDirectory(spark, new_work_dir(spark, "topic"))
    backlog = messages.filter(F.col("msg_timestamp") < timestamp_literal(rejoined_at))
    max_offsets = backlog.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("head")
    )
    max_offset_rows = collect_bounded(max_offsets.select(F.struct("*").alias("end")))
    max_offset_map = F.create_map(
        *(F.lit(value) for pair in max_offset_rows or [(0, None)] for value in pair)
    )
    batch_index = F.when(
        F.col("msg_offset") <= max_offset_map[F.col("msg_partition")], 0
    ).otherwise(1)
    batches = topic.deliver_in_turns(messages, batch_index, turns=2)

    origin = F.when(F.col("batch_id") <= table.last_load, "stored")
    next(batches)
    ingest.rejoin_history(spark, topic.path, *paths)
    origin = origin.when(F.col("batch_id") <= table.last_load, "recovered").otherwise(
        "streamed"
    )
    for _ in batches:
        finish(ingest.ingest_history(spark, topic.path, *paths, AVAILABLE_NOW_TRIGGER))
    return table.read().select(*EVENT_FIELDS, origin.alias("origin"))


REJOIN_HISTORY_INGEST_SQL = f"""{DECODED_EVENTS_V1_CTE},
heads AS (
    SELECT msg_partition, max(msg_offset) AS head FROM topic_messages
    WHERE msg_timestamp < TIMESTAMPTZ '{REJOINED_AT}' GROUP BY msg_partition),
sent AS (
    SELECT {EVENT_FIELDS_SQL}, coalesce(msg_offset <= head, false) AS in_backlog
    FROM topic_events LEFT JOIN heads USING (msg_partition))
SELECT {EVENT_FIELDS_SQL}, 'stored' AS origin FROM agent_events
UNION ALL SELECT {EVENT_FIELDS_SQL}, 'streamed' FROM sent WHERE NOT in_backlog
UNION ALL SELECT *, 'recovered' FROM (
    SELECT {EVENT_FIELDS_SQL} FROM sent WHERE in_backlog
    EXCEPT ALL SELECT {EVENT_FIELDS_SQL} FROM agent_events)"""


def ingest_catalog_table(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Stream the topic into a new catalog table and query it with SQL from a separate session."""
    name = name or f"default.agent_events_{uuid.uuid4().hex}"
    location, *paths = _make_work_paths(spark, "history", "quarantine", "checkpoint")
    topic_path = table_path(data_dir, "topic_messages")
    finish(
        ingest.ingest_catalog_table(
            spark, topic_path, name, *paths, AVAILABLE_NOW_TRIGGER, location
        )
    )
    return spark.newSession().sql(
        """
        SELECT event_date, agent_id, model, count(*) AS event_count,
               count_if(status <> 'success') AS error_count, max(event_timestamp) AS last_event_at,
               max(latency_ms) AS max_latency_ms, sum(input_tokens) AS total_input_tokens,
               sum(output_tokens) AS total_output_tokens
        FROM IDENTIFIER(:name) GROUP BY event_date, agent_id, model""",
        {"name": name},
    )


INGEST_CATALOG_TABLE_SQL = f"""{DECODED_EVENTS_V1_CTE}
SELECT event_timestamp::DATE AS event_date, agent_id, model, count(*) AS event_count,
       count(*) FILTER (status <> 'success') AS error_count, max(event_timestamp) AS last_event_at,
       max(latency_ms) AS max_latency_ms, sum(input_tokens)::BIGINT AS total_input_tokens,
       sum(output_tokens)::BIGINT AS total_output_tokens
FROM topic_events GROUP BY ALL"""


def stream_ordered_delivery(
    spark: SparkSession, data_dir: str, spans: int = REPLAY_SPANS
) -> DataFrame:
    """Publish pending records as they arrive, across restarts; return the stored delivery log."""
    log_path, topic_path, quarantine_path, checkpoint = _make_work_paths(
        spark, "log", "topic", "rejected", "checkpoint"
    )
    records = _create_replay(
        read_table(spark, data_dir, "producer_records"), "record_id"
    )
    for _ in deliveries([records], spans):
        finish(
            ingest.publish_continuously(
                spark,
                records.path,
                topic_path,
                quarantine_path,
                checkpoint,
                AVAILABLE_NOW_TRIGGER,
            )
        )
    return replace_table(read_delivery_log(spark, quarantine_path), log_path)


def ingest_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into a new minute rollup, and read the rollup back."""
    rollup_path, checkpoint = _make_work_paths(spark, "rollup", "checkpoint")
    topic_path = table_path(data_dir, "topic_messages")
    registry_path = _registry_path(data_dir)
    finish(
        ingest.ingest_rollup(
            spark,
            topic_path,
            registry_path,
            rollup_path,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return RollupTable(spark, rollup_path).cells()


INGEST_ROLLUP_STREAM_SQL = f"""{DECODED_EVENTS_CTE}, {shared_sql.cells("topic_events")}
SELECT * EXCLUDE (cell_mean), date_trunc('hour', minute_ts) AS event_hour FROM cells"""


def resume_rollup_ingest(
    spark: SparkSession, data_dir: str, spans: int = REPLAY_SPANS
) -> DataFrame:
    """Roll up the topic across checkpoint restarts and return the stored rollup's hourly totals."""
    rollup_path, checkpoint = _make_work_paths(spark, "rollup", "checkpoint")
    topic = _create_topic_replay(spark, data_dir)
    registry_path = _registry_path(data_dir)
    for _ in deliveries([topic], spans):
        finish(
            ingest.ingest_rollup(
                spark,
                topic.path,
                registry_path,
                rollup_path,
                checkpoint,
                AVAILABLE_NOW_TRIGGER,
            )
        )
    table = RollupTable(spark, rollup_path)
    table.consolidate()
    return downsample_rollup(table.cells(), dimensions=[])


RESUME_ROLLUP_INGEST_SQL = f"""{DECODED_EVENTS_CTE}
SELECT date_trunc('hour', event_timestamp) AS event_hour, {CELL_COUNT} AS rollup_rows,
       {EVENT_METRICS}
FROM topic_events GROUP BY event_hour"""


def follow_schema_rollout(
    spark: SparkSession, data_dir: str, started_at: datetime = ROLLOUT_START
) -> DataFrame:
    """Roll up the topic as new schemas are registered; return totals by hour, model and schema."""
    rollup_path, registry_path, checkpoint = _make_work_paths(
        spark, "rollup", "registry", "checkpoint"
    )
    topic = _create_topic_replay(spark, data_dir)
    registry = LandingDirectory(spark, registry_path)
    versions = read_table(spark, data_dir, "schema_versions")
    registered_before_start = F.col("registered_at") < timestamp_literal(started_at)
    first_uses = (
        topic.rows.groupBy(framing.schema_id(F.col("msg_value")).alias("schema_id"))
        .agg(F.min(topic.place).alias("first_use"))
        .join(versions.filter(~registered_before_start), "schema_id", "left_semi")
    )
    rollouts = collect_bounded(
        first_uses.select(F.struct("first_use", "schema_id").alias("rollout"))
    )

    registry.deliver(versions.filter(registered_before_start))
    trigger = {"processingTime": "50 milliseconds"}
    dimensions = [*DIMENSIONS, "schema_id"]
    query = ingest.ingest_rollup(
        spark, topic.path, registry.path, rollup_path, checkpoint, trigger, dimensions
    )
    try:
        for batch_index in replay_spans(
            [topic], [first_use - 1 for first_use, _ in rollouts]
        ):
            query.processAllAvailable()
            if batch_index < len(rollouts):
                registry.deliver(
                    versions.filter(
                        F.col("schema_id") == rollouts[batch_index].schema_id
                    )
                )
    finally:
        query.stop()

    table = RollupTable(spark, rollup_path)
    skipped_count = (
        F.lit(table.marks.get("skipped_messages", 0)).cast("long").alias("messages")
    )
    return (
        table.read()
        .groupBy(
            floor_time("minute_ts", HOUR).alias("event_hour"), "model", "schema_id"
        )
        .agg(
            F.sum("event_count").alias("messages"),
            sum_where(is_failure(), "event_count").alias("error_count"),
            *sum_columns("total_input_tokens", "total_output_tokens"),
        )
        .unionByName(spark.range(1).select(skipped_count), allowMissingColumns=True)
    )


FOLLOW_SCHEMA_ROLLOUT_SQL = f"""{DECODED_EVENTS_CTE}
SELECT date_trunc('hour', event_timestamp) AS event_hour, model, schema_id, count(*) AS messages,
       count(*) FILTER (status <> 'success') AS error_count,
       sum(input_tokens)::BIGINT AS total_input_tokens,
       sum(output_tokens)::BIGINT AS total_output_tokens
FROM topic_events GROUP BY ALL
UNION ALL BY NAME
SELECT (SELECT count(*) FROM topic_messages) - (SELECT count(*) FROM topic_events) AS messages"""


def route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into events and dead letters; return the dead letters with their reasons."""
    dead_letters_path, events_path, checkpoint = _make_work_paths(
        spark, "dead-letters", "events", "checkpoint"
    )
    topic_path = table_path(data_dir, "topic_messages")
    registry_path = _registry_path(data_dir)
    finish(
        ingest.route_dead_letters(
            spark,
            topic_path,
            registry_path,
            events_path,
            dead_letters_path,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return TableStore(spark, dead_letters_path).read()


ROUTE_DEAD_LETTERS_SQL = (
    f"{DECODED_EVENTS_CTE}, {shared_sql.DEAD_LETTERS_CTE} FROM dead_letters"
)


def stream_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = TOPIC_AS_OF
) -> DataFrame:
    """Refresh the dashboard KPIs while rolling up the topic, and return the stored KPIs."""
    kpis_path, rollup_path, checkpoint = _make_work_paths(
        spark, "dashboard", "rollup", "checkpoint"
    )
    topic_path = table_path(data_dir, "topic_messages")
    registry_path = _registry_path(data_dir)
    finish(
        ingest.refresh_dashboard(
            spark,
            topic_path,
            registry_path,
            rollup_path,
            kpis_path,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
            as_of,
        )
    )
    return TableStore(spark, kpis_path).read()


STREAM_DASHBOARD_SQL = f"""
{DECODED_EVENTS_CTE}, {shared_sql.cells("topic_events")}, {shared_sql.build_kpis_sql(TOPIC_AS_OF)}"""


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events resent by the producer, however far apart the duplicates arrive."""
    events_path, checkpoint = _make_work_paths(spark, "distinct-events", "checkpoint")
    topic_path = table_path(data_dir, "topic_messages")
    registry_path = _registry_path(data_dir)
    finish(
        deduplicate.deduplicate_events(
            spark,
            topic_path,
            registry_path,
            events_path,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return TableStore(spark, events_path).read().select(*EVENT_FIELDS)


STREAM_DEDUPLICATE_EVENTS_SQL = (
    f"{DECODED_EVENTS_CTE} SELECT DISTINCT {EVENT_FIELDS_SQL} FROM topic_events"
)


def run_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish pending records, ingest them into the history and rollup, and summarize both."""
    records = read_table(spark, data_dir, "producer_records")
    return end_to_end.run_end_to_end(
        records, output or new_work_dir(spark, "end-to-end")
    )


RUN_END_TO_END_SQL = f"""WITH {VALIDATION_ERRORS_CTE}
SELECT model, count(*) AS history_events,
       epoch_ms(max(event_time::BIGINT))::TIMESTAMPTZ AS last_event_at, count(*) AS requests,
       count(*) FILTER (status <> 'success') AS error_count,
       try_cast(sum(latency_ms::BIGINT) AS BIGINT) AS total_latency_ms,
       sum(input_tokens::BIGINT)::BIGINT AS total_input_tokens,
       sum(output_tokens::BIGINT)::BIGINT AS total_output_tokens
FROM producer_records ANTI JOIN problems USING (record_id) GROUP BY model"""


def stream_bounded_rollup(
    spark: SparkSession, data_dir: str, spans: int = REPLAY_SPANS
) -> DataFrame:
    """Stream a bounded-state minute rollup of events within ten minutes of their commit time."""
    rollup_path, quarantine_path, checkpoint = _make_work_paths(
        spark, "bounded-rollup", "set-aside", "checkpoint"
    )
    history = _create_replay(read_events(spark, data_dir), "committed_at")
    paths = (rollup_path, quarantine_path, checkpoint)
    parallelism = spark.sparkContext.defaultParallelism
    for _ in deliveries([history], spans):
        finish(
            windows.start_bounded_rollup(
                history.stream(),
                *paths,
                AVAILABLE_NOW_TRIGGER,
                state_partitions=parallelism,
            )
        )
    return RollupTable(spark, rollup_path).cells().drop("event_hour")


STREAM_BOUNDED_ROLLUP_SQL = f"""
SELECT date_trunc('minute', event_timestamp) AS minute_ts, model, tool, status, {EVENT_METRICS}
FROM agent_events
WHERE event_timestamp BETWEEN committed_at - INTERVAL 10 MINUTE
    AND committed_at + INTERVAL 10 MINUTE
GROUP BY ALL"""


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for one-hour sliding windows in which a model's error rate exceeds 5%."""
    alerts_path, checkpoint = _make_work_paths(spark, "alerts", "checkpoint")
    finish(
        windows.error_rate_alerts(
            _read_table_stream(spark, data_dir),
            alerts_path,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return TableStore(spark, alerts_path).read().drop("window_date")


STREAM_ERROR_RATE_ALERTS_SQL = """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, model, count(*) AS event_count,
       count(*) FILTER (status <> 'success') AS failures, failures / event_count AS failure_rate
FROM (
    SELECT model, status, time_bucket(INTERVAL 15 MINUTE, event_timestamp)
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM agent_events)
GROUP BY window_start, model HAVING failures * 20 > event_count"""


def stream_agent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each agent's events as they arrive and return the sessions."""
    sessions_path, checkpoint = _make_work_paths(spark, "sessions", "checkpoint")
    finish(
        sessions.track_sessions(
            _read_table_stream(spark, data_dir),
            sessions_path,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return TableStore(spark, sessions_path).read().drop("bin")


STREAM_AGENT_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, event_timestamp > INTERVAL 30 MINUTE
        + lag(event_timestamp) OVER (PARTITION BY agent_id ORDER BY event_timestamp) AS opens
    FROM agent_events),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY agent_id ORDER BY event_timestamp)
               AS number
    FROM paused)
SELECT agent_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS event_count, count(*) FILTER (status <> 'success') AS failures,
       sum(input_tokens::BIGINT + output_tokens)::BIGINT AS total_tokens
FROM numbered GROUP BY agent_id, number"""


def stream_agent_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each agent's latest event and consecutive failures to identify unhealthy agents."""
    state_path, checkpoint = _make_work_paths(spark, "agent-state", "checkpoint")
    finish(
        agent_state.track_state(
            _read_table_stream(spark, data_dir),
            state_path,
            checkpoint,
            AVAILABLE_NOW_TRIGGER,
        )
    )
    return agent_state.read_agent_states(spark, state_path)


STREAM_AGENT_STATE_SQL = """
SELECT agent_id, count(*) AS event_count, max(event_timestamp) AS last_event_at,
       first(status ORDER BY event_timestamp DESC, status) AS last_status, last_success_at,
       count(*) FILTER (coalesce(event_timestamp > last_success_at, true)) AS failures_since_success
FROM (
    SELECT *, max(event_timestamp) FILTER (status = 'success') OVER (PARTITION BY agent_id)
               AS last_success_at
    FROM agent_events)
GROUP BY agent_id, last_success_at"""


def stream_load_delay(
    spark: SparkSession, data_dir: str, spans: int = REPLAY_SPANS
) -> DataFrame:
    """Report when each message's event was committed to the history table, or flag it overdue."""
    delays_path, checkpoint = _make_work_paths(spark, "load-delays", "checkpoint")
    topic = _create_topic_replay(spark, data_dir)
    registry_path = _registry_path(data_dir)
    history = _create_replay(read_events(spark, data_dir), "committed_at")
    for _ in deliveries([topic, history], spans):
        inputs = topic.stream(), registry_path, history.stream()
        finish(
            load_delay.monitor_load_delay(
                *inputs, delays_path, checkpoint, AVAILABLE_NOW_TRIGGER
            )
        )
    return load_delay.read_load_delays(spark, delays_path)


STREAM_LOAD_DELAY_SQL = f"""{DECODED_EVENTS_CTE}
SELECT msg_partition, msg_offset, min(committed_at) AS stored_at,
       epoch_us(stored_at) // 1000 - epoch_us(msg_timestamp) // 1000 AS delay_ms,
       stored_at IS NULL AS overdue
FROM (SELECT msg_partition, msg_offset, msg_timestamp, ({EVENT_FIELDS_SQL}) AS sent FROM topic_events)
LEFT JOIN (SELECT committed_at, ({EVENT_FIELDS_SQL}) AS stored FROM agent_events)
    ON sent IS NOT DISTINCT FROM stored
    AND committed_at BETWEEN msg_timestamp AND msg_timestamp + INTERVAL 10 MINUTE
GROUP BY msg_partition, msg_offset, msg_timestamp"""


def approx_api_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the services' hourly p95 and p99 latency from the API request stream."""
    latency_path, checkpoint = _make_work_paths(spark, "api-latency", "checkpoint")
    requests = _read_table_stream(spark, data_dir, "api_requests")
    finish(
        api_latency.watch_api_latency(
            requests, latency_path, checkpoint, AVAILABLE_NOW_TRIGGER
        )
    )
    return TableStore(spark, latency_path).read().drop("request_date", "latency_sketch")
