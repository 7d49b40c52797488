"""Batch jobs for the topic: validate and publish records, and decode and audit messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.functions.utc import timestamp_literal
from callmeter.jobs.publish import publish_records
from callmeter.jobs.recovery import retry_dead_letters
from callmeter.operators import messages, topic_audit, validation
from callmeter.plans.defaults import CUTOFF
from callmeter.plans.inputs import read_topic_events, read_topic_schemas
from callmeter.plans.shared_sql import (
    DEAD_LETTERS_CTE,
    DECODED_EVENTS_CTE,
    DECODED_EVENTS_V1_CTE,
    VALIDATION_ERRORS_CTE,
    EVENT_FIELDS_SQL,
)
from callmeter.schema import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS
from callmeter.session import new_work_dir
from callmeter.sources.registry import load_schemas
from callmeter.sources.split_topic import DeadLetterRouter
from callmeter.sources.tables import read_events, read_table
from callmeter.sources.topic import FileTopic

# Fields added in schema versions after v1.
LATER_FIELDS = {"error_code": "string", "user_id": "string", "cost_usd": "double"}


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every missing or invalid field in the pending producer records."""
    return validation.get_field_errors(read_table(spark, data_dir, "producer_records"))


VALIDATE_EVENTS_SQL = f"WITH {VALIDATION_ERRORS_CTE} FROM problems"


def publish_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the valid records to a six-partition topic keyed by agent, and read it back."""
    output = output or new_work_dir(spark, "publish")
    records = read_table(spark, data_dir, "producer_records")
    publish_records(records, f"{output}/topic", f"{output}/rejected")
    published = FileTopic(spark, f"{output}/topic").read()
    return published.select(
        "record_id", "msg_key", "msg_value", *MESSAGE_POSITION_COLUMNS
    )


def unframe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into its key, header and payload to help debug decoding failures."""
    return messages.parse_frames(read_table(spark, data_dir, "topic_messages"))


UNFRAME_MESSAGES_SQL = """
SELECT msg_partition, msg_offset, try(decode(msg_key)) AS key_text,
       ('0x' || left(digits, 2))::INTEGER AS magic_byte,
       ('0x' || substr(digits, 3, 8))::BIGINT AS schema_id, unhex(substr(digits, 11)) AS body
FROM (SELECT *, if(octet_length(msg_value) >= 5, hex(msg_value), NULL) AS digits
      FROM topic_messages)"""


def decode_events(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode messages with the v1 schema regardless of their header, as the history ingest does.

    Undecodable messages are dropped, or fail the query if `strict` is set.
    """
    decoded = messages.decode_with_schema(read_table(spark, data_dir, "topic_messages"))
    if strict:
        messages.require_all_decoded(decoded)
    return messages.get_decoded_events(decoded).select(
        *MESSAGE_POSITION_COLUMNS, *EVENT_FIELDS, "event_timestamp"
    )


DECODE_EVENTS_SQL = f"""{DECODED_EVENTS_V1_CTE}
SELECT msg_partition, msg_offset, {EVENT_FIELDS_SQL}, event_timestamp FROM topic_events"""


def decode_versioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed row using its writer schema, dropping undecodable ones."""
    events = messages.add_missing_fields(
        read_topic_events(spark, data_dir), **LATER_FIELDS
    )
    return events.select(
        *MESSAGE_POSITION_COLUMNS, "schema_id", *EVENT_FIELDS, *LATER_FIELDS
    )


DECODE_VERSIONED_EVENTS_SQL = f"""{DECODED_EVENTS_CTE}
SELECT msg_partition, msg_offset, schema_id, {EVENT_FIELDS_SQL}, error_code, user_id, cost_usd
FROM topic_events"""


def encode_history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored events as messages with the latest schema, ready to be republished."""
    events = read_events(spark, data_dir).select(*EVENT_FIELDS, "event_timestamp")
    encoded = messages.encode(events, read_topic_schemas(spark, data_dir)[-1])
    return encoded.select(
        "msg_key", "msg_value", F.col("event_timestamp").alias("msg_timestamp")
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, known_at: datetime = CUTOFF
) -> DataFrame:
    """Decode with the schemas registered by `known_at`; retry dead letters with all schemas."""
    versions = read_table(spark, data_dir, "schema_versions")
    known_schemas = load_schemas(
        versions.filter(F.col("registered_at") <= timestamp_literal(known_at))
    )
    output = new_work_dir(spark, "dead-letter-retry")
    router = DeadLetterRouter(spark, f"{output}/events", f"{output}/dead-letters")
    router.add(
        messages.decode(read_table(spark, data_dir, "topic_messages"), known_schemas)
    )

    first_pass = set(router.events.pieces())
    retry_dead_letters(router, load_schemas(versions))
    recovered = router.events.read(sorted(set(router.events.pieces()) - first_pass))
    unrecovered = router.letters.read()
    return (
        recovered.withColumn("recovered", F.lit(True))
        .unionByName(
            unrecovered.withColumn("recovered", F.lit(False)), allowMissingColumns=True
        )
        .select(
            *MESSAGE_POSITION_COLUMNS,
            "recovered",
            "event_time",
            "agent_id",
            "task_id",
            "status",
        )
    )


REPLAY_DEAD_LETTERS_SQL = f"""{DECODED_EVENTS_CTE}
SELECT msg_partition, msg_offset, schema_id IS NOT NULL AS recovered,
       event_time, agent_id, task_id, status
FROM topic_messages LEFT JOIN records USING (msg_partition, msg_offset)
WHERE schema_id IS NULL OR schema_id IN (
    SELECT schema_id FROM schema_versions WHERE registered_at > TIMESTAMPTZ '{CUTOFF}')"""


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize undecodable messages by hour and reason, including how many agents sent them."""
    raw_messages = read_table(spark, data_dir, "topic_messages")
    return topic_audit.summarize_dead_letters(
        messages.decode(raw_messages, read_topic_schemas(spark, data_dir))
    )


DEAD_LETTER_SUMMARY_SQL = f"""{DECODED_EVENTS_CTE}, {DEAD_LETTERS_CTE}
SELECT sent_hour, reason, count(*) AS messages, count(DISTINCT msg_key) AS distinct_keys,
       messages / sent AS message_share
FROM dead_letters JOIN (
    SELECT date_trunc('hour', msg_timestamp) AS sent_hour, count(*) AS sent
    FROM topic_messages GROUP BY sent_hour) ON sent_hour = date_trunc('hour', msg_timestamp)
GROUP BY sent_hour, reason, sent"""


def schema_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema version adoption, to show when an old version can be retired."""
    schemas = read_topic_schemas(spark, data_dir)
    decoded = messages.decode(read_table(spark, data_dir, "topic_messages"), schemas)
    return topic_audit.summarize_schema_adoption(
        messages.get_decoded_events(decoded), schemas
    )


SCHEMA_VERSION_ADOPTION_SQL = f"""{DECODED_EVENTS_CTE},
sent AS (
    SELECT *, msg_timestamp::DATE AS sent_date, row_number() OVER (
        PARTITION BY sent_date, agent_id
        ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1 AS closes_day
    FROM topic_events)
SELECT sent_date, schema_id, schema_version, count(*) AS messages,
       messages / sum(messages) OVER (PARTITION BY sent_date) AS message_share,
       count(DISTINCT agent_id) AS agents, count(*) FILTER (closes_day) AS agents_at_close
FROM sent JOIN schema_versions USING (schema_id) GROUP BY sent_date, schema_id, schema_version"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps where the topic has lost messages. Consumers skip these gaps silently."""
    return topic_audit.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       lag(msg_timestamp) OVER in_order AS before_at, msg_timestamp AS after_at
FROM topic_messages WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0"""


def key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agents whose messages span multiple partitions or are not all keyed by agent ID."""
    return topic_audit.key_routing_audit(read_topic_events(spark, data_dir))


KEY_ROUTING_AUDIT_SQL = f"""{DECODED_EVENTS_CTE},
homes AS (
    SELECT agent_id, msg_partition AS home_partition
    FROM topic_events GROUP BY agent_id, msg_partition
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY count(*) DESC, msg_partition) = 1)
SELECT agent_id, count(*) AS messages, count(DISTINCT msg_partition) AS partition_count,
       home_partition, count(*) FILTER (msg_partition <> home_partition) AS stray_messages,
       count(*) FILTER (msg_key IS DISTINCT FROM encode(agent_id)) AS bad_keys
FROM topic_events JOIN homes USING (agent_id)
GROUP BY agent_id, home_partition HAVING stray_messages + bad_keys > 0"""


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew and identify the hottest key in each partition."""
    return topic_audit.compute_partition_skew(
        read_table(spark, data_dir, "topic_messages")
    )


PARTITION_BALANCE_SQL = """
WITH keys AS (
    SELECT msg_partition, msg_key AS top_key, count(*) AS key_messages
    FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY msg_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY count(*) DESC, msg_key) = 1)
SELECT msg_partition, count(*) AS messages, messages / sum(messages) OVER () AS message_share,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT msg_key) AS distinct_keys, top_key,
       coalesce(key_messages, 0) AS top_key_messages
FROM topic_messages LEFT JOIN keys USING (msg_partition)
GROUP BY msg_partition, top_key, key_messages"""


def reconcile_topic_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the history table by hour to detect missing or extra events."""
    return topic_audit.reconcile(
        read_topic_events(spark, data_dir), read_events(spark, data_dir)
    )


RECONCILE_TOPIC_WITH_HISTORY_SQL = f"""{DECODED_EVENTS_CTE},
sides AS (
    SELECT event_time, 'topic' AS side FROM topic_events
    UNION ALL SELECT event_time, 'history' FROM agent_events
    UNION ALL SELECT event_time, 'both' FROM (
        SELECT {EVENT_FIELDS_SQL} FROM topic_events INTERSECT ALL SELECT {EVENT_FIELDS_SQL} FROM agent_events))
SELECT date_trunc('hour', epoch_ms(event_time))::TIMESTAMPTZ AS event_hour,
       count(*) FILTER (side = 'topic') AS topic_events,
       count(*) FILTER (side = 'history') AS history_events,
       count(*) FILTER (side = 'both') AS matched_events,
       topic_events - matched_events AS only_topic, history_events - matched_events AS only_history
FROM sides GROUP BY event_hour"""
