"""Topic audits: offset gaps, key routing, partition skew, schema adoption and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import (
    value_at_max_rank,
    event_timestamp,
    zero_if_null,
    sum_columns,
)
from callmeter.functions.utc import HOUR, floor_time, utc_date
from callmeter.operators.messages import DECODE_ERROR_COLUMN
from callmeter.operators.ordered import with_previous_values
from callmeter.schema import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS
from callmeter.session import materialize
from callmeter.sources.registry import EventSchema

# Offsets are counted in blocks of 2**10 and sorted in runs of 2**20.
_BLOCK_BITS = 10
_RUN_BITS = 20


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each topic partition.

    Gaps are rare, so offsets are counted in blocks first. For complete blocks, only the first and
    last offsets are shuffled and sorted.
    """
    offset = F.col("msg_offset")
    first_missing = F.col("previous_msg_offset") + 1
    block = F.shiftright(offset, _BLOCK_BITS)
    offset_in_block = F.pmod(offset, F.lit(2**_BLOCK_BITS))
    positions = messages.select(
        *MESSAGE_POSITION_COLUMNS, "msg_timestamp", block.alias("block")
    )
    block_counts = positions.groupBy("msg_partition", "block").count()
    incomplete_blocks = materialize(
        block_counts.filter(F.col("count") < 2**_BLOCK_BITS)
    )

    in_incomplete_block = F.col("count").isNotNull()
    flagged = positions.join(incomplete_blocks, ["msg_partition", "block"], "left")
    candidates = flagged.filter(
        in_incomplete_block | offset_in_block.isin(0, 2**_BLOCK_BITS - 1)
    )
    return (
        with_previous_values(
            candidates,
            ["msg_partition"],
            ["msg_offset"],
            F.shiftright(offset, _RUN_BITS),
        )
        .filter(
            (first_missing < offset) & (in_incomplete_block | (offset_in_block == 0))
        )
        .select(
            "msg_partition",
            first_missing.alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - first_missing).alias("missing_count"),
            F.col("previous_msg_timestamp").alias("before_at"),
            F.col("msg_timestamp").alias("after_at"),
        )
    )


def compute_partition_skew(messages: DataFrame) -> DataFrame:
    """Compute each partition's share of the topic's messages and its most frequent key."""
    key_stats = messages.groupBy("msg_partition", "msg_key").agg(
        F.count("*").alias("messages"),
        F.sum(zero_if_null(F.length("msg_value"))).alias("value_bytes"),
    )
    keyed_messages = F.when(F.col("msg_key").isNotNull(), F.col("messages"))
    partition_stats = key_stats.groupBy("msg_partition").agg(
        *sum_columns("messages", "value_bytes"),
        F.count("msg_key").alias("distinct_keys"),
        value_at_max_rank("msg_key", "messages").alias("top_key"),
        zero_if_null(F.max(keyed_messages)).alias("top_key_messages"),
    )
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy())
    return partition_stats.select(
        "msg_partition",
        "messages",
        share.alias("message_share"),
        "value_bytes",
        "distinct_keys",
        "top_key",
        "top_key_messages",
    )


def summarize_dead_letters(decoded: DataFrame) -> DataFrame:
    """Report undecodable message counts, distinct keys and hourly share by send hour and `reason`.

    Few distinct keys suggest a single faulty producer; many suggest a fault shared by producers.
    """
    failed_key = F.when(F.col("reason").isNotNull(), F.col("msg_key"))
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("sent_hour"))
    return (
        decoded.withColumn("reason", F.col(DECODE_ERROR_COLUMN))
        .groupBy(floor_time("msg_timestamp", HOUR).alias("sent_hour"), "reason")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct(failed_key).alias("distinct_keys"),
        )
        .withColumn("message_share", share)
        .filter(F.col("reason").isNotNull())
    )


def key_routing_audit(events: DataFrame) -> DataFrame:
    """Find agents whose messages span multiple partitions or are not keyed by their `agent_id`."""
    has_valid_key = F.col("msg_key").eqNullSafe(F.col("agent_id").cast("binary"))
    return (
        events.groupBy("agent_id", "msg_partition")
        .agg(
            F.count("*").alias("messages"), F.count_if(~has_valid_key).alias("bad_keys")
        )
        .groupBy("agent_id")
        .agg(
            *sum_columns("messages"),
            F.count("*").alias("partition_count"),
            value_at_max_rank("msg_partition", "messages").alias("home_partition"),
            (F.sum("messages") - F.max("messages")).alias("stray_messages"),
            *sum_columns("bad_keys"),
        )
        .filter((F.col("stray_messages") > 0) | (F.col("bad_keys") > 0))
    )


def summarize_schema_adoption(
    events: DataFrame, schemas: Sequence[EventSchema]
) -> DataFrame:
    """Count each schema's daily messages, agents, and agents whose last message that day used it."""
    version_by_id = F.map_from_arrays(
        F.lit([schema.schema_id for schema in schemas]).cast("array<bigint>"),
        F.lit([schema.version for schema in schemas]).cast("array<int>"),
    )
    agent_day_window = Window.partitionBy("sent_date", "agent_id")
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("sent_date"))
    return (
        events.groupBy(
            utc_date("msg_timestamp").alias("sent_date"), "agent_id", "schema_id"
        )
        .agg(
            F.count("*").alias("messages"),
            F.max(F.struct("msg_timestamp", *MESSAGE_POSITION_COLUMNS)).alias(
                "last_sent"
            ),
        )
        .withColumn(
            "at_close", F.col("last_sent") == F.max("last_sent").over(agent_day_window)
        )
        .groupBy("sent_date", "schema_id")
        .agg(
            *sum_columns("messages"),
            F.count("*").alias("agents"),
            F.count_if("at_close").alias("agents_at_close"),
        )
        .select(
            "sent_date",
            "schema_id",
            version_by_id[F.col("schema_id")].alias("schema_version"),
            "messages",
            share.alias("message_share"),
            "agents",
            "agents_at_close",
        )
    )


def count_copies_by_source(topic_events: DataFrame, history: DataFrame) -> DataFrame:
    """Count occurrences of each distinct event per source, as `in_topic` and `in_history`.

    A single aggregation replaces a full outer join and combines duplicates before the shuffle.
    """
    topic_rows = topic_events.select(*EVENT_FIELDS, F.lit(True).alias("sent"))
    history_rows = history.select(*EVENT_FIELDS, F.lit(False).alias("sent"))
    return (
        topic_rows.unionByName(history_rows)
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.count_if("sent").alias("in_topic"),
            F.count_if(~F.col("sent")).alias("in_history"),
        )
    )


def reconcile(topic_events: DataFrame, history: DataFrame) -> DataFrame:
    """Count matched, topic-only and history-only events per event hour."""
    topic_count = F.sum("in_topic")
    history_count = F.sum("in_history")
    matched_count = F.sum(F.least("in_topic", "in_history"))
    return (
        count_copies_by_source(topic_events, history)
        .groupBy(floor_time(event_timestamp(), HOUR).alias("event_hour"))
        .agg(
            topic_count.alias("topic_events"),
            history_count.alias("history_events"),
            matched_count.alias("matched_events"),
            (topic_count - matched_count).alias("only_topic"),
            (history_count - matched_count).alias("only_history"),
        )
    )
