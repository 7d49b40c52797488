"""Producer job: validate records, encode the valid ones and publish them keyed by agent."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from callmeter.operators.messages import encode
from callmeter.operators.ordered import with_running_aggregates
from callmeter.operators.spans import range_index
from callmeter.operators.validation import with_validation_errors
from callmeter.schema import columns
from callmeter.session import discard, materialize
from callmeter.sources.files import Directory
from callmeter.sources.registry import INITIAL_SCHEMA, EventSchema
from callmeter.sources.store import TableStore
from callmeter.sources.topic import FileTopic, is_kafka, send_to_kafka

log = logging.getLogger(__name__)

TOPIC_PARTITIONS = 6

_SENT_LOG_SCHEMA = columns(
    record_id=LongType(),
    agent_id=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
)
_MAX_RECORD_ID_KEY = "highest_record_id"
_LAST_DELIVERY_KEY = "last_delivery"


class PublishResult(NamedTuple):
    """Counts of new records delivered and rejected in one run."""

    delivered: int
    rejected: int


def topic_partition(key: Column, num_partitions: int = TOPIC_PARTITIONS) -> Column:
    """Return a message's partition: the CRC-32 of its key modulo the number of partitions."""
    return (F.crc32(key) % num_partitions).cast("int")


def publish_records(
    records: DataFrame,
    topic: str,
    quarantine_path: str,
    schema: EventSchema = INITIAL_SCHEMA,
    num_partitions: int = TOPIC_PARTITIONS,
) -> PublishResult:
    """Publish valid records and quarantine invalid ones with their validation errors.

    Each source needs its own `quarantine_path`, which also stores its sent log. A run processes
    every record not yet sent or quarantined, regardless of id, and sends each agent's records in
    `record_id` order. File topics get exactly-once delivery, even if a run fails before logging,
    because the log can be recovered from the topic. Kafka delivery is at-least-once: the failed
    run's records are sent again.
    """
    spark = records.sparkSession
    validated = with_validation_errors(records, schema)
    quarantine = TableStore(spark, quarantine_path).create(validated.schema)
    sent_log = _get_sent_log(quarantine).create(_SENT_LOG_SCHEMA)
    source = _get_source_name(quarantine)
    file_topic = None if is_kafka(topic) else FileTopic(spark, topic)
    if file_topic:
        _log_deliveries(file_topic, source, sent_log)

    pending = materialize(_filter_unprocessed(validated, [sent_log, quarantine]))
    is_valid = F.col("problems").isNull()
    num_ranges = 4 * spark.sparkContext.defaultParallelism
    quantiles = F.percentile_approx(
        "record_id", [n / num_ranges for n in range(1, num_ranges)], 4 * num_ranges
    )
    accepted, rejected, max_id, boundaries = pending.agg(
        F.count_if(is_valid), F.count_if(~is_valid), F.max("record_id"), quantiles
    ).first()
    if rejected:
        quarantine.append(
            pending.filter(~is_valid).hint("rebalance"),
            marks=_advance_high_watermark(quarantine, max_id),
        )

    messages = encode(pending.filter(is_valid), schema)
    messages = messages.withColumn(
        "msg_partition", topic_partition(F.col("msg_key"), num_partitions)
    )
    delivered = 0
    if accepted and file_topic:
        with_offsets = _assign_offsets(
            messages, file_topic.last_offsets(num_partitions), boundaries
        )
        file_topic.publish(with_offsets, source)
        delivered = _log_deliveries(file_topic, source, sent_log)
    elif accepted:
        # Brokers order messages by arrival, so a single task must send all of an agent's messages.
        send_to_kafka(
            messages.repartition("msg_key").sortWithinPartitions("record_id"), topic
        )
        sent_log.append(messages, marks=_advance_high_watermark(sent_log, max_id))
        delivered = accepted
    discard(pending)
    log.info("%s: %d records delivered, %d rejected", topic, delivered, rejected)
    return PublishResult(delivered, rejected)


def read_delivery_log(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Return each source record's delivery status, partition, offset and per-agent position.

    Kafka does not report offsets to a Spark writer, so offsets and positions are null for Kafka.
    """
    quarantine = TableStore(spark, quarantine_path)
    has_offset = F.col("msg_offset").isNotNull()
    sent = (
        _get_sent_log(quarantine)
        .read()
        .withColumns({"delivered": F.lit(True), "one": F.lit(1)})
    )
    offset_bucket = F.shiftright("msg_offset", 20)
    with_position = with_running_aggregates(
        sent.filter(has_offset),
        ["agent_id"],
        "msg_offset",
        offset_bucket,
        agent_position=(F.sum, "one"),
    )
    rejected = quarantine.read().select(
        "record_id", "agent_id", F.lit(False).alias("delivered")
    )
    without_position = sent.filter(~has_offset).unionByName(
        rejected, allowMissingColumns=True
    )
    return with_position.unionByName(without_position, allowMissingColumns=True).select(
        "record_id",
        "agent_id",
        "delivered",
        "msg_partition",
        "msg_offset",
        "agent_position",
    )


def _get_sent_log(quarantine: TableStore) -> TableStore:
    return TableStore(quarantine.spark, f"{quarantine.path}/_source/sent")


def _get_source_name(quarantine: TableStore) -> str:
    """Get or create the name that identifies this source's messages in a file topic."""
    directory = Directory(quarantine.spark, quarantine.path)
    if not directory.exists("_source/name"):
        directory.write_text("_source/name", uuid.uuid4().hex)
    return directory.read_text("_source/name")


def _filter_unprocessed(records: DataFrame, stores: list[TableStore]) -> DataFrame:
    """Return records absent from every store, skipping stores whose ids all precede the input's."""
    max_ids = {
        store: store.marks[_MAX_RECORD_ID_KEY]
        for store in stores
        if _MAX_RECORD_ID_KEY in store.marks
    }
    (min_id,) = records.agg(F.min("record_id")).first() if max_ids else (None,)
    for store, max_id in max_ids.items():
        if min_id is not None and min_id <= max_id:
            processed_ids = (
                store.read().filter(F.col("record_id") >= min_id).select("record_id")
            )
            records = records.join(processed_ids, "record_id", "left_anti")
    return records


def _advance_high_watermark(store: TableStore, record_id: int) -> dict[str, int]:
    return {
        _MAX_RECORD_ID_KEY: max(
            record_id, store.marks.get(_MAX_RECORD_ID_KEY, record_id)
        )
    }


def _log_deliveries(topic: FileTopic, source: str, sent_log: TableStore) -> int:
    """Append the source's published but unlogged messages to the sent log; return the count."""
    delivery_ids = topic.numbers_from(
        source, after=sent_log.marks.get(_LAST_DELIVERY_KEY, 0)
    )
    if not delivery_ids:
        return 0
    published = topic.read(source, delivery_ids).withColumn(
        "agent_id", F.col("msg_key").cast("string")
    )
    count, max_id = published.agg(F.count("*"), F.max("record_id")).first()
    sent_log.append(
        published,
        marks={
            **_advance_high_watermark(sent_log, max_id),
            _LAST_DELIVERY_KEY: delivery_ids[-1],
        },
    )
    return count


def _assign_offsets(
    messages: DataFrame, last_offsets: list[int], boundaries: list[int]
) -> DataFrame:
    """Assign each message the next offset in its topic partition, in `record_id` order.

    Offsets are computed per `record_id` range, so even a single topic partition uses all cores.
    """
    with_ones = messages.withColumn("one", F.lit(1))
    range_id = range_index(F.col("record_id"), boundaries)
    numbered = with_running_aggregates(
        with_ones, ["msg_partition"], "record_id", range_id, place=(F.sum, "one")
    )
    return numbered.withColumns(
        {
            "msg_offset": F.lit(last_offsets)[F.col("msg_partition")] + F.col("place"),
            "msg_timestamp": F.current_timestamp(),
        }
    )
