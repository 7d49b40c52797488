"""Event topic I/O: Kafka for `kafka://host:port/topic`, or Parquet files for any other path."""

import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from callmeter.schema import MESSAGE_SCHEMA
from callmeter.sources.files import Directory

KAFKA_CONNECTOR = "kafka"

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30
MAX_BATCH_ROWS = 500_000_000

_PUBLISHED_SCHEMA = StructType([StructField("record_id", LongType()), *MESSAGE_SCHEMA])


def is_kafka(location: str) -> bool:
    """Return whether the location is a Kafka topic URL rather than a file path."""
    return str(location).startswith("kafka://")


def _parse_kafka_location(location: str) -> tuple[str, str]:
    url = urlsplit(location)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return url.netloc, topic


def kafka_source_options(location: str) -> dict[str, str]:
    """Return Kafka source options that start at the earliest offset and tolerate data loss."""
    servers, topic = _parse_kafka_location(location)
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": str(MAX_BATCH_ROWS),
        # Without this, read parallelism is limited to one task per Kafka partition.
        "maxRecordsPerPartition": "1000000",
    }


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Rename Spark's Kafka source columns to match the message schema."""
    return kafka_df.select(
        *(F.col(name.removeprefix("msg_")).alias(name) for name in MESSAGE_SCHEMA.names)
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Select and rename the message columns that Spark's Kafka sink expects."""
    sink_columns = ("msg_key", "msg_value", "msg_partition")
    return messages.select(
        *(F.col(name).alias(name.removeprefix("msg_")) for name in sink_columns)
    )


def send_to_kafka(messages: DataFrame, location: str) -> None:
    """Write messages to their assigned Kafka partitions with at-least-once delivery."""
    servers, topic = _parse_kafka_location(location)
    options = {"kafka.bootstrap.servers": servers, "topic": topic}
    to_kafka_rows(messages).write.format(KAFKA_CONNECTOR).options(**options).mode(
        "append"
    ).save()


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, **options: bool | int
) -> DataFrame:
    """Read existing and newly arriving Parquet files under `path` as a stream.

    Unless an option limits its size, each batch reads all new files, which preserves delivery order.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)


def read_message_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream a topic from its earliest available message, skipping any that have expired."""
    if is_kafka(source):
        reader = spark.readStream.format(KAFKA_CONNECTOR).options(
            **kafka_source_options(source)
        )
        return from_kafka_rows(reader.load())
    return read_file_stream(
        spark,
        source,
        MESSAGE_SCHEMA,
        maxBytesPerTrigger=MAX_BATCH_BYTES,
        ignoreMissingFiles=True,
    )


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read all messages currently in a topic as a batch DataFrame."""
    if is_kafka(source):
        reader = spark.read.format(KAFKA_CONNECTOR).options(
            **kafka_source_options(source)
        )
        return from_kafka_rows(reader.load())
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(source)
    )


class LandingDirectory:
    """A source directory for file streams. Rows are committed atomically in numbered deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._directory = Directory(spark, path)
        self._directory.create()
        self.path = self._directory.path

    def deliveries(self) -> list[str]:
        """List the delivery directory names, oldest first."""
        return self._directory.names(prefix="delivery-")

    @property
    def last_number(self) -> int | None:
        """The latest delivery number, or None if there are no deliveries."""
        delivery_names = self.deliveries()
        return _parse_delivery_number(delivery_names[-1]) if delivery_names else None

    def deliver(self, df: DataFrame, number: int | None = None) -> None:
        """Write rows to a hidden staging directory, then commit them with a single rename."""
        name = _format_delivery_name(self._next_number() if number is None else number)
        self._directory.rename(self._draft(df), name)

    def deliver_in_turns(
        self, df: DataFrame, batch_index: Column, turns: int
    ) -> Iterator[int]:
        """Stage all rows in one pass, then commit one batch per iteration in `batch_index` order."""
        staging_dir = self._draft(df.withColumn("turn", batch_index), ["turn"])
        for index in range(turns):
            self._directory.move(
                f"{staging_dir}/turn={index}",
                _format_delivery_name(self._next_number()),
            )
            yield index
        self._directory.remove(staging_dir)

    def _next_number(self) -> int:
        return (self.last_number or 0) + 1

    def _draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{staging_dir}")
        return staging_dir


def _format_delivery_name(number: int) -> str:
    return f"delivery-{number:012d}"


def _parse_delivery_number(delivery_name: str) -> int:
    return int(delivery_name.split("-")[1])


class FileTopic(LandingDirectory):
    """A file-backed topic. Each delivery is named after its source, with a directory per partition."""

    def publish(self, messages: DataFrame, source: str) -> None:
        """Append a source's messages, which must include `record_id`, partition and offset."""
        output_df = messages.select(
            *_PUBLISHED_SCHEMA.names, F.col("msg_partition").alias("partition")
        )
        name = f"{_format_delivery_name(self._next_number())}-{source}"
        self._directory.rename(self._draft(output_df, ["partition"]), name)

    def numbers_from(self, source: str, after: int) -> list[int]:
        """Return the source's delivery numbers that are greater than `after`."""
        numbers = (
            _parse_delivery_number(name)
            for name in self.deliveries()
            if name.endswith(f"-{source}")
        )
        return [number for number in numbers if number > after]

    def read(self, source: str | None = None, numbers: Sequence[int] = ()) -> DataFrame:
        """Read all messages, or a source's given deliveries, with their originating `record_id`."""
        delivery_paths = [
            f"{self.path}/{_format_delivery_name(number)}-{source}"
            for number in numbers
        ]
        return self._read(delivery_paths if source else [self.path])

    def last_offsets(self, num_partitions: int) -> list[int]:
        """Return each partition's last offset (-1 if empty), scanning only its latest directory."""
        latest_paths = {}
        for delivery in reversed(self.deliveries()):
            for partition in self._directory.names(delivery, prefix="partition="):
                latest_paths.setdefault(
                    partition, f"{self.path}/{delivery}/{partition}"
                )
            if len(latest_paths) >= num_partitions:
                break
        offsets = {}
        if latest_paths:
            by_partition = self._read(list(latest_paths.values())).groupBy(
                "msg_partition"
            )
            offsets = dict(by_partition.agg(F.max("msg_offset")).collect())
        return [offsets.get(partition, -1) for partition in range(num_partitions)]

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(_PUBLISHED_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)
