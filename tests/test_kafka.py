"""Test the Kafka code paths using a file-backed fake of Spark's Kafka connector."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import datasource

from callmeter.jobs.publish import publish_records
from callmeter.schema import PRODUCER_RECORD_SCHEMA
from callmeter.sources.history_table import HistoryTable
from callmeter.sources.topic import kafka_source_options, read_messages
from callmeter.streaming.ingest import ingest_history
from tests.builders import event, make_df, encode_framed_event, record
from tests.compare import assert_same_rows, collect_rows

# Placeholder broker addresses. The tests never connect to them.
BOOTSTRAP_SERVERS = "one.example:9092,two.example:9092"
TOPIC_URI = f"kafka://{BOOTSTRAP_SERVERS}/events"


def make_fake_connector(broker_dir: Path) -> type[datasource.DataSource]:
    """Build a file-backed data source with the Kafka connector's schema and option names."""

    def read_stored_messages() -> list[tuple]:
        messages = [
            message
            for file in sorted(broker_dir.iterdir())
            for message in json.loads(file.read_text())
        ]
        now = datetime.now(UTC)
        return [
            (
                bytes.fromhex(key),
                bytes.fromhex(value),
                "events",
                partition,
                offset,
                now,
                0,
            )
            for offset, (key, value, partition) in enumerate(messages)
        ]

    class Writer(datasource.DataSourceWriter):
        def write(self, rows):
            messages = [(row.key.hex(), row.value.hex(), row.partition) for row in rows]
            (broker_dir / str(TaskContext.get().partitionId())).write_text(
                json.dumps(messages)
            )
            return datasource.WriterCommitMessage()

    class Reader(datasource.DataSourceReader):
        def read(self, partition):
            return iter(read_stored_messages())

    class StreamReader(datasource.SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return iter(read_stored_messages()[start["offset"] :]), {
                "offset": len(read_stored_messages())
            }

        def readBetweenOffsets(self, start, end):
            return iter(read_stored_messages()[start["offset"] : end["offset"]])

    class Connector(datasource.DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int"
            )

        def addressed(self, topic_option: str, handler):
            assert self.options["kafka.bootstrap.servers"] == BOOTSTRAP_SERVERS
            assert self.options[topic_option] == "events"
            return handler

        def writer(self, schema, overwrite):
            return self.addressed("topic", Writer())

        def reader(self, schema):
            return self.addressed("subscribe", Reader())

        def simpleStreamReader(self, schema):
            return self.addressed("subscribe", StreamReader())

    return Connector


def test_records_published_to_kafka_are_ingested_into_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("callmeter.sources.topic.KAFKA_CONNECTOR", "stand_in")
    (tmp_path / "broker").mkdir()
    spark.dataSource.register(make_fake_connector(tmp_path / "broker"))
    rows = [record(1), record(2, agent_id="b"), record(3, status=None)]
    records = make_df(spark, rows, PRODUCER_RECORD_SCHEMA).coalesce(1)
    assert publish_records(records, TOPIC_URI, tmp_path / "rejected") == (2, 1)

    expected = [
        (b"a", encode_framed_event(event())),
        (b"b", encode_framed_event(event(agent_id="b"))),
    ]
    assert_same_rows(
        read_messages(spark, TOPIC_URI).select("msg_key", "msg_value"), expected
    )

    paths = [str(tmp_path / name) for name in ("history", "quarantine", "checkpoint")]
    query = ingest_history(
        spark, TOPIC_URI, *paths, {"processingTime": "100 milliseconds"}
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        HistoryTable(spark, paths[0]).read().select("agent_id"), [("a",), ("b",)]
    )


def test_publish_preserves_arrival_order_per_agent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("callmeter.sources.topic.KAFKA_CONNECTOR", "stand_in")
    (tmp_path / "broker").mkdir()
    spark.dataSource.register(make_fake_connector(tmp_path / "broker"))
    events = [event(agent_id="abc"[i % 3], latency_ms=i) for i in range(60)]
    records = make_df(
        spark, map(record, range(60), events), PRODUCER_RECORD_SCHEMA
    ).repartition(5)
    publish_records(records, TOPIC_URI, tmp_path / "rejected")
    received = collect_rows(
        read_messages(spark, TOPIC_URI).orderBy("msg_key", "msg_offset"), "msg_value"
    )
    assert received == [
        (encode_framed_event(row),)
        for row in sorted(events, key=lambda row: row["agent_id"])
    ]


def test_source_starts_from_earliest_offsets_and_tolerates_data_loss():
    options = kafka_source_options(TOPIC_URI)
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )


def test_kafka_uri_requires_topic():
    with pytest.raises(ValueError):
        kafka_source_options(f"kafka://{BOOTSTRAP_SERVERS}")
