"""Tests for record validation, publishing and the end-to-end pipeline."""

import json
import zlib
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from callmeter.jobs.end_to_end import run_end_to_end
from callmeter.jobs.publish import read_delivery_log, publish_records
from callmeter.operators.validation import get_field_errors
from callmeter.plans.streams import stream_ordered_delivery
from callmeter.plans.topic import VALIDATE_EVENTS_SQL, publish_events
from callmeter.schema import EVENT_FIELDS, PRODUCER_RECORD_SCHEMA
from callmeter.sources import topic
from callmeter.sources.serving import JsonExport
from callmeter.sources.store import TableStore
from tests.builders import (
    REGISTERED_SCHEMAS,
    event,
    make_df,
    encode_framed_event,
    record,
)
from tests.compare import (
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)

NUMERIC_FIELDS = ("event_time", "latency_ms", "input_tokens", "output_tokens")


def records(spark, *rows):
    return make_df(spark, rows, PRODUCER_RECORD_SCHEMA)


def test_validates_integer_fields(spark):
    cases = {
        "-0002147483648": None,
        "0" * 50: None,
        "2147483648": "out_of_range",
        "9" * 50: "out_of_range",
        None: "missing",
        **dict.fromkeys(
            ["", "-", "+5", "5 ", "5\n", "5.0", "5ms", "５"], "not_integer"
        ),
    }
    records_df = records(
        spark,
        *(
            record(record_id, input_tokens=raw_value)
            for record_id, raw_value in enumerate(cases)
        ),
    )
    errors = dict(collect_rows(get_field_errors(records_df), "raw_value", "problem"))
    assert errors == {raw_value: error for raw_value, error in cases.items() if error}


def test_validates_newer_schema_fields_when_present(spark):
    cost_col = F.when(F.col("record_id") == 1, "0.25").otherwise("free")
    records_df = records(spark, record(1), record(2)).withColumn("cost_usd", cost_col)
    assert collect_rows(get_field_errors(records_df, REGISTERED_SCHEMAS[-1])) == [
        (2, "cost_usd", "wrong_type", "free")
    ]


def test_published_messages_match_reference_producer(spark, any_dir):
    invalid_ids = {
        record_id for record_id, *_ in fetch_sql_rows(any_dir, VALIDATE_EVENTS_SQL)
    }
    valid_rows = [
        row
        for row in read_table_rows(any_dir, "producer_records")
        if row.record_id not in invalid_ids
    ]
    expected, next_offset = [], Counter()
    for record_id, *raw_values in sorted(valid_rows):
        row = {
            name: int(value) if name in NUMERIC_FIELDS else value
            for name, value in zip(EVENT_FIELDS, raw_values)
        }
        key = row["agent_id"].encode()
        partition = zlib.crc32(key) % 6
        expected.append(
            (
                record_id,
                key,
                encode_framed_event(row),
                partition,
                next_offset[partition],
            )
        )
        next_offset[partition] += 1
    assert_same_rows(publish_events(spark, any_dir), expected)


def test_incremental_publish_skips_processed_records_and_resumes_offsets(
    spark, tmp_path
):
    paths = tmp_path / "topic", tmp_path / "rejected"
    first_batch = [record(1), record(2, latency_ms="slow"), record(3, agent_id="b")]
    assert publish_records(records(spark, *first_batch), *paths) == (2, 1)
    assert publish_records(records(spark, *first_batch), *paths) == (0, 0)
    assert publish_records(
        records(spark, *first_batch, record(2**62)),
        *paths,
        schema=REGISTERED_SCHEMAS[-1],
    ) == (1, 0)

    published_df = (
        topic.FileTopic(spark, paths[0]).read().filter("msg_key = binary('a')")
    )
    assert_same_rows(
        published_df.select("record_id", "msg_offset", "msg_value"),
        [
            (1, 0, encode_framed_event(event())),
            (2**62, 1, encode_framed_event(event(), 261)),
        ],
    )
    expected_error = {
        "field_name": "latency_ms",
        "problem": "not_integer",
        "raw_value": "slow",
    }
    assert collect_rows(
        TableStore(spark, paths[1]).read(), "record_id", "problems"
    ) == [(2, [expected_error])]


@pytest.mark.parametrize("bad_id", [0, 99])
def test_retry_after_post_publish_crash_creates_no_duplicates(
    spark, tmp_path, monkeypatch, bad_id
):
    valid_rows = [
        record(record_id, agent_id=f"agent_{record_id}") for record_id in range(1, 41)
    ]
    batch_df = records(spark, *valid_rows, record(bad_id, model=None))
    paths = tmp_path / "topic", tmp_path / "rejected"
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(
            topic.FileTopic, "read", Mock(side_effect=OSError("simulated crash"))
        )
        publish_records(batch_df, *paths)
    publish_records(batch_df, *paths)
    published_df = topic.FileTopic(spark, paths[0]).read().select("record_id")
    assert_same_rows(published_df, [(row["record_id"],) for row in valid_rows])
    assert collect_rows(TableStore(spark, paths[1]).read(), "record_id") == [(bad_id,)]


@pytest.mark.parametrize(("quarantine", "delivered"), [("first", 2), ("second", 3)])
def test_publishes_late_arriving_lower_ids_from_same_or_different_source(
    spark, tmp_path, quarantine, delivered
):
    target_topic = topic.FileTopic(spark, tmp_path / "topic")
    publish_records(
        records(spark, record(8), record(9)), target_topic.path, tmp_path / "first"
    )
    second_batch_df = records(spark, record(1), record(2), record(9))
    assert publish_records(
        second_batch_df, target_topic.path, tmp_path / quarantine
    ) == (delivered, 0)
    assert_same_rows(
        target_topic.read().select("msg_offset"), zip(range(2 + delivered))
    )
    delivery_log_df = read_delivery_log(spark, tmp_path / quarantine).filter(
        "record_id < 8"
    )
    assert_same_rows(
        delivery_log_df.select("record_id", "msg_offset"), [(1, 2), (2, 3)]
    )


def test_delivery_log_after_restart_matches_reference_producer(spark, any_dir):
    invalid_ids = {
        record_id for record_id, *_ in fetch_sql_rows(any_dir, VALIDATE_EVENTS_SQL)
    }
    expected = []
    offsets = Counter()
    sequence_numbers = Counter()
    for record_id, _, agent, *_ in sorted(read_table_rows(any_dir, "producer_records")):
        if record_id in invalid_ids:
            expected.append((record_id, agent, False, None, None, None))
        else:
            partition = zlib.crc32(agent.encode()) % 6
            sequence_numbers[agent] += 1
            delivery_metadata = partition, offsets[partition], sequence_numbers[agent]
            expected.append((record_id, agent, True, *delivery_metadata))
            offsets[partition] += 1
    assert_same_rows(stream_ordered_delivery(spark, any_dir), expected)


def test_int64_sum_overflow_returns_null_without_failing(spark, tmp_path):
    max_int64 = str(2**63 - 1)
    rows = [
        record(record_id, model=model, latency_ms=max_int64)
        for record_id, model in enumerate("aabb")
    ]
    rows.append(record(9, model="b", task_id="other", latency_ms=f"-{max_int64}"))
    report_df = run_end_to_end(records(spark, *rows), tmp_path)
    totals_df = report_df.select("model", "requests", "total_latency_ms")
    assert_same_rows(totals_df, [("a", 2, None), ("b", 3, int(max_int64))])


def test_pipeline_processes_records_exactly_once_across_reruns(spark, tmp_path):
    first_batch = [
        record(1),
        record(2),
        record(3, status="error"),
        record(4, event_time="soon"),
    ]
    count_cols = ("history_events", "requests", "error_count")
    assert collect_rows(
        run_end_to_end(records(spark, *first_batch), tmp_path), *count_cols
    ) == [(3, 3, 1)]
    assert collect_rows(
        run_end_to_end(records(spark, *first_batch), tmp_path), *count_cols
    ) == [(3, 3, 1)]
    assert collect_rows(
        run_end_to_end(records(spark, *first_batch, record(5)), tmp_path), *count_cols
    ) == [(4, 4, 1)]
    ((line,),) = collect_rows(JsonExport(spark, tmp_path / "report").lines())
    assert json.loads(line)["last_event_at"] == "2024-01-02T11:30:00.000Z"
