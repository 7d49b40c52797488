"""Tests for message encoding and decoding. All corrupt payloads are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from callmeter.operators.messages import (
    DECODE_ERROR_COLUMN,
    decode,
    decode_with_schema,
    encode,
    get_decoded_events,
)
from callmeter.plans.inputs import read_topic_schemas
from callmeter.plans.topic import (
    DECODE_VERSIONED_EVENTS_SQL,
    decode_versioned_events,
    encode_history_events,
)
from callmeter.schema import EVENT_FIELDS, EVENT_TIME_RANGE
from callmeter.sources.registry import INITIAL_SCHEMA, parse_record_fields
from tests.builders import (
    AVRO_FIELDS,
    FIELD_COUNTS,
    REGISTERED_SCHEMAS,
    event,
    make_event_schema,
    make_df,
    encode_framed_event,
    make_message,
    schema_text,
    ten_fields,
    make_topic_df,
    encode_varint,
    write_tables,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)

GOLDEN_EVENT = event(
    "2024-01-01", tool="x", status="error", latency_ms=5000, output_tokens=0
)

# GOLDEN_EVENT with schema ID 1, as encoded by the Apache Avro Java library.
GOLDEN_BYTES = bytes.fromhex(
    "0000000001" + "80d08fa598630261027400026d0202780a6572726f72904e1400"
)
HEADER = GOLDEN_BYTES[:5]
TIME = GOLDEN_BYTES[5:11]


def get_fault_reasons(decoded_df) -> list[str | None]:
    return [
        reason
        for _, reason in sorted(
            collect_rows(decoded_df, "msg_offset", DECODE_ERROR_COLUMN)
        )
    ]


def test_encodes_and_decodes_golden_bytes(spark):
    assert collect_rows(
        encode(make_df(spark, [GOLDEN_EVENT])), "msg_key", "msg_value"
    ) == [(b"a", GOLDEN_BYTES)]
    decoded_df = decode(make_topic_df(spark, [GOLDEN_BYTES]), REGISTERED_SCHEMAS)
    assert collect_rows(
        decoded_df, *EVENT_FIELDS, "error_code", DECODE_ERROR_COLUMN
    ) == [(*ten_fields(GOLDEN_EVENT), None, None)]


def test_initial_schema_matches_first_registered_schema():
    assert INITIAL_SCHEMA == REGISTERED_SCHEMAS[0]


def test_rejects_registry_exceeding_max_schemas(spark, odd_dir, monkeypatch):
    assert read_topic_schemas(spark, odd_dir) == REGISTERED_SCHEMAS
    monkeypatch.setattr("callmeter.sources.registry.MAX_SCHEMAS", 3)
    with pytest.raises(ValueError, match="more than 3"):
        read_topic_schemas(spark, odd_dir)


def test_decode_reports_first_failed_check_per_message(spark):
    cases = [
        (None, "null_value"),
        (b"", "short_frame"),
        (b"\x01\x00\x00\x00", "short_frame"),
        (b"\x01\x00\x00\x00\x63", "bad_magic"),
        (b"\x00\xff\xff\xff\xff" + GOLDEN_BYTES[5:], "unknown_schema"),
        (HEADER, "bad_payload"),
        (HEADER + TIME + encode_varint(-1) + GOLDEN_BYTES[13:], "bad_payload"),
        (HEADER + TIME + encode_varint(2**62) + GOLDEN_BYTES[12:], "bad_payload"),
        (GOLDEN_BYTES[:15] + encode_varint(2) + GOLDEN_BYTES[16:], "bad_payload"),
        (GOLDEN_BYTES[:15] + encode_varint(-1) + GOLDEN_BYTES[16:], "bad_payload"),
        (HEADER + b"\xff" * 30, "bad_payload"),
        (encode_framed_event(event(output_tokens=2**31)), "bad_payload"),
        (encode_framed_event(event(latency_ms=-(2**63) - 1)), "bad_payload"),
        (encode_framed_event(event(event_time=EVENT_TIME_RANGE[1] + 1)), "bad_payload"),
        (b"\x00\x00\x00\x00\x02" + GOLDEN_BYTES[5:], "bad_payload"),
        (GOLDEN_BYTES + b"\xff\xff", None),
        (GOLDEN_BYTES[:-1] + b"\x80\x00", None),
    ]
    values, expected = zip(*cases)
    assert get_fault_reasons(
        decode(make_topic_df(spark, values), REGISTERED_SCHEMAS)
    ) == list(expected)


def test_text_must_be_strict_utf8(spark):
    overlong = b"\xe0\x80\xaf"
    surrogate = b"\xed\xb0\x80"
    out_of_range = b"\xf4\x90\x80\x80"
    truncated = b"\xe2\x82"
    texts = [
        overlong,
        surrogate,
        out_of_range,
        truncated,
        b"\x80",
        "�\x00\U0010ffff".encode(),
    ]
    decoded_df = decode(
        make_topic_df(spark, [encode_framed_event(event(tool=text)) for text in texts]),
        REGISTERED_SCHEMAS,
    )
    assert get_fault_reasons(decoded_df) == ["bad_payload"] * 5 + [None]


def test_decoding_truncated_record_does_not_read_into_next_message(spark):
    full_message = encode_framed_event(
        event(trace_id="r", tool="x", error_code="E", user_id="u", cost_usd=1.5), 261
    )
    values = [
        value
        for length in range(5, len(full_message))
        for value in (full_message[:length], full_message)
    ]
    decoded_df = decode(make_topic_df(spark, values).coalesce(1), REGISTERED_SCHEMAS)
    assert get_fault_reasons(decoded_df) == ["bad_payload", None] * (
        len(full_message) - 5
    )


def test_decode_matches_sql_on_randomly_corrupted_messages(spark, tmp_path):
    rng = random.Random(0)
    row = event(trace_id="é", tool="検索", error_code="", user_id="u", cost_usd=0.5)

    def make_corrupt_value() -> bytes:
        value = bytearray(encode_framed_event(row, rng.choice(list(FIELD_COUNTS))))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(value))
            noise = rng.choice(
                [b"", b"\x80", b"\xff" * rng.randint(1, 10), rng.randbytes(1)]
            )
            value[position : position + rng.randint(0, 1)] = noise
        return bytes(value)

    data_dir = write_tables(
        tmp_path,
        topic_messages=[make_message(n, make_corrupt_value()) for n in range(30_000)],
    )
    decoded_df = decode_versioned_events(spark, data_dir)
    assert 1000 < decoded_df.count() < 29_000
    assert_matches_sql(decoded_df, data_dir, DECODE_VERSIONED_EVENTS_SQL)


def test_fixed_schema_decode_ignores_header_and_trailing_fields(spark):
    values = [
        b"\xff" * 5 + GOLDEN_BYTES[5:],
        encode_framed_event({**GOLDEN_EVENT, "user_id": b"\xff"}, 17),
    ]
    events_df = get_decoded_events(decode_with_schema(make_topic_df(spark, values)))
    assert collect_rows(events_df, *EVENT_FIELDS) == [ten_fields(GOLDEN_EVENT)] * 2


def test_decode_reports_unknown_schema_when_registry_is_empty(spark):
    assert get_fault_reasons(decode(make_topic_df(spark, [GOLDEN_BYTES]), [])) == [
        "unknown_schema"
    ]


def test_schema_evolution_supports_new_primitive_fields(spark):
    added_fields = {
        "cached": ["null", "boolean"],
        "heat": ["float", "null"],
        "reason": ["null", "bytes"],
        "tries": "int",
    }
    fields = {**AVRO_FIELDS, **added_fields}
    latest_schema = make_event_schema(2**32 - 2, 5, fields)
    rows = [
        event(cached=True, heat=0.5, reason=b"\xff", tries=3, cost_usd=-1e-300),
        event(cached=False, tries=0),
    ]
    values = [encode_framed_event(row, latest_schema.schema_id, fields) for row in rows]

    events_df = get_decoded_events(
        decode(
            make_topic_df(spark, [*values, GOLDEN_BYTES]).coalesce(1),
            [*REGISTERED_SCHEMAS, latest_schema],
        )
    )
    assert collect_rows(events_df, *added_fields) == [
        (True, 0.5, b"\xff", 3),
        (False, None, None, 0),
        (None,) * 4,
    ]
    encoded_df = encode(
        events_df.filter("tries IS NOT NULL").drop("msg_key"), latest_schema
    )
    assert collect_rows(encoded_df, "msg_value") == [(value,) for value in values]


@pytest.mark.parametrize(
    "declared", [{"type": "array", "items": "int"}, ["int", "string"], ["int"]]
)
def test_rejects_unsupported_field_types(declared):
    with pytest.raises(ValueError, match="extra"):
        parse_record_fields(schema_text({"extra": declared}))


def test_encode_rejects_null_in_required_field(spark):
    with pytest.raises(PythonException, match="latency_ms is null"):
        encode(make_df(spark, [event(latency_ms=None)])).collect()


def _signed_integers(bits: int):
    return st.integers(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


EVENT_STRATEGY = st.fixed_dictionaries(
    {
        "event_time": st.integers(*EVENT_TIME_RANGE),
        **dict.fromkeys(["agent_id", "task_id", "model", "status"], st.text()),
        **dict.fromkeys(
            ["trace_id", "tool"], st.none() | st.text() | st.just("é" * 9000)
        ),
        "latency_ms": _signed_integers(64),
        **dict.fromkeys(["input_tokens", "output_tokens"], _signed_integers(32)),
    }
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(EVENT_STRATEGY, min_size=5, max_size=40))
def test_encode_matches_reference_encoder_and_round_trips(spark, rows):
    values = [encode_framed_event(row) for row in rows]
    assert collect_rows(encode(make_df(spark, rows).coalesce(1)), "msg_value") == [
        (value,) for value in values
    ]
    events_df = get_decoded_events(
        decode(make_topic_df(spark, values).coalesce(1), REGISTERED_SCHEMAS)
    )
    assert collect_rows(events_df, *EVENT_FIELDS) == list(map(ten_fields, rows))


def test_history_is_encoded_with_latest_schema(spark, any_dir):
    expected = [
        (
            row.agent_id.encode(),
            encode_framed_event(row._asdict(), 261),
            row.event_timestamp,
        )
        for row in read_table_rows(any_dir)
    ]
    assert_same_rows(encode_history_events(spark, any_dir), expected)
