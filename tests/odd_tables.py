"""Generate synthetic test tables with many ties, extreme values and corrupt records.

Values are sampled from short lists and timestamps from a coarse grid with small offsets, so that
rows often share keys and fall on or next to the boundaries used by queries.
"""

import random
from datetime import timedelta
from pathlib import Path

from tests.builders import (
    FIELD_COUNTS,
    parse_utc,
    event,
    encode_framed_event,
    make_message,
    record,
    encode_varint,
    write_tables,
)

AGENTS = ["agent_7"] * 4 + [
    "Agent_7",
    "agent_7 ",
    "",
    "o'agent",
    "\U0001f916",
    "～",
    "b",
    "c",
    "d",
]
MODELS = ["model_0"] * 3 + ["Model_0", "", "modèle", "modèle"]
TOOLS = [None, None, "", "null", 'say "hi"\\\n\t\x1f', "x" * 300]
STATUSES = ["success"] * 6 + ["error", "timeout", "", "SUCCESS"]
TRACES = [None, "0" * 32, ""] + [f"{number:032x}" for number in range(1, 60)]
LATENCIES = [-7, -1, 0, 1, 100, 101, 102, 103, 104, 5000, 2**32 + 5, 2**40]
TOKENS = [-(2**31), -3, 0, 1, 64, 1000, 2**31 - 1]

ANCHOR_TIMES = [
    "2023-12-31 18:00",
    "2024-01-01 00:00",
    "2024-01-01 12:00",
    "2024-01-02 11:00",
    "2024-01-04 11:00",
]
MINUTE_OFFSETS = [-60, -30, -15, -10, -1, 0, 0, 0, 1, 10, 15, 30, 60]
OUTLIER_TIMES = [
    "0001-01-01 01:00",
    "1582-10-10",
    "1969-12-31 23:59:59.999",
    "1970-01-01",
    "9999-12-31 22:00",
]
BAD_NUMBERS = [
    None,
    "",
    "+1",
    " 1",
    "1\n",
    "1.0",
    "1e3",
    "٣",
    "-",
    "2147483648",
    "9" * 40,
    "-0007",
]


def _random_timestamp(rng: random.Random, jitter_unit: str):
    offset = timedelta(
        minutes=rng.choice(MINUTE_OFFSETS), **{jitter_unit: rng.choice([-1, 0, 0, 1])}
    )
    return parse_utc(rng.choice(ANCHOR_TIMES)) + offset


def _generate_events(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        event_time = _random_timestamp(rng, "milliseconds")
        committed_at = event_time + timedelta(
            minutes=rng.choice([-10, 0, 1, 10, 60, 1440]),
            microseconds=rng.choice([0, 1]),
        )
        rows.append(
            event(
                rng.choice(OUTLIER_TIMES) if rng.random() < 0.04 else event_time,
                agent_id=rng.choice(AGENTS),
                task_id=rng.choice(["t1", "t2", ""]),
                trace_id=rng.choice(TRACES[: rng.choice([3, len(TRACES)])]),
                model=rng.choice(MODELS),
                tool=rng.choice(TOOLS),
                status=rng.choice(STATUSES),
                latency_ms=rng.choice(LATENCIES),
                input_tokens=rng.choice(TOKENS),
                output_tokens=rng.choice(TOKENS),
                batch_id=int(committed_at.timestamp()) // 1800 * 1000
                - rng.choice([0, 0, 10**9]),
                committed_at=committed_at,
                error_code=rng.choice([None, "", "E1"]),
                user_id=rng.choice([None, "", "u1"]),
                cost_usd=rng.choice(
                    [None, 0.0, -0.25, 1e-3, 7.5, float("inf"), float("nan")]
                ),
            )
        )
    duplicate_key_rows = [
        {**row, "latency_ms": rng.choice(LATENCIES)}
        for row in rng.sample(rows, count // 5)
    ]
    redelivered_rows = [
        {**row, "committed_at": row["committed_at"] + timedelta(minutes=5)}
        for row in rows[:20]
    ]
    return rows + duplicate_key_rows + redelivered_rows + rng.sample(rows, count // 10)


def _corrupt_payload(rng: random.Random, row: dict, payload: bytes) -> bytes | None:
    return rng.choice(
        [
            None,
            payload[: rng.randrange(6)],
            payload[: rng.randrange(len(payload))],
            b"\xff" + payload[1:],
            b"\x00\xff\xff\xff\xff" + payload[5:],
            payload + b"trailing",
            payload[:5] + encode_varint(row["event_time"]) + encode_varint(-1),
            encode_framed_event({**row, "model": b"\xed\xa0\x80"}),
            encode_framed_event({**row, "user_id": b"\xc0\xaf"}, 17),
            encode_framed_event({**row, "input_tokens": 2**31}),
            encode_framed_event({**row, "latency_ms": 2**63}),
            encode_framed_event(
                {
                    **row,
                    "event_time": rng.choice(
                        [253402300800000, -62135596800001, 2**63 - 1]
                    ),
                }
            ),
        ]
    )


def _generate_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    offsets = dict.fromkeys(range(3), 2**16 - 40)
    messages = []
    for row in events:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 200_000])
        payload = encode_framed_event(row, rng.choice(list(FIELD_COUNTS)))
        messages.append(
            make_message(
                offsets[partition],
                _corrupt_payload(rng, row, payload) if rng.random() < 0.2 else payload,
                row["committed_at"]
                - timedelta(
                    minutes=rng.choice([0, 3, 10]), microseconds=rng.choice([-1, 0, 1])
                ),
                msg_partition=partition,
                msg_key=(
                    None
                    if partition == 2
                    else rng.choice([row["agent_id"].encode()] * 5 + [b"\xff", None])
                ),
            )
        )
    return messages


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write the edge-case tables and return the output directory."""
    rng = random.Random(seed)
    events = _generate_events(rng, 500)
    messages = _generate_messages(
        rng, rng.choices(events, k=300) + _generate_events(rng, 100)
    )
    commits = [
        {
            "consumer_group": (
                rng.choice(["g", "G", ""]) if partition < 9 else "elsewhere"
            ),
            "msg_partition": partition,
            "consumed_offset": rng.choice(messages)["msg_offset"]
            + rng.choice([-1, 0, 10**7]),
            "committed_at": rng.choice(
                [
                    rng.choice(messages)["msg_timestamp"],
                    _random_timestamp(rng, "microseconds"),
                ]
            ),
        }
        for partition in rng.choices([0, 1, 9], k=150)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": _random_timestamp(rng, "microseconds")
            + timedelta(days=rng.choice([0, 1])),
            "service": rng.choice(["primary", "secondary", "Primary"]),
            "route": rng.choice(["/analytics/agents/{agent_id}"] * 3 + [None, ""]),
            "route_value": rng.choice([*AGENTS, None, "nobody"]),
            "http_status": rng.choice([200, 500, None]),
            "latency_ms": rng.choice([None] * 4 + LATENCIES),
        }
        for request_id in range(300)
    ]
    attempts = [
        {
            "attempt_id": attempt_id,
            "batch_id": rng.choice(events)["batch_id"] + rng.choice([0, 0, 1]),
            "attempted_at": _random_timestamp(rng, "microseconds"),
            "ok": rng.choice([True, False, False, None]),
            "error_text": rng.choice(
                [None, None, "", "disk\nfull", "\U0001f525", "～"]
            ),
        }
        for attempt_id in range(200)
    ]
    fields = [
        "event_time",
        "latency_ms",
        "input_tokens",
        "output_tokens",
        "model",
        "tool",
    ]
    records = [
        record(
            7 * index - 50,
            row,
            **{name: rng.choice(BAD_NUMBERS) for name in fields if rng.random() < 0.1},
        )
        for index, row in enumerate(_generate_events(rng, 150))
    ]
    return write_tables(
        output_dir,
        agent_events=rng.sample(events, len(events)),
        topic_messages=rng.sample(messages, len(messages)),
        producer_records=rng.sample(records, len(records)),
        offset_commits=commits + commits[:20],
        api_requests=requests + requests[:30],
        write_attempts=attempts + attempts[:30],
    )
