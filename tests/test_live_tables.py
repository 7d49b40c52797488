"""Test stateful streaming jobs: late events, retractions, bounded state and crash recovery."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callmeter.plans import streams
from callmeter.schema import API_REQUEST_SCHEMA, HISTORY_SCHEMA, MESSAGE_SCHEMA
from callmeter.sources.rollup_table import RollupTable
from callmeter.sources.store import TableStore
from callmeter.sources.tables import read_events
from callmeter.sources.topic import LandingDirectory, read_file_stream
from callmeter.streaming import (
    agent_state,
    api_latency,
    load_delay,
    replay,
    sessions,
    windows,
)
from callmeter.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    OutOfOrderInputError,
    finish,
)
from tests.builders import (
    REGISTERED_SCHEMAS,
    parse_utc,
    event,
    make_df,
    encode_framed_event,
    make_message,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def feeding(spark, tmp_path):
    """Wrap a job in a function that writes input rows, processes them and returns the output."""

    def make_runner(job, schema=HISTORY_SCHEMA):
        landing_dir = LandingDirectory(spark, tmp_path / "inbox")
        target = str(tmp_path / "target")

        def run_batch(*rows):
            if rows:
                landing_dir.deliver(make_df(spark, rows, schema).coalesce(1))
            finish(
                job(
                    read_file_stream(spark, landing_dir.path, schema),
                    target,
                    str(tmp_path / "checkpoint"),
                    AVAILABLE_NOW_TRIGGER,
                )
            )
            if job is agent_state.track_state:
                return agent_state.read_agent_states(spark, target)
            return TableStore(spark, target).read()

        return run_batch

    return make_runner


def test_late_event_merges_two_sessions_across_midnight(feeding, crash_after):
    run_batch = feeding(sessions.track_sessions)
    session_columns = ("started_at", "ended_at", "event_count")
    before_midnight = parse_utc("2024-01-01 23:30")
    after_midnight = parse_utc("2024-01-02 00:30")
    after_gap = parse_utc("2024-01-02 01:00:00.001")
    unmerged_df = run_batch(
        event(before_midnight), event(after_midnight), event(after_gap)
    )
    assert_same_rows(
        unmerged_df.select(*session_columns),
        [
            (before_midnight, before_midnight, 1),
            (after_midnight, after_midnight, 1),
            (after_gap, after_gap, 1),
        ],
    )
    with crash_after(1):
        run_batch(event("2024-01-02 00:00"))
    assert_same_rows(
        run_batch().select(*session_columns),
        [(before_midnight, after_midnight, 3), (after_gap, after_gap, 1)],
    )


def test_session_is_extended_within_gregorian_cutover_gap(feeding):
    run_batch = feeding(sessions.track_sessions)
    run_batch(event("1582-10-10 12:00"))
    assert collect_rows(run_batch(event("1582-10-10 12:01")), "event_count") == [(2,)]


@pytest.mark.parametrize("writes", [1, 2])
def test_late_success_resets_only_earlier_failures(
    feeding, crash_after, monkeypatch, writes
):
    monkeypatch.setattr(agent_state, "FOLD_PIECES", 2)
    run_batch = feeding(agent_state.track_state)
    failures = [
        event(f"2024-01-02 {hour}:00", status="error") for hour in (10, 11, 12, 12)
    ]
    other_agent_event = event(agent_id="b", status="timeout")
    failure_counts = run_batch(*failures, other_agent_event).select(
        "agent_id", "failures_since_success"
    )
    assert_same_rows(failure_counts, [("a", 4), ("b", 1)])
    with crash_after(writes):
        run_batch(event("2024-01-02 11:00"), event("2024-01-02 11:30", status="error"))
    assert_same_rows(
        run_batch(other_agent_event),
        [
            (
                "a",
                6,
                parse_utc("2024-01-02 12:00"),
                "error",
                parse_utc("2024-01-02 11:00"),
                3,
            ),
            ("b", 2, other_agent_event["event_timestamp"], "timeout", None, 2),
        ],
    )


@pytest.mark.parametrize("job", [sessions.track_sessions, agent_state.track_state])
def test_batch_does_not_read_or_rewrite_files_from_earlier_batches(
    feeding, tmp_path, job
):
    run_batch = feeding(job)
    run_batch(
        *(
            event(f"2024-01-02 0{hour}:00", agent_id=f"agent {hour}")
            for hour in range(9)
        )
    )
    existing_files = corrupt_data_files(tmp_path / "target")
    run_batch(event("2024-01-02 11:30", agent_id="agent 1"))
    (new_file,) = set((tmp_path / "target").rglob("*.parquet")) ^ existing_files
    assert pq.read_metadata(new_file).num_rows == 1


def test_request_ids_of_other_hours_are_not_read(feeding, tmp_path):
    def make_request(hour: int) -> dict:
        time = parse_utc(f"2024-01-02 {hour}:15")
        return {
            "request_id": hour,
            "requested_at": time,
            "service": "s",
            "latency_ms": 1,
        }

    run_batch = feeding(api_latency.watch_api_latency, API_REQUEST_SCHEMA)
    run_batch(make_request(10), make_request(12))
    assert len(corrupt_data_files(tmp_path / "checkpoint/seen-requests")) == 2
    assert run_batch(make_request(11)).count() == 3


def corrupt_data_files(directory) -> set:
    """Corrupt all Parquet files so any job that opens one fails, and return their paths."""
    files = set(directory.rglob("*.parquet"))
    for file in files:
        file.write_bytes(b"not parquet")
    return files


def test_late_event_merges_into_multi_day_session(feeding):
    run_batch = feeding(sessions.track_sessions)
    start = parse_utc("2024-01-01")
    run_batch(*(event(start + timedelta(minutes=30 * i)) for i in range(300)))
    assert collect_rows(
        run_batch(event(start - timedelta(minutes=30))), "event_count"
    ) == [(301,)]


def test_alert_is_retracted_when_late_successes_lower_error_rate(feeding, crash_after):
    run_batch = feeding(windows.error_rate_alerts)
    assert (
        run_batch(
            event(status="error"), event("2030-01-01", model="other", status="error")
        ).count()
        == 8
    )
    with crash_after(1):
        run_batch(*[event()] * 18)
    assert_same_rows(
        run_batch().filter("model = 'm'").select("event_count", "failures"),
        [(19, 1)] * 4,
    )
    assert_same_rows(run_batch(event()).select("model"), [("other",)] * 4)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (sessions.track_sessions, streams.STREAM_AGENT_SESSIONS_SQL),
        (agent_state.track_state, streams.STREAM_AGENT_STATE_SQL),
        (windows.error_rate_alerts, streams.STREAM_ERROR_RATE_ALERTS_SQL),
    ],
    ids=["sessions", "state", "alerts"],
)
def test_results_are_independent_of_arrival_order(
    spark, odd_dir, feeding, job, statement
):
    run_batch = feeding(job)
    unordered_rows = read_events(spark, odd_dir).toArrow().to_pylist()
    for batch in (unordered_rows[:40], unordered_rows[40:200], unordered_rows[200:]):
        result = run_batch(*batch)
    assert_matches_sql(result.drop("bin", "window_date"), odd_dir, statement)


def test_bounded_rollup_evicts_old_state_and_tolerates_future_events(spark, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path / "inbox")
    rollup_path, quarantine_path, checkpoint_path = (
        str(tmp_path / name) for name in ("rollup", "set-aside", "checkpoint")
    )

    def run_batch(committed_at: str, *event_times: str) -> int:
        landing_dir.deliver(
            make_df(
                spark, [event(time, committed_at=committed_at) for time in event_times]
            )
        )
        stream = read_file_stream(spark, landing_dir.path, HISTORY_SCHEMA)
        paths = rollup_path, quarantine_path, checkpoint_path
        finish(
            query := windows.start_bounded_rollup(
                stream, *paths, AVAILABLE_NOW_TRIGGER, state_partitions=3
            )
        )
        (state_metrics,) = query.lastProgress["stateOperators"]
        assert state_metrics["numShufflePartitions"] == 3
        return state_metrics["numRowsTotal"]

    run_batch("2024-01-02 10:00", "2024-01-02 10:10", "2030-01-01", "2024-01-02 09:50")
    run_batch("2024-01-02 10:00", "2024-01-02 09:50", "2024-01-02 09:49:59")
    assert run_batch("2024-01-02 15:00", "2024-01-02 15:00") == 1
    assert_same_rows(
        RollupTable(spark, rollup_path).cells().select("minute_ts", "event_count"),
        [
            (parse_utc("2024-01-02 09:50"), 2),
            (parse_utc("2024-01-02 10:10"), 1),
            (parse_utc("2024-01-02 15:00"), 1),
        ],
    )
    quarantined_df = TableStore(spark, quarantine_path).read().select("event_timestamp")
    assert_same_rows(
        quarantined_df,
        [(parse_utc("2030-01-01"),), (parse_utc("2024-01-02 09:49:59"),)],
    )
    with pytest.raises(OutOfOrderInputError):
        run_batch("2024-01-02 10:00", "2024-01-02 10:00")


@pytest.fixture
def delays(spark, tmp_path):
    """Provide a runner that processes messages and history rows and returns delays by offset."""
    topic = LandingDirectory(spark, tmp_path / "topic")
    loads = LandingDirectory(spark, tmp_path / "loads")
    target = str(tmp_path / "verdicts")

    def run_batch(
        sent_by_offset: dict[int, tuple[str, str]],
        history_rows: list[tuple],
        partitions: int = 1,
    ) -> dict:
        messages = [
            make_message(
                offset,
                encode_framed_event(event(task_id=task_id)),
                f"2024-01-02 {time}",
            )
            | {"msg_partition": offset % partitions}
            for offset, (task_id, time) in sent_by_offset.items()
        ]
        topic.deliver(make_df(spark, messages, MESSAGE_SCHEMA))
        loads.deliver(
            make_df(
                spark,
                [
                    event(task_id=task_id, committed_at=f"2024-01-02 {time}")
                    for task_id, time in history_rows
                ],
            )
        )
        stream = read_file_stream(spark, topic.path, MESSAGE_SCHEMA)
        inputs = (
            stream,
            REGISTERED_SCHEMAS,
            read_file_stream(spark, loads.path, HISTORY_SCHEMA),
        )
        paths = target, str(tmp_path / "checkpoint")
        finish(
            load_delay.monitor_load_delay(
                *inputs, *paths, AVAILABLE_NOW_TRIGGER, partitions=partitions
            )
        )
        return dict(
            collect_rows(
                load_delay.read_load_delays(spark, target), "msg_offset", "delay_ms"
            )
        )

    return run_batch


def test_load_delay_handles_lagging_partition_but_fails_on_message_behind_watermark(
    delays,
):
    assert delays(
        {0: ("fast", "12:13")}, [("slow", "12:01"), ("fast", "12:14")], 2
    ) == {0: 60_000}
    assert delays({1: ("slow", "12:00"), 3: ("fast", "12:13")}, [], 2)[1] == 60_000
    with pytest.raises(Exception, match="before the history rows dropped"):
        delays({5: ("slow", "12:00")}, [], 2)


def test_load_delay_handles_lag_in_either_stream_and_evicts_state(
    spark, tmp_path, crash_after, delays
):
    run_batch = delays
    target = str(tmp_path / "verdicts")
    assert run_batch({0: ("on time", "12:00"), 1: ("late", "12:00")}, []) == {
        0: None,
        1: None,
    }
    with crash_after(1):
        run_batch(
            {},
            [
                ("on time", "12:10"),
                ("late", "12:10:00.000001"),
                ("ahead", "12:31"),
                ("ahead", "12:32"),
            ],
        )
    delays_by_offset = run_batch({2: ("ahead", "12:30"), 3: ("newest", "13:00")}, [])
    assert delays_by_offset == {0: 600_000, 1: None, 2: 60_000, 3: None}
    state = TableStore(spark, target).read().filter(f"stage <> '{load_delay.SETTLED}'")
    assert collect_rows(state, "task_id") == [("newest",)]


@pytest.mark.parametrize("writes", [1, 2])
def test_late_and_duplicate_requests_are_counted_exactly_once(
    feeding, crash_after, writes
):
    def make_request(request_id: int, latency_ms: int | None, day: int = 1) -> dict:
        time = parse_utc(f"2024-01-{day:02} 10:15")
        return {
            "request_id": request_id,
            "requested_at": time,
            "service": "s",
            "latency_ms": latency_ms,
        }

    run_batch = feeding(api_latency.watch_api_latency, API_REQUEST_SCHEMA)
    run_batch(
        make_request(1, 10),
        make_request(1, 10),
        make_request(2, None),
        make_request(3, 7, day=20),
    )
    with crash_after(writes):
        run_batch(make_request(1, 10), make_request(4, 90))
    assert_same_rows(
        run_batch().select("timed_requests", "p95_ms"), [(2, 90.0), (1, 7.0)]
    )


@pytest.mark.parametrize(("batch_rows", "spans"), [(1000, 1), (25, 4)])
def test_replay_delivers_each_row_once_in_order_in_bounded_batches(
    spark, tmp_path, monkeypatch, batch_rows, spans
):
    monkeypatch.setattr(replay, "MAX_BATCH_ROWS", batch_rows)
    times = [
        parse_utc("2024-01-01") + timedelta(minutes=(7 * i) % 50) for i in range(100)
    ]
    table_replay = replay.TableReplay(
        make_df(spark, map(event, times)), "committed_at", tmp_path
    )
    assert len(list(replay.deliveries([table_replay], spans=1))) == spans
    batches = (
        spark.read.parquet(str(batch_dir))
        for batch_dir in sorted(tmp_path.glob("delivery-*"))
    )
    delivered = [
        time
        for batch in batches
        for (time,) in sorted(collect_rows(batch, "committed_at"))
    ]
    assert delivered == sorted(times)


def test_replay_reads_input_once_regardless_of_batch_count(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    input_df = spark.range(40).withColumn(
        "read", F.udf(lambda _: call_count.add(1), "int")("id")
    )
    assert (
        len(
            list(
                replay.deliveries(
                    [replay.TableReplay(input_df, "id", tmp_path)], spans=10
                )
            )
        )
        == 10
    )
    assert call_count.value == 40
