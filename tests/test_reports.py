"""Tests for health, incident and trace reports against manually calculated results."""

from datetime import timedelta

from callmeter.operators import health, incidents, past_answers, traces
from callmeter.schema import (
    API_REQUEST_SCHEMA,
    MESSAGE_SCHEMA,
    OFFSET_COMMIT_SCHEMA,
    WRITE_ATTEMPT_SCHEMA,
)
from tests.builders import parse_utc, event, make_df, make_message
from tests.compare import assert_same_rows, collect_rows


def today_at(time: str):
    return parse_utc(f"2024-01-02 {time}")


def table(spark, schema, *rows):
    return make_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)


def test_consumer_lag_handles_offset_rewinds_and_out_of_order_timestamps(spark):
    messages = [
        make_message(10, None, today_at("10:00")),
        make_message(19, None, today_at("10:05")),
    ]
    messages += [
        make_message(15, None, today_at("10:20")),
        make_message(7, None, today_at("10:00"), msg_partition=1),
    ]
    messages_df = make_df(spark, messages, MESSAGE_SCHEMA)
    commits = [(0, "09:59"), (18, "10:05"), (12, "10:30")]
    commits_df = table(
        spark,
        OFFSET_COMMIT_SCHEMA,
        *(("g", 0, offset, today_at(t)) for offset, t in commits),
    )
    expected_current = [("g", 0, 19, 12, 7), ("g", 1, 7, None, 1)]
    assert_same_rows(health.consumer_lag(messages_df, commits_df), expected_current)
    expected_hourly = [
        ("g", 0, today_at("09:00"), 1, 0.0, 0),
        ("g", 0, today_at("10:00"), 2, 4.0, 7),
    ]
    assert_same_rows(
        health.consumer_lag_history(messages_df, commits_df), expected_hourly
    )


def test_throughput_counts_empty_minutes_as_zero_and_supports_custom_grain(spark):
    times = ["10:00:01", "10:00:01.5", "10:00:02", "10:04:00", "10:05:00", "10:05:30"]
    events_df = make_df(spark, (event(today_at(time)) for time in times))
    rates_df = health.event_throughput(events_df).select(
        "minute_ts", "peak_second_events", "rate_5m"
    )
    expected = [("10:00", 2, 3), ("10:04", 1, 4), ("10:05", 1, 3)]
    assert_same_rows(
        rates_df,
        [(today_at(time), peak, count / 300) for time, peak, count in expected],
    )
    hourly_df = health.event_throughput(events_df, timedelta(hours=1))
    assert_same_rows(hourly_df, [(today_at("10:00"), 6, 6 / 3600, 2, 6 / 3600)])


def test_write_failure_rates_deduplicate_attempts_and_support_custom_grain(spark):
    failed_attempt = (1, 5, today_at("10:00"), False)
    attempts_df = table(
        spark,
        WRITE_ATTEMPT_SCHEMA,
        failed_attempt,
        failed_attempt,
        (2, 6, today_at("23:00"), None),
    )
    daily_df = health.compute_write_failure_rates(attempts_df, timedelta(days=1))
    assert collect_rows(daily_df) == [(today_at("00:00"), 2, 1, 1, 0.5, 1)]


def test_incident_ends_on_empty_window_or_error_rate_of_exactly_five_percent(spark):
    failures = [
        event(today_at(time), status="")
        for time in ("10:00", "10:29", "10:45", "11:00")
    ]
    incidents_df = incidents.detect_error_incidents(
        make_df(spark, failures + [event(today_at("11:00"))] * 19)
    )
    expected = [
        (today_at("10:00"), today_at("10:30"), 2),
        (today_at("10:45"), today_at("11:00"), 1),
    ]
    assert_same_rows(
        incidents_df.select("started_at", "ended_at", "failures"), expected
    )


def test_task_recovers_at_first_success_strictly_after_first_failure(spark):
    attempts = [("10:00:00", "success"), ("10:00:01", "error"), ("10:00:01", "success")]
    attempts += [
        ("12:00:01", "success"),
        ("12:00:02", "error"),
        ("12:00:03", "success"),
    ]
    events_df = make_df(
        spark, (event(today_at(time), status=status) for time, status in attempts)
    )
    assert collect_rows(traces.summarize_task_retries(events_df)) == [
        ("a", 1, 1, 1, 1, 7_200_000.0)
    ]


def test_request_replay_includes_event_from_commit_until_its_minute_leaves_24h_window(
    spark,
):
    history_df = make_df(
        spark, [event("2024-01-01 10:00:45", committed_at="2024-01-01 10:01")]
    )
    cases = [
        ("2024-01-01 10:00:59", "primary", 0),
        ("2024-01-01 10:01:00", "primary", 1),
        ("2024-01-02 10:00:00", "primary", 1),
        ("2024-01-02 10:00:00.000001", "primary", 0),
        ("2024-01-02 10:00:00.000001", "secondary", 1),
    ]
    route = past_answers.AGENT_ROUTE
    requests = [
        (n, parse_utc(time), service, route, "a")
        for n, (time, service, _) in enumerate(cases)
    ]
    responses_df = past_answers.replay_agent_requests(
        table(spark, API_REQUEST_SCHEMA, *requests), history_df
    )
    expected = [(n, usage_count) for n, (*_, usage_count) in enumerate(cases)]
    assert_same_rows(responses_df.select("request_id", "usage_count"), expected)
