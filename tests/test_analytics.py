"""Test the analytics and dashboard queries against manually computed results."""

import json

import pytest

from callmeter.operators import analytics, dashboard
from callmeter.operators.rollup import roll_up
from callmeter.plans.analytics import export_api_json
from callmeter.sources.rollup_table import write_rollup
from callmeter.sources.serving import export_json, replace_table
from tests.builders import parse_utc, event, make_df
from tests.compare import assert_same_rows, group_by_key, collect_rows, read_table_rows

AS_OF = parse_utc("2024-01-02 12:00:30")

CALL_COLUMNS = (
    "agent_id",
    "task_id",
    "model",
    "tool",
    "status",
    "latency_ms",
    "input_tokens",
    "output_tokens",
)
CALLS = {
    "2024-01-02 11:59:10": ("a1", "t1", "m1", "calculator", "success", 100, 10, 20),
    "2024-01-02 11:59:50": ("a1", "t1", "m1", "calculator", "success", 101, 10, 20),
    "2024-01-02 11:30:00": ("a1", "t2", "m1", None, "error", 400, 30, 0),
    "2024-01-02 11:00:45": ("a2", "t3", "m2", "search", "timeout", 5000, 40, 0),
    "2024-01-02 12:05:00": ("a2", "t4", "m2", None, "success", 50, 50, 60),
    "2024-01-01 11:00:00": ("a1", "t5", "o'm", None, "error", 700, 60, 0),
}


@pytest.fixture(scope="module")
def rollup(spark, tmp_path_factory):
    """Write and return a rollup of the six calls. The first two aggregate into one cell."""
    events = make_df(
        spark,
        (event(time, **dict(zip(CALL_COLUMNS, call))) for time, call in CALLS.items()),
    )
    return write_rollup(roll_up(events), tmp_path_factory.mktemp("rollup")).cells()


def test_traffic_filters_on_truncated_minute_without_upper_bound(rollup):
    assert collect_rows(analytics.traffic_per_minute(rollup, AS_OF)) == [
        (parse_utc("2024-01-02 12:05"), 1, 1),
        (parse_utc("2024-01-02 11:59"), 2, 2),
        (parse_utc("2024-01-02 11:30"), 1, 3),
    ]


def test_window_start_is_inclusive_on_minute_boundary(rollup):
    assert (
        analytics.traffic_per_minute(rollup, parse_utc("2024-01-02 12:00")).count() == 4
    )


def test_timeouts_count_as_errors(rollup):
    assert collect_rows(analytics.errors_by_status(rollup, AS_OF)) == [
        ("error", 1, 1),
        ("timeout", 1, 2),
    ]
    assert_same_rows(
        analytics.errors_by_status_all_time(rollup), [("error", 2), ("timeout", 1)]
    )
    assert_same_rows(
        dashboard.error_distribution(rollup, AS_OF),
        [("error", 1, 0.5), ("timeout", 1, 0.5)],
    )


def test_latency_averages_differ_when_cell_aggregates_multiple_events(rollup):
    assert collect_rows(analytics.latency_by_model(rollup, AS_OF)) == [
        ("m2", 2525.0, 2, 1),
        ("m1", 250.0, 3, 2),
    ]
    assert collect_rows(analytics.latency_by_model(rollup, AS_OF, weighted=True))[
        1
    ] == ("m1", 601 / 3, 3, 2)
    all_time = [("m1", 300.5), ("m2", 2525.0), ("o'm", 700.0)]
    assert_same_rows(analytics.latency_by_model_all_time(rollup), all_time)


def test_model_drill_downs(rollup):
    assert collect_rows(analytics.model_breakdown(rollup, "m2", AS_OF)) == [
        ("search", "timeout", 1, 40, 0, 5000.0, 1),
        (None, "success", 1, 50, 60, 50.0, 2),
    ]
    assert collect_rows(analytics.model_tool_usage(rollup, "o'm")) == [(None, 1, 60, 0)]


def test_agent_drill_downs(rollup):
    recent = [("m1", "success", 2, 100.0, 20, 40), ("m1", "error", 1, 400.0, 30, 0)]
    assert_same_rows(analytics.agent_breakdown(rollup, "a1", AS_OF), recent)
    all_time = [("m1", "success", 2), ("m1", "error", 1), ("o'm", "error", 1)]
    assert_same_rows(analytics.agent_usage(rollup, "a1"), all_time)


def test_parameters_are_not_interpreted_as_sql(rollup):
    # Synthetic SQL injection payload.
    assert analytics.agent_usage(rollup, "x' OR '1'='1").isEmpty()


def test_kpi_values_and_formatting(rollup):
    kpis_df = dashboard.kpis(rollup, AS_OF)
    assert collect_rows(kpis_df) == [(4, 2, 50.0, 40.0, "up", 1388, 2)]
    cards = dict(collect_rows(dashboard.format_kpi_cards(kpis_df)))
    assert (cards["error_rate"], cards["avg_latency"], cards["total_events"]) == (
        "50.0%",
        "1,388 ms",
        "4",
    )


@pytest.mark.parametrize(
    ("errors", "events", "rate", "trend"),
    [
        (1, 20, 5.0, "down"),
        (126, 2500, 5.0, "down"),
        (101, 2000, 5.1, "up"),
        (3, 2000, 0.2, "down"),
    ],
)
def test_error_trend_uses_rate_rounded_half_up(spark, errors, events, rate, trend):
    calls = make_df(
        spark, [event(status="error")] * errors + [event()] * (events - errors)
    )
    assert collect_rows(
        dashboard.kpis(roll_up(calls), AS_OF), "error_rate_pct", "error_trend"
    ) == [(rate, trend)]


def test_negative_means_truncate_toward_zero_and_round_upward(spark):
    calls = [
        event(latency_ms=-2000),
        event(latency_ms=-2005),
        event(latency_ms=-2003, task_id="other"),
    ]
    table = dashboard.model_latency_table(roll_up(make_df(spark, calls)), AS_OF)
    assert collect_rows(table) == [("m", -2002, 3, "-2,002 ms", "3", 1)]


def test_recent_traffic_returns_latest_minutes_in_ascending_order(rollup):
    chart = dashboard.recent_traffic(rollup, AS_OF, minutes=2)
    assert collect_rows(chart, "time_label", "requests", "row_no") == [
        ("11:59", 2, 1),
        ("12:05", 1, 2),
    ]


def test_export_overwrites_previous_export(rollup, tmp_path):
    export_json(analytics.latency_by_model(rollup, AS_OF), tmp_path)
    export = export_json(
        analytics.traffic_per_minute(rollup, parse_utc("2024-01-02 13:00")), tmp_path
    )
    assert collect_rows(export.lines()) == [
        ('{"time_bucket":"2024-01-02T12:05:00.000Z","requests":1,"row_no":1}',)
    ]
    assert rollup.sparkSession.read.json(str(tmp_path)).count() == 1


def test_export_does_not_overwrite_parquet_table(rollup, tmp_path):
    table = replace_table(rollup, tmp_path)
    with pytest.raises(ValueError, match="holds parquet"):
        export_json(rollup, tmp_path)
    assert_same_rows(table, rollup)


def test_replace_table_preserves_data_on_failure_and_archives_previous_run(
    spark, tmp_path, monkeypatch
):
    replace_table(spark.range(3), tmp_path)
    monkeypatch.setattr("callmeter.sources.files._made_in_this_run", set())
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_table(spark.range(9).selectExpr("1 div id AS id"), tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 3
    assert [
        replace_table(spark.range(num_rows), tmp_path).count() for num_rows in (5, 1)
    ] == [5, 1]
    (archive_dir,) = (tmp_path / "_replaced").iterdir()
    assert (
        spark.read.parquet(str(archive_dir)).count() == 3
        and (tmp_path / "_SUCCESS").exists()
    )


def test_exported_lines_are_compact_json_with_nulls(spark, any_dir):
    expected = []
    for (model, tool), rows in group_by_key(
        read_table_rows(any_dir), lambda e: (e.model, e.tool)
    ).items():
        usage = {
            "model": model,
            "tool": tool,
            "usage_count": len(rows),
            "total_input_tokens": sum(row.input_tokens for row in rows),
            "total_output_tokens": sum(row.output_tokens for row in rows),
        }
        line = json.dumps(usage, ensure_ascii=False, separators=(",", ":"))
        expected.append((model, tool, line.replace("\\u001f", "\\u001F")))
    assert_same_rows(export_api_json(spark, any_dir), expected)
