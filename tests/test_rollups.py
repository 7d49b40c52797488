"""Tests for merging, rebuilding and upserting stored rollups and daily totals."""

import random
from bisect import bisect_left
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callmeter.functions.utc import DAY, HOUR, MINUTE
from callmeter.jobs.rollup_upkeep import rebuild_hours, upsert_daily_totals
from callmeter.operators import analytics, history
from callmeter.operators.rollup import roll_up
from callmeter.operators.spans import compute_covering_ranges, range_index
from callmeter.sources.rollup_table import RollupTable, write_rollup
from tests.builders import parse_utc, event, make_df
from tests.compare import assert_same_rows, collect_rows


def test_rollup_dimensions_and_grain_are_configurable(spark, tmp_path):
    events_df = make_df(
        spark,
        [event("1969-12-31 23:01", task_id="x"), event("1969-12-31 23:59:59.999")],
    )
    table = write_rollup(roll_up(events_df, ["model"], HOUR), tmp_path)
    assert collect_rows(table.cells()) == [
        (
            parse_utc("1969-12-31 23:00"),
            "m",
            2,
            200,
            20,
            40,
            parse_utc("1969-12-31 23:00"),
        )
    ]
    for mismatched_dimensions in ([], ["model", "tool"]):
        with pytest.raises(ValueError):
            write_rollup(roll_up(events_df, mismatched_dimensions), tmp_path)


def test_incremental_rollup_matches_full_rollup_before_and_after_consolidation(
    spark, tmp_path
):
    rng = random.Random(1)
    rows = [
        event(
            f"2024-01-02 0{rng.randrange(3)}:00",
            tool=rng.choice([None, ""]),
            latency_ms=rng.randint(-9, 9),
        )
        for _ in range(60)
    ]
    expected = collect_rows(roll_up(make_df(spark, rows)))
    table = RollupTable(spark, tmp_path).declare(roll_up(make_df(spark, rows)).schema)
    for batch in (rows[:1], rows[1:40], rows[40:]):
        table.add(roll_up(make_df(spark, batch)))
    assert_same_rows(table.cells().drop("event_hour"), expected)
    table.consolidate()
    assert len(table.pieces()) == 3
    assert_same_rows(table.read().drop("hour"), expected)


def test_since_filter_prunes_earlier_hour_partitions(spark, tmp_path):
    events_df = make_df(
        spark, [event(f"2024-01-02 {hour}:30") for hour in ("08", "09", "10")]
    )
    recent_df = write_rollup(roll_up(events_df), tmp_path).cells(
        since=parse_utc("2024-01-02 09:45")
    )
    assert sorted(path.split("/")[-3] for path in recent_df.inputFiles()) == [
        "hour=2024-01-02T09",
        "hour=2024-01-02T10",
    ]


def test_rebuild_rewrites_only_hours_with_new_loads_and_is_idempotent(spark, tmp_path):
    noon = parse_utc("2024-01-02 12:00")
    late_event = event("2024-01-02 10:00", committed_at="2024-01-02 12:01")
    events_df = make_df(
        spark,
        [event(f"2024-01-02 {hour}:00") for hour in (10, 11, 12, 13)] + [late_event],
    )
    table = write_rollup(roll_up(history.as_of(events_df, noon)), tmp_path)
    unaffected_pieces = table.pieces({"2024-01-02T11", "2024-01-02T12"})
    for _ in range(2):
        assert rebuild_hours(table, events_df, loaded_after=noon) == [
            "2024-01-02T10",
            "2024-01-02T13",
        ]
        assert_same_rows(table.read().drop("hour"), roll_up(events_df))
    assert set(unaffected_pieces) <= set(table.pieces())
    assert rebuild_hours(table, events_df, loaded_after=noon + DAY) == []
    with pytest.raises(ValueError, match="divide an hour"):
        rebuild_hours(table, events_df, loaded_after=noon, grain=DAY)


def test_rollup_preserves_grain_and_rejects_mismatched_grain(spark, tmp_path):
    events_df = make_df(spark, [event("2024-01-02 10:01"), event("2024-01-02 10:04")])
    table = write_rollup(roll_up(events_df.limit(1), grain=5 * MINUTE), tmp_path)
    rebuild_hours(table, events_df, loaded_after=parse_utc("2024-01-01"))
    assert collect_rows(table.cells(), "minute_ts", "event_count") == [
        (parse_utc("2024-01-02 10:00"), 2)
    ]
    with pytest.raises(ValueError, match="grain"):
        rebuild_hours(
            table, events_df, loaded_after=parse_utc("2024-01-01"), grain=MINUTE
        )
    with pytest.raises(ValueError, match="grain"):
        table.add(roll_up(events_df))


def test_trailing_window_prunes_earlier_hour_partitions(spark, tmp_path):
    rollup_df = roll_up(
        make_df(spark, [event(f"2024-01-02 {hour}:30") for hour in ("08", "09", "11")])
    )
    table = write_rollup(rollup_df, tmp_path)
    table.add(rollup_df.filter("minute_ts > '2024-01-02 09:00:00Z'"))
    for file in tmp_path.glob("hour=2024-01-02T0*/*/*.parquet"):
        # Corrupt the file so the query fails if it is read.
        file.write_bytes(b"not parquet")
    traffic_df = analytics.traffic_per_minute(
        table.cells(), parse_utc("2024-01-02 12:00")
    )
    assert collect_rows(traffic_df, "requests") == [(2,)]


def test_upsert_completes_partially_loaded_day(spark, tmp_path):
    events_df = make_df(
        spark, [event(f"2024-01-02 {hour}:00") for hour in (11, 12, 13)]
    )
    upsert_daily_totals(
        history.as_of(events_df, parse_utc("2024-01-02 12:00")), tmp_path
    )
    totals_df = upsert_daily_totals(events_df, tmp_path).read()
    assert collect_rows(totals_df, "event_count", "upsert_count") == [(3, 1)]


@settings(derandomize=True, database=None)
@given(st.sets(st.integers(-200, 200)))
def test_covering_ranges_include_all_periods_within_range_limit(periods):
    ranges = compute_covering_ranges(periods)
    covered = {period for start, end in ranges for period in range(start, end)}
    assert len(ranges) <= 16 and periods <= covered
    assert covered == periods or len(ranges) == 16


@pytest.mark.parametrize("cuts", [[], [3], [2, 2, 7], list(range(0, 50_000, 3))])
def test_range_index_matches_bisect_left(spark, cuts):
    values_df = spark.range(-1, 50_001)
    indices = collect_rows(
        values_df.select(range_index(values_df.id, cuts).alias("number"))
    )
    assert indices == [(bisect_left(cuts, value),) for value in range(-1, 50_001)]


def test_daily_totals_resume_after_crash_without_double_counting(
    spark, tmp_path, crash_after
):
    events_df = make_df(
        spark,
        [
            event("2024-01-01", committed_at=f"2024-01-0{day}")
            for day in (1, 2, 2, 3, 5)
        ],
    )
    columns = ("event_count", "inserted_on", "updated_on", "upsert_count")
    with crash_after(2):
        upsert_daily_totals(events_df, tmp_path)
    partial_totals = upsert_daily_totals(events_df, tmp_path, through=date(2024, 1, 4))
    assert collect_rows(partial_totals.read(), *columns) == [
        (4, date(2024, 1, 1), date(2024, 1, 3), 3)
    ]
    for _ in range(2):
        totals = upsert_daily_totals(events_df, tmp_path)
        assert collect_rows(totals.read(), *columns) == [
            (5, date(2024, 1, 1), date(2024, 1, 5), 4)
        ]
