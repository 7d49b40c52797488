"""Test history table layout, pruning, compaction, expiry, schema evolution and recovery."""

import hashlib
from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callmeter.jobs.history_upkeep import (
    backfill_columns,
    compact,
    expire,
    append_new_loads_to_feed,
)
from callmeter.jobs.recovery import merge_topic, retry_dead_letters
from callmeter.jobs.rollup_upkeep import rebuild_hours
from callmeter.operators import history
from callmeter.operators.messages import decode, get_decoded_events
from callmeter.operators.rollup import roll_up
from callmeter.plans import history as plans
from callmeter.schema import EVENT_FIELDS, HISTORY_SCHEMA
from callmeter.session import settings
from callmeter.sources.files import Directory
from callmeter.sources.history_table import HistoryTable, agent_bucket
from callmeter.sources.rollup_table import RollupTable, write_rollup
from callmeter.sources.split_topic import DeadLetterRouter
from callmeter.sources.store import TableStore
from callmeter.sources.topic import LandingDirectory
from tests.builders import (
    REGISTERED_SCHEMAS,
    parse_utc,
    event,
    make_df,
    encode_framed_event,
    ten_fields,
    make_topic_df,
)
from tests.compare import assert_same_rows, group_by_key, collect_rows, read_table_rows


@pytest.fixture
def table(spark, tmp_path):
    return HistoryTable(spark, tmp_path / "history").declare()


def compute_totals(rows: list) -> tuple[int, ...]:
    metric_columns = ("latency_ms", "input_tokens", "output_tokens")
    return len(rows), *(
        sum(getattr(row, name) for row in rows) for name in metric_columns
    )


def test_bulk_load_stores_every_row_in_its_agent_bucket(spark, any_dir):
    result = plans.write_event_table(spark, any_dir)
    groups = group_by_key(
        read_table_rows(any_dir), lambda row: (row.event_timestamp.date(), row.agent_id)
    )
    expected = [(*key, *compute_totals(rows)) for key, rows in groups.items()]
    assert_same_rows(result.drop("agent_bucket"), expected)
    buckets = set(collect_rows(result, "agent_id", "agent_bucket"))
    assert len(buckets) == len(dict(buckets))


def test_agents_are_evenly_distributed_across_buckets(spark):
    buckets = (
        spark.range(6400)
        .groupBy(agent_bucket(F.format_string("agent_%d", "id")))
        .count()
    )
    sizes = dict(collect_rows(buckets))
    assert set(sizes) == set(range(32)) and all(
        150 < size < 250 for size in sizes.values()
    )


def test_skewed_agent_with_identical_rows_is_written_by_multiple_tasks(spark, table):
    agent = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    defaults = {
        name: F.lit(value).cast(HISTORY_SCHEMA[name].dataType)
        for name, value in event().items()
    }
    skewed_df = spark.range(900_000, numPartitions=8).withColumns(
        {**defaults, "agent_id": agent}
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}):
        table.bulk_load(skewed_df)
    rows_per_file = (
        table.read().filter("agent_id = 'hot'").groupBy(F.input_file_name()).count()
    )
    counts = [count for _, count in collect_rows(rows_per_file)]
    assert sum(counts) == 300_000 and len(counts) > 1


def test_browse_events_returns_twenty_rows_from_table(spark, any_dir):
    page = Counter(collect_rows(plans.browse_events(spark, any_dir)))
    assert page.total() == 20
    assert page <= Counter(
        (*row[:10], row.event_timestamp) for row in read_table_rows(any_dir)
    )


def test_batch_ids_continue_from_bulk_load(spark, table):
    table.bulk_load(make_df(spark, [event(batch_id=41)]))
    table.append_load(
        make_df(spark, [event()] * 2).select(*EVENT_FIELDS),
        committed_at=parse_utc("2024-01-03"),
    )
    assert max(collect_rows(history.build_load_history(table.read()))) == (
        42,
        parse_utc("2024-01-03"),
        41,
        2,
        3,
        1,
    )
    assert history.as_of(table.read(), parse_utc("2024-01-02 23:59")).count() == 1


def test_scan_prunes_date_and_bucket_partitions(spark, table, tmp_path):
    rows = [
        event(f"2024-01-0{day}", agent_id=agent) for day in (1, 2, 3) for agent in "abc"
    ]
    table.bulk_load(make_df(spark, rows))
    ((bucket,),) = collect_rows(spark.range(1).select(agent_bucket(F.lit("b"))))
    files = list(tmp_path.rglob("*.parquet"))
    assert len(files) == 9
    for file in files:
        if not file.match(f"event_date=2024-01-02/*/agent_bucket={bucket}/*"):
            # Corrupt the file so the scan fails if it is opened.
            file.write_bytes(b"not parquet")
    result = table.scan(parse_utc("2024-01-02"), parse_utc("2024-01-03"), "b")
    assert collect_rows(result, "agent_id", "event_date") == [("b", date(2024, 1, 2))]


def corrupt_other_partitions(directory, day: str) -> None:
    for file in directory.rglob("event_date=*/*/*/*.parquet"):
        if f"event_date={day}/" not in str(file):
            # Corrupt the file so the job fails if it is opened.
            file.write_bytes(b"not parquet")


def test_merge_prunes_date_partitions(spark, table, tmp_path):
    table.bulk_load(make_df(spark, [event(f"2024-01-0{day}") for day in (1, 2, 3)]))
    corrupt_other_partitions(tmp_path, "2024-01-02")
    messages = make_topic_df(
        spark, [encode_framed_event(event("2024-01-02")), encode_framed_event(event())]
    )
    assert (
        merge_topic(messages, REGISTERED_SCHEMAS, table, tmp_path / "quarantine") == 1
    )


def test_rebuild_hours_prunes_date_partitions(spark, table, tmp_path, monkeypatch):
    table.bulk_load(make_df(spark, [event("2024-01-01"), event("2024-01-02")]))
    stale_rollup = write_rollup(roll_up(make_df(spark, [])), tmp_path / "rollup")
    original_replace = TableStore.replace

    def corrupt_then_replace(*args):
        corrupt_other_partitions(tmp_path, "2024-01-02")
        original_replace(*args)

    monkeypatch.setattr(RollupTable, "replace", corrupt_then_replace)
    assert rebuild_hours(stale_rollup, table.read(), parse_utc("2024-01-01")) == [
        "2024-01-02T00"
    ]
    assert stale_rollup.read().count() == 1


def test_bulk_load_evaluates_input_once(spark, table):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda: call_count.add(1) or 5, "long").asNondeterministic()
    table.bulk_load(
        make_df(spark, [event()] * 3).withColumn("batch_id", counting_udf())
    )
    assert (call_count.value, table.last_load) == (3, 5)


def test_backfill_uses_latest_value_per_column_and_rewrites_only_changed_partitions(
    spark, table
):
    table.add_columns(StructType.fromDDL("user_id string, cost_usd double"))
    table.bulk_load(
        make_df(spark, [event(batch_id=1), event(batch_id=2), event("2024-01-01")])
    )
    unaffected_dirs = table.pieces({"2024-01-01"})
    sent = [
        event(user_id="old", cost_usd=0.5),
        event(user_id="new"),
        event("2024-01-01"),
    ]
    messages = [
        encode_framed_event(row, 261)
        for row in [*sent, event(task_id="unstored", user_id="x")]
    ]
    events = get_decoded_events(
        decode(make_topic_df(spark, messages), REGISTERED_SCHEMAS)
    )
    columns = ["user_id", "cost_usd"]
    assert [backfill_columns(table, events, columns) for _ in range(2)] == [
        ["2024-01-02"],
        [],
    ]
    assert_same_rows(
        table.read().select("batch_id", *columns),
        [(0, None, None), (1, "new", 0.5), (2, "new", 0.5)],
    )
    assert table.pieces({"2024-01-01"}) == unaffected_dirs


def load_in_batches(spark, table, agents: list[str]) -> list[tuple]:
    """Load three same-day batches with incompressible task IDs and return all table rows."""
    for batch_id in range(3):
        task_ids = (
            hashlib.sha256(f"{batch_id} {i}".encode()).hexdigest()
            for i in range(len(agents))
        )
        rows = [
            event(agent_id=agent, task_id=task_id, batch_id=batch_id)
            for agent, task_id in zip(agents, task_ids)
        ]
        table.bulk_load(make_df(spark, rows + rows[-1:]))
    return collect_rows(table.read())


def test_compaction_writes_one_file_per_small_bucket_and_is_idempotent(
    spark, table, tmp_path
):
    table.bulk_load(make_df(spark, [event("2023-12-01")]))
    unaffected_dirs = table.pieces()
    rows = load_in_batches(spark, table, ["a", "b"])
    assert compact(table) == 6
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert spark.read.parquet(table.path).count() == len(rows)
    assert table.pieces({"2023-12-01"}) == unaffected_dirs
    assert_same_rows(table.read(), rows)
    assert compact(table) == 0


def test_compaction_splits_skewed_bucket_into_files_near_target_size(spark, table):
    rows = load_in_batches(spark, table, ["a"] * 3000 + ["b"])
    target_bytes = 64 * 1024
    compact(table, target_bytes)
    min_size, *skewed_sizes = sorted(
        size for (size,) in collect_rows(table.data_files(), "file_bytes")
    )
    assert min_size < target_bytes / 2 and len(skewed_sizes) > 4
    assert all(target_bytes * 0.7 < size < target_bytes * 1.3 for size in skewed_sizes)
    assert_same_rows(table.read(), rows)
    assert compact(table, target_bytes) == 0


def test_compacted_files_are_sorted_by_time_within_an_agent(spark, table):
    for minutes in ((30, 10), (20, 40)):
        table.bulk_load(
            make_df(spark, [event(f"2024-01-02 11:{minute}") for minute in minutes])
        )
    compact(table)
    times = collect_rows(table.read(), "event_timestamp")
    assert [time.minute for (time,) in times] == [10, 20, 30, 40]


def test_compaction_crash_before_commit_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    rows = load_in_batches(spark, table, ["a"])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(
            Directory, "write_text", Mock(side_effect=OSError("simulated crash"))
        )
        compact(table)
    assert len(table.leftovers()) == 1
    assert_same_rows(table.read(), rows)


def test_compaction_report_accounts_for_every_row(spark, any_dir):
    report = collect_rows(plans.compact_events(spark, any_dir))
    expected = [
        (day, *compute_totals(rows), len({row.batch_id for row in rows}))
        for day, rows in group_by_key(
            read_table_rows(any_dir), lambda e: e.event_timestamp.date()
        ).items()
    ]
    assert_same_rows([row[:-2] for row in report], expected)
    assert all(
        files_after <= min(files_before, 32) for *_, files_before, files_after in report
    )
    assert any(files_after < files_before for *_, files_before, files_after in report)


def test_expiry_merges_old_loads_into_earliest_retained_load(spark, table):
    rows = [event(f"2024-01-0{day}", batch_id=day * 10) for day in (1, 1, 2, 3, 4)]
    table.bulk_load(make_df(spark, rows))
    retained_dirs = table.pieces({"2024-01-03", "2024-01-04"})
    expire(table, parse_utc("2024-01-03"))
    assert_same_rows(
        history.list_versions(table.read()),
        [(30, parse_utc("2024-01-03"), 4, 4), (40, parse_utc("2024-01-04"), 1, 5)],
    )
    assert_same_rows(
        spark.read.parquet(table.path).select(*EVENT_FIELDS), map(ten_fields, rows)
    )
    assert set(retained_dirs) <= set(data_dirs := table.pieces())

    expire(table, parse_utc("2024-01-03"))
    assert table.pieces() == data_dirs
    expire(table, parse_utc("2030-01-01"))
    assert_same_rows(
        history.list_versions(table.read()), [(40, parse_utc("2024-01-04"), 5, 5)]
    )


def test_add_columns_rewrites_no_data_and_accepts_writes_with_old_schema(spark, table):
    events = make_df(spark, [event()])
    table.bulk_load(events)
    data_dirs = table.pieces()
    table.add_columns(StructType.fromDDL("cost_usd double"))
    assert table.declare().pieces() == data_dirs
    table.append_load(events.withColumn("cost_usd", F.lit(0.5)))
    table.append_load(events)
    assert_same_rows(
        table.read().select("batch_id", "cost_usd"), [(0, None), (1, 0.5), (2, None)]
    )


def test_merge_is_idempotent(spark, table, tmp_path):
    existing_event = event()
    same_task_event = event(tool="")
    table.bulk_load(make_df(spark, [existing_event, existing_event]))
    messages = make_topic_df(
        spark,
        [
            encode_framed_event(existing_event),
            encode_framed_event(same_task_event),
            encode_framed_event(same_task_event, 17),
            None,
        ],
    )
    assert [
        merge_topic(messages, REGISTERED_SCHEMAS, table, tmp_path / "quarantine")
        for _ in range(2)
    ] == [1, 0]
    assert_same_rows(
        table.read().select("tool", "batch_id"), [(None, 0), (None, 0), ("", 1)]
    )
    assert collect_rows(
        TableStore(spark, tmp_path / "quarantine").read(), "reason"
    ) == [("null_value",)]


def test_interrupted_dead_letter_retry_writes_each_event_exactly_once(
    spark, tmp_path, crash_after
):
    router = DeadLetterRouter(spark, tmp_path / "events", tmp_path / "letters")
    new_schema_msg = encode_framed_event(event(user_id="u"), 17)
    router.add(
        decode(
            make_topic_df(
                spark,
                [
                    encode_framed_event(event()),
                    new_schema_msg,
                    new_schema_msg,
                    new_schema_msg[:9],
                ],
            ),
            REGISTERED_SCHEMAS[:1],
        )
    )
    with crash_after(1):
        retry_dead_letters(router, REGISTERED_SCHEMAS)
    assert [retry_dead_letters(router, REGISTERED_SCHEMAS) for _ in range(2)] == [2, 0]
    assert_same_rows(
        router.events.read().select("msg_offset", "user_id"),
        [(0, None), (1, "u"), (2, "u")],
    )
    assert collect_rows(router.letters.read(), "msg_offset", "reason") == [
        (3, "bad_payload")
    ]


def test_each_load_is_appended_to_feed_once_despite_compaction(spark, table, tmp_path):
    feed = LandingDirectory(spark, tmp_path / "feed")
    for _ in range(2):
        table.append_load(make_df(spark, [event()]))
        compact(table)
        append_new_loads_to_feed(table, feed)
    append_new_loads_to_feed(table, feed)
    feed_df = (
        spark.read.schema(HISTORY_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(feed.path)
    )
    assert_same_rows(feed_df.select("batch_id"), [(0,), (1,)])
