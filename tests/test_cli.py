"""End-to-end tests for the command-line interface."""

import json
import shlex
from pathlib import Path

import pytest

from callmeter import cli
from callmeter.plans import catalog
from callmeter.sources.store import TableStore
from tests.builders import parse_utc, event, record, write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `~` to a directory of sample tables and returns stdout."""
    request = {
        "request_id": 1,
        "requested_at": parse_utc("2024-01-02"),
        "service": "s",
        "latency_ms": 5,
    }
    write_tables(
        tmp_path,
        producer_records=[
            record(1),
            record(2),
            record(3, status="error"),
            record(4, model=None),
        ],
        agent_events=[event("2023-12-31", batch_id=7)],
        api_requests=[request],
    )

    def run_command(command: str) -> str:
        cli.main(
            [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)], spark
        )
        return capsys.readouterr().out.strip()

    return run_command


def read_exported_records(location: str) -> list[dict]:
    files = Path(location.removeprefix("file:")).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


PUBLISH_COMMAND = "job publish --records ~/producer_records.parquet --topic ~/topic --quarantine ~/rejected"
TOPIC_ARGS = "--topic ~/topic --schemas ~/schema_versions.parquet"


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [
        name for name in catalog.get_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_query_accepts_parameters_as_options(run):
    location = run("query agent_usage --data-dir ~ --agent-id a --json ~/out")
    assert read_exported_records(location) == [
        {"model": "m", "status": "success", "usage_count": 1}
    ]


def test_real_time_pipeline(run):
    assert run(PUBLISH_COMMAND) == "Delivery(delivered=3, rejected=1)"
    run(
        f"job ingest_rollup {TOPIC_ARGS} --rollup ~/rollup --checkpoint ~/checkpoint --drain"
    )
    run("job consolidate --table ~/rollup --closed-by 2024-01-02T12:00")
    (kpis,) = read_exported_records(
        run("answer kpis --rollup ~/rollup --as-of 2024-01-02T12:00 --json ~/kpis")
    )
    assert (kpis["total_events"], kpis["error_rate_pct"]) == (3, 33.3)
    assert (
        read_exported_records(
            run("answer errors_by_status --rollup ~/rollup --json ~/today")
        )
        == []
    )
    assert "| error|" in run("answer errors_by_status_all_time --rollup ~/rollup")


def test_continuous_producer_populates_catalog_table_and_agent_states(spark, run):
    run(
        f"{PUBLISH_COMMAND.replace('publish', 'publish_continuously')} --checkpoint ~/sending --drain"
    )
    delivery_log = read_exported_records(
        run("job deliveries --quarantine ~/rejected --json ~/log")
    )
    assert {row["record_id"]: row["agent_position"] for row in delivery_log} == {
        1: 1,
        2: 2,
        3: 3,
        4: None,
    }
    run(
        "job ingest_catalog_table --topic ~/topic --name default.from_the_command_line"
        " --quarantine ~/bad --checkpoint ~/loading --drain"
    )
    assert spark.table("from_the_command_line").count() == 3
    run(
        f"job track_state {TOPIC_ARGS} --target ~/states --checkpoint ~/tracking --drain"
    )
    (state,) = read_exported_records(
        run("job agent_states --target ~/states --json ~/state")
    )
    assert (state["event_count"], state["failures_since_success"]) == (3, 0)


def test_end_to_end_job_and_retry_without_dead_letters(run):
    location = run(
        "job end_to_end --records ~/producer_records.parquet --output ~/lake --json ~/out"
    )
    assert [
        (row["history_events"], row["requests"])
        for row in read_exported_records(location)
    ] == [(3, 3)]
    retry_command = "job retry_dead_letters --schemas ~/schema_versions.parquet --events ~/e --letters ~/l"
    assert run(retry_command) == "0"


def test_history_table_lifecycle(run):
    run(PUBLISH_COMMAND)
    run("job bulk_load --events ~/agent_events.parquet --table ~/history")
    run("job add_columns --table ~/history --columns 'user_id string'")
    run(
        "job ingest_history --topic ~/topic --table ~/history --quarantine ~/bad"
        " --checkpoint ~/old --drain"
    )
    run(
        "job rejoin_history --topic ~/topic --table ~/history --quarantine ~/bad --checkpoint ~/new"
    )
    assert (
        run(f"job merge_topic {TOPIC_ARGS} --table ~/history --quarantine ~/bad") == "0"
    )
    scan_command = (
        "job scan --table ~/history --start 2023-01-01 --end 2025-01-01"
        " --loaded-by 2024-01-01 --json ~/then"
    )
    assert [
        (row["batch_id"], row["user_id"])
        for row in read_exported_records(run(scan_command))
    ] == [(7, None)]

    count_output = run(
        "job sql --table ~/history --statement 'SELECT count(*) n FROM agent_events'"
    )
    assert "|  4|" in count_output

    run("job backfill_rollup --table ~/history --rollup ~/rollup --dimensions model")
    assert (
        run(
            "job rebuild_hours --table ~/history --rollup ~/rollup --loaded-after 2024-01-01"
        )
        == "2024-01-02T11"
    )
    run(
        "job upsert_daily_totals --table ~/history --target ~/totals --through 2024-01-01"
    )
    assert [
        row["event_date"]
        for row in read_exported_records(
            run("job show --table ~/totals --json ~/shown")
        )
    ] == ["2023-12-31"]

    assert run("job compact --table ~/history") == "0"
    run("job expire --table ~/history --older-than 2024-01-01")
    assert [
        row["total_rows"]
        for row in read_exported_records(
            run("job versions --table ~/history --json ~/loads")
        )
    ] == [4]
    assert (
        run(f"job backfill_columns {TOPIC_ARGS} --table ~/history --columns user_id")
        == ""
    )
    assert run("job leftovers --table ~/history") == ""


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (f"refresh_dashboard {TOPIC_ARGS} --rollup ~/rollup --target", 1),
        (f"route_dead_letters {TOPIC_ARGS} --letters ~/letters --events", 3),
        (f"deduplicate {TOPIC_ARGS} --target", 2),
        (f"error_rate_alerts {TOPIC_ARGS} --target", 4),
        (f"track_sessions {TOPIC_ARGS} --target", 1),
        (f"track_state {TOPIC_ARGS} --target", 1),
        (f"watch_load_delay {TOPIC_ARGS} --feed ~/feed --partitions 1 --target", 3),
        ("bounded_rollup --feed ~/feed --set-aside ~/strays --rollup", 1),
        ("watch_api_latency --requests ~/api_requests.parquet --target", 1),
    ],
)
def test_each_streaming_job_supports_drain(spark, tmp_path, run, job, rows):
    if "--topic" in job:
        run(PUBLISH_COMMAND)
    if "--feed" in job:
        run("job bulk_load --events ~/agent_events.parquet --table ~/history")
        run("job feed_loads --table ~/history --feed ~/feed")
    run(f"job {job} ~/target --checkpoint ~/checkpoint --drain")
    assert TableStore(spark, tmp_path / "target").read().count() == rows
