"""Scalability tests for blockwise operators, predicate pushdown and physical plans."""

import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callmeter.operators.joins import null_safe_join
from callmeter.operators.ordered import with_previous_values, with_running_aggregates
from callmeter.operators.percentiles import compute_exact_percentiles
from callmeter.operators.topic_audit import find_offset_gaps
from callmeter.plans import catalog
from callmeter.session import settings
from callmeter.sources.store import TableStore
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows

QUERIES = catalog.get_queries()


def table(spark, ddl: str, rows):
    schema = StructType.fromDDL(ddl)
    return make_df(spark, (dict(zip(schema.names, row)) for row in rows), schema)


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Return a function that captures the physical plan of a catalog query or DataFrame."""

    def explain(query) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            (
                QUERIES[query](spark, data_dir) if isinstance(query, str) else query
            ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("block_bits", [0, 3, 20])
def test_running_aggregates_are_independent_of_block_size(spark, block_bits):
    rng = random.Random(block_bits)
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.randint(-40, 40),
            rng.choice([None, -2, 1, 9]),
        )
        for _ in range(200)
    ]
    result_df = with_running_aggregates(
        table(spark, "key string, time long, amount long", rows),
        ["key"],
        "time",
        F.shiftright("time", block_bits),
        total=(F.sum, "amount"),
        peak=(F.max, "amount"),
    )
    window_frames = [
        [n for k, t, n in rows if k == key and t <= time and n is not None]
        for key, time, _ in rows
    ]
    expected = [
        (*row, sum(frame) if frame else None, max(frame, default=None))
        for row, frame in zip(rows, window_frames)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("block_bits", [0, 3, 20])
def test_previous_values_are_independent_of_block_size(spark, block_bits):
    times = list(
        accumulate(random.Random(block_bits).choices([1, 1, 2, 30], k=60), initial=-100)
    )
    input_df = table(
        spark,
        "key string, time long",
        [(key, time) for key in ("a", None) for time in times],
    )
    result_df = with_previous_values(
        input_df, ["key"], ["time"], F.shiftright("time", block_bits)
    )
    expected = [
        (key, time, prev_time)
        for key in ("a", None)
        for prev_time, time in zip([None, *times], times)
    ]
    assert_same_rows(result_df.select("key", "time", "previous_time"), expected)


def test_finds_offset_gaps_within_blocks_and_at_block_boundaries(spark):
    gaps = [
        (1023, 1023),
        (2048, 2048),
        (4096, 6143),
        (9000, 9001),
        (2**20 - 1024, 2**20 + 5),
    ]
    is_missing = F.greatest(*(F.col("id").between(*gap) for gap in gaps))
    offsets_df = spark.range(-2000, 2**20 + 3000).filter(~is_missing)
    messages_df = offsets_df.select(
        F.lit(0).alias("msg_partition"),
        F.col("id").alias("msg_offset"),
        F.timestamp_seconds("id").alias("msg_timestamp"),
    )
    gaps_df = find_offset_gaps(messages_df).select(
        "first_missing", "last_missing", F.unix_seconds("before_at")
    )
    assert_same_rows(gaps_df, [(first, last, first - 1) for first, last in gaps])


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        None: [
            int(rng.lognormvariate(6, 3)) * rng.choice([1, 1, -1]) for _ in range(999)
        ],
        "far apart": [-(2**63), 2**63 - 1],
        "ties": [5] * 30 + [6, None],
        "one": [0],
        "no values": [None, None],
    }
    quantiles = {"lowest": 0.0, "median": 0.5, "p99": 0.99, "highest": 1.0}
    input_df = table(
        spark,
        "key string, n long",
        [(key, n) for key, values in groups.items() for n in values],
    )
    expected = []
    for key, values in groups.items():
        non_null = [float(value) for value in values if value is not None]
        percentiles = (
            np.quantile(non_null, list(quantiles.values())).tolist()
            if non_null
            else [None] * 4
        )
        expected.append((key, len(values), len(non_null), *percentiles))
    assert_same_rows(
        compute_exact_percentiles(input_df, ["key"], "n", quantiles), expected
    )


def make_skewed_df(spark):
    """Build a skewed DataFrame in which about a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 40)
    return spark.range(90_000, numPartitions=8).select(
        key.alias("key"), F.md5(F.hex("id")).alias("filler")
    )


def test_join_with_aggregate_splits_skewed_partition(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, skew_join_conf):
        joined_df = null_safe_join(
            make_skewed_df(spark), make_skewed_df(spark).groupBy("key").count(), ["key"]
        )
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(joined_df)


def test_write_splits_skewed_partition_and_limits_files_for_others(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}):
        TableStore(spark, tmp_path).create(
            make_skewed_df(spark).schema, ["key"]
        ).append(make_skewed_df(spark))
    file_counts = Counter(file.parents[1].name for file in tmp_path.rglob("*.parquet"))
    task_by_key = dict(
        collect_rows(spark.range(40).withColumn("task", F.pmod(F.hash("id"), F.lit(8))))
    )
    assert file_counts["key=0"] > 2
    assert all(
        file_counts[f"key={key}"] <= 2
        for key, task in task_by_key.items()
        if task != task_by_key[0]
    )


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("traffic_per_minute", ["GreaterThanOrEqual(event_timestamp"], 1),
        (
            "errors_by_status",
            ["GreaterThanOrEqual(event_timestamp", "Not(EqualTo(status,success))"],
            2,
        ),
        ("latency_by_model", ["GreaterThanOrEqual(event_timestamp"], 8),
        ("dashboard_kpis", ["GreaterThanOrEqual(event_timestamp"], 8),
        (
            "model_breakdown",
            ["GreaterThanOrEqual(event_timestamp", "EqualTo(model,model_0)"],
            10,
        ),
        ("agent_usage", ["EqualTo(agent_id,agent_7)"], 3),
        ("events_as_of", ["LessThanOrEqual(committed_at"], 12),
        ("dashboard_kpi_history", [], 4),
        ("late_event_profile", [], 4),
        ("rollup_ratio_by_dimensions", [], 7),
    ],
)
def test_plan_has_single_pruned_scan_with_pushdown_and_no_python_udfs(
    plan_of, name, pushed, columns
):
    plan = plan_of(name)
    ((filters, read_schema),) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    )
    assert all(predicate in filters for predicate in pushed)
    assert len(read_schema.split(",")) == columns
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "decode_versioned_events",
        "error_code_breakdown",
        "schema_version_adoption",
        "key_routing_audit",
    ],
)
def test_topic_is_decoded_once(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    [
        "consumer_lag",
        "consumer_lag_history",
        "replay_agent_requests",
        "reconcile_topic_with_history",
    ],
)
def test_as_of_lookups_and_reconciliation_avoid_joins(plan_of, name):
    assert not re.search("Join|Cartesian", plan_of(name))


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_agents_per_model"))
    assert "TakeOrderedAndProject" in plan_of("latest_events")


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("model_latency_percentiles", 1),
        ("consumer_lag", 2),
        ("consumer_lag_history", 2),
        ("replay_agent_requests", 2),
    ],
)
def test_plans_with_reused_inputs_scan_each_table_once(
    spark, data_dir, plan_of, name, tables
):
    result_df = QUERIES[name](spark, data_dir)
    result_df.toArrow()
    # Subqueries also print their initial plans, so deduplicate scans by column ID.
    final_plan = plan_of(result_df).split("\n+- == Initial Plan")[0]
    assert len(set(re.findall(r"FileScan parquet \[.*?\]", final_plan))) == tables
