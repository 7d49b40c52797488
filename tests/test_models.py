"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

import json
import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from callmeter.models import calls, forecast, profiles, spikes
from callmeter.plans import models
from callmeter.sources.serving import JsonExport
from tests.builders import parse_utc, event, make_df, write_tables
from tests.compare import (
    assert_same_rows,
    group_by_key,
    truncate_to_hour,
    collect_rows,
    read_table_rows,
)

CUTOFF = parse_utc("2024-01-01")


def call_key(row) -> tuple:
    return row.event_time, row.agent_id, row.task_id, row.model, row.tool


def read_quality_metrics(spark, output_dir) -> dict:
    return json.loads(
        JsonExport(spark, output_dir / "quality").lines().first().json_text
    )


def test_failure_model_meets_holdout_auc_without_target_leakage(
    spark, data_dir, tmp_path
):
    scored_pdf = (
        models.predict_failures(spark, data_dir, output=tmp_path).toArrow().to_pandas()
    )
    num_failed = scored_pdf.failed.sum()
    ranks = scored_pdf.failure_probability.rank()
    u_statistic = ranks[scored_pdf.failed].sum() - num_failed * (num_failed + 1) / 2
    auc = u_statistic / (num_failed * (len(scored_pdf) - num_failed))
    assert auc >= 0.68
    metrics = read_quality_metrics(spark, tmp_path)
    assert metrics == {
        "scored_calls": len(scored_pdf),
        "auc": pytest.approx(auc, abs=1e-3),
    }

    outcomes_df = make_df(
        spark, [event(), event(status="error", latency_ms=9, output_tokens=0)]
    )
    scores = collect_rows(
        calls.score_failures(outcomes_df, f"{tmp_path}/model"), "failure_probability"
    )
    assert len(set(scores)) == 1


def test_latency_model_beats_median_baseline_on_holdout(spark, data_dir, tmp_path):
    scored_pdf = (
        models.predict_latency(spark, data_dir, output=tmp_path).toArrow().to_pandas()
    )
    successes = (row for row in read_table_rows(data_dir) if row.status == "success")
    baseline = statistics.median(
        row.latency_ms for row in successes if row.event_timestamp < CUTOFF
    )
    median_error = (scored_pdf.latency_ms - scored_pdf.predicted_ms).abs().median()
    assert median_error <= 0.7 * (scored_pdf.latency_ms - baseline).abs().median()
    assert read_quality_metrics(spark, tmp_path)["median_error_ms"] == pytest.approx(
        median_error, rel=0.02
    )


def test_scores_all_holdout_calls_including_edge_cases(spark, odd_dir):
    holdout_rows = [
        row for row in read_table_rows(odd_dir) if row.event_timestamp >= CUTOFF
    ]
    failure_predictions = collect_rows(models.predict_failures(spark, odd_dir))
    expected_outcomes = [
        (*call_key(row), row.status != "success") for row in holdout_rows
    ]
    assert_same_rows([row[:-1] for row in failure_predictions], expected_outcomes)
    assert all(0 <= row[-1] <= 1 for row in failure_predictions)

    latency_predictions = collect_rows(models.predict_latency(spark, odd_dir))
    expected_latencies = [
        (*call_key(row), row.latency_ms)
        for row in holdout_rows
        if row.status == "success"
    ]
    assert_same_rows([row[:-1] for row in latency_predictions], expected_latencies)
    assert all(0 <= row[-1] < math.inf for row in latency_predictions)


def test_scores_calls_with_empty_training_set(spark, tmp_path):
    input_dir = write_tables(tmp_path, agent_events=[event()])
    assert (
        0 <= models.predict_failures(spark, input_dir).first().failure_probability <= 1
    )
    assert models.predict_latency(spark, input_dir).first().predicted_ms >= 0


def test_forecast_beats_constant_baseline(spark, data_root):
    large_data_dir = str(data_root / "sf0.1")
    baseline_counts = Counter(
        row.model
        for row in read_table_rows(large_data_dir)
        if row.committed_at < CUTOFF
        and parse_utc("2023-12-27") <= row.event_timestamp < CUTOFF
    )
    rows = collect_rows(models.forecast_model_traffic(spark, large_data_dir))
    total_error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert total_error <= 0.8 * sum(
        abs(actual - baseline_counts[model] / 120) for model, _, actual, _ in rows
    )


def test_forecast_covers_every_known_model_and_hour(spark, odd_dir):
    rows = collect_rows(models.forecast_model_traffic(spark, odd_dir))
    events = read_table_rows(odd_dir)
    actual_counts = Counter(
        (row.model, truncate_to_hour(row.event_timestamp)) for row in events
    )
    known_models = {row.model for row in events if row.committed_at < CUTOFF}
    expected_keys = [
        (model, CUTOFF + timedelta(hours=hour))
        for model in known_models
        for hour in range(24)
    ]
    assert_same_rows(
        [row[:-1] for row in rows],
        [(*key, actual_counts[key]) for key in expected_keys],
    )
    assert all(0 <= row[-1] < math.inf for row in rows)


def test_forecast_is_constant_for_steady_traffic_and_zero_for_inactive_model(spark):
    start = parse_utc("2024-01-01")
    steady_events = [
        event(start - timedelta(hours=hours)) for hours in range(1, 73)
    ] * 2
    rows = collect_rows(
        forecast.forecast_traffic(
            make_df(spark, [*steady_events, event("1970-01-01", model="dead")]), start
        )
    )
    hours = [start + timedelta(hours=hour) for hour in range(24)]
    assert_same_rows(
        rows,
        [("m", hour, 2.0) for hour in hours] + [("dead", hour, 0.0) for hour in hours],
    )


def test_forecast_gives_old_events_nonzero_weight(spark):
    old_events_df = make_df(spark, [event(CUTOFF - timedelta(days=30))])
    assert max(
        collect_rows(
            forecast.forecast_traffic(old_events_df, CUTOFF), "forecast_events"
        )
    ) > (0,)


def test_prompt_size_feature_distinguishes_large_prompts(spark):
    large_prompts_df = make_df(
        spark, [event(input_tokens=tokens) for tokens in (10**5, 10**6, 2**31 - 1)]
    )
    assert (
        len(set(collect_rows(calls.with_features(large_prompts_df), "prompt_size")))
        == 3
    )


def test_identical_training_rows_produce_constant_models(spark, tmp_path):
    train_df = make_df(spark, [event(latency_ms=40)] * 8)
    calls.train_failure_model(train_df, f"{tmp_path}/failures")
    calls.train_latency_model(train_df, f"{tmp_path}/latency")
    scored_df = calls.score_failures(
        make_df(spark, [event(agent_id="new")]), f"{tmp_path}/failures"
    )
    scored_df = calls.score_latency(scored_df, f"{tmp_path}/latency")
    assert scored_df.first()[-2:] == pytest.approx((0.1, 40))


def test_explain_incidents_identifies_agent_with_small_failure_share(spark, tmp_path):
    baseline = [
        event(f"2024-01-02 {hour:02}:00", agent_id=f"agent {n % 50}", status=status)
        for hour in range(24)
        for status, count in (("success", 1800), ("error", 400))
        for n in range(count)
    ]
    burst = [event("2024-01-02 05:00", agent_id="agent 7", status="error")] * 36
    input_dir = write_tables(
        tmp_path, agent_events=baseline + burst, incident_events=baseline + burst
    )
    assert models.explain_error_spikes(spark, input_dir).isEmpty()
    assert collect_rows(models.explain_incidents(spark, input_dir, 2), "agent_id") == [
        ("agent 7",)
    ]


def test_profiles_explain_most_variance_and_apply_to_new_agents(
    spark, any_dir, tmp_path
):
    result_df = models.cluster_agents(spark, any_dir, output=tmp_path)
    expected_features = [
        (
            agent,
            statistics.fmean(row.status != "success" for row in rows),
            statistics.fmean(row.tool is not None for row in rows),
            statistics.fmean(math.log1p(max(row.input_tokens, 0)) for row in rows),
            statistics.fmean(math.log1p(max(row.output_tokens, 0)) for row in rows),
        )
        for agent, rows in group_by_key(
            read_table_rows(any_dir), lambda row: row.agent_id
        ).items()
    ]
    assert_same_rows(result_df.drop("cluster_id"), expected_features)

    agents_pdf = result_df.toArrow().to_pandas()
    standardized = agents_pdf[list(profiles.FEATURES)].apply(
        lambda column: (column - column.mean()) / column.std()
    )
    residuals = standardized - standardized.groupby(agents_pdf.cluster_id).transform(
        "mean"
    )
    assert set(agents_pdf.cluster_id) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.5 * (standardized**2).sum().sum()

    new_agents_df = result_df.withColumn("agent_id", F.lit("new")).withColumnRenamed(
        "cluster_id", "of_original"
    )
    assigned_df = profiles.assign_profiles(
        new_agents_df, spark.read.parquet(str(tmp_path))
    )
    assert assigned_df.where("cluster_id <> of_original").isEmpty()


@pytest.mark.parametrize(
    ("tools", "profile_count"),
    [([], 0), ([None], 1), ([None] * 3, 1), ([None, "x", "x"], 2)],
)
def test_profiles_handle_fewer_distinct_agents_than_clusters(
    spark, tools, profile_count
):
    rows = [
        event(agent_id=str(n), tool=tool)
        for n, tool in enumerate(tools)
        for _ in range(3 * n + 1)
    ]
    features_df = profiles.compute_agent_features(make_df(spark, rows))
    assigned_df = profiles.assign_profiles(
        features_df, profiles.train_profiles(features_df)
    )
    assert len(set(collect_rows(assigned_df, "cluster_id"))) == profile_count


def test_explains_injected_spikes_and_ignores_traffic_surge_on_flaky_model(spark):
    rng = random.Random(5)
    start = parse_utc("2024-01-01")

    def get_error_rate(hour: int, model: str, tool: str | None, agent: str) -> float:
        is_spike = (
            (hour in (10, 11) and (model, tool) == ("steady", None))
            or (hour == 30 and (agent == "a3" or (model, tool) == ("steady", "read")))
            or hour == 60
        )
        return 0.8 if is_spike else {"steady": 0.03, "flaky": 0.15}[model]

    rows = [
        event(
            start + timedelta(hours=hour),
            model=model,
            tool=tool,
            agent_id=agent,
            status=status,
        )
        for hour in range(96)
        for model in ("steady", "flaky")
        for tool in (None, "read", "write")
        for agent in ("a1", "a2", "a3", "a4", "a5")
        for _ in range(60 if (hour, model) == (45, "flaky") else 12)
        for status in [
            (
                "error"
                if rng.random() < get_error_rate(hour, model, tool, agent)
                else "success"
            )
        ]
    ]
    spikes_df = spikes.explain_error_spikes(make_df(spark, rows))
    assert_same_rows(
        [
            (
                (spike_start - start) // timedelta(hours=1),
                (spike_end - start) // timedelta(hours=1),
                *rest,
            )
            for spike_start, spike_end, *rest in collect_rows(
                spikes_df, *spikes_df.columns[:7]
            )
        ],
        [
            (10, 12, 1, "model+tool", "steady", None, None),
            # This hour has two causes: the agent affects 72 calls and the model/tool pair 60.
            (30, 31, 1, "agent_id", None, None, "a3"),
            (30, 31, 2, "model+tool", "steady", "read", None),
            (60, 61, 1, "all", None, None, None),
        ],
    )


def test_reports_exact_spike_counts_on_edge_case_data(spark, odd_dir, tmp_path):
    spike_hour = parse_utc("1969-12-31 20:00")
    baseline = [
        event(spike_hour - timedelta(days=day), model="", tool=None)
        for day in range(1, 60)
    ] * 30
    outage = [
        event(spike_hour, model="", tool=None, status="", agent_id=str(n))
        for n in range(40)
    ]
    edge_cases = [row._asdict() for row in read_table_rows(odd_dir)]
    spikes_df = models.explain_error_spikes(
        spark, write_tables(tmp_path, agent_events=edge_cases + baseline + outage)
    )
    assert collect_rows(spikes_df, "spike_start", "event_count", "failures") == [
        (spike_hour, 40, 40)
    ]
