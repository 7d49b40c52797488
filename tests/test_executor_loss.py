"""Test that jobs produce the same results when all executor data is lost mid-step."""

import pytest

from callmeter.plans import catalog
from callmeter.sources.store import TableStore
from tests.compare import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by dropping all shuffle outputs and cached blocks."""
    java_context = spark.sparkContext._jsc
    block_manager = java_context.env().blockManager()
    java_context.env().mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in list(java_context.getPersistentRDDs().keySet()):
        block_manager.master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "resume_history_ingest",
        "merge_topic_into_history",
        "replay_dead_letters",
        "stream_deduplicate_events",
        "stream_bounded_rollup",
        "stream_agent_sessions",
        "stream_agent_state",
    ],
)
def test_executor_loss_before_each_write_does_not_change_results(
    spark, odd_dir, monkeypatch, name
):
    original_replace = TableStore.replace

    def replace_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_replace(*args, **kwargs)

    monkeypatch.setattr(TableStore, "replace", replace_after_executor_loss)
    result = catalog.get_queries()[name](spark, odd_dir)
    assert_matches_sql(result, odd_dir, catalog.get_sql_statements()[name])
