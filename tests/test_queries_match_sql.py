"""Tests that each query with a reference SQL statement returns exactly the same result."""

import pytest

from callmeter.plans import catalog
from tests.builders import write_tables
from tests.compare import assert_matches_sql

QUERIES = catalog.get_queries()
STATEMENTS = catalog.get_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, any_dir, name):
    assert_matches_sql(QUERIES[name](spark, any_dir), any_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_kpis",
        "stream_dashboard",
        "late_event_profile",
        "failure_rates_by_model_and_tool",
        "rollup_ratio_by_dimensions",
        "consumer_lag",
        "expire_history",
        "upsert_agent_daily_totals",
        "run_end_to_end",
        "agent_outage_reach",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    empty_tables_dir = write_tables(tmp_path)
    assert_matches_sql(
        QUERIES[name](spark, empty_tables_dir), empty_tables_dir, STATEMENTS[name]
    )
