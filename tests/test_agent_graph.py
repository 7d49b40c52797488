"""Tests for the agent graph jobs against pure Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from callmeter.operators import agent_graph
from callmeter.plans import traces
from tests.builders import event, make_df, write_tables
from tests.compare import assert_same_rows, group_by_key, read_table_rows


def read_traces(data_dir: str) -> tuple[set[str], list[list[str]]]:
    """Return all agent IDs and the time-ordered agent sequence of each valid trace."""
    rows = sorted(
        read_table_rows(data_dir), key=lambda row: (row.event_time, row.agent_id)
    )
    traced_rows = (row for row in rows if row.trace_id not in (None, "0" * 32))
    by_trace = group_by_key(traced_rows, lambda row: row.trace_id).values()
    return {row.agent_id for row in rows}, [
        [row.agent_id for row in trace] for trace in by_trace
    ]


def reference_components(data_dir: str) -> list[tuple]:
    agents, sequences = read_traces(data_dir)
    components = {agent: {agent} for agent in agents}
    for sequence in sequences:
        merged = set().union(*(components[agent] for agent in set(sequence)))
        components.update(dict.fromkeys(merged, merged))
    return [
        (agent, min(component), len(component))
        for agent, component in components.items()
    ]


def reference_rank(data_dir: str) -> list[tuple]:
    agents, sequences = read_traces(data_dir)
    handoffs = [
        pair
        for sequence in sequences
        for pair in pairwise(sequence)
        if pair[0] != pair[1]
    ]
    out_degree = Counter(sender for sender, _ in handoffs)
    in_degree = Counter(receiver for _, receiver in handoffs)
    scores = dict.fromkeys(agents, 1 / len(agents))
    for _ in range(20):
        contributions = dict.fromkeys(
            agents,
            sum(scores[agent] for agent in agents if not out_degree[agent])
            / len(agents),
        )
        for sender, receiver in handoffs:
            contributions[receiver] += scores[sender] / out_degree[sender]
        scores = {
            agent: 0.15 / len(agents) + 0.85 * total
            for agent, total in contributions.items()
        }
    return [
        (agent, in_degree[agent], out_degree[agent], score)
        for agent, score in scores.items()
    ]


def make_handoff_chain(agents: list[str]) -> list[dict]:
    """Build a one-hour trace per consecutive agent pair, where the first hands off to the second."""
    return [
        event(f"2024-01-02 1{step}:00", agent_id=agent, trace_id=repr(pair))
        for pair in pairwise(agents)
        for step, agent in enumerate(pair)
    ]


def test_connected_components_match_reference(spark, any_dir):
    assert_same_rows(
        traces.agent_trace_groups(spark, any_dir), reference_components(any_dir)
    )


def test_connected_components_on_long_chains_and_sparse_random_graph(spark, tmp_path):
    rng = random.Random(3)
    sorted_agents = [f"r{i:03}" for i in range(150)]
    shuffled_agents = rng.sample([f"s{i}" for i in range(150)], 150)
    sparse_events = [
        row
        for _ in range(120)
        for row in make_handoff_chain([f"x{rng.randrange(200)}" for _ in range(2)])
    ]
    input_dir = write_tables(
        tmp_path,
        agent_events=make_handoff_chain(sorted_agents)
        + make_handoff_chain(shuffled_agents)
        + sparse_events
        + [event()],
    )
    assert_same_rows(
        traces.agent_trace_groups(spark, input_dir), reference_components(input_dir)
    )


def test_pagerank_matches_reference(spark, any_dir):
    expected = reference_rank(any_dir)
    assert sum(score for *_, score in expected) == pytest.approx(1)
    assert_same_rows(traces.agent_handoff_rank(spark, any_dir), expected)


def test_pagerank_handles_isolated_agents_and_empty_input(spark):
    isolated_df = make_df(spark, [event(agent_id="a"), event(agent_id="b")])
    assert_same_rows(
        agent_graph.compute_handoff_pagerank(isolated_df, passes=2),
        [("a", 0, 0, 0.5), ("b", 0, 0, 0.5)],
    )
    assert agent_graph.compute_handoff_pagerank(make_df(spark, []), passes=2).isEmpty()


def test_finds_upstream_agents_with_shortest_path_distances(spark):
    events_df = make_df(
        spark,
        make_handoff_chain(["far", "b", "c", "down", "after"])
        + make_handoff_chain(["down", "b", "down"]),
    )
    assert_same_rows(
        agent_graph.find_upstream_agents(events_df, "down"),
        [("down", 0), ("b", 1), ("c", 1), ("far", 2)],
    )
    assert agent_graph.find_upstream_agents(events_df, "Down").isEmpty()
