"""Reports on traces, tasks and the agent dependencies derived from them."""

from pyspark.sql import DataFrame, SparkSession

from callmeter.operators import agent_graph, traces
from callmeter.plans.defaults import AGENT
from callmeter.plans.shared_sql import EVENT_FIELDS_SQL
from callmeter.sources.tables import read_events

_TRACED = "agent_events WHERE trace_id <> repeat('0', 32)"

_HANDOFFS = f"""handoffs AS (
    SELECT lag(agent_id) OVER (PARTITION BY trace_id ORDER BY event_time, agent_id) AS sender,
           agent_id AS receiver
    FROM {_TRACED} QUALIFY sender <> receiver)"""


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trace with its agent count, duration, token usage and final status."""
    return traces.summarize_traces(read_events(spark, data_dir))


TRACE_SUMMARY_SQL = f"""
SELECT trace_id, count(*) AS event_count, count(DISTINCT task_id) AS tasks,
       count(DISTINCT agent_id) AS agents, count(*) FILTER (status <> 'success') AS failures,
       max(event_time) - min(event_time) AS span_ms,
       sum(input_tokens::BIGINT + output_tokens)::BIGINT AS total_tokens,
       first(agent_id ORDER BY event_time, agent_id) AS first_agent,
       first(status ORDER BY event_time DESC, status) AS last_status
FROM (SELECT DISTINCT {EVENT_FIELDS_SQL} FROM {_TRACED}) GROUP BY trace_id"""


def task_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's failed, retried and recovered tasks, with the mean time to recovery."""
    return traces.summarize_task_retries(read_events(spark, data_dir))


TASK_RETRY_OUTCOMES_SQL = """
WITH tasks AS (
    SELECT agent_id, failed_at, bool_or(event_time > failed_at) AS retried,
           min(event_time) FILTER (status = 'success' AND event_time > failed_at) AS recovered_at
    FROM (SELECT *, min(event_time) FILTER (status <> 'success')
                     OVER (PARTITION BY agent_id, task_id, trace_id) AS failed_at
          FROM agent_events)
    GROUP BY agent_id, task_id, trace_id, failed_at)
SELECT agent_id, count(*) AS tasks, count(failed_at) AS failed_tasks,
       count(*) FILTER (retried) AS retried_tasks, count(recovered_at) AS recovered_tasks,
       avg(recovered_at - failed_at) AS avg_recovery_ms
FROM tasks GROUP BY agent_id"""


def task_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find task IDs shared across agents or traces; eight hex digits do not ensure uniqueness."""
    return traces.find_task_id_collisions(read_events(spark, data_dir))


TASK_ID_COLLISIONS_SQL = """
SELECT task_id, count(DISTINCT agent_id) AS agents, count(DISTINCT trace_id) AS traces,
       count(*) AS event_count, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
FROM agent_events GROUP BY task_id HAVING agents > 1 OR traces > 1"""


def agent_trace_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of agents linked by shared traces."""
    return agent_graph.find_trace_groups(read_events(spark, data_dir))


def agent_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by how much others depend on them, using PageRank over the handoff graph."""
    return agent_graph.compute_handoff_pagerank(read_events(spark, data_dir))


def agent_outage_reach(
    spark: SparkSession, data_dir: str, agent_id: str = AGENT
) -> DataFrame:
    """Find the upstream agents an outage of `agent_id` would block, with their hop counts."""
    return agent_graph.find_upstream_agents(read_events(spark, data_dir), agent_id)


AGENT_OUTAGE_REACH_SQL = f"""WITH RECURSIVE {_HANDOFFS},
reached (agent_id, hops) USING KEY (agent_id) AS (
    SELECT DISTINCT agent_id, 0 FROM agent_events WHERE agent_id = '{AGENT}'
    UNION ALL
    SELECT DISTINCT sender, hops + 1 FROM reached JOIN handoffs ON receiver = agent_id
    WHERE sender NOT IN (SELECT agent_id FROM recurring.reached))
FROM reached"""
