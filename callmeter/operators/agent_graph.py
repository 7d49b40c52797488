"""Agent dependency graph analysis: connected components, PageRank and outage impact.

Events are first reduced to edges between agents, and each iteration is a join over those edges.
Results are checkpointed to the shared directory at least every few iterations, which keeps query
plans short and makes recovery from a lost executor cheap.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.functions.measures import zero_if_null, sum_columns
from callmeter.operators.joins import null_safe_join
from callmeter.operators.traces import count_handoffs, filter_traced_events
from callmeter.session import discard, materialize, new_work_dir

DAMPING = 0.85
PAGERANK_ITERATIONS = 20

_CHECKPOINT_INTERVAL = 5


def find_trace_groups(events: DataFrame) -> DataFrame:
    """Group agents connected by shared traces; return each with its group's lowest id and size."""
    # Without this null filter, Spark adds one to only one join side and scans the events twice.
    trace_agents = (
        filter_traced_events(events)
        .filter("agent_id IS NOT NULL")
        .select("trace_id", "agent_id")
        .distinct()
    )
    # Linking a trace's agents to its lowest id gives the same components as linking every pair.
    trace_roots = (
        trace_agents.groupBy("trace_id")
        .agg(F.min("agent_id").alias("low"), F.count("*").alias("agents"))
        .filter(F.col("agents") > 1)
    )
    edges = null_safe_join(trace_agents, trace_roots, ["trace_id"]).select(
        F.col("agent_id").alias("high"), "low"
    )
    components = connected_components(edges).toDF("agent_id", "group_agent")

    group_sizes = components.groupBy("group_agent").agg(
        (F.count("*") + 1).alias("group_size")
    )
    agents = (
        events.select("agent_id")
        .distinct()
        .join(components, "agent_id", "left")
        .withColumn("group_agent", F.coalesce("group_agent", "agent_id"))
    )
    return null_safe_join(agents, group_sizes, ["group_agent"], "left").fillna(
        {"group_size": 1}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (`high`, `low`) edges to one edge from each non-root node to its component's minimum.

    Uses the large-star/small-star algorithm of Kiveris et al. (2014). Path lengths halve with each
    iteration, and the number of edges never grows.
    """
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        discard(previous_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` node with that node's smallest lower neighbour, if any."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF("low", "lowest")
    )
    joined = null_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        null_safe_join(edges, min_neighbours, ["high"])
        .select(source_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("downward", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        *sum_columns("downward"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("downward") > 0) & (F.col("links") > 1)).isEmpty()


def compute_handoff_pagerank(
    events: DataFrame, passes: int = PAGERANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute each agent's inbound and outbound handoffs and PageRank `score`. Scores sum to 1.

    A score is the rank received along edges plus a base rank common to all agents. The base is the
    rank not propagated along edges, distributed uniformly. It is stored under a null `agent_id`,
    so each iteration is a single join and needs no global sum from the previous one.
    """
    agents = materialize(events.select("agent_id").distinct())
    uniform_rank = 1 / max(agents.count(), 1)
    edges = materialize(count_handoffs(events).withColumnRenamed("sender", "agent_id"))
    outbound = edges.groupBy("agent_id").agg(F.sum("handoffs").alias("handoffs_out"))
    weights = materialize(
        _compute_transition_weights(
            null_safe_join(edges, outbound, ["agent_id"]), damping, uniform_rank
        )
    )

    is_base_row = F.col("agent_id").isNull()
    initial_cols = [
        F.lit(None).cast("string").alias("agent_id"),
        F.lit(uniform_rank).alias("part"),
    ]
    ranks = events.sparkSession.range(1, numPartitions=1).select(initial_cols)
    checkpoints = []
    for iteration in range(1, passes + 1):
        ranks = (
            null_safe_join(weights, ranks, ["agent_id"])
            .groupBy(F.col("receiver").alias("agent_id"))
            .agg(F.sum(F.col("part") * F.col("weight")).alias("part"))
            .withColumn(
                "part", F.col("part") + F.when(is_base_row, uniform_rank).otherwise(0.0)
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == passes:
            ranks = materialize(ranks)
            discard(*checkpoints)
            checkpoints = [ranks]

    (base_rank,) = ranks.filter(is_base_row).select("part").first() or [uniform_rank]
    inbound = (
        edges.groupBy("receiver").agg(F.sum("handoffs")).toDF("agent_id", "handoffs_in")
    )
    return (
        agents.join(inbound, "agent_id", "left")
        .join(outbound, "agent_id", "left")
        .join(ranks, "agent_id", "left")
        .select(
            "agent_id",
            zero_if_null("handoffs_in").alias("handoffs_in"),
            zero_if_null("handoffs_out").alias("handoffs_out"),
            (zero_if_null("part") + base_rank).alias("score"),
        )
    )


def _compute_transition_weights(
    edges: DataFrame, damping: float, uniform_rank: float
) -> DataFrame:
    """Compute the rank that `receiver` gains in one iteration per unit of rank of `agent_id`.

    The cube counts every edge four times: an edge propagates both the sender's own rank and the
    base rank, and each of these increases the receiver's rank and decreases the next base rank.
    """
    damped_weight = F.sum(damping * F.col("handoffs") / F.col("handoffs_out"))
    multiplier = F.when(F.grouping("receiver") == 1, -uniform_rank).otherwise(1.0)
    return edges.cube("agent_id", "receiver").agg(
        (damped_weight * multiplier).alias("weight")
    )


def find_upstream_agents(events: DataFrame, agent_id: str) -> DataFrame:
    """Return every agent with a handoff path to `agent_id`, with its shortest distance in `hops`.

    Runs a breadth-first search until the frontier is empty. Each iteration writes only newly
    visited agents, and the edges from visited agents are pruned every few iterations.
    """
    work_dir = new_work_dir(events.sparkSession, "reach")

    def read_parquet(schema: str, *paths: str) -> DataFrame:
        return events.sparkSession.read.schema(schema).parquet(*paths)

    edges = materialize(
        count_handoffs(events).select(F.col("sender").alias("agent_id"), "receiver")
    )
    next_frontier = events.filter(F.col("agent_id") == agent_id)
    recent_paths = []
    for hops in itertools.count():
        recent_paths.append(f"{work_dir}/hops={hops}")
        next_frontier.select("agent_id").distinct().write.parquet(recent_paths[-1])
        if (frontier := read_parquet("agent_id string", recent_paths[-1])).isEmpty():
            break
        remaining_edges = edges.join(
            read_parquet("agent_id string", *recent_paths), "agent_id", "left_anti"
        )
        if len(recent_paths) == _CHECKPOINT_INTERVAL:
            remaining_edges = materialize(remaining_edges)
            recent_paths = []
            discard(edges)
            edges = remaining_edges
        next_frontier = remaining_edges.join(
            frontier.toDF("receiver"), "receiver", "left_semi"
        )
    discard(edges)
    return read_parquet("agent_id string, hops int", work_dir)
