"""Model, tool, token and cost reports that cannot be derived from the rollup's additive metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import (
    TIMEOUT,
    event_tokens,
    is_failure,
    sum_where,
    sum_columns,
)
from callmeter.functions.utc import utc_date
from callmeter.operators.messages import add_missing_fields
from callmeter.operators.percentiles import (
    MEDIAN_AND_TAIL_PERCENTILES,
    compute_exact_percentiles,
)

TOP_AGENTS = 10


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("event_timestamp"))


def model_latency_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact median, p95 and p99 call latency per day and model."""
    keys = ["event_date", "model"]
    percentiles = compute_exact_percentiles(
        _with_event_date(events), keys, "latency_ms", MEDIAN_AND_TAIL_PERCENTILES
    )
    return percentiles.select(
        *keys, F.col("row_count").alias("event_count"), *MEDIAN_AND_TAIL_PERCENTILES
    )


def compute_failure_rates(events: DataFrame) -> DataFrame:
    """Compute failure rates per model and tool, with subtotals and a grand total by `group_level`.

    Subtotals are derived from the model-tool aggregates, so the events are read only once.
    """
    model_tool_stats = events.groupBy("model", "tool").agg(
        F.count("*").alias("event_count"),
        F.count_if(is_failure()).alias("failures"),
        F.count_if(F.col("status") == TIMEOUT).alias("timeouts"),
        sum_where(is_failure(), "input_tokens").alias("wasted_input_tokens"),
    )
    levels = F.lit(["model_tool", "model", "tool", "all"])
    report = model_tool_stats.cube("model", "tool").agg(
        *sum_columns("event_count", "failures", "timeouts"),
        (F.sum("failures") / F.sum("event_count")).alias("failure_rate"),
        *sum_columns("wasted_input_tokens"),
        levels[F.grouping_id().cast("int")].alias("group_level"),
    )
    return report.select("group_level", *report.columns[:-1])


def compute_token_usage_trend(events: DataFrame) -> DataFrame:
    """Compute daily tokens per model, with daily share, day-over-day change and running total."""
    model_window = Window.partitionBy("model").orderBy(F.unix_date("event_date"))
    tokens = F.col("total_tokens")
    token_sum = F.sum("total_tokens")
    return (
        _with_event_date(events)
        .groupBy("event_date", "model")
        .agg(F.sum(event_tokens()).alias("total_tokens"))
        .withColumns(
            {
                "day_share": F.try_divide(
                    tokens, token_sum.over(Window.partitionBy("event_date"))
                ),
                "token_change": tokens
                - token_sum.over(model_window.rangeBetween(-1, -1)),
                "running_tokens": token_sum.over(model_window),
            }
        )
    )


def top_agents_per_model(events: DataFrame, top_n: int = TOP_AGENTS) -> DataFrame:
    """Return the `top_n` agents by token usage for each model.

    Spark applies the limit within each task before shuffling the candidates by model.
    """
    rank_window = Window.partitionBy("model").orderBy(
        F.desc("total_tokens"), "agent_id"
    )
    return (
        events.groupBy("model", "agent_id")
        .agg(
            F.sum(event_tokens()).alias("total_tokens"),
            F.count("*").alias("event_count"),
        )
        .withColumn("row_no", F.row_number().over(rank_window))
        .filter(F.col("row_no") <= top_n)
        .select("model", "row_no", "agent_id", "total_tokens", "event_count")
    )


def aggregate_cost_by_user(events: DataFrame) -> DataFrame:
    """Aggregate daily cost and tokens per user. Events without a finite cost count as unpriced."""
    finite_cost = F.when(F.abs("cost_usd") < float("inf"), F.col("cost_usd"))
    return (
        _with_event_date(
            add_missing_fields(events, user_id="string", cost_usd="double")
        )
        .groupBy("event_date", "user_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count(finite_cost).alias("priced_events"),
            F.sum(finite_cost).alias("total_cost_usd"),
            F.sum(event_tokens()).alias("total_tokens"),
        )
    )


def error_code_breakdown(events: DataFrame) -> DataFrame:
    """Count failures by model, status and `error_code`, with their share of the model's failures."""
    share = F.col("error_count") / F.sum("error_count").over(
        Window.partitionBy("model")
    )
    return (
        add_missing_fields(events, error_code="string")
        .filter(is_failure())
        .groupBy("model", "status", "error_code")
        .agg(
            F.count("*").alias("error_count"),
            F.count_distinct("agent_id").alias("agents"),
        )
        .withColumn("share", share)
    )
