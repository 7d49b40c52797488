"""Status predicates and aggregate expressions for event metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "success"
TIMEOUT = "timeout"

# The dashboard and alerts flag error rates above this percentage.
ERROR_THRESHOLD_PCT = 5

# Maps each total column to the event column it sums.
TOTAL_SOURCE_COLUMNS = {
    "total_latency_ms": "latency_ms",
    "total_input_tokens": "input_tokens",
    "total_output_tokens": "output_tokens",
}
METRICS = ("event_count", *TOTAL_SOURCE_COLUMNS)

# Wide enough that sums of 64-bit integers cannot overflow in practice.
WIDE_DECIMAL_TYPE = "decimal(38,0)"


def is_success() -> Column:
    """Check whether `status` is exactly 'success'."""
    return F.col("status") == SUCCESS


def is_failure() -> Column:
    """Check whether `status` is not 'success'. Timeouts and unknown statuses count as failures."""
    return F.col("status") != SUCCESS


def event_timestamp() -> Column:
    """Convert `event_time` from epoch milliseconds to a timestamp."""
    return F.timestamp_millis("event_time")


def event_tokens() -> Column:
    """Add an event's input and output tokens as a long to avoid 32-bit overflow."""
    return F.col("input_tokens").cast("long") + F.col("output_tokens")


def event_metrics() -> list[Column]:
    """Return aggregate expressions for `event_count` and the latency and token totals."""
    totals = [
        F.sum(source).alias(alias) for alias, source in TOTAL_SOURCE_COLUMNS.items()
    ]
    return [F.count("*").alias("event_count"), *totals]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, preserving its name."""
    return [F.sum(name).alias(name) for name in names]


def sum_columns_exact(*names: str) -> list[Column]:
    """Like `sum_columns`, but avoid intermediate overflow; null if the result exceeds 64 bits."""
    return [
        F.sum(F.col(name).cast(WIDE_DECIMAL_TYPE)).try_cast("long").alias(name)
        for name in names
    ]


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return zero_if_null(F.sum(F.when(condition, F.col(column))))


def value_at_min_rank(value: str, rank: str) -> Column:
    """Aggregate to the non-null `value` with the lowest `rank`, taking the minimum on ties."""
    return _first_by(value, F.col(rank))


def value_at_max_rank(value: str, rank: Column | str) -> Column:
    """Aggregate to the non-null `value` with the highest integer `rank` (the minimum on ties)."""
    return _first_by(value, F.bitwise_not(rank))


def _first_by(value: str, rank: Column) -> Column:
    sort_key = F.struct(rank.alias("rank"), F.col(value).alias("value"))
    return F.min(F.when(F.col(value).isNotNull(), sort_key))["value"]


def cell_mean_latency() -> Column:
    """Return a rollup cell's mean latency, truncated toward zero."""
    return F.expr("total_latency_ms div event_count")


def unweighted_mean_latency() -> Column:
    """Average the mean latencies of rollup cells without weighting by event count."""
    return F.avg(cell_mean_latency())


def weighted_mean_latency() -> Column:
    """Compute the mean latency across rollup rows, weighted by event count."""
    return F.sum(F.col("total_latency_ms").cast("double")) / F.sum("event_count")


def above_error_threshold() -> Column:
    """Check whether `failures` strictly exceeds `ERROR_THRESHOLD_PCT` percent of `event_count`."""
    return F.col("failures") * 100 > F.col("event_count") * ERROR_THRESHOLD_PCT
