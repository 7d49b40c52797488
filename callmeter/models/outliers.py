"""Latency outlier detection against a baseline for each model and tool."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.operators.joins import null_safe_join
from callmeter.operators.percentiles import (
    compute_percentiles_from_counts,
    value_counts,
)
from callmeter.session import materialize

GROUP_COLUMNS = ("model", "tool")

# A call is slow when it is more than this many median absolute deviations (MADs) above the median.
OUTLIER_THRESHOLD_MADS = 6


def compute_latency_baselines(calls: DataFrame) -> DataFrame:
    """Compute the exact median (`median_ms`) and MAD (`deviation_ms`) per model and tool.

    Both are derived from the same latency value counts, so the calls are scanned once.
    """
    counts = materialize(value_counts(calls, GROUP_COLUMNS, "latency_ms"))
    medians = compute_percentiles_from_counts(
        counts, GROUP_COLUMNS, {"median_ms": 0.5}
    ).select(*GROUP_COLUMNS, "median_ms")
    abs_deviation = F.abs(F.col("value") - F.col("median_ms"))
    deviation_counts = null_safe_join(
        counts, materialize(medians), GROUP_COLUMNS
    ).withColumn("value", abs_deviation)
    baselines = compute_percentiles_from_counts(
        deviation_counts, [*GROUP_COLUMNS, "median_ms"], {"deviation_ms": 0.5}
    )
    return baselines.select(*GROUP_COLUMNS, "median_ms", "deviation_ms")


def find_slow_calls(
    calls: DataFrame,
    baselines: DataFrame,
    threshold_mads: float = OUTLIER_THRESHOLD_MADS,
) -> DataFrame:
    """Return the calls above the outlier threshold, with their baseline and a `score` in MADs.

    Groups with no baseline or a MAD of zero produce no outliers.
    """
    latency = F.col("latency_ms")
    median = F.col("median_ms")
    mad = F.col("deviation_ms")
    return (
        null_safe_join(calls, baselines.filter(mad > 0), GROUP_COLUMNS)
        .filter(latency > median + threshold_mads * mad)
        .withColumn("score", (latency - median) / mad)
    )
