"""Exact percentile computation that scales to groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import zero_if_null, sum_where
from callmeter.operators.joins import null_safe_join

TAIL_PERCENTILES = {"p95_ms": 0.95, "p99_ms": 0.99}
MEDIAN_AND_TAIL_PERCENTILES = {"p50_ms": 0.5, **TAIL_PERCENTILES}

_BANDS_PER_DOUBLING = 16


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each distinct `value` of a column and its `frequency` per group."""
    return df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count("*").alias("frequency")
    )


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute `row_count`, `value_count` (non-null values) and each named percentile per group.

    Percentile p is linearly interpolated at position p * (n - 1) of the n sorted values. It is null
    for a group with no non-null values.
    """
    return compute_percentiles_from_counts(
        value_counts(df, keys, column), keys, percentiles
    )


def compute_percentiles_from_counts(
    counts: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Like `compute_exact_percentiles`, but from `value` and `frequency` rows. Values may repeat.

    Spark's `percentile` holds a group's distinct values in one task's memory. To avoid that, this
    first counts values in log-scale bands (at most about 2,000 for 64-bit numbers), then sorts only
    the bands that contain a requested percentile position.
    """
    value = F.col("value")
    banded = counts.withColumn("band", _log_scale_band(value))
    positions = {
        name: (F.col("value_count") - 1) * p for name, p in percentiles.items()
    }

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    contains_position = (
        (F.col("below") <= F.ceil(position))
        & (F.col("below") + F.col("inside") > F.floor(position))
        for position in positions.values()
    )
    target_bands = (
        banded.groupBy(*keys, "band")
        .agg(
            F.sum("frequency").alias("rows"),
            sum_where(value.isNotNull(), "frequency").alias("inside"),
        )
        .withColumns(
            {
                "row_count": F.sum("rows").over(group_window),
                "value_count": F.sum("inside").over(group_window),
                "below": zero_if_null(F.sum("inside").over(preceding_window)),
            }
        )
        .filter(reduce(or_, contains_position, F.col("value_count") == 0))
    )

    band_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        null_safe_join(banded, target_bands, [*keys, "band"])
        .withColumn("reached", F.col("below") + F.sum("frequency").over(band_window))
        .groupBy(*keys, "row_count", "value_count")
        .agg(
            *(
                _interpolate_at(position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _log_scale_band(value: Column) -> Column:
    number = value.cast("double")
    return (
        F.signum(number) * F.floor(F.log2(F.abs(number) + 1) * _BANDS_PER_DOUBLING)
    ).cast("int")


def _interpolate_at(position: Column) -> Column:
    lower, upper = (
        F.min(F.when(F.col("reached") > index, F.col("value"))).cast("double")
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))
