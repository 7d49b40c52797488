"""Time range helpers for ordered range partitioning and data skipping."""

import json
from collections.abc import Collection, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions.utc import EPOCH, period_start

_MAX_RANGES = 16


def compute_range_boundaries(
    df: DataFrame, value: Column, num_ranges: int
) -> list[int]:
    """Return boundaries that split the rows into similar-sized ranges. Ties can leave some empty."""
    if fractions := [i / num_ranges for i in range(1, num_ranges)]:
        return (
            df.agg(F.percentile_approx(value, fractions, 50 * num_ranges)).first()[0]
            or []
        )
    return []


def range_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending boundaries below `value`, using binary search over a single literal."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<long>")
    steps = [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def compute_covering_ranges(periods: Collection[int]) -> list[tuple[int, int]]:
    """Cover the periods with at most `_MAX_RANGES` half-open ranges, excluding the widest gaps."""
    ordered = sorted(periods)
    if not ordered:
        return []
    gaps = [(low + 1, high) for low, high in pairwise(ordered) if high > low + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = [
        ordered[0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        ordered[-1] + 1,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def compute_time_ranges(
    periods: Collection[int], grain: timedelta
) -> list[tuple[Column, Column]]:
    """Return the `compute_covering_ranges` bounds as timestamps, for periods of length `grain`.

    A range that starts before 1583 is extended back to year 1. During Parquet predicate pushdown,
    Spark shifts bounds within the ten days skipped by the Gregorian cutover, which would drop rows.
    """
    min_period, cutover = (
        (datetime(year, 1, 1, tzinfo=UTC) - EPOCH) // grain for year in (1, 1583)
    )
    ranges = (
        (min_period if start < cutover else start, end)
        for start, end in compute_covering_ranges(periods)
    )
    return [
        tuple(period_start(F.lit(bound), grain) for bound in bounds)
        for bounds in ranges
    ]


def in_ranges(column: str, ranges: Iterable[tuple[Column, Column]]) -> Column:
    """Build a predicate that matches any of the half-open ranges and supports Parquet pushdown."""
    predicate = F.lit(False)
    for low, high in ranges:
        predicate |= (F.col(column) >= low) & (F.col(column) < high)
    return predicate
