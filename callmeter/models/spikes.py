"""Failure spike detection and attribution to the traffic segments that explain each spike.

A call's expected failure rate is the baseline for its model and tool, adjusted for its agent.
An hour in which a flaky model simply receives more traffic is therefore not a spike.

A segment is the set of calls that share a model, tool, agent or some combination of them, or all
calls. It is anomalous if its excess failures are statistically significant, large for the segment
and material for the platform. The last two tests matter at scale, where any excess is significant.
"""

from functools import reduce
from itertools import combinations
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import is_failure, sum_columns
from callmeter.functions.utc import HOUR, period_number, period_start
from callmeter.operators.joins import null_safe_join
from callmeter.session import materialize

SEGMENT_FIELDS = ("model", "tool", "agent_id")
MAX_EXPLANATIONS = 3

# Pseudo-count of failures that shrinks a group's rate toward the broader baseline rate.
PRIOR_FAILURES = 5

# Log-likelihood penalty per segment field, to account for multiple comparisons across its values.
FIELD_PENALTY = 3

_COUNT_COLUMNS = ("event_count", "failures", "expected_failures")
_SPIKE_COLUMNS = ("spike_start", "spike_end", "platform_expected")


class AnomalyThresholds(NamedTuple):
    """Thresholds that a segment must exceed to be anomalous.

    Failures must be `sigmas` standard deviations above the expected count and `rise` times that
    count, and the excess must be a `share` of the platform's expected failures. With a share of 0,
    even a single typical agent on a large platform can be flagged.
    """

    sigmas: float = 5
    rise: float = 1.5
    share: float = 0.1


def explain_error_spikes(
    events: DataFrame,
    max_explanations: int = MAX_EXPLANATIONS,
    least: AnomalyThresholds = AnomalyThresholds(),
) -> DataFrame:
    """Rank the segments that best explain each run of consecutive anomalous hours.

    `segment` lists the fields that define the segment, or is 'all'; the other fields are null.
    The top segment is the one whose failures are least likely by chance. Its calls are excluded
    before the next is selected, so no failure is attributed twice.
    """
    hourly_counts = _compute_expected_failures(events)
    unexplained = materialize(
        hourly_counts.join(materialize(_find_spike_hours(hourly_counts, least)), "hour")
    )
    explanations = []
    for rank in range(1, max_explanations + 1):
        top_segments = materialize(_find_top_segments(unexplained, least))
        explanations.append(top_segments.withColumn("row_no", F.lit(rank)))
        unexplained = _exclude_segments(unexplained, top_segments)

    return reduce(DataFrame.unionByName, explanations).select(
        "spike_start",
        "spike_end",
        "row_no",
        F.when(F.size("fields") > 0, F.array_join("fields", "+"))
        .otherwise("all")
        .alias("segment"),
        *SEGMENT_FIELDS,
        *_COUNT_COLUMNS,
        (F.col("failures") / F.col("expected_failures")).alias("rise"),
    )


def _compute_expected_failures(events: DataFrame) -> DataFrame:
    """Compute event counts, failures and `expected_failures` per hour, model, tool and agent."""
    grouped = events.groupBy(
        period_number("event_timestamp", HOUR).alias("hour"), *SEGMENT_FIELDS
    )
    hourly_counts = materialize(
        grouped.agg(
            F.count("*").alias("event_count"),
            F.count_if(is_failure()).alias("failures"),
        )
    )
    (overall_rate,) = hourly_counts.agg(
        F.sum("failures") / F.sum("event_count")
    ).first()
    hourly_counts = hourly_counts.withColumn(
        "expected_failures", F.col("event_count") * (overall_rate or 0.0)
    )
    lift = (F.sum("failures") + PRIOR_FAILURES) / (
        F.sum("expected_failures") + PRIOR_FAILURES
    )
    for keys in (["model", "tool"], ["agent_id"]):
        lifts = materialize(hourly_counts.groupBy(*keys).agg(lift.alias("lift")))
        adjusted = F.col("expected_failures") * F.col("lift")
        hourly_counts = (
            null_safe_join(hourly_counts, lifts, keys)
            .withColumn("expected_failures", adjusted)
            .drop("lift")
        )
    return hourly_counts


def _log_likelihood_ratio() -> Column:
    """Return the binomial log-likelihood ratio of observed to expected failures, or 0 if fewer."""
    event_count, observed, expected = map(F.col, _COUNT_COLUMNS)

    def compute_term(count: Column, expected_count: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected_count)).otherwise(0.0)

    ratio = compute_term(observed, expected) + compute_term(
        event_count - observed, event_count - expected
    )
    return F.when(observed > expected, ratio).otherwise(0.0)


def _is_anomalous(least: AnomalyThresholds) -> Column:
    observed = F.col("failures")
    expected = F.col("expected_failures")
    return (
        (_log_likelihood_ratio() > least.sigmas**2 / 2)
        & (observed > least.rise * expected)
        & (observed - expected > least.share * F.col("platform_expected"))
    )


def _aggregate_segments(
    hourly_counts: DataFrame, group_keys: tuple[str, ...], most_fields: int
) -> DataFrame:
    """Sum the counts for every segment of up to `most_fields` fields, listed in `fields`."""
    sizes = range(most_fields + 1)
    grouping_sets = [
        [*group_keys, *fields]
        for size in sizes
        for fields in combinations(SEGMENT_FIELDS, size)
    ]
    grouped_fields = F.array(
        [F.when(F.grouping(name) == 0, name) for name in SEGMENT_FIELDS]
    )
    by_segment = hourly_counts.groupingSets(grouping_sets, *group_keys, *SEGMENT_FIELDS)
    return by_segment.agg(
        F.array_compact(grouped_fields).alias("fields"), *sum_columns(*_COUNT_COLUMNS)
    )


def _find_spike_hours(hourly_counts: DataFrame, least: AnomalyThresholds) -> DataFrame:
    """Find hours with a model, tool, agent or platform-wide anomaly, and assign each to a spike."""
    platform_totals = hourly_counts.groupBy("hour").agg(
        F.sum("expected_failures").alias("platform_expected")
    )
    hour = F.col("hour")
    spike_window = Window.partitionBy("run")
    return (
        _aggregate_segments(hourly_counts, ("hour",), most_fields=1)
        .join(platform_totals, "hour")
        .filter(_is_anomalous(least))
        .select(platform_totals.columns)
        .distinct()
        .withColumn("run", hour - F.row_number().over(Window.orderBy(hour)))
        .select(
            hour,
            period_start(F.min(hour).over(spike_window), HOUR).alias("spike_start"),
            period_start(F.max(hour).over(spike_window) + 1, HOUR).alias("spike_end"),
            F.round(F.sum("platform_expected").over(spike_window)).alias(
                "platform_expected"
            ),
        )
    )


def _find_top_segments(hourly_counts: DataFrame, least: AnomalyThresholds) -> DataFrame:
    """Return the highest-scoring anomalous segment of each spike, if there is one."""
    penalised_score = _log_likelihood_ratio() - FIELD_PENALTY * F.size("fields")
    rank_window = Window.partitionBy("spike_start").orderBy(
        F.round(penalised_score, 6).desc(), "fields", *SEGMENT_FIELDS
    )
    return (
        _aggregate_segments(
            hourly_counts, _SPIKE_COLUMNS, most_fields=len(SEGMENT_FIELDS)
        )
        .filter(_is_anomalous(least))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .drop("place")
    )


def _exclude_segments(hourly_counts: DataFrame, segments: DataFrame) -> DataFrame:
    """Drop the rows in each spike's selected segment, and all rows of spikes without one."""
    selected = segments.select(
        "spike_start", "fields", F.struct(*SEGMENT_FIELDS).alias("chosen")
    )
    mismatches = (
        F.array_contains("fields", name)
        & ~F.col(name).eqNullSafe(F.col("chosen")[name])
        for name in SEGMENT_FIELDS
    )
    return (
        hourly_counts.join(selected, "spike_start")
        .filter(reduce(or_, mismatches))
        .select(hourly_counts.columns)
    )
