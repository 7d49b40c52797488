"""Platform health: consumer lag, throughput, ingestion lag, service latency, failed writes."""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.functions.measures import (
    value_at_max_rank,
    zero_if_null,
    sum_where,
    sum_columns,
)
from callmeter.functions.utc import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_time,
    period_number,
    shift_timestamp,
    utc_date,
)
from callmeter.operators.history import summarize_loads
from callmeter.operators.ordered import with_running_aggregates
from callmeter.operators.percentiles import TAIL_PERCENTILES, compute_exact_percentiles
from callmeter.schema import OFFSET_COMMIT_SCHEMA

ALLOWED_LATENESS_MINUTES = (1, 10, 60, 360, 1440)
RATE_WINDOW = 5 * MINUTE


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute offset lag per consumer group and topic partition.

    Uses the latest commit, so an offset rewind increases the lag. A group with no commit on a
    partition lags by its full offset range. The partition list is attached to each group as an
    array, whose size depends on the topic configuration and does not grow with message volume.
    """
    offset_ranges = messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("oldest_offset"),
        F.max("msg_offset").alias("newest_offset"),
    )
    partitions = offset_ranges.agg(
        F.collect_list(F.struct(*offset_ranges.columns))
    ).scalar()
    latest_committed_offset = F.max(F.struct("committed_at", "consumed_offset"))[
        "consumed_offset"
    ]
    offsets_by_partition = F.map_from_entries(
        F.collect_list(F.struct("msg_partition", "offset"))
    )
    group_offsets = (
        commits.groupBy("consumer_group", "msg_partition")
        .agg(latest_committed_offset.alias("offset"))
        .groupBy("consumer_group")
        .agg(offsets_by_partition.alias("offsets"))
    )
    consumed_offset = F.col("offsets")[F.col("msg_partition")]
    lag = F.col("newest_offset") - F.coalesce(
        consumed_offset, F.col("oldest_offset") - 1
    )
    return (
        group_offsets.withColumn("partitions", partitions)
        .select("consumer_group", "offsets", F.inline("partitions"))
        .select(
            "consumer_group",
            "msg_partition",
            "newest_offset",
            consumed_offset.alias("consumed_offset"),
            F.greatest(lag, F.lit(0)).alias("lag_offsets"),
        )
    )


def commit_lags(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each distinct commit with its `lag` behind the partition's head at commit time.

    Messages and commits are unioned into one timeline per partition, where the head is the running
    maximum of the message offsets.
    """
    message_time = F.col("msg_timestamp").alias("committed_at")
    head_offsets = messages.groupBy("msg_partition", message_time).agg(
        F.max("msg_offset").alias("head")
    )
    distinct_commits = commits.select(*OFFSET_COMMIT_SCHEMA.names).distinct()
    timeline = distinct_commits.unionByName(head_offsets, allowMissingColumns=True)
    block = period_number("committed_at", MINUTE)
    lag = F.greatest(F.col("head") - F.col("consumed_offset"), F.lit(0))
    return (
        with_running_aggregates(
            timeline, ["msg_partition"], "committed_at", block, head=(F.max, "head")
        )
        .filter(F.col("consumer_group").isNotNull())
        .select(*OFFSET_COMMIT_SCHEMA.names, lag.alias("lag"))
    )


def consumer_lag_history(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute hourly average and maximum lag per consumer group and partition."""
    hour = floor_time("committed_at", HOUR).alias("commit_hour")
    return (
        commit_lags(messages, commits)
        .groupBy("consumer_group", "msg_partition", hour)
        .agg(
            F.count("*").alias("commits"),
            F.avg("lag").alias("avg_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def event_throughput(events: DataFrame, grain: timedelta = MINUTE) -> DataFrame:
    """Compute average, peak and five-minute rolling events per second for each non-empty period.

    `minute_ts` is the start of the period, regardless of grain. Each period's count is exploded
    into the following periods within the rate window, which avoids a global sort.
    """
    period_counts = (
        events.groupBy(floor_time("event_timestamp", SECOND).alias("second"))
        .agg(F.count("*").alias("events"))
        .groupBy(floor_time("second", grain).alias("start"))
        .agg(F.max("events").alias("peak"), *sum_columns("events"))
    )
    rate_periods = math.ceil(RATE_WINDOW / grain)
    target_periods = F.array(
        *(shift_timestamp("start", offset * grain) for offset in range(rate_periods))
    )
    is_current_period = F.col("ahead") == 0
    return (
        period_counts.select(
            "events", "peak", F.posexplode(target_periods).alias("ahead", "minute_ts")
        )
        .groupBy("minute_ts")
        .agg(
            sum_where(is_current_period, "events").alias("event_count"),
            (sum_where(is_current_period, "events") / (grain / SECOND)).alias(
                "events_per_second"
            ),
            sum_where(is_current_period, "peak").alias("peak_second_events"),
            (F.sum("events") / (rate_periods * grain / SECOND)).alias("rate_5m"),
        )
        .filter(F.col("event_count") > 0)
    )


def _load_lag_ms() -> Column:
    return F.unix_millis("committed_at") - F.col("event_time")


def ingestion_lag(history: DataFrame) -> DataFrame:
    """Compute the lag from event time to commit time per load. Lag values are not capped."""
    lag = _load_lag_ms()
    per_load = summarize_loads(
        history, F.avg(lag).alias("avg_lag_ms"), F.max(lag).alias("max_lag_ms")
    )
    return per_load.withColumnRenamed("added_rows", "event_count")


def late_event_profile(
    history: DataFrame, thresholds: Sequence[int] = ALLOWED_LATENESS_MINUTES
) -> DataFrame:
    """Summarize the events a stream would drop at each allowed-lateness threshold, in minutes.

    An agent or hour is affected if its most delayed event exceeds the threshold, so a single scan
    that tracks the highest threshold each one exceeds covers all thresholds.
    """
    max_exceeded_threshold = F.coalesce(
        *(
            F.when(_load_lag_ms() > minutes * MINUTE // MILLISECOND, minutes)
            for minutes in sorted(thresholds, reverse=True)
        )
    )
    is_late = F.col("exceeded").isNotNull()
    max_lateness = (
        history.withColumn("exceeded", max_exceeded_threshold)
        .select(
            "exceeded",
            F.col("exceeded").alias("tier"),
            F.when(is_late, F.col("agent_id")).alias("agent"),
            F.when(is_late, period_number("event_timestamp", HOUR)).alias("hour"),
        )
        .groupingSets([["tier"], ["agent"], ["hour"]], "tier", "agent", "hour")
        .agg(
            F.max("exceeded").alias("worst"),
            F.when(F.grouping("tier") == 0, F.count("*")).alias("events"),
        )
    )

    def summarize_threshold(minutes: int) -> Column:
        is_dropped = F.col("worst") >= minutes
        late_events = sum_where(is_dropped, "events")
        return F.struct(
            F.lit(minutes).alias("allowed_minutes"),
            late_events.alias("late_events"),
            zero_if_null(F.try_divide(late_events, F.sum("events"))).alias(
                "late_share"
            ),
            F.count_if(is_dropped & F.col("agent").isNotNull()).alias("agents"),
            F.count_if(is_dropped & F.col("hour").isNotNull()).alias("hours_touched"),
        )

    return max_lateness.agg(
        F.array(*map(summarize_threshold, thresholds)).alias("lines")
    ).select(F.inline("lines"))


def _deduplicate_log(log: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from a log and drop duplicates. `columns` must include the row ID."""
    return log.select(*columns).distinct()


def api_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact p95 and p99 latency per day, service and route."""
    distinct_requests = _deduplicate_log(
        requests, "request_id", "requested_at", "service", "route", "latency_ms"
    )
    dated_requests = distinct_requests.withColumn(
        "request_date", utc_date("requested_at")
    )
    percentiles = compute_exact_percentiles(
        dated_requests,
        ["request_date", "service", "route"],
        "latency_ms",
        TAIL_PERCENTILES,
    )
    return percentiles.withColumnsRenamed(
        {"row_count": "requests", "value_count": "timed_requests"}
    )


def compute_write_failure_rates(
    attempts: DataFrame, grain: timedelta = HOUR
) -> DataFrame:
    """Compute write failure counts and rates per period. Unknown outcomes are not failures."""
    is_failed = ~F.col("ok")
    return (
        _deduplicate_log(attempts, "attempt_id", "attempted_at", "batch_id", "ok")
        .groupBy(floor_time("attempted_at", grain).alias("attempt_hour"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failed).alias("failed_attempts"),
            F.count_if(F.col("ok").isNull()).alias("unknown_attempts"),
            (F.count_if(is_failed) / F.count("*")).alias("failure_share"),
            F.count_distinct(F.when(is_failed, F.col("batch_id"))).alias(
                "loads_affected"
            ),
        )
    )


def summarize_load_recovery(attempts: DataFrame, history: DataFrame) -> DataFrame:
    """Return the top error, delayed event count and recovery time per load with failed writes."""
    failures = attempts.filter(~F.col("ok"))
    failed_loads = (
        _deduplicate_log(
            failures, "attempt_id", "attempted_at", "batch_id", "error_text"
        )
        .groupBy("batch_id", "error_text")
        .agg(
            F.count("*").alias("failed_attempts"),
            F.min("attempted_at").alias("first_at"),
        )
        .groupBy("batch_id")
        .agg(
            *sum_columns("failed_attempts"),
            F.min("first_at").alias("first_failed_at"),
            value_at_max_rank("error_text", "failed_attempts").alias("top_error"),
        )
    )
    return failed_loads.join(summarize_loads(history), "batch_id", "left").select(
        *failed_loads.columns,
        zero_if_null("added_rows").alias("event_count"),
        (F.unix_millis("committed_at") - F.unix_millis("first_failed_at")).alias(
            "recovery_ms"
        ),
    )


def build_health_overview(
    messages: DataFrame,
    commits: DataFrame,
    history: DataFrame,
    requests: DataFrame,
    attempts: DataFrame,
) -> DataFrame:
    """Combine the five health metrics into one row for each hour present in any input."""

    def truncate_to_hour(timestamp_col: str) -> Column:
        return floor_time(timestamp_col, HOUR).alias("hour_ts")

    distinct_requests = _deduplicate_log(
        requests, "request_id", "requested_at", "latency_ms"
    )
    latencies = distinct_requests.select(truncate_to_hour("requested_at"), "latency_ms")
    failed_attempt_count = F.count_distinct(F.when(~F.col("ok"), F.col("attempt_id")))
    metrics = [
        messages.groupBy(truncate_to_hour("msg_timestamp")).agg(
            F.count("*").alias("messages")
        ),
        commit_lags(messages, commits)
        .groupBy(truncate_to_hour("committed_at"))
        .agg(F.max("lag").alias("lag")),
        history.groupBy(truncate_to_hour("committed_at")).agg(
            F.max(_load_lag_ms()).alias("load_lag_ms")
        ),
        compute_exact_percentiles(
            latencies, ["hour_ts"], "latency_ms", TAIL_PERCENTILES
        ),
        attempts.groupBy(truncate_to_hour("attempted_at")).agg(
            failed_attempt_count.alias("failed")
        ),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metrics,
        )
        .groupBy("hour_ts")
        .agg(
            (zero_if_null(F.max("messages")) / (HOUR // SECOND)).alias(
                "messages_per_second"
            ),
            F.max("lag").alias("max_consumer_lag"),
            F.max("load_lag_ms").alias("max_ingestion_lag_ms"),
            F.max("p95_ms").alias("api_p95_ms"),
            F.max("p99_ms").alias("api_p99_ms"),
            zero_if_null(F.max("failed")).alias("failed_writes"),
        )
    )
