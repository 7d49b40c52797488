"""Monitor load delay between the topic and the history table, and flag overdue messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callmeter.functions.utc import MICROSECOND, period_number, shift_timestamp
from callmeter.jobs.publish import TOPIC_PARTITIONS
from callmeter.operators.joins import null_safe_join
from callmeter.schema import EVENT_FIELDS, MESSAGE_POSITION_COLUMNS
from callmeter.session import cached
from callmeter.sources.registry import Registry
from callmeter.sources.store import JobStep, TableStore
from callmeter.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    OutOfOrderInputError,
    Trigger,
    decoding,
    to_event_stream,
    start,
)

LOAD_DEADLINE = timedelta(minutes=10)

# Values of `stage`: a final result, a message awaiting a match, or a history row buffered for
# future matches. The last two make up the job's state and are replaced on every batch.
SETTLED = "settled"
WAITING = "waiting"
COMMIT = "commit"

# Default tolerance for out-of-order message timestamps within a partition.
MAX_OUT_OF_ORDERNESS = timedelta(minutes=10)

_PARTITION_MARKER_PREFIX = "partition "


def monitor_load_delay(
    messages: DataFrame,
    registry: Registry,
    history: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    deadline: timedelta = LOAD_DEADLINE,
    partitions: int = TOPIC_PARTITIONS,
    disorder: timedelta = MAX_OUT_OF_ORDERNESS,
) -> StreamingQuery:
    """Record when each message's event was committed to history, or that it missed the deadline.

    The history and each of the topic's `partitions` must arrive in time order; any of them may lag.
    A stream-stream outer join would delay the latest results until the watermark passes, and would
    join duplicate events many-to-many. This job instead reports a message as overdue until it is
    matched. A history row is retained until the slowest partition is `disorder` past it. A message
    older than that eviction watermark fails the job with `OutOfOrderInputError`.
    """
    commit_stream = history.select(
        *EVENT_FIELDS,
        F.col("committed_at").alias("stored_at"),
        F.lit(COMMIT).alias("stage"),
    )

    def to_state_rows(events: DataFrame, commits: DataFrame) -> DataFrame:
        waiting_stage = F.lit(WAITING).alias("stage")
        pending = events.select(
            *EVENT_FIELDS, *MESSAGE_POSITION_COLUMNS, "msg_timestamp", waiting_stage
        )
        return pending.unionByName(commits, allowMissingColumns=True)

    table = TableStore(messages.sparkSession, target)
    table.create(
        to_state_rows(to_event_stream(messages, registry), commit_stream).schema,
        partition_by=["stage"],
    )

    def process_batch(batch_df: DataFrame, step: JobStep) -> None:
        if table.has_applied(step):
            return
        state_pieces = table.pieces({WAITING, COMMIT})
        is_commit = F.col("stage").isNotNull()
        new_messages = batch_df.filter(~is_commit).select(messages.columns)
        with cached(batch_df), decoding(new_messages, registry, step) as (
            events,
            step_with_counts,
        ):
            new_rows = to_state_rows(
                events, batch_df.filter(is_commit).select(commit_stream.columns)
            )
            watermarks = _compute_watermarks(
                new_rows, table.read(state_pieces), table.marks, partitions, disorder
            )
            resolved = _resolve_pending_messages(
                new_rows.unionByName(table.read(state_pieces)), watermarks, deadline
            )
            table.replace(
                state_pieces,
                resolved,
                step_with_counts,
                rebalance=False,
                marks=watermarks,
            )

    combined_stream = messages.unionByName(commit_stream, allowMissingColumns=True)
    return start(combined_stream, process_batch, [table], checkpoint, trigger)


def _compute_watermarks(
    new_rows: DataFrame,
    state: DataFrame,
    previous: dict[str, int],
    num_partitions: int,
    max_lateness: timedelta,
) -> dict[str, int]:
    """Return the job's watermarks after a batch, in epoch microseconds.

    They track the latest timestamp of the history and of each partition, the oldest pending
    message, and the cutoff for evicting history rows.
    """
    row_time = F.unix_micros(F.coalesce("msg_timestamp", "stored_at"))
    watermark_key = F.coalesce(
        F.concat(F.lit(_PARTITION_MARKER_PREFIX), "msg_partition"), F.lit("history_at")
    )
    all_rows = new_rows.withColumn("arrival", row_time).unionByName(
        state, allowMissingColumns=True
    )
    watermarks, pending_times = dict(previous), []
    for name, min_new_time, min_time, max_time in (
        all_rows.groupBy(watermark_key)
        .agg(F.min("arrival"), F.min(row_time), F.max(row_time))
        .collect()
    ):
        watermarks[name] = max(max_time, previous.get(name, max_time))
        if name.startswith(_PARTITION_MARKER_PREFIX):
            pending_times.append(min_time)
            if min_new_time is not None and min_new_time < previous.get(
                "dropped_before", min_new_time
            ):
                raise OutOfOrderInputError(
                    f"{name} has a message from before the history rows dropped"
                )
    if pending_times:
        watermarks["waiting_since"] = min(pending_times)
    partition_times = [
        time
        for name, time in watermarks.items()
        if name.startswith(_PARTITION_MARKER_PREFIX)
    ]
    if len(partition_times) >= num_partitions:
        cutoff = min(partition_times) - max_lateness // MICROSECOND
        watermarks["dropped_before"] = max(
            cutoff, previous.get("dropped_before", cutoff)
        )
    return watermarks


def _resolve_pending_messages(
    state: DataFrame, watermarks: dict[str, int], deadline: timedelta
) -> DataFrame:
    """Return each pending message's status, plus the history rows that later messages may match."""
    dropped_before, history_at, waiting_since = (
        F.timestamp_micros(F.lit(watermarks.get(name)).cast("long"))
        for name in ("dropped_before", "history_at", "waiting_since")
    )
    stage = F.col("stage")
    sent_at = F.col("msg_timestamp")
    stored_at = F.col("stored_at")
    messages = state.filter(stage == WAITING)
    commits = state.filter(stage == COMMIT)

    # If one stream is ahead of the other, exclude its rows that cannot match yet from the join.
    is_matchable = (sent_at <= history_at).eqNullSafe(True)
    candidate_commits = commits.filter(stored_at >= waiting_since)
    is_final = stored_at.isNotNull() | (shift_timestamp(sent_at, deadline) < history_at)
    results = (
        _with_stored_at(messages.filter(is_matchable), candidate_commits, deadline)
        .withColumn("stage", F.when(is_final, SETTLED).otherwise(WAITING))
        .withColumns(
            {name: F.when(stage == WAITING, F.col(name)) for name in EVENT_FIELDS}
        )
    )
    should_retain = dropped_before.isNull() | (stored_at >= dropped_before)
    return results.unionByName(messages.filter(~is_matchable)).unionByName(
        commits.filter(should_retain)
    )


def _with_stored_at(
    messages: DataFrame, commits: DataFrame, deadline: timedelta
) -> DataFrame:
    """Set `stored_at` to the earliest commit of each message's event within the deadline, or null.

    The range join uses time buckets of width `deadline`. Each message joins at most one row, which
    lists its event's commit times in that bucket and the next: at most one per load in that period.
    """
    commit_bucket = period_number("stored_at", deadline)
    bucketed_commits = (
        commits.withColumn("slot", F.explode(F.array(commit_bucket - 1, commit_bucket)))
        .groupBy(*EVENT_FIELDS, "slot")
        .agg(F.collect_set("stored_at").alias("commit_times"))
    )
    bucketed_messages = messages.withColumn(
        "slot", period_number("msg_timestamp", deadline)
    )
    sent_at = F.col("msg_timestamp")
    due_at = shift_timestamp("msg_timestamp", deadline)
    on_time_commits = F.filter(
        "commit_times", lambda time: time.between(sent_at, due_at)
    )
    joined = null_safe_join(
        bucketed_messages, bucketed_commits, [*EVENT_FIELDS, "slot"], "left"
    )
    return joined.withColumn("stored_at", F.array_min(on_time_commits)).select(
        messages.columns
    )


def read_load_delays(spark: SparkSession, target: str) -> DataFrame:
    """The current verdict on every message that `watch_load_delay` has seen."""
    table = TableStore(spark, target)
    return table.read(table.pieces({SETTLED, WAITING})).select(
        *MESSAGE_POSITION_COLUMNS,
        "stored_at",
        (F.unix_millis("stored_at") - F.unix_millis("msg_timestamp")).alias("delay_ms"),
        F.col("stored_at").isNull().alias("overdue"),
    )
