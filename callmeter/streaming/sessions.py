"""Streaming per-agent sessionization that supports out-of-order and arbitrarily late events.

Spark's session windows need a watermark, which would drop late events. Instead, each batch is
aggregated into partial sessions, which are merged directly into the output table.

Sessions are partitioned into hierarchical time bins. Level n has bins of 8**n hours. A session is
stored in the bin containing its end time, at the lowest level whose bin width is at least its
duration. Sessions near any timestamp therefore fall in two or three bins per level, so the cost of
a batch does not grow with the table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callmeter.functions.utc import HOUR, MICROSECOND, period_number
from callmeter.operators import sessions
from callmeter.session import collect_bounded, cached
from callmeter.sources.registry import Registry
from callmeter.sources.store import JobStep, TableStore
from callmeter.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    to_event_stream,
    start,
)

_SESSION_KEY = ["agent_id", "started_at"]
# Bin width in hours for each level. The largest exceeds the full range of event timestamps.
_BIN_HOURS = [8**level for level in range(10)]


def track_sessions(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    registry: Registry | None = None,
) -> StreamingQuery:
    """Maintain each agent's open and closed sessions from events, or messages with a `registry`.

    A late event may extend a session or merge two, in which case the superseded rows are removed.
    Only bins containing a changed session are rewritten.
    """
    schema = _with_bin(
        sessions.build_partial_sessions(to_event_stream(stream, registry))
    ).schema
    table = TableStore(stream.sparkSession, target).create(schema, partition_by=["bin"])

    def merge_batch(events: DataFrame, step: JobStep) -> None:
        with (
            cached(sessions.build_partial_sessions(events)) as new_sessions,
            cached(
                _find_sessions_to_merge(
                    new_sessions, _read_candidate_sessions(table, new_sessions)
                )
            ) as affected,
            cached(_with_bin(sessions.merge_sessions(affected))) as merged,
        ):
            superseded = affected.filter(F.col("bin").isNotNull())
            pieces = table.pieces_touched_by(
                superseded.select("bin").union(merged.select("bin"))
            )
            unchanged = table.read(pieces).join(superseded, _SESSION_KEY, "left_anti")
            table.replace(pieces, merged.unionByName(unchanged), step)

    return start(stream, merge_batch, [table], checkpoint, trigger, registry)


def _with_bin(sessions_df: DataFrame) -> DataFrame:
    duration_micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    bin_hours = F.filter(
        F.lit(_BIN_HOURS), lambda n: duration_micros <= n * (HOUR // MICROSECOND)
    )[0]
    bin_index = F.floor(period_number("ended_at", HOUR) / bin_hours)
    return sessions_df.withColumn("bin", F.concat_ws("h_", bin_hours, bin_index))


def _read_candidate_sessions(table: TableStore, new_sessions: DataFrame) -> DataFrame:
    """Read stored sessions of the batch's agents that may be within an hour of a new session."""
    if not table.chunks():
        return table.read([])
    candidate_bins = {
        f"{bin_hours}h_{bin_index}"
        for hour in collect_bounded(
            new_sessions.select(period_number("started_at", HOUR)).distinct()
        )
        for bin_hours in _BIN_HOURS
        for bin_index in range((hour - 1) // bin_hours, (hour + 1) // bin_hours + 2)
    }
    return table.read(table.pieces(candidate_bins)).join(
        new_sessions, "agent_id", "left_semi"
    )


def _find_sessions_to_merge(
    new_sessions: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the new partial sessions and the stored sessions (non-null `bin`) they merge with."""
    numbered = sessions.with_session_number(
        new_sessions.unionByName(candidates, allowMissingColumns=True)
    )
    window = Window.partitionBy("agent_id", "session")
    has_new_events = F.bool_or(F.col("bin").isNull()).over(window)
    return numbered.withColumn("changes", has_new_events).filter("changes")
