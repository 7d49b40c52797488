"""Earliest-deadline-first scheduling of any number of unit-time jobs, without a per-slot loop.

The higher-priority half of the jobs never waits for the lower-priority half, so it fills exactly
the slots where one of its jobs is pending. A running count of releases minus slots identifies those
slots, and the other half gets the rest. Recursively splitting both halves leaves one slot per job.
"""

from collections.abc import Callable
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callmeter.functions.measures import zero_if_null
from callmeter.llm.columns import literal_array
from callmeter.session import discard, materialize

# Groups of up to 2**16 jobs are scheduled within a single task. This does not affect results.
_LOCAL_BITS = 16


def assign_slots(jobs: DataFrame, tie: str) -> DataFrame:
    """Add a zero-based `slot`, giving each slot to the eligible job with the earliest `deadline`.

    A job is eligible from its `release`. `tie` must be unique per deadline; lower values go first.
    """
    by_deadline = _partition_by_range(jobs, "deadline", tie)
    ranked = materialize(
        _with_global_index(by_deadline, "priority", "deadline", tie).drop("range")
    )
    arrivals = _partition_by_range(
        ranked.select(F.col("release").alias("time"), "priority"), *_time_order()
    )
    # Each event is a job release, or a slot if its priority is null.
    events = arrivals.drop("range").unionByName(
        _find_occupied_slots(arrivals), allowMissingColumns=True
    )
    current = _partition_by_range(
        events.withColumn("group", F.lit(0).cast("long")), *_time_order()
    )

    num_bits = max(ranked.count() - 1, 0).bit_length()
    for bit in reversed(range(_LOCAL_BITS, num_bits)):
        with_backlog = current.join(_compute_backlogs(current, bit), ["range", "group"])
        previous = current
        current = materialize(
            _split_by_priority_bit(with_backlog, bit, F.col("backlog"))
        )
        discard(previous)
    events = current.withColumn("range", F.col("group")).repartition("range")
    for bit in reversed(range(min(num_bits, _LOCAL_BITS))):
        events = _split_by_priority_bit(events, bit, F.lit(0))

    slots = events.filter("priority IS NULL").selectExpr(
        "group AS priority", "time AS slot"
    )
    scheduled = materialize(ranked.join(slots, "priority").drop("priority"))
    discard(by_deadline, ranked, arrivals, current)
    return scheduled


def _find_occupied_slots(arrivals: DataFrame) -> DataFrame:
    """Return the `time` of each occupied slot, which is independent of the scheduling order."""
    idle_slots = F.col("time") - F.col("place")
    queue = _with_global_index(arrivals, "place", *_time_order())
    preceding_max = _aggregate_preceding_ranges(queue, F.max(idle_slots), max)
    running_max = F.max(idle_slots).over(
        _cumulative_window(0, Window.partitionBy("range").orderBy(*_time_order()))
    )
    return queue.select(
        (F.col("place") + F.greatest(preceding_max, running_max)).alias("time")
    )


def _split_by_priority_bit(events: DataFrame, bit: int, backlog: Column) -> DataFrame:
    """Split each group's jobs on a priority bit and assign each slot to the half that fills it."""
    is_spare_slot = F.col("level") < F.least(
        -backlog, F.min("level").over(_cumulative_window(-1, _group_window()))
    )
    half = F.coalesce(F.getbit("priority", F.lit(bit)), is_spare_slot.cast("byte"))
    group = (2 * F.col("group") + half).alias("group")
    return _with_net_backlog(events, bit).select("range", group, "time", "priority")


def _compute_backlogs(events: DataFrame, bit: int) -> DataFrame:
    """Count the pending jobs in each group's higher-priority half at the start of each range."""
    by_range = _with_net_backlog(events, bit).groupBy("range", "group")
    preceding_ranges = _cumulative_window(
        -1, Window.partitionBy("group").orderBy("range")
    )
    min_level = F.least(
        F.lit(0), F.min(F.col("start") + F.col("low")).over(preceding_ranges)
    )
    return (
        by_range.agg(F.sum("step").alias("net"), F.min("level").alias("low"))
        .withColumn("start", zero_if_null(F.sum("net").over(preceding_ranges)))
        .select("range", "group", (F.col("start") - min_level).alias("backlog"))
    )


def _with_net_backlog(events: DataFrame, bit: int) -> DataFrame:
    """Add `level`: a running count of higher-priority releases minus slots, per group and range."""
    with_step = events.withColumn(
        "step", F.coalesce(1 - F.getbit("priority", F.lit(bit)), F.lit(-1))
    )
    return with_step.withColumn(
        "level", F.sum("step").over(_cumulative_window(0, _group_window()))
    )


def _partition_by_range(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Materialize the rows in roughly equal range partitions, with the partition id as `range`."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )


def _with_global_index(
    partitioned: DataFrame, name: str, *order: Column | str
) -> DataFrame:
    local_index = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return partitioned.withColumn(
        name, _aggregate_preceding_ranges(partitioned, F.count("*"), add) + local_index
    )


def _aggregate_preceding_ranges(
    partitioned: DataFrame, agg_expr: Column, combine: Callable[[int, int], int]
) -> Column:
    """Aggregate over all preceding ranges, collecting one value per range to the driver."""
    by_range = dict(partitioned.groupBy("range").agg(agg_expr).collect())
    ordered_values = (
        by_range.get(range_id, 0) for range_id in range(max(by_range, default=0))
    )
    return literal_array(accumulate(ordered_values, combine, initial=0), "long")[
        F.col("range")
    ]


def _time_order() -> list[Column]:
    return [F.asc("time"), F.asc_nulls_last("priority")]


def _group_window() -> WindowSpec:
    return Window.partitionBy("range", "group").orderBy(*_time_order())


def _cumulative_window(frame_end: int, window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
