"""Replay stored tables into a streaming job in order, for example to run a backfill."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.operators.spans import compute_range_boundaries, range_index
from callmeter.sources.topic import MAX_BATCH_ROWS, LandingDirectory, read_file_stream


class TableReplay:
    """Replays a table as a file stream by delivering one range at a time to a landing directory."""

    def __init__(self, rows: DataFrame, order: str, landing_path: str):
        self.rows = rows
        self.inbox = LandingDirectory(rows.sparkSession, landing_path)
        self.path = self.inbox.path
        is_timestamp = dict(rows.dtypes)[order] == "timestamp"
        self.place = F.unix_micros(order) if is_timestamp else F.col(order)

    def stream(self) -> DataFrame:
        """Read existing and future deliveries as a stream."""
        return read_file_stream(self.rows.sparkSession, self.path, self.rows.schema)


def deliveries(replays: Sequence[TableReplay], spans: int) -> Iterator[int]:
    """Deliver the same range from every replay, then yield so that the caller can process it.

    The ranges have roughly equal row counts. Large tables are split into more than `spans` ranges
    to limit the batch size.
    """
    sort_keys = reduce(
        DataFrame.union, (replay.rows.select(replay.place) for replay in replays)
    )
    spans = max(spans, math.ceil(sort_keys.count() / MAX_BATCH_ROWS))
    return replay_spans(
        replays,
        compute_range_boundaries(sort_keys.toDF("place"), F.col("place"), spans),
    )


def replay_spans(
    replays: Sequence[TableReplay], boundaries: Sequence[int]
) -> Iterator[int]:
    """Deliver the rows up to each boundary and then the remainder, yielding each range's index.

    Draining the stream between ranges guarantees strict ordering, which file modification times
    alone would not. Each table is scanned once, regardless of the number of ranges.
    """
    delivery_iterators = [
        replay.inbox.deliver_in_turns(
            replay.rows, range_index(replay.place, boundaries), len(boundaries) + 1
        )
        for replay in replays
    ]
    for indices in zip(*delivery_iterators, strict=True):
        yield indices[0]
