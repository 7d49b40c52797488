"""Streaming deduplication of events resent by a producer."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from callmeter.functions.utc import EPOCH, MINUTE, format_date_hour, period_number
from callmeter.operators.joins import null_safe_join
from callmeter.operators.spans import in_ranges, compute_time_ranges
from callmeter.schema import EVENT_SCHEMA
from callmeter.session import collect_bounded, cached
from callmeter.sources.registry import Registry
from callmeter.sources.rollup_table import hour_partition_value
from callmeter.sources.store import JobStep, TableStore
from callmeter.sources.topic import read_message_stream
from callmeter.streaming.runner import PROCESSING_TIME_TRIGGER, Trigger, start

# Compaction threshold per hourly partition. On-time batches write 120 pieces; late data adds more.
MAX_PIECES = 160


class DeduplicationStore(TableStore):
    """A stream's distinct rows, partitioned by the hour of a timestamp that duplicates share."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_fields: Sequence[StructField],
        time_col: str,
    ):
        super().__init__(spark, path)
        self._keys = [time_col, *(field.name for field in key_fields)]
        self._time = time_col
        fields = [
            *key_fields,
            StructField(time_col, TimestampType()),
            StructField("hour", StringType()),
        ]
        self.create(StructType(fields), partition_by=["hour"], sort_by=[time_col])

    @contextmanager
    def first_arrivals(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the batch's distinct rows that are not yet stored, cached and with an `hour` column.

        The lookup prunes partitions to the batch's hours and pushes its minute ranges down to the
        scan. The result is then semi-joined with the batch's timestamps, which Spark broadcasts if
        there are few enough.
        """
        new_rows = batch_df.distinct().withColumn("hour", format_date_hour(self._time))
        hours = set()
        with cached(batch_df.select(self._time).distinct()) as timestamps:
            if self.chunks():
                minutes = collect_bounded(
                    timestamps.select(period_number(self._time, MINUTE)).distinct()
                )
                hours = {
                    hour_partition_value(EPOCH + minute * MINUTE) for minute in minutes
                }
                range_filter = in_ranges(
                    self._time, compute_time_ranges(minutes, MINUTE)
                )
                existing_keys = (
                    self.read(self.pieces(hours))
                    .filter(range_filter)
                    .select(*self._keys)
                )
                candidate_keys = existing_keys.join(timestamps, self._time, "left_semi")
                new_rows = null_safe_join(
                    new_rows, candidate_keys, self._keys, "left_anti"
                )
            with cached(new_rows):
                yield new_rows
        self.consolidate(hours, MAX_PIECES)


def deduplicate_events(
    spark: SparkSession,
    source: str,
    registry: Registry,
    target: str,
    checkpoint: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Write each distinct event on first arrival and count duplicates in `copies_removed`.

    The output table serves as the deduplication state, so duplicates can arrive arbitrarily far
    apart without the executors holding state.
    """
    output = DeduplicationStore(spark, target, EVENT_SCHEMA.fields, "event_timestamp")

    def deduplicate_batch(events: DataFrame, step: JobStep) -> None:
        with output.first_arrivals(
            events.select(*EVENT_SCHEMA.names, "event_timestamp")
        ) as new_rows:
            counts = {
                **step.counts,
                "copies_removed": events.count() - new_rows.count(),
            }
            output.append(new_rows, step._replace(counts=counts))

    messages = read_message_stream(spark, source)
    return start(messages, deduplicate_batch, [output], checkpoint, trigger, registry)
