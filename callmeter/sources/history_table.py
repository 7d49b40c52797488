"""The full event history table, partitioned by date and agent bucket."""

from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructType

from callmeter.functions.measures import event_timestamp
from callmeter.functions.utc import MICROSECOND, as_utc, timestamp_literal, utc_date
from callmeter.schema import HISTORY_SCHEMA, columns
from callmeter.sources.store import PIECE_FIELD, JobStep, TableStore

AGENT_BUCKETS = 32

PARTITION_SCHEMA = columns(event_date=DateType(), agent_bucket=IntegerType())


def agent_bucket(agent_id: Column) -> Column:
    """Return the hash bucket (0 to 31) for an agent ID."""
    return F.pmod(F.hash(agent_id), F.lit(AGENT_BUCKETS))


def with_partition_columns(events: DataFrame) -> DataFrame:
    """Add the `event_date` and `agent_bucket` partition columns."""
    return events.withColumns(
        {
            "event_date": utc_date("event_timestamp"),
            "agent_bucket": agent_bucket(F.col("agent_id")),
        }
    )


def to_history_rows(
    events: DataFrame, batch_id: int, committed_at: datetime
) -> DataFrame:
    """Convert events to history rows by adding `event_timestamp` and batch metadata."""
    return events.withColumns(
        {
            "event_timestamp": event_timestamp(),
            "batch_id": F.lit(batch_id).cast("long"),
            "committed_at": timestamp_literal(committed_at),
        }
    )


class HistoryTable(TableStore):
    """A table of events with their batch metadata: `batch_id` and `committed_at`."""

    def declare(self) -> Self:
        """Create the table if it does not exist. Existing rows and added columns are preserved."""
        schema = StructType([*HISTORY_SCHEMA, *PARTITION_SCHEMA])
        return self.create(
            schema,
            partition_by=PARTITION_SCHEMA.names,
            sort_by=["agent_id", "event_time"],
        )

    @property
    def last_load(self) -> int:
        """The highest `batch_id` written so far, or -1 for a new table."""
        return self.marks.get("last_load", -1)

    def append_load(
        self,
        events: DataFrame,
        step: JobStep | None = None,
        committed_at: datetime | None = None,
    ) -> None:
        """Append events as the next batch. `committed_at` defaults to the current time."""
        self.bulk_load(
            to_history_rows(
                events, self.last_load + 1, committed_at or datetime.now(UTC)
            ),
            step,
        )

    def bulk_load(self, history: DataFrame, step: JobStep | None = None) -> Self:
        """Append rows that already have batch metadata, such as rows from another table.

        The input is evaluated once. Each agent maps to one bucket per day, so a high-volume agent
        can skew a batch. AQE splits the skewed partition across several tasks.
        """
        max_batch_id = F.greatest(F.max("batch_id"), F.lit(self.last_load)).alias(
            "last_load"
        )
        observation = Observation()
        self.append(
            with_partition_columns(history).observe(observation, max_batch_id),
            step,
            marks=lambda: observation.get,
        )
        return self

    def scan(
        self, start: datetime, end: datetime, agent_id: str | None = None
    ) -> DataFrame:
        """Read events in the range `[start, end)`, optionally filtered by agent.

        Date partitions are pruned before file listing. With `agent_id`, only its bucket is read.
        """
        first_day = as_utc(start).date().isoformat()
        last_day = (as_utc(end) - MICROSECOND).date().isoformat()
        pieces = self.pieces(
            [day for day in self.chunks() if first_day <= day <= last_day]
        )
        timestamp = F.col("event_timestamp")
        events = self.read(pieces).filter(
            (timestamp >= timestamp_literal(start))
            & (timestamp < timestamp_literal(end))
        )
        if agent_id is None:
            return events
        agent_literal = F.lit(agent_id)
        bucket_filter = F.col("agent_bucket") == agent_bucket(agent_literal)
        return events.filter(bucket_filter & (F.col("agent_id") == agent_literal))

    def data_files(self) -> DataFrame:
        """Return one row per data file: `piece`, `event_date`, `agent_bucket` and `file_bytes`.

        Sizes come from the file listing; no files are opened.
        """
        files_df = self._load(
            self.spark.read.format("binaryFile"),
            self.pieces(),
            StructType([*columns(length=LongType()), PIECE_FIELD, *PARTITION_SCHEMA]),
        )
        event_date = F.col("event_date").cast("string")
        return files_df.select(
            F.format_string("event_date=%s/piece=%s", event_date, "piece").alias(
                "piece"
            ),
            *(F.col(field.name).cast(field.dataType) for field in PARTITION_SCHEMA),
            F.col("length").alias("file_bytes"),
        )
