"""The rollup table, partitioned by hour."""

from collections.abc import Collection
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callmeter.functions.measures import METRICS
from callmeter.functions.utc import as_utc, format_date_hour
from callmeter.operators.rollup import get_cell_keys, get_grain, merge_partials
from callmeter.sources.store import (
    JobStep,
    TableStore,
    chunk_of,
    find_pieces_to_compact,
)


def with_hour(rollup: DataFrame) -> DataFrame:
    """Add the `hour` partition column."""
    return rollup.withColumn("hour", format_date_hour("minute_ts"))


def hour_partition_value(timestamp: datetime) -> str:
    """Return the `hour` partition value for a timestamp. Values sort chronologically."""
    return as_utc(timestamp).replace(tzinfo=None).isoformat(timespec="hours")


class RollupTable(TableStore):
    """A rollup table with arbitrary dimensions and time grain.

    New partial aggregates are appended to their hour partition as a separate piece, so write cost
    depends only on batch size, even with late-arriving events. They are merged on read, and only
    cells that match newer pieces are re-aggregated. `consolidate` compacts an hour into one piece.
    """

    def declare(self, rollup_schema: StructType) -> Self:
        """Create the table if it does not exist, otherwise validate its columns and grain."""
        schema = StructType([*rollup_schema, StructField("hour", StringType())])
        self.create(schema, partition_by=["hour"], sort_by=["minute_ts"])
        if extra_columns := set(self.schema.names) - {*rollup_schema.names, "hour"}:
            raise ValueError(
                f"{self.path} is a rollup that also has {sorted(extra_columns)}"
            )
        self.require_grain(get_grain(rollup_schema))
        return self

    @property
    def dimensions(self) -> list[str]:
        """The columns that, together with the time bucket, form the grouping key."""
        return [
            name
            for name in self.schema.names
            if name not in ("minute_ts", "hour", *METRICS)
        ]

    @property
    def grain(self) -> timedelta:
        """The duration of each time bucket."""
        return get_grain(self.schema)

    def require_grain(self, grain: timedelta) -> None:
        """Raise if `grain` differs from the table's, since different grains cannot be merged."""
        if grain != self.grain:
            raise ValueError(f"{self.path} has a grain of {self.grain}, not {grain}")

    def add(self, rollup: DataFrame, step: JobStep | None = None) -> None:
        """Append a rollup as partial aggregates. The input must have one row per cell."""
        self.require_grain(get_grain(rollup.schema))
        self.append(with_hour(rollup), step)

    def cells(self, since: datetime | None = None) -> DataFrame:
        """Return one row per cell with `event_hour`, pruning partitions before the hour of `since`.

        Filtering on `event_hour` also prunes partitions. Totals that overflow 64 bits are null.
        """
        hours = [
            hour
            for hour in self.chunks()
            if not since or hour >= hour_partition_value(since)
        ]
        derived_columns = {
            "total_latency_ms": F.col("total_latency_ms").try_cast("long"),
            "event_hour": F.concat("hour", F.lit(":00:00Z")).cast("timestamp"),
        }
        return self.merged(hours).withColumns(derived_columns).drop("hour")

    def merged(self, hours: Collection[str]) -> DataFrame:
        """Read the given hour partitions and merge the partial aggregates for each cell."""
        pieces = self.pieces(hours)
        uncompacted = find_pieces_to_compact(pieces)
        compacted_df = self.read(sorted(set(pieces) - set(uncompacted)))
        if not uncompacted:
            return compacted_df
        base_pieces = set(
            {chunk_of(piece): piece for piece in reversed(uncompacted)}.values()
        )
        base_df = self.read(sorted(base_pieces))
        delta_df = self.read(sorted(set(uncompacted) - base_pieces))
        key_hash = F.xxhash64(*get_cell_keys(base_df)).alias("cell")
        matched_df, unmatched_df = (
            base_df.select("*", key_hash).join(
                delta_df.select("hour", key_hash), ["hour", "cell"], join_type
            )
            for join_type in ("left_semi", "left_anti")
        )
        merged_df = merge_partials(delta_df.unionByName(matched_df.drop("cell")))
        return compacted_df.unionByName(unmatched_df.drop("cell")).unionByName(
            merged_df
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return merge_partials(df)


def write_rollup(rollup: DataFrame, target: str) -> RollupTable:
    """Write a rollup partitioned by hour, overwriting any existing rollup at `target`."""
    table = RollupTable(rollup.sparkSession, target).declare(rollup.schema)
    table.overwrite(with_hour(rollup))
    return table
