"""Plain Parquet tables that support idempotent writes, so jobs can be retried safely.

    <path>/<chunk column>=<value>/piece=<id>/<other partition dirs>/part-*    partitioned
    <path>/part-*                                                             unpartitioned

The data files alone define the table's contents, so any reader sees each row once. Spark writes new
rows to a staging directory. A small marker file then commits the write, and the staged files are
renamed into place. If a job fails partway through the renames, the next access completes them.

Replaced files are deleted if the current run wrote them. Files from previous runs are archived
under `_replaced`, which readers ignore.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callmeter.session import collect_bounded, settings
from callmeter.sources.files import Directory, new_write_id

PIECE_FIELD = StructField("piece", StringType())

ProgressMarkers = Mapping[str, int]

WRITE_SETTINGS = {
    # Unlike the default INT96, microsecond timestamps have statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Small writes are dominated by opening files, so avoid coalescing them into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


class JobStep(NamedTuple):
    """A unit of work, such as a micro-batch. Step numbers increase monotonically within a job.

    Its `counts` are added to the progress markers of each table it is applied to.
    """

    job: str
    number: int
    counts: ProgressMarkers = {}


def chunk_of(piece: str) -> str:
    """Return the top-level partition value of a piece path, or an empty string if unpartitioned."""
    return piece.partition("/")[0].partition("=")[2]


def find_pieces_to_compact(pieces: Collection[str], max_pieces: int = 1) -> list[str]:
    """Return the pieces in top-level partitions that have more than `max_pieces` pieces."""
    piece_counts = Counter(map(chunk_of, pieces))
    return [piece for piece in pieces if piece_counts[chunk_of(piece)] > max_pieces]


class TableStore:
    """A Parquet-backed table. Its top-level partitions are called chunks.

    A piece is the set of files that one write added to one chunk, or a single file of an
    unpartitioned table. One job may append to a table while another rewrites its pieces.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._directory = Directory(spark, path)
        self.path = self._directory.path
        self._loaded_state: tuple[str, dict] = ("", {})

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> Self:
        """Create the table if it does not exist, otherwise check that it has the given columns.

        Rows are sorted by `sort_by` within each file, so range scans can skip most of the data.
        """
        if self._directory.names("_state"):
            if missing := set(schema.names) - set(self.schema.names):
                raise ValueError(
                    f"{self.path} exists without the columns {sorted(missing)}"
                )
            return self
        if self._pieces_in("", partition_by):
            raise FileExistsError(f"{self.path} holds files that another program wrote")
        state = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": list(partition_by),
            "sort_by": list(sort_by),
            "marks": {},
        }
        self._directory.write_text(_state_file_name(0), json.dumps(state))
        self._directory.claim(_state_file_name(0))
        return self

    def add_columns(self, new_columns: StructType) -> None:
        """Add any missing columns to the schema. They are null for existing rows."""
        schema = self.schema
        for field in new_columns.toNullable():
            if field.name not in schema.names:
                schema.add(field)
            elif schema[field.name].dataType != field.dataType:
                raise ValueError(
                    f"{self.path} already has {field.name} with another type"
                )
        if schema != self.schema:
            self._commit(new_write_id(), [], schema=schema.jsonValue())

    @property
    def schema(self) -> StructType:
        """The table's current schema."""
        return StructType.fromJson(self._state()["schema"])

    @property
    def marks(self) -> dict[str, int]:
        """Progress markers committed with writes: each job's last step number and any counters."""
        return dict(self._state()["marks"])

    def has_applied(self, step: JobStep | None) -> bool:
        """Return whether `step` has already been committed to the table."""
        return (
            step is not None
            and self.marks.get(step.job, step.number - 1) >= step.number
        )

    def chunks(self) -> list[str]:
        """List top-level partition values, including empty partitions, without listing files."""
        partition_column = self._state()["partition_by"][0]
        return list(map(chunk_of, self._directory.names(prefix=f"{partition_column}=")))

    def pieces(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the pieces in the given partitions (default: all), oldest first within each."""
        # A listing can be incomplete during concurrent renames, so repeat until two in a row match.
        previous = None
        while (
            current := self._pieces_in("", self._state()["partition_by"], partitions)
        ) != previous:
            previous = current
        return current

    def pieces_touched_by(self, rows: DataFrame) -> list[str]:
        """List the existing pieces in the top-level partitions that `rows` belong to."""
        if not self.chunks():
            return []
        partition_value = F.col(self._state()["partition_by"][0]).cast("string")
        return self.pieces(collect_bounded(rows.select(partition_value).distinct()))

    def leftovers(self) -> list[str]:
        """List paths of replaced or uncommitted data from previous runs, which readers ignore."""
        self._state()
        return [
            f"{self.path}/{directory}/{write_id}"
            for directory in ("_replaced", "_staged")
            for write_id in self._directory.names(directory)
        ]

    def read(
        self, pieces: Sequence[str] | None = None, *, with_piece: bool = False
    ) -> DataFrame:
        """Read a snapshot of the table or the given pieces, valid until its files are replaced."""
        schema = self.schema.add(PIECE_FIELD) if with_piece else self.schema
        reader = self.spark.read.format("parquet").schema(schema)
        return self._load(reader, self.pieces() if pieces is None else pieces, schema)

    def append(self, rows: DataFrame, step: JobStep | None = None, **options) -> None:
        """Append `rows`, unless `step` was already applied. Options are passed to `replace`."""
        self.replace([], rows, step, **options)

    def overwrite(self, rows: DataFrame, step: JobStep | None = None) -> None:
        """Overwrite the table with `rows`, unless `step` was already applied."""
        self.replace(self.pieces(), rows, step)

    def replace(
        self,
        pieces: Collection[str],
        rows: DataFrame,
        step: JobStep | None = None,
        *,
        rebalance: bool = True,
        marks: ProgressMarkers | Callable[[], ProgressMarkers] | None = None,
    ) -> None:
        """Replace the given pieces with `rows`, unless `step` was already applied.

        With `rebalance`, rows of a partitioned table are shuffled by the partition columns to
        reduce the file count, and AQE splits skewed partitions across tasks. If `rows` has a
        `piece` column, each distinct value produces its own piece. `marks` are saved in the same
        commit; a callable is evaluated after staging, and only if data was written.
        """
        if self.has_applied(step):
            return
        write_id = new_write_id()
        self._require_present(pieces)
        staged_pieces = self._stage(write_id, rows, rebalance)
        self._require_present(pieces)
        if callable(marks):
            marks = marks() if staged_pieces else None
        new_marks = self.marks | (marks or {})
        if step:
            new_marks |= {
                name: new_marks.get(name, 0) + count
                for name, count in step.counts.items()
            }
            new_marks[step.job] = step.number
        self._commit(
            write_id, list(pieces), **({"marks": new_marks} if step or marks else {})
        )

    def consolidate(
        self, partitions: Collection[str] | None = None, max_pieces: int = 1
    ) -> None:
        """Compact each given partition (default: all) into one piece if it exceeds `max_pieces`."""
        if pieces := find_pieces_to_compact(self.pieces(partitions), max_pieces):
            self.replace(pieces, self._combine(self.read(pieces)))

    def _combine(self, df: DataFrame) -> DataFrame:
        return df if self._state()["partition_by"] else df.hint("rebalance")

    def _require_present(self, pieces: Collection[str]) -> None:
        if pieces and not set(pieces) <= set(self.pieces(set(map(chunk_of, pieces)))):
            raise RuntimeError(f"another job has replaced the same rows of {self.path}")

    def _stage(self, write_id: str, rows: DataFrame, rebalance: bool) -> list[str]:
        state = self._state()
        schema = StructType.fromJson(state["schema"])
        if partition_columns := state["partition_by"]:
            rows = rows.to(StructType([*schema, PIECE_FIELD]))
            rows = rows.hint("rebalance", *partition_columns) if rebalance else rows
            # This must not be a constant, or Spark would replace the sort below with its own.
            piece_id = F.when(F.spark_partition_id() >= 0, write_id)
            rows = rows.withColumn(
                PIECE_FIELD.name, F.concat_ws("-", piece_id, PIECE_FIELD.name)
            )
            partition_columns = [
                partition_columns[0],
                PIECE_FIELD.name,
                *partition_columns[1:],
            ]
        else:
            rows = rows.to(schema)
        if state["sort_by"]:
            rows = rows.sortWithinPartitions(*partition_columns, *state["sort_by"])
        with settings(rows.sparkSession, WRITE_SETTINGS):
            rows.write.partitionBy(*partition_columns).parquet(
                f"{self.path}/_staged/{write_id}"
            )
        staged_pieces = self._pieces_in(f"_staged/{write_id}", state["partition_by"])
        self._directory.claim(*staged_pieces)
        return staged_pieces

    def _commit(self, write_id: str, replaced_paths: list[str], **updates) -> None:
        if (state := self._state()) | updates != state:
            *older_files, latest_file = self._directory.names("_state")
            state_file = _state_file_name(int(latest_file.removesuffix(".json")) + 1)
            self._directory.write_text(
                f"_staged/{write_id}/{state_file}", json.dumps(state | updates)
            )
            self._directory.claim(state_file)
            replaced_paths += [f"_state/{name}" for name in older_files]
        self._directory.claim(f"_staged/{write_id}", f"_committed/{write_id}")
        self._directory.write_text(f"_committed/{write_id}", json.dumps(replaced_paths))
        self._state()

    def _state(self) -> dict:
        """Finalize any committed writes, then return the table metadata and progress markers."""
        for write_id in self._directory.names("_committed"):
            for name in json.loads(
                self._directory.read_text(f"_committed/{write_id}", absent="[]")
            ):
                self._directory.retire(name, write_id)
            self._directory.move_contents(f"_staged/{write_id}", skip="_SUCCESS")
            self._directory.retire(f"_committed/{write_id}", write_id)
            self._directory.retire(f"_staged/{write_id}", write_id)
        if not (state_files := self._directory.names("_state")):
            raise FileNotFoundError(f"no table at {self.path}")
        if state_files[-1] != self._loaded_state[0]:
            state_json = self._directory.read_text(f"_state/{state_files[-1]}")
            self._loaded_state = state_files[-1], json.loads(state_json)
        return self._loaded_state[1]

    def _pieces_in(
        self,
        directory: str,
        partition_by: Sequence[str],
        partitions: Collection[str] | None = None,
    ) -> list[str]:
        if not partition_by:
            return self._directory.names(directory, prefix="part-")
        requested = None if partitions is None else set(partitions)
        partition_dirs = self._directory.names(directory, prefix=f"{partition_by[0]}=")
        selected_dirs = [
            name
            for name in partition_dirs
            if requested is None or chunk_of(name) in requested
        ]
        return self._directory.children(directory, selected_dirs)

    def _load(
        self, reader: DataFrameReader, pieces: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not pieces:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        paths = [f"{self.path}/{piece}" for piece in pieces]
        # Cap partition discovery parallelism; by default Spark runs one listing task per directory.
        parallelism = self.spark.sparkContext.defaultParallelism
        with settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return (
                reader.option("basePath", self.path).load(paths).select(*schema.names)
            )


def _state_file_name(version: int) -> str:
    return f"_state/{version:012d}.json"
