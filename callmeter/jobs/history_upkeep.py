"""History table maintenance: compaction, version expiry, column backfills and the load feed."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmeter.operators.history import (
    reassign_expired_loads,
    build_expired_load_mapping,
)
from callmeter.operators.joins import null_safe_join
from callmeter.schema import EVENT_FIELDS, HISTORY_SCHEMA, MESSAGE_POSITION_COLUMNS
from callmeter.session import collect_bounded, cached, discard, materialize
from callmeter.sources.history_table import (
    PARTITION_SCHEMA,
    HistoryTable,
    with_partition_columns,
)
from callmeter.sources.store import chunk_of
from callmeter.sources.topic import LandingDirectory

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(table: HistoryTable, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite small and oversized files to about `target_bytes`; return the number rewritten.

    Rows keep their date, bucket and load metadata, and are sorted by agent and time to enable data
    skipping within each file. Pieces that need no compaction are not read. New files replace the
    old ones atomically, so the job is safe to interrupt.
    """
    with cached(_find_files_to_rewrite(table.data_files(), target_bytes)) as files:
        if file_count := files.count():
            pieces = collect_bounded(files.select("piece").distinct())
            table.replace(
                pieces,
                _repartition_for_compaction(table.read(pieces), files, target_bytes),
                rebalance=False,
            )
    return file_count


def _repartition_for_compaction(
    df: DataFrame, files: DataFrame, target_bytes: int
) -> DataFrame:
    """Repartition rows so that each task gets at most one output file's worth of data per bucket.

    Output files are numbered across all buckets and assigned to tasks round-robin. Rows are mapped
    to output files by hashing their source file name and row index, so duplicates cause no skew.
    """
    buckets = files.groupBy(*PARTITION_SCHEMA.names).agg(
        F.sum("file_bytes").alias("bucket_bytes")
    )
    buckets = buckets.withColumn(
        "new_files", F.ceil(F.col("bucket_bytes") / target_bytes)
    )
    total_bytes, max_files_per_bucket = buckets.agg(
        F.sum("bucket_bytes"), F.max("new_files")
    ).first()
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_bytes // target_bytes, max_files_per_bucket, default_parallelism
    )

    cumulative_files = F.sum("new_files").over(Window.orderBy(*PARTITION_SCHEMA.names))
    output_file_id = F.col("files_so_far") - F.pmod("place", "new_files")
    return (
        df.withColumn("place", F.xxhash64("_metadata.file_name", "_metadata.row_index"))
        .join(
            buckets.withColumn("files_so_far", cumulative_files), PARTITION_SCHEMA.names
        )
        .repartitionById(num_partitions, (output_file_id % num_partitions).cast("int"))
    )


def _find_files_to_rewrite(files: DataFrame, target_bytes: int) -> DataFrame:
    """Return all files in pieces that contain an oversized file or a mergeable small file."""
    size = F.col("file_bytes")
    bucket_window = Window.partitionBy(*PARTITION_SCHEMA.names)
    is_small = (size < target_bytes / 2) | (
        F.sum(size).over(bucket_window) <= target_bytes
    )
    needs_rewrite = (F.col("small") & (F.count_if("small").over(bucket_window) > 1)) | (
        size > 2 * target_bytes
    )
    return (
        files.withColumn("small", is_small)
        .withColumn("ill_sized", needs_rewrite)
        .withColumn("rewrite", F.bool_or("ill_sized").over(Window.partitionBy("piece")))
        .filter("rewrite")
        .select(files.columns)
    )


def expire(table: HistoryTable, older_than: datetime) -> None:
    """Merge loads before the cutoff into the earliest retained load, preserving all event data.

    Only date partitions that contain rows from an expired load are rewritten.
    """
    by_load_and_date = table.read().groupBy("batch_id", "event_date")
    load_dates = materialize(
        by_load_and_date.agg(F.max("committed_at").alias("committed_at"))
    )
    load_mapping = build_expired_load_mapping(load_dates, older_than)
    if pieces := table.pieces_touched_by(
        load_dates.join(load_mapping, "batch_id", "left_semi")
    ):
        table.replace(pieces, reassign_expired_loads(table.read(pieces), load_mapping))
    discard(load_dates)


def backfill_columns(
    table: HistoryTable, events: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Backfill added columns on existing rows from topic events and return the updated dates.

    Events are joined to rows on the ten event fields. Each column takes the latest non-null value
    among the matching messages. No rows are inserted and load metadata is preserved. Only date
    partitions with changed rows are rewritten, and the job is idempotent.
    """
    message_order = F.struct("msg_timestamp", *MESSAGE_POSITION_COLUMNS)
    not_null = {name: F.col(name).isNotNull() for name in columns}
    latest_exprs = (
        F.max_by(name, F.when(not_null[name], message_order)).alias(f"new_{name}")
        for name in columns
    )
    by_event = with_partition_columns(
        events.filter(reduce(or_, not_null.values()))
    ).groupBy(*EVENT_FIELDS, "event_date")
    updates = materialize(by_event.agg(*latest_exprs))
    fill_exprs = {name: F.coalesce(f"new_{name}", name) for name in columns}

    def join_updates(pieces: list[str]) -> DataFrame:
        return null_safe_join(
            table.read(pieces), updates.drop("event_date"), EVENT_FIELDS, "left"
        )

    is_changed = reduce(
        or_, (~expr.eqNullSafe(F.col(name)) for name, expr in fill_exprs.items())
    )
    changed_rows = join_updates(table.pieces_touched_by(updates)).filter(is_changed)
    if pieces := table.pieces_touched_by(changed_rows):
        table.replace(pieces, join_updates(pieces).withColumns(fill_exprs))
    discard(updates)
    return sorted(set(map(chunk_of, pieces)))


def append_new_loads_to_feed(table: HistoryTable, feed: LandingDirectory) -> None:
    """Append undelivered loads to the feed so that streams can consume the table incrementally.

    Streaming directly from the table's files would reprocess rows after every compaction. Each
    delivery is numbered with its last batch ID, so every load is delivered exactly once. Deliver
    loads before they expire, because expiry reassigns them to a later batch ID.
    """
    last_delivered_id = feed.last_number
    latest_id = table.last_load
    if latest_id > (-1 if last_delivered_id is None else last_delivered_id):
        loads = (
            table.read()
            .select(*HISTORY_SCHEMA.names)
            .filter(F.col("batch_id") <= latest_id)
        )
        feed.deliver(
            (
                loads
                if last_delivered_id is None
                else loads.filter(F.col("batch_id") > last_delivered_id)
            ),
            latest_id,
        )
