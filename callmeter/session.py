"""Spark session helpers and storage of intermediate results in the shared checkpoint directory."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from callmeter.sources.files import Directory

MAX_COLLECTED_ROWS = 1_000_000

_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the UTC time zone. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("callmeter").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.ui.enabled": "false",
            # Recording the Python call site of every column doubles the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, options: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is kept, so lost blocks are recomputed."""
    options = {
        # The cache is read only a few times, so compression costs more than all reads combined.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        # Let AQE coalesce a small batch, regardless of the session's shuffle partition count.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    with settings(rows.sparkSession, options):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(df: DataFrame) -> list:
    """Collect a single-column DataFrame as a sorted list. Raise above `MAX_COLLECTED_ROWS`."""
    # Without orderBy, limit would scan the partitions incrementally over several jobs.
    rows = df.orderBy(df[0]).limit(MAX_COLLECTED_ROWS + 1).collect()
    if len(rows) > MAX_COLLECTED_ROWS:
        raise ValueError(f"more than {MAX_COLLECTED_ROWS} values of {df.columns[0]}")
    return [value for (value,) in rows]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="callmeter-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/callmeter/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the checkpoint directory and read it back.

    This truncates the lineage and survives executor loss. It also gives the optimizer accurate
    size statistics, so downstream joins broadcast the result only if it is actually small.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "rows")
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    output_df.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    materialized_df = (
        materialized_df.select(rows.columns) if partition_by else materialized_df
    )
    _MATERIALIZED[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results. Call only once nothing depends on them."""
    for df in dfs:
        parent, _, name = _MATERIALIZED.pop(df).rpartition("/")
        Directory(df.sparkSession, parent).remove(name)
