"""Table writes are atomic, idempotent per job step, and only delete files from the current run."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callmeter.session import (
    discard,
    materialize,
    settings,
    get_checkpoint_dir,
    new_work_dir,
)
from callmeter.sources import files
from callmeter.sources.files import Directory
from callmeter.sources.store import JobStep, TableStore


def make_range_df(spark, start, end):
    return spark.range(start, end).withColumn("tens", F.floor(F.col("id") / 10))


def ids(df) -> list[int]:
    return sorted(id_ for (id_,) in df.select("id").collect())


@pytest.fixture
def table(spark, tmp_path):
    """Create a table of IDs 0 to 29 in three partitions, at a path with special characters."""
    store = TableStore(spark, tmp_path / "a b,%20c=1").create(
        make_range_df(spark, 0, 0).schema, ["tens"]
    )
    store.append(make_range_df(spark, 0, 30))
    return store


def test_read_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, tmp_path).read()


def test_create_existing_table_preserves_rows_and_validates_schema(spark, table):
    assert ids(TableStore(spark, table.path).create(table.schema).read()) == list(
        range(30)
    )
    with pytest.raises(ValueError, match="other"):
        TableStore(spark, table.path).create(StructType.fromDDL("other int"))
    with pytest.raises(ValueError, match="another type"):
        table.add_columns(StructType.fromDDL("id string"))


def test_job_step_commits_rows_and_marks_exactly_once(spark, table):
    for total in (1, 2):
        table.append(
            make_range_df(spark, 30, 31),
            JobStep("job", 0, {"rows": 1}),
            marks={"total": total},
        )
    assert ids(table.read()) == list(range(31))
    assert table.marks == {"job": 0, "rows": 1, "total": 1}


def test_replace_partition_preserves_others_and_is_visible_to_parquet_readers(
    spark, table
):
    untouched_dirs = table.pieces({"0", "2"})
    table.replace(
        table.pieces_touched_by(make_range_df(spark, 15, 16)),
        make_range_df(spark, 15, 16),
    )
    expected = [*range(10), 15, *range(20, 30)]
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == expected
    assert table.pieces({"0", "2"}) == untouched_dirs
    assert table.leftovers() == []


@pytest.mark.parametrize("renames", range(8))
def test_overwrite_is_atomic_when_job_crashes_between_renames(
    spark, table, monkeypatch, renames
):
    monkeypatch.setattr(files, "_made_in_this_run", set())
    original_rename = Directory.rename
    inject_failure = Mock(side_effect=[None] * renames + [OSError("simulated crash")])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(
            Directory,
            "rename",
            lambda *args: inject_failure() or original_rename(*args),
        )
        table.overwrite(make_range_df(spark, 25, 35), JobStep("job", 0))
    reopened = TableStore(spark, table.path)
    expected = range(25, 35) if reopened.has_applied(JobStep("job", 0)) else range(30)
    assert ids(reopened.read()) == ids(spark.read.parquet(table.path)) == list(expected)
    assert reopened.has_applied(JobStep("job", 0)) == (renames >= 2)


@pytest.mark.parametrize(("partition_by", "folders"), [(["tens"], 2), ([], 1)])
def test_compaction_leaves_one_directory_per_partition(
    spark, tmp_path, partition_by, folders
):
    table = TableStore(spark, tmp_path).create(
        make_range_df(spark, 0, 0).schema, partition_by
    )
    for start in (0, 6, 6):
        table.append(make_range_df(spark, start, start + 6))
    table.consolidate()
    assert len(table.pieces()) == folders
    assert ids(table.read()) == sorted([*range(12), *range(6, 12)])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = make_range_df(spark, 0, 30).withColumn(
        "id", F.when(F.col("id") < 29, 7).otherwise(F.raise_error("boom"))
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(table.pieces(), failing_df, JobStep("job", 0), rebalance=False)
    assert ids(table.read()) == list(range(30))
    assert not table.has_applied(JobStep("job", 0))


def test_rewrite_preserves_concurrent_append_but_conflicts_with_another_rewrite(
    spark, table
):
    data_dirs = table.pieces()
    snapshot_df = table.read(data_dirs)
    TableStore(spark, table.path).append(make_range_df(spark, 5, 6))
    table.replace(data_dirs, snapshot_df)
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(data_dirs, snapshot_df)
    assert ids(table.read()) == sorted([*range(30), 5])


def test_reader_lists_complete_table_during_concurrent_overwrites(spark, table):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            lambda: [table.overwrite(make_range_df(spark, 0, 30)) for _ in range(4)]
        )
        reader = TableStore(spark, table.path)
        dir_counts = set()
        while not future.done():
            dir_counts.add(len(reader.pieces()))
    assert future.exception() is None and dir_counts == {3}
    assert ids(spark.read.parquet(table.path)) == list(range(30))


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    directory = Directory(spark, tmp_path)
    directory.write_text("notes/one", "première")
    with pytest.raises(FileExistsError):
        directory.write_text("notes/one", "second")
    assert (directory.names("notes"), directory.read_text("notes/one")) == (
        ["one"],
        "première",
    )


def test_overwrite_only_deletes_files_from_current_run(spark, table, monkeypatch):
    monkeypatch.setattr(files, "_made_in_this_run", set())
    table.overwrite(make_range_df(spark, 0, 5))
    table.overwrite(make_range_df(spark, 0, 2))
    assert ids(spark.read.parquet(table.path)) == [0, 1]
    (retained_path,) = table.leftovers()
    assert ids(spark.read.parquet(retained_path)) == list(range(30))


def test_create_rejects_directory_with_external_data(spark, tmp_path):
    make_range_df(spark, 0, 5).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        TableStore(spark, tmp_path / "theirs").create(make_range_df(spark, 0, 0).schema)


def test_only_intermediate_tables_can_be_discarded(spark, table):
    materialized_df = materialize(table.read())
    data_files = [
        Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()
    ]
    assert all(file.exists() for file in data_files)
    discard(materialized_df)
    assert not any(file.exists() for file in data_files)
    with pytest.raises(KeyError):
        discard(table.read())


def test_read_and_write_leave_session_config_unchanged(spark, table):
    original_conf = spark.conf.getAll
    table.append(table.read())
    assert spark.conf.getAll == original_conf


def test_settings_are_restored_after_an_error(spark):
    with pytest.raises(ZeroDivisionError), settings(
        spark, {"spark.sql.shuffle.partitions": 3}
    ):
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def make_fake_cluster_session(checkpoint_dir: str | None):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    configured_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=configured_dirs.append,
    )
    checkpoint_dir = get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        configured_dirs == [checkpoint_dir] and Path(checkpoint_dir).parent == tmp_path
    )


def test_cluster_session_uses_shared_checkpoint_dir_without_local_fallback():
    assert new_work_dir(
        make_fake_cluster_session("hdfs:///shared/"), "rows"
    ).startswith("hdfs:///shared/callmeter/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session(None))
