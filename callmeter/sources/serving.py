"""Serving-layer outputs. Each output path exposes only the latest result.

A result is fully staged before it replaces the previous one. As with any Spark output, a
`_SUCCESS` marker indicates that the files are complete.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from callmeter.sources.files import Directory, new_write_id


class JsonExport(NamedTuple):
    """A UTF-8 JSON Lines export with explicit nulls and UTC timestamps."""

    spark: SparkSession
    path: str

    def lines(self) -> DataFrame:
        """Read the raw exported lines into a `json_text` column."""
        return self.spark.read.text(str(self.path), lineSep="\n").toDF("json_text")


def export_json(result: DataFrame, target: str) -> JsonExport:
    """Write a DataFrame as JSON Lines, overwriting the previous export at `target`."""
    options = {"ignoreNullFields": "false", "timeZone": "UTC", "lineSep": "\n"}
    return JsonExport(
        result.sparkSession, _replace_files(result, target, "json", **options)
    )


def replace_table(result: DataFrame, target: str) -> DataFrame:
    """Overwrite the Parquet table at `target` with a DataFrame and read it back."""
    path = _replace_files(result, target, "parquet")
    return result.sparkSession.read.schema(result.schema).parquet(path)


def _replace_files(
    result: DataFrame, target: str, file_format: str, **options: str
) -> str:
    directory = Directory(result.sparkSession, target)
    write_id = new_write_id()
    existing_files = directory.names(prefix="part-")
    staging_dir = f"_staged/{write_id}"
    if other_formats := {name.rpartition(".")[2] for name in existing_files} - {
        file_format
    }:
        raise ValueError(
            f"{directory.path} holds {other_formats.pop()}, not {file_format}"
        )
    if directory.exists("_state"):
        raise ValueError(f"{directory.path} is a table that a job keeps")
    result.write.save(f"{directory.path}/{staging_dir}", file_format, **options)
    staged_files = [*directory.names(staging_dir, prefix="part-"), "_SUCCESS"]
    for name in ["_SUCCESS", *existing_files]:
        directory.retire(name, write_id)
    for name in staged_files:
        directory.move(f"{staging_dir}/{name}", name)
    directory.claim(staging_dir, *staged_files)
    directory.retire(staging_dir, write_id)
    return directory.path
