"""Tests for the corpus query CLI."""

import pytest
from pyspark.errors import AnalysisException

from callmeter.llm.cli import main
from callmeter.llm.token_output import read_tokens
from tests.compare import assert_same_rows
from tests.llm.samples import documents


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    documents(spark, ["Some words", "some  words"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return ["--data-dir", str(tmp_path), "--result", f"{tmp_path}/result"]


def test_writes_result_and_rejects_overwrite(spark, tmp_path, folders):
    main(["simhash_components", *folders], spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["license_scan", *folders], spark)
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(result_df.select("doc_id", "component_id"), [(0, 0), (1, 0)])


def test_writes_token_files_to_output_directory(spark, tmp_path, folders):
    main(["token_planes", *folders, "--output", f"{tmp_path}/tokens"], spark)
    index_df = spark.read.parquet(f"{tmp_path}/result")
    assert index_df.count() == 2
    assert_same_rows(
        index_df.drop("ids_crc32"), read_tokens(spark, f"{tmp_path}/tokens").drop("ids")
    )
