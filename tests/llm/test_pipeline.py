"""Tests for the output of each corpus pipeline stage and its use by the next stage."""

import zlib

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from callmeter.llm.queries import read_corpus_table
from callmeter.session import materialize, settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_random_text,
    table,
)
from tests.llm.test_token_output import reference_token_ids
from tests.test_executor_loss import simulate_executor_loss

BENCHMARK_ITEM = generate_random_text("item", 25, "abcdefgh")


def write_data_dir(docs, input_dir) -> str:
    docs.write.parquet(f"{input_dir}/documents.parquet")
    benchmark_df = table(
        docs.sparkSession, "item_id long, text string", [(1, BENCHMARK_ITEM)]
    )
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_applies_each_stage_and_writes_tokens_in_mixture_order(
    spark, tmp_path, monkeypatch
):
    def make_clean_row(doc_id: int) -> tuple:
        alphabet = ("abcdefgh", "stuvwxyz")[doc_id % 2]
        return (
            doc_id,
            generate_random_text(doc_id, 400, alphabet),
            alphabet[0],
            "hot" if doc_id < 90 else "small",
        )

    bad_rows = [
        (100, "12345", "a", "hot"),
        (101, make_clean_row(0)[1].replace(" ", "\n", 3), "a", "hot"),
        (
            102,
            f"{generate_random_text(102, 90, 'abcdefgh')} {BENCHMARK_ITEM}",
            "a",
            "hot",
        ),
    ]
    input_dir = write_data_dir(
        table(spark, DOCUMENT_SCHEMA, [*map(make_clean_row, range(100)), *bad_rows]),
        tmp_path,
    )
    docs = read_corpus_table(spark, input_dir, "documents")
    stage_outputs = []
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for _, stage in corpus_pipeline.STAGES:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            result_df = stage(spark, docs, input_dir)
            stage_outputs.append(collect_rows(result_df))
            docs = materialize(result_df)

    *filter_outputs, mixture_rows, token_rows = stage_outputs
    assert [sorted(row[0] for row in rows) for rows in filter_outputs] == [
        [*range(100), 101, 102],
        [*range(100), 102],
        [*range(100)],
    ]
    assert [row[3] for row in mixture_rows].count("hot") < 90 and len(mixture_rows) > 80
    checksums = map(zlib.crc32, reference_token_ids(row[1] for row in mixture_rows))
    actual = [
        (doc_id, crc)
        for doc_id, _, _, crc in sorted(token_rows, key=lambda row: row[1])
    ]
    assert actual == list(zip((row[0] for row in mixture_rows), checksums))

    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    assert_same_rows(
        corpus_pipeline.run(spark, input_dir, f"{input_dir}/tokens"), token_rows
    )


@pytest.mark.parametrize(
    ("condition", "written"), [("true", 6), ("text IS NULL", 0), ("false", 0)]
)
def test_handles_edge_case_and_empty_inputs(spark, tmp_path, condition, written):
    input_dir = write_data_dir(
        make_edge_case_documents(spark).filter(condition), tmp_path
    )
    assert corpus_pipeline.run(spark, input_dir).count() == written


def test_resumes_after_last_checkpointed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_data_dir(documents(spark, "abcdef"), tmp_path)
    started_stages = []

    def make_drop_stage(doc_id: int):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            crash_assertion = F.assert_true(
                F.lit(started_stages != [0, 1]), "simulated crash"
            )
            return docs.filter(crash_assertion.isNull() & (F.col("doc_id") != doc_id))

        return f"drop_{doc_id}", stage

    stages = [*map(make_drop_stage, range(3)), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="simulated crash"):
        corpus_pipeline.run(spark, input_dir, workspace=f"{input_dir}/stages")
    output_df = corpus_pipeline.run(spark, input_dir, workspace=f"{input_dir}/stages")
    assert started_stages == [0, 1, 1, 2]
    assert_same_rows(output_df.select("doc_id"), [(3,), (4,), (5,)])
