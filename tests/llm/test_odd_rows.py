"""Operator edge cases: null, empty and huge texts, duplicates, column name conflicts and empty tables."""

import pytest
from pyspark.sql import functions as F

from callmeter.llm import (
    boilerplate,
    decontamination,
    language,
    licenses,
    mixing,
    quality,
    simhash,
    toxicity,
)
from callmeter.session import materialize
from tests.compare import collect_rows
from tests.llm.samples import make_edge_case_documents, get_physical_plan, table


def make_labels(docs):
    return docs.select("doc_id", F.nullif(F.col("doc_id") % 3, F.lit(2)).alias("label"))


def make_benchmark(docs):
    return table(
        docs.sparkSession,
        "item_id long, text string",
        [(1, None), (None, ""), (2, "x")],
    )


def make_language_model(docs):
    return language.train_language_model(
        docs.withColumn("lang", F.left("text", F.lit(1))), steps=2
    )


# Operators that add columns, as (operator, added columns).
ANNOTATORS = {
    "licenses": (licenses.scan_licenses, ["sentence_ids", "licenses"]),
    "language": (
        lambda df: language.identify_language(df, make_language_model(df)),
        ["lang_pred", "score"],
    ),
    "spans": (
        lambda df: language.detect_language_spans(df, make_language_model(df)),
        ["spans"],
    ),
    "quality": (
        lambda df: quality.score_quality(
            df, quality.train_quality_model(df, make_labels(df), steps=3)
        ),
        ["score", "focus_start", "focus_weight"],
    ),
    "toxicity": (
        lambda df: toxicity.score_toxicity(
            df, toxicity.train_toxicity_model(df, make_labels(df))
        ),
        ["score"],
    ),
    "schedule": (
        lambda df: mixing.schedule_documents(
            df, mixing.compute_temperature_weights(df)
        ),
        ["target_weight", "source_rank", "release", "deadline", "slot", "in_mixture"],
    ),
    "leaks": (
        lambda df: decontamination.find_leaks(df, make_benchmark(df)),
        ["contaminated", "leaks"],
    ),
    "lines": (boilerplate.drop_site_lines, ["host", "n_lines", "n_dropped"]),
}

# Operators that filter rows, as (operator, expected row count for the edge-case documents).
FILTERS = {
    "language": (
        lambda df: language.filter_by_language(df, language.train_language_model(df)),
        7,
    ),
    "copies": (simhash.drop_near_duplicates, 9),
    "leaks": (lambda df: decontamination.drop_leaks(df, make_benchmark(df)), 13),
    "mixture": (lambda df: mixing.build_mixture(df, {"s": 1, None: 1}), 11),
}


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(
        make_edge_case_documents(spark).withColumn("url", F.lit("http://site.example/"))
    )


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_unchanged_rows(docs, name):
    operator, expected_count = FILTERS[name]
    result_df = operator(docs)
    assert result_df.dtypes == docs.dtypes
    rows = collect_rows(result_df)
    assert len(rows) == expected_count and set(rows) <= set(collect_rows(docs))


@pytest.mark.parametrize(
    "operator",
    [operator for operator, _ in (*ANNOTATORS.values(), *FILTERS.values())],
    ids=[*ANNOTATORS, *(f"{name}-filter" for name in FILTERS)],
)
def test_empty_input_returns_no_rows(docs, operator):
    assert collect_rows(operator(docs.where("doc_id < 0"))) == []


@pytest.mark.parametrize(
    "name", ["licenses", "language", "quality", "toxicity", "leaks", "lines"]
)
def test_handles_invalid_utf8(docs, name):
    # These synthetic bytes are deliberately invalid UTF-8.
    malformed_df = docs.where("doc_id < 2").withColumn(
        "text", F.lit(b"ab \xff\xfe c").cast("string")
    )
    operator, added_columns = ANNOTATORS[name]
    assert len(collect_rows(operator(malformed_df), *added_columns)) == 2


@pytest.mark.parametrize("name", ["licenses", "schedule", "lines"])
def test_native_operators_use_no_python_udfs_or_cross_joins(docs, name):
    plan = get_physical_plan(ANNOTATORS[name][0](docs))
    assert not any(
        node in plan for node in ("Python", "InArrow", "Pandas", "Cartesian", "Loop")
    )
