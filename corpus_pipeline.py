"""Five-stage pipeline that converts raw documents into token files for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Its output is
materialized as Parquet and read back by the next stage, so losing an executor recomputes at most
part of one stage. Every stage except the last returns rows of `docs` unchanged, preserving extra
columns regardless of name. Texts are never truncated, and empty input produces empty output.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callmeter.llm import decontamination, language, mixing, simhash, token_output
from callmeter.llm.queries import (
    read_corpus_table,
    ensure_parallelism,
    write_and_verify_tokens,
)
from callmeter.session import discard, materialize
from callmeter.sources.files import Directory, new_write_id

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages labelled in the corpus.

    Texts that are null, empty or contain no letters are dropped. Rows are classified by text alone,
    so duplicate rows get the same result and nulls in other columns are allowed. If `lang` is null
    in every row, there are no known languages and the result is empty.
    """
    return language.filter_by_language(
        ensure_parallelism(docs), language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, ties are broken by row hash, and identical rows are deduplicated. Null and
    blank texts are treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text.

    Null and empty texts count as uncontaminated. Rows with null or duplicate ids are each checked
    on their own text, and uncontaminated duplicate rows are preserved.
    """
    return decontamination.drop_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to their target weights and interleave all sources.

    Every row counts as one document, including duplicates and rows with a null id or text. A null
    source is treated as a separate source. Ties between deadlines are broken by source sort order.
    """
    return mixing.build_mixture(docs, mixing.compute_temperature_weights(docs))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids in mixture order and return each document's location in the output.

    A null or empty text is encoded as just the end-of-document token. Duplicate rows and rows with
    a null id are all written. Columns other than `doc_id` and `text` are ignored.
    """
    return write_and_verify_tokens(docs, token_output.stored_order(), output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_output", write_token_files),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Run the stages on the `documents` table and log how many documents each one keeps.

    Token files are written to `output`, which defaults to a new directory under
    `spark.checkpoint.dir`. Each intermediate result is deleted once the next stage completes. If a
    `workspace` directory is given, results are retained there instead, and a rerun with the same
    workspace resumes after the last completed stage. Use a new workspace whenever the input changes.
    """
    *filter_stages, (_, write_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    intermediates = []
    for name, stage in filter_stages:
        if workspace:
            docs = _load_or_compute(
                spark, f"{workspace}/{name}", partial(stage, spark, docs, sf_dir)
            )
        else:
            docs = materialize(stage(spark, docs, sf_dir))
            discard(*intermediates)
            intermediates = [docs]
        if log.isEnabledFor(logging.INFO):
            log.info("%s kept %d documents", name, docs.count())
    token_index_df = write_stage(spark, docs, sf_dir, output)
    discard(*intermediates)
    return token_index_df


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the successful attempt in `folder`, first computing and writing one if none exists."""
    attempts_dir = Directory(spark, folder)
    completed_id = next(
        (
            name
            for name in attempts_dir.names()
            if attempts_dir.exists(f"{name}/_SUCCESS")
        ),
        "",
    )
    path = f"{attempts_dir.path}/{completed_id or new_write_id()}"
    if not completed_id:
        compute().write.parquet(path)
    return spark.read.parquet(path)
