"""Predefined corpus queries: functions of `(spark, data_dir)` over a directory of input tables.

    documents   doc_id, text, lang, source, n_chars
    labels      doc_id, quality, toxic
    benchmark   item_id, text
    embeddings  vec_id, embedding
    pages       page_id, url, html

Rows marked `held_out` are excluded from training, so each classifier's accuracy can be evaluated
directly from its output.
"""

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmeter.llm import (
    boilerplate,
    decontamination,
    language,
    licenses,
    mixing,
    neighbours,
    quality,
    simhash,
    token_output,
    toxicity,
)
from callmeter.session import new_work_dir
from callmeter.sources.tables import table_path

log = logging.getLogger(__name__)

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table to the default parallelism if it has too few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the ids of the matching sentences."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "sentence_ids")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = language.train_language_model(documents.filter(~held_out))
    predictions = language.identify_language(ensure_parallelism(documents), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = _read_labels(spark, data_dir, "quality").filter(~held_out)
    model = quality.train_quality_model(documents, labels)
    return quality.score_quality(ensure_parallelism(documents), model).select(
        "doc_id",
        held_out,
        "score",
        _predicted_label(MIN_QUALITY),
        "focus_start",
        "focus_weight",
    )


def token_planes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids, ordered by `doc_id`, and summarise the written files."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return write_and_verify_tokens(documents, ["doc_id"], output, tokenizer_dir)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top `k` neighbours by inner product for each vector whose id is divisible by 20."""
    index = neighbours.build_index(read_corpus_table(spark, data_dir, "embeddings"))
    queries = index.entries.filter(F.col("vec_id") % 20 == 0)
    depth, recall = neighbours.calibrate(index, queries, k)
    log.info(
        "searching %d entries per query, for a measured recall of %.3f", depth, recall
    )
    return neighbours.search(index, queries, k, depth)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    labels = _read_labels(spark, data_dir, "toxic").filter(~held_out)
    model = toxicity.train_toxicity_model(documents, labels)
    scored = toxicity.score_toxicity(ensure_parallelism(documents), model)
    return scored.select("doc_id", held_out, "score", _predicted_label(MIN_TOXICITY))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a stream position, weighting sources by the root of their size."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mixing.schedule_documents(
        documents, mixing.compute_temperature_weights(documents)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and locate any leaked passages."""
    checked = decontamination.find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return checked.select("doc_id", "contaminated", "leaks")


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text and remove boilerplate lines repeated across its site."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", boilerplate.extract_visible_text("html").alias("text")
    )
    return boilerplate.drop_site_lines(texts)


def write_and_verify_tokens(
    documents: DataFrame,
    order: Sequence[Column | str],
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    spark = documents.sparkSession
    output_dir = output or new_work_dir(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    token_output.write_tokens(
        documents, output_dir, tokenizer_path, EOS_TOKEN_ID, order=order, by_word=True
    )
    log.info("token files are in %s", output_dir)
    tokens = token_output.read_tokens(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    assigned_fold = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
