"""Toxicity scores from character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012).

Spark computes the document frequency of each hashed n-gram in the toxic and clean classes. Each
feature is scaled by its log-count ratio, and a logistic regression is fitted on the scaled
features. A text is split into overlapping windows and takes the maximum window score, so clean
text around a toxic passage does not dilute it. The regression is fitted on each labelled text's
highest-scoring window, which calibrates that maximum. Scoring is a single scan with no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from callmeter.llm.columns import expand_struct
from callmeter.llm.text_arrays import (
    iter_text_blocks,
    to_code_points,
    normalise_text,
    apply_text_udf,
    to_utf8_bytes,
)
from callmeter.llm.training import (
    collect_examples,
    optimise_with_adam,
    sample_labelled_texts,
    prior_log_odds,
    sigmoid,
)
from callmeter.session import cached

NGRAM_LENGTHS = range(3, 7)
WINDOW_CHARS = 1000

_HASH_BITS = 22
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Windows overlap by half, so any passage of up to this many characters fits within one window.
_STRIDE = WINDOW_CHARS // 2
# Number of times to reselect the highest-scoring windows and refit the regression on them.
_REFITS = 2
_SMOOTHING = 0.5
# Intercept scaling: the bias is the weight of this constant, so it trains as fast as the others.
_CONSTANT = 10

# Sparse feature matrix as (text index, feature index, log-scaled count), sorted by text index.
_Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


class ToxicityModel(NamedTuple):
    """The hash buckets selected as features, with their log-count ratios and learned weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    per_class: int = 5000,
    features: int = 1024,
    penalty: float = 1e-3,
    steps: int = 300,
) -> ToxicityModel:
    """Train a toxicity classifier on `labels` (`doc_id`, `label`) with balanced class weights.

    Samples about `per_class` documents per label. The texts stay on the executors; only their
    counts of the `features` most discriminative n-grams are collected. With no labels every
    score is 0.5, and with a single class every score is close to that label.
    """
    # Rebalance so that the small sample is not spread over as many partitions as the corpus.
    with cached(
        sample_labelled_texts(documents, labels, per_class).hint("rebalance")
    ) as sample:
        class_counts = dict(sample.groupBy("label").count().collect())
        if len(class_counts) < 2:
            targets = np.repeat(list(class_counts), list(class_counts.values()))
            return ToxicityModel(
                np.zeros(0, int), np.zeros(0), np.zeros(0), prior_log_odds(targets)
            )
        bucket_stats = _compute_log_count_ratios(
            sample, class_counts[1], class_counts[0]
        )
        top_buckets = (
            bucket_stats.orderBy(F.desc("evidence"), "bucket").limit(features).collect()
        )
        buckets = np.array([row.bucket for row in top_buckets], np.int64)
        ratios = np.array([row.ratio for row in top_buckets])
        model = None
        for _ in range(1 + _REFITS):
            encoded = expand_struct(sample, _feature_vector(buckets, model)).drop(
                "text"
            )
            coefficients = _fit(
                collect_examples(encoded, per_class), ratios, penalty, steps
            )
            model = ToxicityModel(buckets, ratios, *coefficients)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` in [0, 1]: the case-insensitive maximum over all windows of `text`.

    A null or empty text has no n-grams and is scored from the bias alone. Rows are scored
    independently, so identical texts tie, duplicates are kept and empty input is supported.
    An existing `score` column is replaced, and all other columns pass through.
    """
    counter = _FeatureCounter(model.buckets)
    scaled_weights = model.weights * model.ratios

    def score(texts: list[bytes]) -> list[np.ndarray]:
        max_scores, _ = counter.worst_windows(texts, scaled_weights)
        return [sigmoid(max_scores + model.bias)]

    return expand_struct(documents, apply_text_udf(score, {"score": pa.float64()}))


class _FeatureCounter:
    """Counts n-grams in the selected buckets. The lookup table is built lazily on the executors."""

    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets
        self._feature_of = None

    def frequencies(self, texts: Sequence[bytes]) -> _Entries:
        """Return each text's average feature counts per window, log-scaled."""
        text_idx, _, feature_idx, lengths = self._hits(texts)
        text_idx, feature_idx, counts = self._counted(text_idx, feature_idx)
        return (
            text_idx,
            feature_idx,
            np.log1p(counts / np.maximum(lengths / WINDOW_CHARS, 1)[text_idx]),
        )

    def worst_windows(
        self, texts: Sequence[bytes], scaled_weights: np.ndarray
    ) -> tuple[np.ndarray, _Entries]:
        """Return the raw score and features of each text's most toxic window (first on ties)."""
        text_idx, positions, feature_idx, lengths = self._hits(texts)
        n_windows = np.maximum((lengths - 1) // _STRIDE, 1)
        window_offsets = np.cumsum(n_windows) - n_windows
        window_to_text = np.repeat(np.arange(len(texts)), n_windows)
        candidate_windows = positions // _STRIDE - np.arange(2)[:, None]
        candidate_idx, match_idx = np.nonzero(
            (candidate_windows >= 0) & (candidate_windows < n_windows[text_idx])
        )
        window_idx = (
            window_offsets[text_idx[match_idx]]
            + candidate_windows[candidate_idx, match_idx]
        )
        window_idx, feature_idx, counts = self._counted(
            window_idx, feature_idx[match_idx]
        )
        values = np.log1p(counts)
        scores = np.bincount(
            window_idx, values * scaled_weights[feature_idx], len(window_to_text)
        )
        top_windows = np.lexsort((-scores, window_to_text))[window_offsets]
        top_mask = window_idx == top_windows[window_to_text[window_idx]]
        return scores[top_windows], (
            window_to_text[window_idx[top_mask]],
            feature_idx[top_mask],
            values[top_mask],
        )

    def _hits(self, texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """Return each matched n-gram's text index, position and feature, plus the text lengths."""
        width = len(self._buckets) + 1
        if self._feature_of is None:
            self._feature_of = np.zeros(1 << _HASH_BITS, np.min_scalar_type(width))
            self._feature_of[self._buckets] = np.arange(1, width)
        ngrams, offsets = _hash_ngrams(texts)
        feature_ids = self._feature_of.take(ngrams).ravel()
        matches = np.flatnonzero(feature_ids)
        positions = matches % offsets[-1]
        text_idx = np.searchsorted(offsets, positions, side="right") - 1
        return (
            text_idx,
            positions - offsets[text_idx],
            feature_ids[matches] - 1,
            np.diff(offsets),
        )

    def _counted(
        self, group_idx: np.ndarray, feature_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        width = len(self._buckets) + 1
        pair_keys, counts = np.unique(
            group_idx * width + feature_idx, return_counts=True
        )
        return *np.divmod(pair_keys, width), counts


def _feature_vector(buckets: np.ndarray, model: ToxicityModel | None) -> Column:
    """Encode each text's highest-scoring window, or its per-window average if `model` is None."""
    counter = _FeatureCounter(buckets)

    def encode(texts: list[bytes]) -> list[list[bytes]]:
        if model is None:
            entries = counter.frequencies(texts)
        else:
            _, entries = counter.worst_windows(texts, model.weights * model.ratios)
        text_idx, feature_idx, values = entries
        split_points = np.searchsorted(text_idx, np.arange(1, len(texts)))
        arrays = feature_idx.astype(np.int32), values.astype(np.float32)
        return [
            [chunk.tobytes() for chunk in np.split(array, split_points)]
            for array in arrays
        ]

    return apply_text_udf(encode, {"features": pa.binary(), "values": pa.binary()})


def _hash_ngrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets indexed by n-gram length and start position, and the text offsets.

    Bucket 0 is never a feature. N-grams that would run past the end of a text are mapped to it.
    """
    code_points, offsets = to_code_points([normalise_text(text) for text in texts])
    padded = np.pad(np.maximum(code_points, ord(" ")), (0, NGRAM_LENGTHS.stop))
    hashes = np.zeros(len(code_points), np.uint32)
    ngrams = []
    for length in range(1, NGRAM_LENGTHS.stop):
        hashes = (hashes + padded[length - 1 :][: len(code_points)]) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            buckets = hashes >> (32 - _HASH_BITS)
            buckets[np.maximum(offsets[1:, None] - np.arange(1, length), 0)] = 0
            ngrams.append(buckets)
    return np.array(ngrams), offsets


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic documents that contain each bucket, within one partition."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for block_start, texts in iter_text_blocks(batch["text"]):
            ngrams, offsets = _hash_ngrams(texts)
            for label, doc_buckets in zip(
                labels[block_start:], np.split(ngrams, offsets[1:-1], axis=1)
            ):
                # With fancy indexing, `+=` increments a repeated bucket only once.
                counts[label][doc_buckets] += 1
    buckets = np.flatnonzero(counts[0, 1:] | counts[1, 1:]) + 1
    yield pa.record_batch([buckets, *counts[:, buckets]], ["bucket", "clean", "toxic"])


def _compute_log_count_ratios(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Compute each bucket's smoothed log-count `ratio` and chi-squared score (`evidence`)."""
    partial_counts = sample.select("label", to_utf8_bytes().alias("text")).mapInArrow(
        _count_document_frequencies, "bucket long, clean int, toxic int"
    )
    toxic_count = F.sum("toxic") + _SMOOTHING
    clean_count = F.sum("clean") + _SMOOTHING
    toxic_rate = toxic_count / (n_toxic + 2 * _SMOOTHING)
    clean_rate = clean_count / (n_clean + 2 * _SMOOTHING)
    ratio = F.log(toxic_rate / clean_rate)
    chi_squared = (toxic_rate - clean_rate) ** 2 / (toxic_count + clean_count)
    return partial_counts.groupBy("bucket").agg(
        ratio.alias("ratio"), chi_squared.alias("evidence")
    )


def _fit(
    examples: Sequence[Row], ratios: np.ndarray, penalty: float, steps: int
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression on the scaled features; return weights and bias."""
    targets = np.array([row.label for row in examples])
    feature_idx = np.frombuffer(
        b"".join(row.features for row in examples), np.int32
    ).astype(np.intp)
    values = (
        np.frombuffer(b"".join(row.values for row in examples), np.float32)
        * ratios[feature_idx]
    )
    example_idx = np.repeat(
        np.arange(len(targets)), [len(row.values) // 4 for row in examples]
    )
    sample_weights = 0.5 / np.bincount(targets)[targets]
    weights, bias = np.zeros(len(ratios)), np.zeros(1)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        logits = (
            np.bincount(example_idx, values * weights[feature_idx], len(targets))
            + _CONSTANT * bias
        )
        errors = (sigmoid(logits) - targets) * sample_weights
        weight_gradients = np.bincount(
            feature_idx, values * errors[example_idx], len(weights)
        )
        return weight_gradients + penalty * weights, errors.sum(keepdims=True)

    optimise_with_adam([weights, bias], compute_gradients, steps, rate=0.02)
    return weights, _CONSTANT * float(bias[0])
