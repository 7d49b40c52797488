"""Quality scoring with attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. A small network encodes every
passage, gated attention assigns each one a weight, and the weighted mean of the encodings is
scored. The model therefore learns which passages are predictive from document-level labels alone.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmeter.llm.columns import draw, expand_struct
from callmeter.llm.text_arrays import (
    to_code_points,
    hash_uint64,
    find_segment_indices,
    apply_text_udf,
    hash_words,
)
from callmeter.llm.training import (
    collect_examples,
    optimise_with_adam,
    sample_labelled_texts,
    prior_log_odds,
    sigmoid,
)

PASSAGE_CHARS = 512

# One bin per ASCII character; non-ASCII characters share the remaining 32.
_CHARACTER_BINS = 128 + 32
_FEATURES = _CHARACTER_BINS + 4
_BAGS_PER_STEP = 64
_WEIGHT_DECAY = 1e-4


class QualityModel(NamedTuple):
    """The weights of the passage encoder, the gated attention and the document scorer."""

    encoder: np.ndarray  # shape: (features, hidden units)
    encoder_bias: np.ndarray
    content: np.ndarray  # shape: (hidden units, attention units)
    gate: np.ndarray  # shape: (hidden units, attention units)
    attention: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray


class PassageBags(NamedTuple):
    """Passage features for a batch of documents, in order, and the passage count per document."""

    features: np.ndarray
    sizes: np.ndarray


class BagScores(NamedTuple):
    """Forward pass outputs: bag scores, passage attention weights and intermediate activations."""

    scores: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    per_class: int = 2000,
    passages_per_class: int = 128_000,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier on `labels` (`doc_id`, `label`) with class-balanced sampling.

    Samples about `per_class` documents per label and extracts features for all their passages on
    the executors. No more documents are added to a class once it has `passages_per_class` passages
    (328 bytes each). With no labels every score is 0.5, and with a single class every score is
    close to that class's label.
    """

    def encode_bags(texts: list[bytes]) -> list[list[bytes]]:
        bags, _ = extract_passage_features(texts)
        features_per_text = np.split(
            bags.features.astype(np.float16), np.cumsum(bags.sizes)[:-1]
        )
        return [[bag.tobytes() for bag in features_per_text]]

    bag = apply_text_udf(encode_bags, {"bag": pa.binary()})["bag"].alias("bag")
    encoded = (
        sample_labelled_texts(documents, labels, per_class)
        .select("doc_id", "label", bag)
        .distinct()
    )
    n_passages = F.length("bag") / (_FEATURES * np.dtype(np.float16).itemsize)
    label_window = Window.partitionBy("label").orderBy(draw("doc_id"), "doc_id", "bag")
    with_running_total = encoded.withColumn(
        "earlier", F.sum(n_passages).over(label_window) - n_passages
    )
    capped = with_running_total.filter(F.col("earlier") < passages_per_class).drop(
        "earlier"
    )
    sample = collect_examples(capped, per_class)
    targets = np.array([row.label for row in sample], np.intp)
    rng = np.random.default_rng(seed)
    model = init_model(rng)
    if len(set(targets)) < 2:
        model.scorer[:], model.scorer_bias[:] = 0, prior_log_odds(targets)
        return model

    bag_features = [
        np.frombuffer(row.bag, np.float16).reshape(-1, _FEATURES) for row in sample
    ]
    sampling_probs = 0.5 / np.bincount(targets)[targets]
    batches = iter(rng.choice(len(targets), (steps, _BAGS_PER_STEP), p=sampling_probs))

    def next_gradients() -> list[np.ndarray]:
        batch = next(batches)
        features = [bag_features[index] for index in batch]
        bags = PassageBags(
            np.concatenate(features, dtype=np.float32),
            np.array(list(map(len, features))),
        )
        grads = gradients(model, bags, targets[batch])
        return [grad + _WEIGHT_DECAY * param for grad, param in zip(grads, model)]

    optimise_with_adam(model, next_gradients, steps, rate=0.01)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1, and locate the passage with the highest attention weight.

    `focus_start` is that passage's zero-based character offset and `focus_weight` is its weight;
    ties go to the first passage. Long texts are not truncated. A null or empty text is treated as
    one empty passage. Rows are scored independently, so duplicates are preserved and empty input
    is supported. The results replace columns of the same names, and all other columns pass through.
    """

    def score_texts(texts: list[bytes]) -> tuple[np.ndarray, ...]:
        bags, offsets = extract_passage_features(texts)
        scored = score_bags(model, bags)
        weight_order = np.lexsort(
            (-scored.weights, np.repeat(np.arange(len(texts)), bags.sizes))
        )
        top_passages = weight_order[_start_offsets(bags.sizes)]
        return scored.scores, offsets[top_passages], scored.weights[top_passages]

    fields = {
        "score": pa.float64(),
        "focus_start": pa.int64(),
        "focus_weight": pa.float64(),
    }
    return expand_struct(documents, apply_text_udf(score_texts, fields))


def extract_passage_features(texts: Sequence[bytes]) -> tuple[PassageBags, np.ndarray]:
    """Split each text evenly into passages, and return their features and offsets within the text.

    The features are character frequencies, length, word density, the fraction of words repeated
    within the passage, and the fraction of word trigrams repeated within the text.
    """
    code_points, bounds = to_code_points(
        [text.decode(errors="replace") for text in texts]
    )
    lengths = np.diff(bounds)
    sizes = -(-lengths // PASSAGE_CHARS)
    text_ids = np.repeat(np.arange(len(texts)), sizes)
    n_passages = len(text_ids)
    offsets = (
        (np.arange(n_passages) - _start_offsets(sizes)[text_ids])
        * lengths[text_ids]
        // sizes[text_ids]
    )
    passage_bounds = np.append(bounds[text_ids] + offsets, len(code_points))
    passage_lengths = np.diff(passage_bounds)

    bins = np.where(code_points < 128, code_points, 128 + (code_points & 31))
    flat_bins = (
        np.repeat(np.arange(n_passages) * _CHARACTER_BINS, passage_lengths) + bins
    )
    histogram = np.bincount(flat_bins, minlength=n_passages * _CHARACTER_BINS).reshape(
        n_passages, -1
    )

    word_hashes, word_starts = hash_words(code_points)
    passage_ids = find_segment_indices(passage_bounds, word_starts)
    word_text_ids = text_ids[passage_ids].astype(np.uint64)
    trigrams = (
        hash_uint64(hash_uint64(word_hashes[:-2]) + word_hashes[1:-1])
        + word_hashes[2:]
        + word_text_ids[2:]
    )
    in_same_text = word_text_ids[:-2] == word_text_ids[2:]
    n_words = np.bincount(passage_ids, minlength=n_passages)
    repeat_counts = (
        np.bincount(
            passage_ids,
            _is_repeated(word_hashes + passage_ids.astype(np.uint64)),
            n_passages,
        ),
        np.bincount(
            passage_ids[2:][in_same_text],
            _is_repeated(trigrams[in_same_text]),
            n_passages,
        ),
    )
    features = np.column_stack(
        [
            np.sqrt(histogram / passage_lengths[:, None]),
            np.log(passage_lengths) / np.log(PASSAGE_CHARS),
            2 * n_words / passage_lengths,
            *(counts / np.maximum(n_words, 1) for counts in repeat_counts),
        ]
    )
    return PassageBags(features.astype(np.float32), sizes), np.maximum(offsets - 1, 0)


def init_model(
    rng: np.random.Generator, hidden_dim: int = 32, attn_dim: int = 16
) -> QualityModel:
    """Initialise a model with random weights."""
    shapes = (
        (_FEATURES, hidden_dim),
        (hidden_dim,),
        (hidden_dim, attn_dim),
        (hidden_dim, attn_dim),
        (attn_dim,),
        (hidden_dim,),
        (1,),
    )
    return QualityModel(
        *(rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes)
    )


def score_bags(model: QualityModel, bags: PassageBags) -> BagScores:
    """Encode the passages, apply attention pooling and score each bag."""
    bag_starts = _start_offsets(bags.sizes)
    encoded = np.tanh(bags.features @ model.encoder + model.encoder_bias)
    content = np.tanh(encoded @ model.content)
    gate = sigmoid(encoded @ model.gate)
    logits = (content * gate) @ model.attention
    exp_logits = np.exp(
        logits - np.repeat(np.maximum.reduceat(logits, bag_starts), bags.sizes)
    )
    weights = exp_logits / np.repeat(
        np.add.reduceat(exp_logits, bag_starts), bags.sizes
    )
    pooled = np.add.reduceat(weights[:, None] * encoded, bag_starts)
    scores = sigmoid((pooled @ model.scorer + model.scorer_bias).astype(np.float64))
    return BagScores(scores, weights, pooled, encoded, content, gate)


def gradients(
    model: QualityModel, bags: PassageBags, targets: np.ndarray
) -> QualityModel:
    """Compute the gradients of the mean cross-entropy loss over a batch of bags."""
    scores, weights, pooled, encoded, content, gate = score_bags(model, bags)
    errors = ((scores - targets) / len(targets)).astype(encoded.dtype)
    weighted_errors = np.repeat(errors, bags.sizes) * weights
    d_logits = weighted_errors * (
        (encoded - np.repeat(pooled, bags.sizes, axis=0)) @ model.scorer
    )
    d_product = np.outer(d_logits, model.attention)
    d_content = d_product * gate * (1 - content * content)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        np.outer(weighted_errors, model.scorer)
        + d_content @ model.content.T
        + d_gate @ model.gate.T
    )
    d_encoded *= 1 - encoded * encoded
    return QualityModel(
        encoder=bags.features.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=d_logits @ (content * gate),
        scorer=errors @ pooled,
        scorer_bias=errors.sum(keepdims=True),
    )


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _is_repeated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
