"""Language identification with a byte-level bidirectional gated recurrent unit (GRU) network.

Texts are split into windows of `WINDOW_BYTES` bytes, which the network processes in batches in both
directions. The two hidden states at a byte give that byte's language probabilities, which are then
averaged over the document. Inference is a single pass over the table with no shuffle.
"""

from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmeter.llm.columns import draw, pack_rows, unpack_rows, expand_struct
from callmeter.llm.text_arrays import apply_text_udf, to_utf8_bytes
from callmeter.llm.training import optimise_with_adam, sample_per_class

UNDETERMINED = "und"
WINDOW_BYTES = 64

# This byte never occurs in UTF-8, so it is safe for padding a text's last window.
_PAD = 0xFF
_WINDOWS_PER_DOCUMENT = 8
_WINDOWS_PER_STEP = 48
_WINDOWS_PER_BATCH = 512


class Network(NamedTuple):
    """GRU weights. Gates are ordered reset, update, candidate; the forward direction is first."""

    inputs: np.ndarray  # gate, direction * 256 + byte, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, language, unit
    bias: np.ndarray  # language, 1


class LanguageModel(NamedTuple):
    """A trained network and the language label of each of its outputs."""

    languages: list[str]
    network: Network


def train_language_model(
    documents: DataFrame,
    per_language: int = 1000,
    units: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` using backpropagation through time.

    Samples about `per_language` documents per language and eight windows at random offsets in each,
    or half a kilobyte per document. Rows with a null `lang` or no letters are ignored. A model
    trained on no rows has no languages and always predicts `und`.
    """
    num_offsets = F.greatest(F.octet_length("text") - WINDOW_BYTES, F.lit(0)) + 1
    windows = F.transform(
        F.sequence(F.lit(1), F.lit(_WINDOWS_PER_DOCUMENT)),
        lambda n: F.substring(
            to_utf8_bytes(),
            (draw("doc_id", n) * num_offsets).cast("int") + 1,
            WINDOW_BYTES,
        ),
    )
    labelled_df = documents.filter(F.col("lang").isNotNull()).select(
        "doc_id",
        F.col("lang").alias("label"),
        F.when(_has_letter(), windows).alias("windows"),
    )
    sample = [
        row
        for row in sample_per_class(labelled_df, per_language).collect()
        if row.windows
    ]
    languages = sorted({row.label for row in sample})
    rng = np.random.default_rng(seed)
    network = init_network(max(len(languages), 1), units, rng)
    if len(languages) > 1:
        byte_ids, _ = _split_into_windows(
            [bytes(window) for row in sample for window in row.windows]
        )
        targets = np.repeat(
            [languages.index(row.label) for row in sample], _WINDOWS_PER_DOCUMENT
        )
        # Oversample rare languages, but not so much that one mislabelled row outweighs a language.
        sample_weights = np.bincount(targets)[targets] ** -0.5
        batches = rng.choice(
            len(targets),
            (steps, _WINDOWS_PER_STEP),
            p=sample_weights / sample_weights.sum(),
        )
        batch_gradients = (
            gradients(network, byte_ids[batch], targets[batch]) for batch in batches
        )
        optimise_with_adam(network, lambda: next(batch_gradients), steps, rate=0.03)
    return LanguageModel(languages, network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole `text`, and its probability `score`.

    Texts that are null, empty or have no letters get `und` and 0. Ties go to the language that
    sorts first. Rows are labelled independently, so duplicates are kept. Empty input is supported.
    Output columns overwrite existing columns of the same name; all other columns pass through.
    """

    def predict_language(texts: list[bytes]) -> tuple[list[str | None], np.ndarray]:
        probabilities = _predict_text_probabilities(model.network, texts)
        languages = model.languages or [None]
        return [languages[i] for i in probabilities.argmax(axis=1)], probabilities.max(
            axis=1
        ).clip(0, 1)

    prediction = apply_text_udf(
        predict_language, {"lang": pa.string(), "score": pa.float64()}
    )
    is_identified = F.col("has_letter") & F.col("guess.lang").isNotNull()
    return unpack_rows(
        pack_rows(documents, guess=prediction, has_letter=_has_letter()),
        lang_pred=F.when(is_identified, F.col("guess.lang")).otherwise(UNDETERMINED),
        score=F.when(is_identified, F.col("guess.score")).otherwise(0.0),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in `wanted` (default: all of the model's languages).

    Rows are returned unchanged, and `min_score` is inclusive. Texts that are null, empty or have no
    letters are dropped, and duplicates are kept or dropped together. Extra columns may have any
    name. Empty input is supported.
    """
    predictions_df = identify_language(pack_rows(documents, text=F.col("text")), model)
    is_wanted = F.col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    return predictions_df.filter(is_wanted & (F.col("score") >= min_score)).select(
        "row.*"
    )


def detect_language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `spans`: zero-based byte ranges [`start`, `stop`) with the same predicted language.

    Span boundaries mark where a text changes language. Null and empty texts have no spans.
    """
    languages = model.languages or [UNDETERMINED]

    def predict_spans(texts: list[bytes]) -> list[list]:
        byte_ids, offsets = _split_into_windows(texts)
        labels = np.zeros(byte_ids.shape, np.int16)
        for batch_slice, probabilities in _predict_batches(model.network, byte_ids):
            labels[batch_slice] = probabilities.argmax(axis=1).T
        spans = []
        for text, offset in zip(texts, offsets):
            text_labels = labels[offset:].reshape(-1)[: len(text)]
            starts = np.flatnonzero(np.diff(text_labels, prepend=-1)).tolist()
            spans.append(
                [
                    (a, b, languages[text_labels[a]])
                    for a, b in zip(starts, [*starts[1:], len(text)])
                ]
            )
        return [spans]

    span_type = pa.struct(
        [("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())]
    )
    return expand_struct(
        documents, apply_text_udf(predict_spans, {"spans": pa.list_(span_type)})
    )


def init_network(num_languages: int, units: int, rng: np.random.Generator) -> Network:
    """Initialise random weights, with padding saturating the update gate to preserve the state."""
    inputs = rng.normal(0, 0.2, (3, 2 * 256, units))
    inputs[1] += np.linspace(-1, 1.5, units)
    inputs[1, _PAD::256] = 30
    recurrent = rng.normal(0, 0.5 / units**0.5, (3, 2, units, units))
    outputs = rng.normal(0, 1 / units**0.5, (2, num_languages, units))
    weights = (inputs, recurrent, outputs, np.zeros((num_languages, 1)))
    return Network(*(array.astype(np.float32) for array in weights))


def predict_position_probabilities(
    network: Network, byte_ids: np.ndarray, activations: list | None = None
) -> np.ndarray:
    """Return probabilities of shape (position, language, window), with zeros at padded positions.

    If `activations` is given, append each time step's intermediate values for backpropagation.
    """
    dtype, (_, num_languages, units) = network.outputs.dtype, network.outputs.shape
    state = np.zeros((2, len(byte_ids), units), dtype)
    direction_logits = np.empty(
        (byte_ids.shape[1], 2, num_languages, len(byte_ids)), dtype
    )
    for input_indices, step_logits in zip(
        _bidirectional_input_indices(byte_ids), direction_logits
    ):
        gates = network.inputs.take(input_indices, axis=1)
        hidden_proj = state @ network.recurrent
        sigmoid_gates, (reset, update, candidate) = gates[:2], gates
        # (1 + tanh x) / 2 equals sigmoid(2x) and is much faster than an exp-based sigmoid.
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state = state
        state = candidate + update * (state - candidate)
        np.matmul(network.outputs, state.mT, out=step_logits)
        if activations is not None:
            activations.append((prev_state, gates, hidden_proj[2], state))
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * ((byte_ids.T != _PAD) / exp_logits.sum(axis=1))[:, None]


def gradients(network: Network, byte_ids: np.ndarray, targets: np.ndarray) -> Network:
    """Compute the gradient of the mean cross-entropy over all non-padding bytes in a batch."""
    activations, mask = [], byte_ids.T != _PAD
    d_logits = predict_position_probabilities(network, byte_ids, activations)
    d_logits[:, targets, np.arange(len(targets))] -= mask
    d_logits /= max(int(mask.sum()), 1)
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

    d_recurrent = np.zeros_like(network.recurrent)
    d_outputs = np.zeros_like(network.outputs)
    d_state = 0
    d_gates = np.empty((3, len(activations), *activations[0][0].shape), d_logits.dtype)
    for step in reversed(range(len(activations))):
        prev_state, (reset, update, candidate), hidden_proj, state = activations[step]
        d_outputs += d_direction_logits[step] @ state
        d_state = d_state + d_direction_logits[step].mT @ network.outputs
        d_new = d_state * (1 - update)
        d_candidate = d_new * (1 - candidate * candidate)
        d_reset = 2 * d_candidate * hidden_proj * reset * (1 - reset)
        d_update = 2 * d_new * (prev_state - candidate) * update
        d_gates[:, step] = d_hidden_proj = np.array([d_reset, d_update, d_candidate])
        d_hidden_proj[2] *= reset
        d_recurrent += prev_state.mT @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ network.recurrent.mT).sum(axis=0)

    units = network.inputs.shape[2]
    flat_indices = (
        _bidirectional_input_indices(byte_ids)[..., None] * units + np.arange(units)
    ).ravel()
    d_inputs = np.array(
        [
            np.bincount(flat_indices, d_gate.ravel(), 2 * 256 * units)
            for d_gate in d_gates
        ]
    )
    d_bias = d_logits.sum(axis=(0, 2))[:, None]
    return Network(
        d_inputs.reshape(network.inputs.shape), d_recurrent, d_outputs, d_bias
    )


def _has_letter():
    return F.col("text").rlike(r"\p{L}")


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded rows of `WINDOW_BYTES` bytes (one or more per text) and each text's row offset."""
    counts = np.array([max(1, -(-len(text) // WINDOW_BYTES)) for text in texts])
    padded = b"".join(
        text.ljust(n * WINDOW_BYTES, bytes([_PAD])) for text, n in zip(texts, counts)
    )
    return (
        np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES),
        np.cumsum(counts) - counts,
    )


def _bidirectional_input_indices(byte_ids: np.ndarray) -> np.ndarray:
    """Return lookup indices into `Network.inputs`, with shape (time step, direction, window)."""
    forward_ids = byte_ids.T.astype(np.intp, order="C")
    return np.stack([forward_ids, forward_ids[::-1] + 256], axis=1)


def _predict_batches(
    network: Network, byte_ids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(byte_ids), _WINDOWS_PER_BATCH):
        batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
        yield batch_slice, predict_position_probabilities(
            network, byte_ids[batch_slice]
        )


def _predict_text_probabilities(network: Network, texts: list[bytes]) -> np.ndarray:
    byte_ids, offsets = _split_into_windows(texts)
    window_sums = np.concatenate(
        [probs.sum(axis=0).T for _, probs in _predict_batches(network, byte_ids)]
    )
    totals = np.add.reduceat(window_sums, offsets, dtype=np.float64)
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
