"""Shared classifier training utilities: bounded stratified sampling and gradient descent."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from callmeter.llm.columns import draw

MAX_CLASSES = 1000


def sample_per_class(df: DataFrame, per_class: int) -> DataFrame:
    """Sample about `per_class` rows per `label`, capped at `per_class` times the number of labels.

    Rows are selected by a hash of `doc_id`, so the sample does not depend on the storage layout.
    """
    class_counts = df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} different labels")
    if not class_counts:
        return df
    downsample_factors = F.create_map(
        *(F.lit(x) for label, n in class_counts for x in (label, n / per_class))
    )
    sample_key = draw("doc_id") * downsample_factors[F.col("label")]
    return (
        df.filter(sample_key < 1)
        .orderBy(sample_key, *df.columns)
        .limit(per_class * len(class_counts))
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a sample of the documents labelled 0 or 1.

    Other labels and null ids are ignored, and conflicting labels resolve to 1. At most
    `2 * per_class` ids are sampled first and then broadcast, so no text is shuffled.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(sample_per_class(valid_labels, per_class))
    return documents.select("doc_id", "text").join(sampled_labels, "doc_id")


def collect_examples(examples: DataFrame, per_class: int) -> list[Row]:
    """Collect distinct encoded rows in sorted order, at most `2 * per_class` even if ids repeat."""
    return examples.distinct().orderBy(*examples.columns).limit(2 * per_class).collect()


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of label 1, the fallback when no model can be fitted."""
    return float(np.log((labels.sum() + 0.25) / (len(labels) - labels.sum() + 0.25)))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def optimise_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam, decaying `rate` to zero over the second half."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = rate * min(1.0, 2 * (steps + 1 - step) / steps) * bias_correction
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, compute_gradients(), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
