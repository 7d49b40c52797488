"""Tests for the language, quality and toxicity classifiers: gradients, held-out accuracy and sampling."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callmeter.llm import language, quality, queries, toxicity
from callmeter.llm.training import sample_labelled_texts
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    get_physical_plan,
    generate_random_text,
    read_input_rows,
    table,
)

LABEL_SCHEMA = "doc_id long, label int"


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def assert_gradients_match_finite_differences(model, gradients, loss_fn):
    rng = np.random.default_rng(1)
    for weights, gradient in zip(model, gradients, strict=True):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus = loss_fn()
        weights -= 2 * perturbation
        loss_minus = loss_fn()
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = language.Network(
        *(a.astype(float) for a in language.init_network(3, 5, rng))
    )
    symbols = rng.integers(97, 103, (4, 9)).astype(np.uint8)
    targets = np.array([0, 2, 1, 2])
    symbols[1, 4:] = 0xFF

    def compute_loss() -> float:
        target_probs = language.predict_position_probabilities(network, symbols)[
            :, targets, np.arange(4)
        ]
        return -np.log(target_probs[symbols.T != 0xFF]).mean()

    assert_gradients_match_finite_differences(
        network, language.gradients(network, symbols, targets), compute_loss
    )


def test_prediction_uses_bidirectional_context_and_ignores_padding():
    network = language.init_network(3, 8, np.random.default_rng(0))
    windows = np.frombuffer(b"abc\xff\xffxbc\xff\xffabx\xff\xff", np.uint8).reshape(
        3, 5
    )
    baseline, left_changed, right_changed = language.predict_position_probabilities(
        network, windows
    )[1].T
    assert not np.allclose(baseline, left_changed) and not np.allclose(
        baseline, right_changed
    )
    assert np.allclose(
        baseline,
        language.predict_position_probabilities(network, windows[:1, :3])[1, :, 0],
    )


@pytest.fixture(scope="module")
def mirror_model(spark):
    """Train on two synthetic languages with opposite letter order, plus one mislabelled row."""
    rows = [
        (n, ("abc", "cba")[n % 2] * (5 + n % 41), ("up", "down")[n % 2])
        for n in range(2000)
    ]
    rows.append((-1, "abc" * 30, "typo"))
    return language.train_language_model(table(spark, DOCUMENT_SCHEMA, rows), steps=80)


def test_language_id_uses_full_text_and_is_undetermined_without_letters(
    spark, mirror_model
):
    texts = ["abc" * 4000 + "cba" * 9000, "abc" * 9, None, "", "12 ?"]
    predictions_df = language.identify_language(documents(spark, texts), mirror_model)
    predictions, scores = zip(*collect_rows(predictions_df, "lang_pred", "score"))
    assert predictions == ("down", "up", "und", "und", "und")
    assert scores == pytest.approx((9 / 13, 1, 0, 0, 0), abs=0.05)
    assert get_physical_plan(predictions_df).count("ArrowEvalPython") == 1


def test_spans_mark_language_boundaries(spark, mirror_model):
    spans_df = language.detect_language_spans(
        documents(spark, ["abc" * 64 + "cba" * 30, None]), mirror_model
    )
    assert collect_rows(spans_df, "spans") == [
        (
            [
                {"start": 0, "stop": 192, "lang": "up"},
                {"start": 192, "stop": 282, "lang": "down"},
            ],
        ),
        ([],),
    ]


def test_drops_unwanted_and_mixed_languages_in_one_pass(spark, mirror_model):
    docs = documents(spark, ["abc" * 50, "cba" * 50, "abc" * 60 + "cba" * 40, "123"])
    filtered_df = language.filter_by_language(
        docs, mirror_model, wanted=["up"], min_score=0.8
    )
    assert collect_rows(filtered_df, "doc_id") == [(0,)]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_language_is_undetermined_without_training_examples(spark):
    docs = documents(spark, ["some words"])
    predictions_df = language.identify_language(
        docs, language.train_language_model(docs)
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_language_accuracy(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(data_dir, "documents")
    }
    rows = collect_rows(queries.language_id(spark, data_dir))
    assert {row[:2] for row in rows} == {
        (doc_id, assign_fold(doc_id, 3) == 1) for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        > 0.98
    )


def test_attention_gradients_match_finite_differences():
    model = quality.init_model(np.random.default_rng(0))
    model = quality.QualityModel(*(weights.astype(float) for weights in model))
    bags, _ = quality.extract_passage_features(
        [(generate_random_text(1, 200) + "!!" * 400).encode(), b"", b"AB " * 500]
    )
    targets = np.array([1, 0, 0])

    def compute_loss() -> float:
        scores = quality.score_bags(model, bags).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    assert_gradients_match_finite_differences(
        model, quality.gradients(model, bags, targets), compute_loss
    )


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = [
        b"one two three one two three",
        b"",
        b"one two three",
        generate_random_text(1, 400).encode(),
    ]
    unbatched_features = np.concatenate(
        [quality.extract_passage_features([text])[0].features for text in texts]
    )
    assert np.array_equal(
        quality.extract_passage_features(texts)[0].features, unbatched_features
    )


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    noise = " $$$ ###" * 80
    texts = [
        generate_random_text(n, 100 + 9 * n)
        + noise * (n % 2)
        + generate_random_text(-n, 900 - 9 * n)
        for n in range(100)
    ]
    docs = documents(spark, texts)
    labels = table(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(80)])
    scored_df = quality.score_quality(
        docs, quality.train_quality_model(docs, labels, steps=300)
    )
    for text, score, start in collect_rows(
        scored_df.filter("doc_id >= 80"), "text", "score", "focus_start"
    ):
        assert (score < 0.3) == (noise in text)
        assert noise not in text or "$$$" in text[start : start + quality.PASSAGE_CHARS]


def test_training_caps_total_passages_without_truncating_bags(spark, monkeypatch):
    texts = [f"{'word ' * 20_000}{'!' * number}" for number in range(8)]
    docs = documents(spark, texts)
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(8)])
    original_gradients = quality.gradients
    bag_sizes = {}

    def gradients_spy(model, bags, targets):
        for bag in np.split(bags.features, np.cumsum(bags.sizes)[:-1]):
            bag_sizes[bag.tobytes()] = len(bag)
        return original_gradients(model, bags, targets)

    monkeypatch.setattr(quality, "gradients", gradients_spy)
    for options, expected_bag_count in (({}, 8), ({"passages_per_class": 300}, 4)):
        bag_sizes.clear()
        quality.train_quality_model(docs, labels, steps=2, **options)
        assert list(bag_sizes.values()) == [196] * expected_bag_count


def test_detects_toxic_term_regardless_of_position_case_or_unicode_form(spark):
    # "zyxxo" is a synthetic toxic term.
    texts = [
        generate_random_text(n, 60)
        + " zyxxo" * (n % 2)
        + " "
        + generate_random_text(-n, 20)
        for n in range(200)
    ]
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(200)])
    model = toxicity.train_toxicity_model(documents(spark, texts), labels)
    assert model.ratios.max() == pytest.approx(math.log(100.5 / 0.5))

    long_text = generate_random_text("long", 20_000)
    cases = {
        "ZYXXO " + generate_random_text("a", 70): True,
        generate_random_text("b", 70) + "\nｚｙｘｘｏ": True,
        long_text + " zyxxo" * 300: True,
        long_text: False,
        generate_random_text("c", 70): False,
        "zyx": False,
        "xo": False,
        None: False,
    }
    scored_df = toxicity.score_toxicity(documents(spark, cases), model)
    assert {
        text: score >= 0.7 for text, score in collect_rows(scored_df, "text", "score")
    } == cases


def test_detects_single_toxic_passage_anywhere_in_long_text(spark):
    # "zyxxo" is a synthetic toxic term.
    texts = [
        generate_random_text(n, 60)
        + " zyxxo" * (n % 2)
        + " "
        + generate_random_text(-n, 20)
        for n in range(200)
    ]
    labels = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(200)])
    model = toxicity.train_toxicity_model(documents(spark, texts), labels)

    clean_text = generate_random_text("long", 20_000)
    toxic_texts = [
        f"{clean_text[:offset]} zyxxo {clean_text[offset:]}"
        for offset in (0, 996, 50_496, len(clean_text))
    ]
    scored_df = toxicity.score_toxicity(
        documents(spark, [clean_text, *toxic_texts]), model
    )
    assert_same_rows(
        scored_df.filter("score >= 0.7").select("doc_id"), [(1,), (2,), (3,), (4,)]
    )


@pytest.mark.parametrize(
    ("train", "score"),
    [
        (quality.train_quality_model, quality.score_quality),
        (toxicity.train_toxicity_model, toxicity.score_toxicity),
    ],
)
@pytest.mark.parametrize(
    ("seen", "expected"), [([], 0.5), ([0, 0], 0.1), ([1, 1], 0.9)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, train, score, seen, expected
):
    docs = documents(spark, ["some words", None])
    scored_df = score(docs, train(docs, table(spark, LABEL_SCHEMA, enumerate(seen))))
    assert [value for (value,) in collect_rows(scored_df, "score")] == pytest.approx(
        [expected] * 2
    )


@pytest.mark.parametrize(
    ("query", "label", "held_fold", "threshold", "least_f1"),
    [
        (queries.quality_scores, "quality", (0, 5), 0.3, 0.99),
        (queries.toxicity_scores, "toxic", (1, 3), 0.7, 0.93),
    ],
)
def test_held_out_f1(spark, data_root, query, label, held_fold, threshold, least_f1):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in read_input_rows(data_dir, "labels")
    }
    rows = collect_rows(
        query(spark, data_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert len(rows) == len(read_input_rows(data_dir, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            assign_fold(doc_id, held_fold[1]) == held_fold[0],
            score >= threshold,
        )
    pairs = np.array(
        [
            (true_labels[id_], prediction)
            for id_, held_out, _, prediction in rows
            if held_out and id_ in true_labels
        ]
    )
    assert 2 * pairs.all(axis=1).sum() / pairs.sum() > least_f1


@pytest.mark.parametrize(
    "query", [queries.language_id, queries.quality_scores, queries.toxicity_scores]
)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, data_root, tmp_path, query
):
    data_dir = str(data_root / "sf0.001")
    docs = read_input_rows(data_dir, "documents")
    labels = read_input_rows(data_dir, "labels")
    for row in docs:
        row.update(
            source=None,
            lang="zz" if assign_fold(row["doc_id"], 3) == 1 else row["lang"],
        )
    for row in labels:
        row["quality"] ^= assign_fold(row["doc_id"], 5) == 0
        row["toxic"] ^= assign_fold(row["doc_id"], 3) == 1
    for name, rows in (("documents", docs), ("labels", labels)):
        pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / f"{name}.parquet")
    before, after = (
        collect_rows(query(spark, d), "doc_id", "score") for d in (data_dir, tmp_path)
    )
    assert dict(after) == pytest.approx(dict(before), abs=1e-5)


def test_sample_is_bounded_and_keeps_all_minority_class_rows(spark):
    docs = documents(spark, ["text"] * 3000)
    rows = [(n, int(n < 10)) for n in range(3000)] + [
        (0, 0),
        (None, 1),
        (20, None),
        (9999, 1),
    ]
    sample_df = sample_labelled_texts(
        docs, table(spark, LABEL_SCHEMA, rows), per_class=100
    )
    assert_same_rows(
        sample_df.filter("label = 1").select("doc_id"), [(n,) for n in range(10)]
    )
    assert 70 < sample_df.count() <= 200
