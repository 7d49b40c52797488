"""Tests that classifiers produce the same scores after a save and load round trip."""

import pytest
from pyspark.sql import functions as F

from callmeter.llm import language, quality, toxicity
from callmeter.llm.model_files import load_model, save_model
from tests.compare import collect_rows
from tests.llm.samples import DOCUMENT_SCHEMA, generate_random_text, table

CLASSIFIERS = {
    "language": (
        lambda docs, _, steps: language.train_language_model(docs, steps=steps),
        language.identify_language,
    ),
    "quality": (quality.train_quality_model, quality.score_quality),
    "toxicity": (toxicity.train_toxicity_model, toxicity.score_toxicity),
}


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_save_model_preserves_scores_and_rejects_overwrite(spark, tmp_path, name):
    train, score = CLASSIFIERS[name]
    rows = [
        (n, generate_random_text(n, 30, alphabet), alphabet)
        for n, alphabet in enumerate(["abc", "xyz"] * 10)
    ]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    model = train(
        docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("label")), steps=5
    )
    save_model(spark, model, tmp_path)
    loaded_model = load_model(spark, tmp_path)
    assert type(loaded_model) is type(model)
    assert collect_rows(score(docs, loaded_model)) == collect_rows(score(docs, model))
    with pytest.raises(FileExistsError):
        save_model(spark, model, tmp_path)
