"""Save and load trained classifiers so that later runs score new documents with the same model.

Each model is one small JSON file of numbers and names. Unlike a pickle, it runs no code when loaded.
"""

import json

import numpy as np
from pyspark.sql import SparkSession

from callmeter.llm.language import LanguageModel, Network
from callmeter.llm.quality import QualityModel
from callmeter.llm.toxicity import ToxicityModel
from callmeter.sources.files import Directory

Model = LanguageModel | QualityModel | ToxicityModel

_MODEL_FILENAME = "model.json"
_MODEL_CLASSES = {
    cls.__name__: cls for cls in (LanguageModel, Network, QualityModel, ToxicityModel)
}


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Write a model to a Spark-accessible directory, raising `FileExistsError` if it contains one."""
    directory = Directory(spark, model_dir)
    if directory.exists(_MODEL_FILENAME):
        raise FileExistsError(f"{directory.path} already holds a model")
    directory.write_text(_MODEL_FILENAME, json.dumps(_described(model)))


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model written by `save_model`. The round trip is bit-exact."""
    return json.loads(
        Directory(spark, model_dir).read_text(_MODEL_FILENAME), object_hook=_restored
    )


def _described(value: object) -> object:
    if isinstance(value, np.ndarray):
        return {"dtype": value.dtype.name, "values": value.tolist()}
    if isinstance(value, tuple):
        return {
            "kind": type(value).__name__,
            **dict(zip(value._fields, map(_described, value))),
        }
    return value


def _restored(fields: dict) -> object:
    if class_name := fields.pop("kind", None):
        return _MODEL_CLASSES[class_name](**fields)
    return np.array(fields["values"], fields["dtype"])
