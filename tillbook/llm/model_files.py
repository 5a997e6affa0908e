"""Saving a fitted classifier, so that later corpora can be scored without training again."""

import json
from dataclasses import fields
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tillbook.sources.files import Folder

Model = TypeVar("Model")


def save_model(spark: SparkSession, model, path: str) -> None:
    """Write a ``ToxicityModel`` or ``LanguageModel`` as JSON into a folder that has none yet."""

    def plain(array: np.ndarray) -> dict:
        return {
            "dtype": array.dtype.str,
            "shape": array.shape,
            "values": array.ravel().tolist(),
        }

    content = {field.name: getattr(model, field.name) for field in fields(model)}
    name = f"{type(model).__name__}.json"
    Folder(spark, path).create_text(name, json.dumps(content, default=plain))


def load_model(spark: SparkSession, kind: type[Model], path: str) -> Model:
    """The model of that kind which ``save_model`` wrote."""

    def restored(value):
        if isinstance(value, dict):
            return np.array(value["values"], value["dtype"]).reshape(value["shape"])
        return tuple(value) if isinstance(value, list) else value

    content = json.loads(Folder(spark, path).read_text(f"{kind.__name__}.json"))
    return kind(**{name: restored(value) for name, value in content.items()})
