"""Model persistence, so that a model trained once can be reused on later batches of documents.

A model is a Parquet table with one row per array, in NumPy's ``.npy`` format. Nothing is
pickled, so loading a model runs no code. Its size depends on its settings, not on the corpus.
"""

from dataclasses import fields
from io import BytesIO
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from cohortwise.errors import InvalidInputError
from cohortwise.llm.language import LanguageModel
from cohortwise.llm.quality import QualityModel
from cohortwise.llm.webpages.tree_model import TreeModel
from cohortwise.operators.frames import require_columns, create_small_dataframe
from cohortwise.sources.files import read_parquet, write_parquet

Model = TypeVar("Model", LanguageModel, QualityModel, TreeModel)

_SCHEMA = "kind string, field string, npy binary"


def _serialize(value: np.ndarray | tuple[str, ...] | float) -> bytes:
    buffer = BytesIO()
    np.save(
        buffer,
        np.array(value, str) if isinstance(value, tuple) else value,
        allow_pickle=False,
    )
    return buffer.getvalue()


def _deserialize(npy: bytes) -> np.ndarray | tuple[str, ...] | float:
    array = np.load(BytesIO(npy), allow_pickle=False)
    if array.dtype.kind == "U":
        return tuple(array.tolist())
    return array if array.ndim else array.item()


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a language, quality or extraction model, overwriting ``path``."""
    class_name = type(model).__name__
    rows = [
        (class_name, field.name, _serialize(getattr(model, field.name)))
        for field in fields(model)
    ]
    write_parquet(create_small_dataframe(spark, rows, _SCHEMA).coalesce(1), path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model exactly as ``save_model`` wrote it. Raise if it is not a ``model_class``."""
    model_df = read_parquet(spark, path, "model")
    require_columns(model_df, ("kind", "field", "npy"), f"the model {path}")
    expected_fields = sorted(
        (model_class.__name__, field.name) for field in fields(model_class)
    )
    rows = model_df.take(len(expected_fields) + 1)
    if sorted((row.kind, row.field) for row in rows) != expected_fields:
        raise InvalidInputError(f"{path} does not hold one {model_class.__name__}")
    return model_class(**{row.field: _deserialize(row.npy) for row in rows})
