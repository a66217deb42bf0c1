"""Shared utilities for supervised models: train/test split, fallback model and model registry."""

import logging
import uuid
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring, when

from crm_lake.sources.catalog import MODELS
from crm_lake.sources.files import Folder
from crm_lake.sources.lake import Lake

log = logging.getLogger(__name__)


class ModelMetrics(NamedTuple):
    """Test-set scores for a model and a naive baseline. Scores are None if the test set is empty."""

    metric: str
    n_test: int
    score: float | None
    naive_score: float | None


def split_name(id_column: str, label_column: str) -> Column:
    """Assign a deterministic split: 'score' if unlabeled, 'test' for ids ending in 0 or 1, else 'train'."""
    is_held_out = substring(id_column, -1, 1).isin("0", "1")
    return (
        when(col(label_column).isNull(), "score")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("split_name") == split_name)


def constant_model(prediction: float | str) -> PipelineModel:
    """Build a fallback model that always returns `prediction`, for when training data is insufficient."""
    literal = (
        f"'{prediction}'"
        if isinstance(prediction, str)
        else f"DOUBLE('{prediction!r}')"
    )
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {literal} AS prediction FROM __THIS__")]
    )


def publish_model(
    lake: Lake, name: str, model: PipelineModel, metrics: ModelMetrics
) -> None:
    """Save a new model version, then upsert its path and metrics into the `models` table."""
    path = Folder(
        lake.spark, f"{lake.root}/model_versions/{name}-{uuid.uuid4().hex}"
    ).absolute_path()
    model.save(path)
    entry = {"model": name, "path": path, **metrics._asdict()}
    lake[MODELS].upsert(
        lake.spark.range(1).withColumns(
            {key: lit(value) for key, value in entry.items()}
        )
    )
    log.info("Trained %s", entry)


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load the latest published version of the model."""
    entry = lake[MODELS].read().filter(col("model") == name).first()
    if entry is None:
        raise LookupError(f"No model {name!r} has been trained in {lake.root}")
    return PipelineModel.load(entry.path)
