"""Time-based holdout training and scoring, with no label leakage across the split date."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from marketlens.functions.literals import day
from marketlens.sources.folders import write_local_rows
from marketlens.sources.scratch import write_temp_table

logger = logging.getLogger(__name__)

QUALITY_TABLE = "quality"


@dataclass(frozen=True)
class Forecast:
    """Predictions, holdout metrics and the saved model's path (None if no model was trained)."""

    rows: DataFrame
    quality: Mapping[str, float | None]
    model_path: str | None


def split_examples(
    examples: DataFrame, features: Sequence[str], label_col: str, split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and holdout sets, each with a ``features`` vector.

    Training rows have a label that was known before ``split_date``, according to ``outcome_date``.
    Holdout rows are dated on or after it. Both sets are scanned repeatedly, usually for only a few
    columns, so they are read from a temporary table.
    """
    train_filter = f"outcome_date < {day(split_date)} AND {label_col} IS NOT NULL"
    holdout_filter = f"trade_date >= {day(split_date)}"
    saved_examples = write_temp_table(
        examples.filter(f"{train_filter} OR {holdout_filter}"), "examples"
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        saved_examples
    )
    return vectors.filter(train_filter), vectors.filter(holdout_filter)


def score_with_saved_model(
    estimator: Estimator, train_df: DataFrame, holdout_df: DataFrame, output_dir: str
) -> tuple[DataFrame, str]:
    """Fit and save a model, then reload it to score the holdout set.

    Each model is saved to a unique path, so earlier models are never overwritten.
    """
    model = estimator.fit(train_df)
    path = f"{output_dir}/model-{uuid.uuid4().hex}"
    model.save(path)
    return type(model).load(path).transform(holdout_df), path


def publish_forecast(
    predictions: DataFrame,
    metrics: Mapping[str, float | None],
    model_path: str | None,
    output_dir: str,
) -> Forecast:
    """Write the holdout metrics alongside the model and return the forecast."""
    logger.info("held-out quality of %s: %s", model_path, metrics)
    write_local_rows(
        predictions.sparkSession,
        [(metric, value, model_path) for metric, value in metrics.items()],
        "metric STRING, value DOUBLE, model_path STRING",
        f"{output_dir}/{QUALITY_TABLE}",
    )
    return Forecast(predictions, metrics, model_path)
