"""Training jobs.

Each job trains on the non-holdout labels, saves the model to a new folder, reloads it and evaluates
the reloaded model on the holdout set.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.models.adapter import Adapter, build_adapted_model
from postsift.models.base_model import BaseModel
from postsift.models.linear import LinearModel
from postsift.models.place_tagger import PlaceTagger
from postsift.models.tuning import TuningConfig, fine_tune
from postsift.models.type_model import TypeModel
from postsift.operators.classify import classify
from postsift.operators.evaluation import filter_valid_labels
from postsift.operators.extraction_quality import filter_typed_disasters
from postsift.sources.storage import materialize

log = logging.getLogger(__name__)

_PREDICTION_COLUMNS = ("label_id", "is_disaster", "prediction", "confidence")


@dataclass(frozen=True)
class HoldoutResult:
    """The saved model's predictions and evaluation metrics on the holdout set."""

    predictions: DataFrame
    measures: dict[str, float | None]


def train_disaster_classifier(labels: DataFrame, folder: str) -> HoldoutResult:
    """Train a classifier that the report job can load with ``LinearModel.load``."""
    LinearModel.train(filter_valid_labels(_get_training_split(labels))).save(folder)
    classified = classify(
        labels.filter("holdout"), LinearModel.load(labels.sparkSession, folder)
    )
    return _evaluate_predictions(folder, classified.select(*_PREDICTION_COLUMNS))


def tune_adapter(
    labels: DataFrame,
    base: BaseModel,
    adapter: Adapter,
    folder: str,
    config: TuningConfig = TuningConfig(),
) -> HoldoutResult:
    """Fine-tune an adapter and its head on a frozen base model, and save them for ``Adapter.load``.

    The result also includes the previous adapter's predictions and accuracy, as a baseline for deciding
    whether to use the new one.
    """
    fine_tune(
        base, adapter, filter_valid_labels(_get_training_split(labels)), config
    ).save(labels.sparkSession, folder)
    tuned_model = build_adapted_model(base, Adapter.load(labels.sparkSession, folder))
    renames = {name: f"previous_{name}" for name in ("prediction", "confidence")}
    baseline = classify(
        labels.filter("holdout"), build_adapted_model(base, adapter)
    ).withColumnsRenamed(renames)
    predictions = classify(baseline, tuned_model).select(
        *_PREDICTION_COLUMNS, *renames.values()
    )
    baseline_correct = F.col("previous_prediction") == F.col("is_disaster")
    return _evaluate_predictions(
        folder, predictions, _fraction_true(baseline_correct).alias("previous_accuracy")
    )


def train_type_classifier(labels: DataFrame, folder: str) -> HoldoutResult:
    """Train a ``TypeModel`` and report its recall per disaster type."""
    disasters = filter_typed_disasters(labels)
    TypeModel.train(_get_training_split(disasters)).save(folder)
    predicted = TypeModel.load(labels.sparkSession, folder).predict(
        disasters.filter("holdout")
    )
    predictions = materialize(
        predicted.select("label_id", "disaster_type", "predicted_type")
    )
    is_correct = F.col("predicted_type").eqNullSafe(F.col("disaster_type"))
    recall = predictions.groupBy("disaster_type").agg(_fraction_true(is_correct))
    return _log_holdout_result(folder, predictions, dict(sorted(recall.collect())))


def train_location_tagger(labels: DataFrame, folder: str) -> HoldoutResult:
    """Train a ``PlaceTagger`` and report its accuracy. A null prediction for a null label counts as correct."""
    disasters = filter_typed_disasters(labels)
    PlaceTagger.train(_get_training_split(disasters)).save(labels.sparkSession, folder)
    predicted = PlaceTagger.load(labels.sparkSession, folder).predict(
        disasters.filter("holdout")
    )
    predictions = materialize(
        predicted.select("label_id", "place_name", "predicted_place")
    )
    accuracy = _fraction_true(
        F.lower("predicted_place").eqNullSafe(F.lower("place_name"))
    )
    return _log_holdout_result(
        folder,
        predictions,
        predictions.agg(accuracy.alias("accuracy")).first().asDict(),
    )


def _get_training_split(labels: DataFrame) -> DataFrame:
    return labels.filter(~F.col("holdout"))


def _fraction_true(condition: Column) -> Column:
    return F.avg(condition.cast("int"))


def _evaluate_predictions(
    folder: str, classified: DataFrame, *extra_metrics: Column
) -> HoldoutResult:
    label = F.col("is_disaster")
    prediction = F.col("prediction")
    predictions = materialize(classified)
    metrics = predictions.filter(label.isin(0, 1)).agg(
        _fraction_true(prediction == label).alias("accuracy"),
        F.avg(F.when(prediction == 1, label)).alias("precision"),
        F.avg(F.when(label == 1, prediction)).alias("recall"),
        *extra_metrics,
    )
    return _log_holdout_result(folder, predictions, metrics.first().asDict())


def _log_holdout_result(
    folder: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> HoldoutResult:
    log.info("Holdout measures of %s: %s", folder, metrics)
    return HoldoutResult(predictions, metrics)
