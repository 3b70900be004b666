"""Classify whether posts report a real disaster, using any text scoring model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions import scores
from postsift.functions.text import is_blank


class Classifier(Protocol):
    """A binary text classifier where class 1 is a real disaster."""

    def with_margin(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        """Add column ``name`` with the class 1 logit minus the class 0 logit.

        The margin is null if ``text`` is null or the model fails on that text.
        """


@dataclass(frozen=True)
class RejectingClassifier:
    """A classifier wrapper that returns a null margin for texts flagged by ``cannot_read``."""

    classifier: Classifier
    cannot_read: Callable[[Column], Column]

    def with_margin(self, df: DataFrame, text: Column, name: str) -> DataFrame:
        return self.classifier.with_margin(
            df, F.when(~self.cannot_read(text), text), name
        )


def score(
    posts: DataFrame,
    classifier: Classifier,
    text_column: str = "text",
    name: str = "margin",
) -> DataFrame:
    """Add the classifier's margin as column ``name``. Blank texts are not scored and get a null margin."""
    text = F.col(text_column)
    return classifier.with_margin(posts, F.when(~is_blank(text), text), name)


def classify(
    posts: DataFrame, classifier: Classifier, text_column: str = "text"
) -> DataFrame:
    """Add the ``prediction``, ``confidence`` and ``status`` columns.

    Texts that cannot be scored get prediction 0 and confidence 0.0. Their status is ``blank`` or
    ``error`` instead of ``ok``, which distinguishes them from texts the model scored as negative.
    """
    margin = F.col("_margin")
    status = (
        F.when(margin.isNotNull(), "ok")
        .when(is_blank(F.col(text_column)), "blank")
        .otherwise("error")
    )
    output_cols = {
        "prediction": scores.prediction(margin),
        "confidence": scores.confidence(margin),
        "status": status,
    }
    return (
        score(posts, classifier, text_column, "_margin")
        .withColumns(output_cols)
        .drop("_margin")
    )


def filter_positive_posts(posts: DataFrame, classifier: Classifier) -> DataFrame:
    """Return posts predicted as class 1, with their ``confidence``. No confidence threshold is applied."""
    return (
        classify(posts, classifier)
        .filter(F.col("prediction") == 1)
        .drop("prediction", "status")
    )
