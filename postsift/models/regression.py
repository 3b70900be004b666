"""Spark ML logistic regression that returns plain NumPy weights, so inference needs no Spark ML model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import WORD_BUCKETS
from postsift.sources.storage import materialize

# Weights are quantized to multiples of this step. This makes their sums exact in any order and keeps
# floating-point noise from distributed aggregation during training out of the predictions.
_WEIGHT_STEP = 2.0**-12


def feature_bucket(feature: Column, num_buckets: int) -> Column:
    """Return the weight row index that ``Regression.fit_hashed`` assigns to an integer feature."""
    return F.pmod(F.hash(feature), num_buckets)


@dataclass(frozen=True)
class Regression:
    """Training hyperparameters. The penalty is relative to the summed loss, so regularization weakens as data grows.

    Examples have a ``features`` array and a ``label`` from 0 to ``classes - 1``. Weights have one row
    per feature. Weights and biases hold one logit per class, with class 0 as the zero reference.
    """

    penalty: float = 1.0
    l1_share: float = 0.0
    iterations: int = 20
    features: int = 1 << 18

    def fit_words(
        self, examples: DataFrame, classes: int
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Fit on ``hashed_words`` features and return the observed buckets, their weights and the biases."""
        examples, class_sizes = _with_class_sizes(
            examples.withColumn("count", F.lit(1)), classes
        )
        buckets = []
        if class_sizes.any():
            vectorizer = CountVectorizer(
                inputCol="features",
                outputCol="present",
                binary=True,
                vocabSize=WORD_BUCKETS,
            )
            vectorizer_model = vectorizer.fit(examples)
            buckets = vectorizer_model.vocabulary
            examples = vectorizer_model.transform(examples)
        return buckets, *self._fit(examples, len(buckets), class_sizes)

    def fit_hashed(
        self, examples: DataFrame, classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit weights and biases on hashed integer features. Duplicate examples become one weighted row."""
        hasher = HashingTF(
            inputCol="features", outputCol="present", numFeatures=self.features
        )
        weighted_df = hasher.transform(examples.groupBy("features", "label").count())
        examples, class_sizes = _with_class_sizes(weighted_df.drop("features"), classes)
        return self._fit(examples, self.features, class_sizes)

    def _fit(
        self, examples: DataFrame, num_features: int, class_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        logits = np.zeros((1 + num_features, len(class_sizes)))
        if num_features and np.count_nonzero(class_sizes) > 1:
            model = LogisticRegression(
                featuresCol="present",
                weightCol="count",
                regParam=self.penalty / class_sizes.sum(),
                elasticNetParam=self.l1_share,
                maxIter=self.iterations,
                standardization=False,
            ).fit(examples)
            # For binary classification, Spark returns coefficients for the positive class only.
            coefficients = np.vstack(
                [model.interceptVector.toArray(), model.coefficientMatrix.toArray().T]
            )
            logits[:, -coefficients.shape[1] :] = coefficients
        else:
            logits[0] = np.log(class_sizes + 1)
        logits = np.rint((logits - logits[:, :1]) / _WEIGHT_STEP) * _WEIGHT_STEP
        return logits[1:], logits[0]


def _with_class_sizes(
    examples: DataFrame, classes: int
) -> tuple[DataFrame, np.ndarray]:
    examples = materialize(examples)
    class_sizes = np.zeros(classes, np.int64)
    for label, size in examples.groupBy("label").sum("count").collect():
        class_sizes[label] = size
    return examples, class_sizes
