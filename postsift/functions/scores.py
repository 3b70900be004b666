"""Prediction, confidence and loss expressions for binary classification.

Models output a *margin*: the logit of class 1 minus the logit of class 0. With two classes, the
softmax depends only on this margin.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFIDENCE_DECIMALS = 4


def sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def prediction(margin: Column) -> Column:
    """Return the predicted class. Ties and null margins map to class 0."""
    return F.when(margin > 0, 1).otherwise(0)


def confidence(margin: Column) -> Column:
    """Return the probability of the predicted class, rounded half-even, or 0.0 for a null margin."""
    return F.coalesce(F.bround(sigmoid(F.abs(margin)), CONFIDENCE_DECIMALS), F.lit(0.0))


def log_loss(signed_margin: Column) -> Column:
    """Compute ``-ln(sigmoid(signed_margin))`` in a numerically stable form that cannot overflow."""
    return F.greatest(-signed_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(signed_margin))
    )
