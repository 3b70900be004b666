"""Binary linear classifier over bag-of-words features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import hashed_words
from postsift.models.regression import Regression
from postsift.models.saving import (
    load_settings,
    load_vectors,
    save_model,
    create_vector_table,
)
from postsift.models.vocabulary import TEXT_TOKENS, Vocabulary

DEFAULT_BIAS = -0.5
DISASTER_REGRESSION = Regression(penalty=3.0)


@dataclass(frozen=True)
class LinearModel:
    """Computes the margin as ``bias`` plus the weight of each distinct token. Unknown tokens are ignored.

    Texts are truncated to ``max_tokens`` tokens; None disables truncation.
    """

    vocabulary: Vocabulary
    bias: float = DEFAULT_BIAS
    max_tokens: int | None = TEXT_TOKENS

    @classmethod
    def from_weights(
        cls, weights_df: DataFrame, weight_column: str = "weight"
    ) -> LinearModel:
        """Build a model from a weights table with one row per ``token``."""
        return cls(
            Vocabulary(weights_df.withColumn("vector", F.array(weight_column)), width=1)
        )

    @classmethod
    def train(
        cls, examples: DataFrame, regression: Regression = DISASTER_REGRESSION
    ) -> LinearModel:
        """Train on the ``text`` and ``is_disaster`` columns. The model uses every word, without truncation."""
        training_df = examples.select(
            hashed_words(F.col("text")).alias("features"),
            F.col("is_disaster").alias("label"),
        )
        tokens, weights, biases = regression.fit_words(training_df, classes=2)
        vocabulary = Vocabulary(
            create_vector_table(examples.sparkSession, tokens, weights[:, 1:]),
            width=1,
            hashed=True,
        )
        return cls(vocabulary, float(biases[1]), max_tokens=None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        settings = load_settings(spark, folder)
        vocabulary = Vocabulary(
            load_vectors(spark, folder), width=1, hashed=settings.pop("hashed", False)
        )
        return cls(vocabulary, **settings)

    def save(self, folder: str) -> None:
        settings = {
            "bias": self.bias,
            "max_tokens": self.max_tokens,
            "hashed": self.vocabulary.hashed,
        }
        save_model(folder, self.vocabulary.table, settings)

    def with_margin(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        return self.with_details(df, text, output_col, "_sums").drop("_sums")

    def with_details(
        self, df: DataFrame, text: Column, margin_col: str, sums_col: str
    ) -> DataFrame:
        """Add the margin and the token counts from ``Vocabulary.with_sums`` in a single pass over the text."""
        sums_df = self.vocabulary.with_sums(df, text, sums_col, self.max_tokens)
        return sums_df.withColumn(margin_col, F.col(sums_col).total[0] + self.bias)
