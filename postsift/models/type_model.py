"""Bag-of-words classifier that predicts the disaster type of a post."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import hashed_words
from postsift.models.regression import Regression
from postsift.models.saving import (
    load_settings,
    load_vectors,
    save_model,
    create_vector_table,
)
from postsift.models.vocabulary import Vocabulary
from postsift.operators.lookup import LookupTable

TYPE_REGRESSION = Regression(penalty=1.0, l1_share=0.9)


@dataclass(frozen=True)
class TypeModel:
    """Sums per-type weights over the distinct words in the full text and predicts the highest-scoring type."""

    vocabulary: Vocabulary
    types: list[str | None]
    biases: list[float]

    @classmethod
    def train(
        cls, examples: DataFrame, regression: Regression = TYPE_REGRESSION
    ) -> TypeModel:
        """Train on the ``text`` and ``disaster_type`` columns. With no examples, the model predicts null."""
        spark = examples.sparkSession
        types = sorted(
            name for (name,) in examples.select("disaster_type").distinct().collect()
        ) or [None]
        label_mapping = pa.table(
            {"disaster_type": pa.array(types, pa.string()), "label": range(len(types))}
        )
        label_lookup = LookupTable(
            spark.createDataFrame(label_mapping), "disaster_type"
        )
        indexed_df = label_lookup.attach(examples.select("text", "disaster_type"))
        training_df = indexed_df.select(
            hashed_words(F.col("text")).alias("features"), "label"
        )
        tokens, weights, biases = regression.fit_words(training_df, len(types))
        return cls(
            Vocabulary(
                create_vector_table(spark, tokens, weights), len(types), hashed=True
            ),
            types,
            biases.tolist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TypeModel:
        settings = load_settings(spark, folder)
        vocabulary = Vocabulary(
            load_vectors(spark, folder),
            len(settings["types"]),
            settings.pop("hashed", False),
        )
        return cls(vocabulary, **settings)

    def save(self, folder: str) -> None:
        settings = {
            "types": self.types,
            "biases": self.biases,
            "hashed": self.vocabulary.hashed,
        }
        save_model(folder, self.vocabulary.table, settings)

    def predict(
        self, posts: DataFrame, output_col: str = "predicted_type"
    ) -> DataFrame:
        """Add a column with the most likely disaster type for each row's ``text``."""
        logits = F.zip_with(
            "_sums.total", F.lit(self.biases), lambda weight, bias: weight + bias
        )
        best_position = F.array_position(logits, F.array_max(logits)).cast("int")
        predicted_type = F.element_at(
            F.lit(self.types).cast("array<string>"), best_position
        )
        return (
            self.vocabulary.with_sums(posts, F.col("text"), "_sums")
            .withColumn(output_col, predicted_type)
            .drop("_sums")
        )
