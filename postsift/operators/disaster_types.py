"""Normalize free-text disaster names to a fixed set of types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import normalize_answer
from postsift.operators.lookup import LookupTable

UNKNOWN = "unknown"
OTHER = "other"


class DisasterTypes:
    """A lookup table with one row per lowercase ``term`` and its ``disaster_type``."""

    def __init__(self, terms: DataFrame):
        self._types = LookupTable(
            terms.select("term", "disaster_type").toDF("_term", "_listed_type"), "_term"
        )

    def normalize(self, reports: DataFrame, name: str = "disaster_type") -> DataFrame:
        """Add the disaster type by matching ``disaster`` against whole terms, ignoring case.

        The type is ``unknown`` if no disaster is stated and ``other`` if no term matches.
        """
        fallback_type = F.when(F.col("_term").isNull(), UNKNOWN).otherwise(OTHER)
        joined = self._types.attach(
            reports.withColumn("_term", normalize_answer(F.col("disaster")))
        )
        return joined.select(
            *reports.columns, F.coalesce("_listed_type", fallback_type).alias(name)
        )

    def typed(self, reports: DataFrame) -> DataFrame:
        """Add ``disaster_type`` and return the reports with a recognized type."""
        return self.normalize(reports).filter(
            ~F.col("disaster_type").isin(UNKNOWN, OTHER)
        )

    def untyped(self, reports: DataFrame) -> DataFrame:
        """Add ``disaster_type`` and return the reports whose type is ``unknown`` or ``other``."""
        return self.normalize(reports).filter(
            F.col("disaster_type").isin(UNKNOWN, OTHER)
        )
