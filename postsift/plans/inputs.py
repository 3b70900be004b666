"""Load models and lookup tables from a data directory."""

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import has_embedded_object
from postsift.models.adapter import MATRICES, Adapter, build_adapted_model
from postsift.models.base_model import BaseModel
from postsift.models.linear import LinearModel
from postsift.models.recorded import RecordedReplies
from postsift.operators.classify import (
    Classifier,
    RejectingClassifier,
    filter_positive_posts,
)
from postsift.operators.disaster_types import DisasterTypes
from postsift.operators.gazetteer import Gazetteer
from postsift.sources.dataset import Dataset
from postsift.sources.storage import new_folder_path
from postsift.sources.tables import CatalogTable

# Mean-pooled embeddings need no padding, so large batches add no overhead.
_EMBEDDING_BATCH_SIZE = 2048


class Inputs(Dataset):
    """Query inputs. Models are rebuilt on every call, so callers should reuse the returned instance."""

    def live_model(self) -> LinearModel:
        return LinearModel.from_weights(self.table("model_vocab"))

    def candidate_model(self) -> LinearModel:
        return LinearModel.from_weights(self.table("model_vocab"), "next_weight")

    def both_models(self) -> dict[str, LinearModel]:
        return {"live": self.live_model(), "candidate": self.candidate_model()}

    def base_and_adapter(self) -> tuple[BaseModel, Adapter]:
        """Build the base model and adapter from the model tables, save them separately, and load them back."""
        layer_names = ["base", *MATRICES]
        rows = (
            self.table("model_layers")
            .filter(F.col("layer").isin(layer_names))
            .take(len(layer_names))
        )
        matrices = {
            row.layer: np.reshape(row.cells, (row.n_rows, row.n_cols)) for row in rows
        }
        base_model = BaseModel.store(
            self.table("model_vocab"),
            matrices.pop("base"),
            new_folder_path(self.spark, "base-model"),
        )
        adapter_dir = new_folder_path(self.spark, "adapter")
        Adapter(**matrices).save(self.spark, adapter_dir)
        return base_model, Adapter.load(self.spark, adapter_dir)

    def adapter_model(self) -> Classifier:
        """Build a classifier from the base model and adapter. It fails on texts with an embedded object."""
        return RejectingClassifier(
            build_adapted_model(*self.base_and_adapter(), _EMBEDDING_BATCH_SIZE),
            has_embedded_object,
        )

    def recorded_replies(self) -> RecordedReplies:
        return RecordedReplies.from_calls(self.table("extractor_replies"))

    def disaster_types(self) -> DisasterTypes:
        return DisasterTypes(self.table("disaster_terms"))

    def gazetteer(self) -> Gazetteer:
        return Gazetteer(self.table("places"))

    def new_report_table(self) -> CatalogTable:
        """Return a uniquely named table in the session catalog, backed by files in the shared folder."""
        path = new_folder_path(self.spark, "reports")
        return CatalogTable(
            self.spark, f"disaster_reports_{uuid.uuid4().hex}", options={"path": path}
        )

    def positive_posts(self) -> DataFrame:
        """Return the crawled posts that the live model classifies as real disasters."""
        return filter_positive_posts(self.texts("daily_posts"), self.live_model()).drop(
            "confidence"
        )

    def archived_files(self) -> DataFrame:
        """Return the daily files with paths escaped for unpacking. ``percent_decode`` restores the original paths.

        Characters that make Spark treat a path as hidden, or that Hadoop rejects, are percent-encoded.
        """
        path = F.col("file_path")
        for pattern, replacement in (
            ("%", "%25"),
            (":", "%3A"),
            (r"\A_", "%5F"),
            (r"\A\.", "%2E"),
        ):
            path = F.regexp_replace(path, pattern, replacement)
        return self.table("daily_files").withColumn("file_path", path)
