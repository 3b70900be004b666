"""Queries that fit models. Training and fine-tuning queries return predictions on the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from postsift.jobs import training
from postsift.jobs.report import append_reports
from postsift.models.linear import LinearModel
from postsift.models.offline import TrainedModelExtractor
from postsift.models.place_tagger import PlaceTagger
from postsift.models.type_model import TypeModel
from postsift.operators.evaluation import filter_valid_labels
from postsift.operators.extraction_quality import filter_typed_disasters
from postsift.operators.themes import cluster_by_theme
from postsift.plans.inputs import Inputs
from postsift.sources.storage import new_folder_path


def train_disaster_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a binary disaster classifier for a report job that has no model yet."""
    labels = Inputs(spark, data_dir).table("post_labels")
    return training.train_disaster_classifier(
        labels, new_folder_path(spark, "disaster-model")
    ).predictions


def train_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier that predicts the disaster type cheaply and reproducibly."""
    labels = Inputs(spark, data_dir).table("post_labels")
    return training.train_type_classifier(
        labels, new_folder_path(spark, "type-model")
    ).predictions


def train_location_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger that extracts the disaster location from text without a gazetteer."""
    labels = Inputs(spark, data_dir).texts("post_labels")
    return training.train_location_tagger(
        labels, new_folder_path(spark, "place-tagger")
    ).predictions


def fine_tune_adapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the report job's low-rank adapter and head on the labels, keeping the base model frozen."""
    data = Inputs(spark, data_dir)
    adapter_dir = new_folder_path(spark, "adapter")
    return training.tune_adapter(
        data.table("post_labels"), *data.base_and_adapter(), adapter_dir
    ).predictions


def self_trained_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job with models trained on non-holdout labels, without pretrained weights or the extraction service."""
    data = Inputs(spark, data_dir)
    labels = data.texts("post_labels").filter("not holdout")
    table = data.new_report_table()
    extractor = TrainedModelExtractor(
        TypeModel.train(filter_typed_disasters(labels)),
        PlaceTagger.train(filter_typed_disasters(labels)),
    )
    classifier = LinearModel.train(filter_valid_labels(labels))
    models_dir = new_folder_path(spark, "models")
    classifier.save(f"{models_dir}/disaster")
    extractor.type_model.save(f"{models_dir}/type")
    extractor.tagger.save(spark, f"{models_dir}/place")
    append_reports(data.topic(), classifier, extractor, table)
    return table.read()


def cluster_untyped_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports with no recognized disaster type by text to find new types and false positives."""
    data = Inputs(spark, data_dir)
    untyped_reports = data.disaster_types().untyped(data.table("report_history"))
    return cluster_by_theme(
        untyped_reports.select(
            "id", "tweet", "disaster", "disaster_type", "processing_timestamp"
        )
    )
