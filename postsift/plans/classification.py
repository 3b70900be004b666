"""Queries that run, evaluate and monitor the classifiers."""

from pyspark.sql import DataFrame, SparkSession

from postsift.models.transformer import build_transformer_model
from postsift.operators import evaluation, hashtags
from postsift.operators.classify import classify, filter_positive_posts
from postsift.operators.messages import decode_messages
from postsift.plans.inputs import Inputs

TRANSFORMER_FOLDER_CONF = "spark.postsift.transformerFolder"


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each crawled post reports a real disaster, using the live linear model."""
    inputs = Inputs(spark, data_dir)
    return classify(inputs.texts("daily_posts"), inputs.live_model())


def classify_posts_adapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each crawled post with the adapter network, which rejects texts with an embedded object."""
    inputs = Inputs(spark, data_dir)
    return classify(inputs.texts("daily_posts"), inputs.adapter_model())


def classify_posts_transformer(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Classify each crawled post with a transformer, loaded from ``spark.postsift.transformerFolder`` by default."""
    model = build_transformer_model(
        model_folder or spark.conf.get(TRANSFORMER_FOLDER_CONF)
    )
    return classify(Inputs(spark, data_dir).texts("daily_posts"), model)


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and AUC for the live and candidate models against human labels."""
    inputs = Inputs(spark, data_dir)
    return evaluation.evaluate_classifiers(
        inputs.table("post_labels"), inputs.both_models()
    )


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report job's precision and recall at each confidence threshold."""
    inputs = Inputs(spark, data_dir)
    return evaluation.sweep_thresholds(inputs.table("post_labels"), inputs.live_model())


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a margin scaling factor for each model that calibrates its confidence to its accuracy."""
    inputs = Inputs(spark, data_dir)
    return evaluation.calibrate(inputs.table("post_labels"), inputs.both_models())


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the texts in the topic that the live and candidate models classify differently."""
    inputs = Inputs(spark, data_dir)
    return evaluation.find_disagreements(
        decode_messages(inputs.topic().read()),
        inputs.live_model(),
        inputs.candidate_model(),
    )


def classifier_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data drift metrics for the live model."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_drift(inputs.texts("daily_posts"), inputs.live_model())


def suggest_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 hashtags most predictive of real disasters, as search terms for the crawler."""
    inputs = Inputs(spark, data_dir)
    return hashtags.find_predictive_hashtags(
        inputs.table("daily_posts"), inputs.live_model()
    )


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hashtags that appear in at least 1% of the topic's disaster posts."""
    inputs = Inputs(spark, data_dir)
    return hashtags.find_frequent_hashtags(
        filter_positive_posts(
            decode_messages(inputs.topic().read()), inputs.live_model()
        )
    )
