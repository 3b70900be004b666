"""Queries that run, evaluate and monitor language model extraction of locations and disaster types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.models.offline import FallbackExtractor, KeywordExtractor
from postsift.models.service import DEFAULT_URL, HttpTransport, LiveService
from postsift.operators import extraction_quality, replies
from postsift.operators.columns import with_column_once
from postsift.operators.dictionary import match_word_lists
from postsift.plans.inputs import Inputs

SERVICE_URL_CONF = "spark.postsift.serviceUrl"
_REQUEST_SCHEMA = "prompt string, model string, stream boolean, options struct<temperature: double, num_predict: int>"


def render_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request body for each positive post and its parsed fields, without sending it."""
    posts = Inputs(spark, data_dir).positive_posts()
    requests = posts.select(
        "id", "text", replies.render_request(F.col("text")).alias("request_body")
    )
    parsed = with_column_once(
        requests, "read", F.from_json("request_body", _REQUEST_SCHEMA)
    )
    return parsed.select(
        *requests.columns, "read.prompt", "read.model", "read.stream", "read.options.*"
    )


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the outcome, location and disaster from every recorded call."""
    parsed = replies.parse_replies(Inputs(spark, data_dir).texts("extractor_replies"))
    return parsed.select("reply_id", "outcome", *replies.FIELDS)


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each positive post's location and disaster using the recorded replies."""
    inputs = Inputs(spark, data_dir)
    return inputs.recorded_replies().extract(inputs.positive_posts())


def extract_fields_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the live service for each positive post. While it is down, rows get the outcome ``no_answer``."""
    service = LiveService(HttpTransport(spark.conf.get(SERVICE_URL_CONF, DEFAULT_URL)))
    return service.extract(Inputs(spark, data_dir).positive_posts())


def dictionary_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each positive post's disaster type and place by keyword, for when the service is unavailable."""
    inputs = Inputs(spark, data_dir)
    return match_word_lists(
        inputs.positive_posts(), inputs.table("disaster_terms"), inputs.table("places")
    )


def extract_fields_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields using the recorded replies, falling back to keyword matching for failed calls."""
    inputs = Inputs(spark, data_dir)
    keyword_extractor = KeywordExtractor(
        inputs.table("disaster_terms"), inputs.table("places")
    )
    return FallbackExtractor(inputs.recorded_replies(), keyword_extractor).extract(
        inputs.positive_posts()
    )


def extractor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service's hourly failure and latency metrics, for detecting outages."""
    return replies.compute_service_health(
        Inputs(spark, data_dir).texts("extractor_replies")
    )


def approx_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service's daily median and tail latency, for capacity planning and timeout tuning."""
    return replies.compute_latency_quantiles(
        Inputs(spark, data_dir).table("extractor_replies")
    )


def reply_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent answer for each text, since sampled model output is nondeterministic."""
    return replies.compute_consensus(Inputs(spark, data_dir).texts("extractor_replies"))


def evaluate_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the recorded answers against human labels, per disaster type."""
    inputs = Inputs(spark, data_dir)
    return extraction_quality.evaluate_extraction(
        inputs.table("post_labels"), inputs.recorded_replies(), inputs.disaster_types()
    )


def ungrounded_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reports whose location is not mentioned in the source post."""
    return extraction_quality.find_ungrounded_locations(
        Inputs(spark, data_dir).table("report_history")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 50 reported posts per disaster type, for manual review."""
    inputs = Inputs(spark, data_dir)
    return extraction_quality.sample_per_type(
        inputs.table("report_history"), inputs.disaster_types()
    )
