"""Command-line interface with one subcommand per job, for use with cron or a workflow scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from postsift import schemas
from postsift.functions.times import DateRange
from postsift.jobs import training
from postsift.jobs.crawl import crawl
from postsift.jobs.daily import DailyRun
from postsift.jobs.publish import publish
from postsift.jobs.report import append_reports
from postsift.models.adapter import Adapter, build_adapted_model
from postsift.models.base_model import BaseModel
from postsift.models.linear import LinearModel
from postsift.models.recorded import RecordedReplies
from postsift.models.service import DEFAULT_URL, HttpTransport, LiveService
from postsift.models.transformer import build_transformer_model
from postsift.operators.classify import Classifier
from postsift.operators.csv_files import FILE_PREFIX
from postsift.operators.markup import Layout, Selector
from postsift.operators.pages import SEARCH_RESULTS_LAYOUT
from postsift.operators.replies import RequestSettings
from postsift.operators.reports import Extractor
from postsift.plans.registry import QUERIES
from postsift.session import build_session
from postsift.sources.storage import require_existing_path, qualify_uri
from postsift.sources.tables import (
    CatalogTable,
    ConnectorTable,
    DatePartitionedTable,
    FileTable,
    Table,
)
from postsift.sources.topics import DEFAULT_TOPIC, FileTopic, KafkaTopic, Topic
from postsift.streaming.reports import report_distinct_posts, report_new_messages

Options = argparse.Namespace
Parser = argparse.ArgumentParser

_TRAINING_JOBS = {
    "disaster": training.train_disaster_classifier,
    "type": training.train_type_classifier,
    "place": training.train_location_tagger,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and print its result, if any."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query)}")
        return
    logging.basicConfig()
    logging.getLogger("postsift").setLevel(logging.INFO)
    result = options.run(spark or build_session(), options)
    if result is not None:
        print(result)


def _run_crawl(spark: SparkSession, options: Options) -> object:
    """Extract posts from stored pages and write them to daily CSV files."""
    return crawl(
        _read_table(spark, "search_pages", options.pages),
        options.files,
        options.day,
        _load_layout(options),
    )


def _publish(spark: SparkSession, options: Options) -> object:
    """Publish records from daily CSV files to the topic."""
    return f"{publish(spark, options.files, _build_topic(spark, options), options.day, options.prefix)} messages sent"


def _report(spark: SparkSession, options: Options) -> object:
    """Append a report for every disaster post retained in the topic."""
    failures = (
        FileTable(spark, options.failures, schemas.FAILURES)
        if options.failures
        else None
    )
    return append_reports(
        _build_topic(spark, options),
        *_build_models(spark, options),
        _build_table(spark, options),
        failures=failures,
    )


def _run_daily(spark: SparkSession, options: Options) -> object:
    """Crawl, publish and report one day (default: today and the remainder of yesterday). Idempotent."""
    end_date = options.day or datetime.now(UTC).date()
    start_date = options.since or options.day or end_date - timedelta(1)
    topic = _build_topic(spark, options)
    table = _build_table(spark, options)
    job = DailyRun(
        options.files,
        topic,
        *_build_models(spark, options),
        table,
        _load_layout(options),
    )
    return job.run(
        _read_table(spark, "search_pages", options.pages),
        DateRange(start_date, end_date),
    )


def _run_stream(spark: SparkSession, options: Options) -> object:
    """Incrementally report new messages and retry those that the last run could not score."""
    job = report_distinct_posts if options.distinct else report_new_messages
    return job(
        _build_topic(spark, options),
        *_build_models(spark, options),
        _build_table(spark, options),
        options.progress,
    )


def _run_train(spark: SparkSession, options: Options) -> object:
    """Train a model on labelled posts and evaluate it on the holdout set."""
    return _TRAINING_JOBS[options.kind](
        _read_table(spark, "post_labels", options.labels), options.output
    ).measures


def _run_tune(spark: SparkSession, options: Options) -> object:
    """Fine-tune a low-rank adapter and head on a frozen base model, and evaluate them on the holdout set."""
    base = BaseModel(qualify_uri(spark, options.base))
    adapter = (
        Adapter.load(spark, options.adapter)
        if options.adapter
        else Adapter.untrained(base.load().layer)
    )
    return training.tune_adapter(
        _read_table(spark, "post_labels", options.labels), base, adapter, options.output
    ).measures


def _run_answers(spark: SparkSession, options: Options) -> None:
    """Deduplicate recorded calls to one answer per text and save the result for recurring runs."""
    RecordedReplies.from_calls(
        _read_table(spark, "extractor_replies", options.replies)
    ).save(options.output)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query over a directory of tables."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[table_name]).parquet(path)


def _settings(path: Path | None) -> dict:
    return json.loads(path.read_text()) if path else {}


def _load_layout(options: Options) -> Layout:
    if not options.layout:
        return SEARCH_RESULTS_LAYOUT
    config = _settings(options.layout)
    return Layout(
        **{
            name: value if name == "step" else Selector(**value)
            for name, value in config.items()
        }
    )


def _build_topic(spark: SparkSession, options: Options) -> Topic:
    if options.kafka:
        return KafkaTopic(
            spark, options.kafka, options.topic, _settings(options.kafka_options)
        )
    is_input = options.command in ("report", "stream")
    return FileTopic(
        spark,
        require_existing_path(spark, options.log) if is_input else options.log,
        options.topic,
    )


def _build_models(
    spark: SparkSession, options: Options
) -> tuple[Classifier, Extractor]:
    return _build_classifier(spark, options), _build_extractor(spark, options)


def _build_classifier(spark: SparkSession, options: Options) -> Classifier:
    if bool(options.base) != bool(options.adapter):
        raise SystemExit("--base and --adapter go together.")
    if options.base:
        return build_adapted_model(
            BaseModel(qualify_uri(spark, options.base)),
            Adapter.load(spark, options.adapter),
        )
    if options.transformer:
        return build_transformer_model(qualify_uri(spark, options.transformer))
    if options.trained:
        return LinearModel.load(spark, options.trained)
    return LinearModel.from_weights(_read_table(spark, "model_vocab", options.weights))


def _build_extractor(spark: SparkSession, options: Options) -> Extractor:
    if options.replies:
        return RecordedReplies.from_calls(
            _read_table(spark, "extractor_replies", options.replies)
        )
    if options.answers:
        return RecordedReplies.load(spark, options.answers)
    settings = RequestSettings(
        model=options.language_model, temperature=options.temperature
    )
    call_log = (
        FileTable(spark, options.call_log, schemas.REPLIES)
        if options.call_log
        else None
    )
    return LiveService(
        HttpTransport(options.service),
        settings,
        call_log=call_log,
        progress=options.call_progress,
    )


def _build_table(spark: SparkSession, options: Options) -> Table:
    if options.output:
        return (DatePartitionedTable if options.command == "daily" else FileTable)(
            spark, options.output
        )
    if options.connector:
        return ConnectorTable(
            spark, options.table, options.connector, _settings(options.table_options)
        )
    return CatalogTable(spark, options.table, options=_settings(options.table_options))


def _add_page_arguments(parser: Parser) -> None:
    parser.add_argument("--pages", required=True, help="Parquet table of stored pages")
    parser.add_argument(
        "--layout", type=Path, help="JSON file with the selectors of another site"
    )


def _add_file_arguments(parser: Parser) -> None:
    parser.add_argument("--files", required=True, help="folder of daily CSV files")
    parser.add_argument("--day", type=date.fromisoformat, help="UTC day, as YYYY-MM-DD")


def _add_topic_arguments(parser: Parser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--log", help="folder of a Parquet message log")
    backend_group.add_argument("--kafka", help="Kafka bootstrap servers")
    parser.add_argument(
        "--kafka-options", type=Path, help="JSON file with further connector options"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC)


def _add_model_arguments(parser: Parser) -> None:
    classifier_group = parser.add_mutually_exclusive_group(required=True)
    classifier_group.add_argument(
        "--transformer",
        help="folder with the model.onnx and tokenizer.json of a classifier",
    )
    classifier_group.add_argument(
        "--base", help="folder of a frozen encoder, to be served with --adapter"
    )
    classifier_group.add_argument(
        "--trained", help="folder written by 'train disaster'"
    )
    classifier_group.add_argument("--weights", help="Parquet table of token weights")
    parser.add_argument("--adapter", help="folder written by 'tune'")
    extractor_group = parser.add_mutually_exclusive_group()
    extractor_group.add_argument(
        "--service", default=DEFAULT_URL, help="address of the language model service"
    )
    extractor_group.add_argument(
        "--replies", help="Parquet table of recorded calls, to answer from instead"
    )
    extractor_group.add_argument(
        "--answers", help="folder written by 'answers', to answer from instead"
    )
    parser.add_argument(
        "--call-progress",
        help="folder that lets a stopped job go on without asking again",
    )
    parser.add_argument(
        "--call-log", help="Parquet table to which calls to the service are appended"
    )
    parser.add_argument("--language-model", default=RequestSettings.model)
    parser.add_argument(
        "--temperature", type=float, default=RequestSettings.temperature
    )


def _add_table_arguments(parser: Parser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--output", help="folder of a Parquet report table")
    target_group.add_argument(
        "--table", help="name of the report table, in the catalog or behind --connector"
    )
    parser.add_argument(
        "--connector", help="Spark format of a database or warehouse, such as jdbc"
    )
    parser.add_argument(
        "--table-options",
        type=Path,
        help="JSON file with the table's settings and credentials",
    )


def _build_parser() -> Parser:
    parser = Parser(
        "postsift", description="Turn social-media posts into disaster reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *argument_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    add_command("crawl", _run_crawl, _add_page_arguments, _add_file_arguments)

    publish_parser = add_command(
        "publish", _publish, _add_file_arguments, _add_topic_arguments
    )
    publish_parser.add_argument(
        "--prefix", default=FILE_PREFIX, help="what a file's name has before its date"
    )

    report_parser = add_command(
        "report",
        _report,
        _add_topic_arguments,
        _add_model_arguments,
        _add_table_arguments,
    )
    report_parser.add_argument(
        "--failures", help="Parquet table to which the models' failures are appended"
    )

    daily_parser = add_command(
        "daily",
        _run_daily,
        _add_page_arguments,
        _add_file_arguments,
        _add_topic_arguments,
        _add_model_arguments,
        _add_table_arguments,
    )
    daily_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day of a backfill"
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        _add_topic_arguments,
        _add_model_arguments,
        _add_table_arguments,
    )
    stream_parser.add_argument(
        "--progress", help="folder for the stream's progress, needed with --table"
    )
    stream_parser.add_argument(
        "--distinct",
        action="store_true",
        help="report each version of a post only once",
    )

    train_parser = add_command("train", _run_train)
    train_parser.add_argument("kind", choices=_TRAINING_JOBS)
    train_parser.add_argument(
        "--labels", required=True, help="Parquet table of labelled posts"
    )
    train_parser.add_argument(
        "--output", required=True, help="new folder for the model"
    )

    tune_parser = add_command("tune", _run_tune)
    tune_parser.add_argument(
        "--labels", required=True, help="Parquet table of labelled posts"
    )
    tune_parser.add_argument(
        "--base", required=True, help="folder of the frozen encoder"
    )
    tune_parser.add_argument(
        "--adapter",
        help="folder of the adapter to start from; without it, a new one is trained",
    )
    tune_parser.add_argument(
        "--output", required=True, help="new folder for the adapter"
    )

    answers_parser = add_command("answers", _run_answers)
    answers_parser.add_argument(
        "--replies", required=True, help="Parquet table of recorded calls"
    )
    answers_parser.add_argument(
        "--output", required=True, help="new folder for the answers"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder with one Parquet table per name"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
