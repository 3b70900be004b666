"""Build language model requests and parse the raw replies into a location and a disaster type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.strict_json import is_single_json_value, parse_json_object
from postsift.functions.text import NONE, normalize_answer, strip
from postsift.functions.times import utc_date, utc_hour_start
from postsift.operators.columns import with_column_once
from postsift.operators.lookup import LookupTable
from postsift.session import get_task_count

FIELDS = ("location", "disaster")
# Error details for a failed call: a non-200 HTTP status, or an answer that is not valid JSON.
ERROR_COLUMNS = {"http_status": "int", "answer": "string"}
OUTCOMES = ("no_answer", "http_error", "bad_body", "invalid_json", "ok")
TEXT_PLACEHOLDER = "{text}"
PROMPT_TEMPLATE = """\
You read social-media posts for an emergency desk. Here is one:

"{text}"

Fill in two fields about the event that it describes.
location: the place of the event. When the post names only a state or a province, add its country.
disaster: the kind of event, in a word or two. Storm, wildfire, flood and traffic accident are \
examples; other kinds are welcome.
Write "None" for a field that the post gives no answer to.

Your whole reply must be one bare JSON object, {"location": "...", "disaster": "..."}, with no \
code fence and no other text."""

_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
_CODE_FENCE = "```"
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# A sentence is treated as a skewed key if its calls exceed this fraction of an average task's rows.
_TASK_SHARE_THRESHOLD = 0.25


@dataclass(frozen=True)
class RequestSettings:
    """Prompt template and model options. Set ``temperature`` to 0 for reproducible answers."""

    template: str = PROMPT_TEMPLATE
    # The service's model name, the sampling temperature and the maximum number of output tokens.
    model: str = "gemma3:1b"
    temperature: float = 1
    num_predict: int = 100

    def __post_init__(self) -> None:
        if self.template.count(TEXT_PLACEHOLDER) != 1:
            raise ValueError(f"The template must hold {TEXT_PLACEHOLDER} exactly once.")


def render_request(
    text: Column, settings: RequestSettings = RequestSettings()
) -> Column:
    """Build the JSON request body. The text is inserted into the prompt without truncation or escaping."""
    prefix, suffix = settings.template.split(TEXT_PLACEHOLDER)
    options = F.struct(
        F.lit(settings.temperature).alias("temperature"),
        F.lit(settings.num_predict).alias("num_predict"),
    )
    return F.to_json(
        F.struct(
            F.lit(settings.model).alias("model"),
            F.concat(F.lit(prefix), text, F.lit(suffix)).alias("prompt"),
            F.lit(False).alias("stream"),
            options.alias("options"),
        )
    )


def strip_code_fence(answer: Column) -> Column:
    """Return the contents of the first code fence without its ``json`` label, or the whole answer if unfenced."""
    fenced = F.regexp_replace(
        F.split_part(answer, F.lit(_CODE_FENCE), F.lit(2)), r"\Ajson", ""
    )
    return F.when(answer.contains(_CODE_FENCE), fenced).otherwise(answer)


def parse_replies(
    replies: DataFrame,
    status_column: str = "status",
    body_column: str = "body",
    with_faults: bool = False,
) -> DataFrame:
    """Parse each call's HTTP status and body into ``outcome``, ``location`` and ``disaster`` columns.

    Every row is kept. Failed calls get the string ``None`` in both fields and the failure type as their
    outcome. A field missing from a valid answer is null. ``with_faults`` adds ``ERROR_COLUMNS``.
    """
    status = F.col(status_column)
    body = F.col(body_column)
    response_variant, response, answer, parsed = map(
        F.col, ("_member", "_response", "_answer", "_parsed")
    )
    temp_columns = {
        "_member": F.when(
            status == 200, parse_json_object(body, "response variant").response
        ),
        "_response": F.when(
            F.schema_of_variant(response_variant) == "STRING",
            strip(response_variant.cast("string")),
        ),
        "_answer": strip_code_fence(response),
        # Valid non-object JSON has no fields, so treat it as an empty object.
        "_object": F.when(answer.rlike(r"\A\s*\{"), answer).when(
            is_single_json_value(answer), "{}"
        ),
        "_parsed": parse_json_object(F.col("_object"), _FIELDS_SCHEMA),
    }
    for name, value in temp_columns.items():
        replies = with_column_once(replies, name, value)

    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(answer.isNull(), "bad_body")
        .when(parsed.isNull(), "invalid_json")
        .otherwise("ok")
    )
    fields = {
        name: F.when(parsed.isNull(), NONE).otherwise(parsed[name]) for name in FIELDS
    }
    if with_faults:
        fields |= {
            "http_status": F.nullif(status, F.lit(200)),
            "answer": F.when(parsed.isNull(), answer),
        }
    return replies.withColumns({"outcome": outcome, **fields}).drop(*temp_columns)


def compute_service_health(replies: DataFrame) -> DataFrame:
    """Compute call counts by outcome, failure rate and mean latency per UTC hour."""
    call_count = F.count("*")
    outcome_counts = {
        outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES
    }
    return (
        parse_replies(replies)
        .groupBy(utc_hour_start(F.col("requested_at")).alias("hour_start"))
        .agg(
            call_count.alias("calls"),
            *(count.alias(outcome) for outcome, count in outcome_counts.items()),
            ((call_count - outcome_counts["ok"]) / call_count).alias("failure_rate"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
    )


def compute_latency_quantiles(replies: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute median and tail latency per UTC day, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx("latency_ms", list(_QUANTILES.values()), accuracy)
    return (
        replies.filter(F.col("latency_ms").isNotNull())
        .groupBy(utc_date(F.col("requested_at")).alias("day"))
        .agg(
            F.count("*").alias("calls"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def compute_consensus(replies: DataFrame) -> DataFrame:
    """Return the most frequent location and disaster for each sentence, with their vote counts.

    Most sentences have few calls and are aggregated with a single shuffle. Skewed sentences are
    pre-aggregated by value, so their calls never all land in one partition.
    """
    keyed = replies.withColumn("_sentence_hash", F.xxhash64("sentence"))
    key_counts = keyed.groupBy("_sentence_hash").count()
    threshold = (
        key_counts.agg(F.sum("count")).scalar()
        * _TASK_SHARE_THRESHOLD
        / get_task_count(replies.sparkSession)
    )
    # Only a few sentences per task can exceed the threshold, regardless of table size.
    skewed_keys = LookupTable(
        key_counts.filter(F.col("count") > threshold).drop("count"), "_sentence_hash"
    )

    is_answered = F.col("answered")
    vote_keys = ["sentence", "field", "value"]
    unskewed = _unpivot_votes(
        _normalize_answers(skewed_keys.attach(keyed, "anti")).repartition("sentence")
    ).select(
        *vote_keys,
        F.lit(1).alias("calls"),
        is_answered.cast("int").alias("answers"),
        F.count("*").over(Window.partitionBy(vote_keys)).alias("votes"),
    )
    skewed = (
        _unpivot_votes(_normalize_answers(skewed_keys.attach(keyed, "semi")))
        .groupBy(vote_keys)
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_answered).alias("answers"),
            F.count("*").alias("votes"),
        )
    )
    return _aggregate_votes(unskewed).unionByName(_aggregate_votes(skewed))


def _normalize_answers(replies: DataFrame) -> DataFrame:
    """Return each call's sentence, ``answered`` flag and normalized field values."""
    is_answered = F.col("outcome") == "ok"
    normalized_fields = (
        F.when(is_answered, normalize_answer(F.col(name))).alias(name)
        for name in FIELDS
    )
    return parse_replies(replies).select(
        "sentence", is_answered.alias("answered"), *normalized_fields
    )


def _unpivot_votes(answers: DataFrame) -> DataFrame:
    """Unpivot to one row per call and ``field``. A null ``value`` does not count as a vote."""
    entries = F.array(
        *(
            F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))
            for name in FIELDS
        )
    )
    return answers.select("sentence", "answered", F.inline(entries))


def _aggregate_votes(votes: DataFrame) -> DataFrame:
    """Sum ``calls`` and ``answers`` per sentence, and select the value with the most ``votes`` per field."""

    def top_value_columns(name: str) -> list[Column]:
        is_vote = (F.col("field") == name) & F.col("value").isNotNull()
        top = F.min(
            F.when(is_vote, F.struct((-F.col("votes")).alias("against"), "value"))
        )
        return [
            top["value"].alias(name),
            F.zeroifnull(-top["against"]).alias(f"{name}_votes"),
        ]

    is_first_field = F.col("field") == FIELDS[0]
    return votes.groupBy("sentence").agg(
        F.sum(F.when(is_first_field, F.col("calls"))).alias("calls"),
        F.sum(F.when(is_first_field, F.col("answers"))).alias("answers"),
        *(column for name in FIELDS for column in top_value_columns(name)),
    )
