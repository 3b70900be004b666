"""Test data builders and assertions that ignore row order. All test posts are synthetic."""

import io
import json
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsift import schemas
from postsift.models.batched import BatchModel
from postsift.models.linear import LinearModel
from postsift.models.recorded import RecordedReplies
from postsift.models.service import LiveService
from postsift.operators.replies import RequestSettings
from postsift.sources.storage import new_folder_path
from postsift.sources.topics import FileTopic


def may_timestamp(day, hour=0, minute=0, second=0, microsecond=0):
    """Return a UTC timestamp in May 2025."""
    return datetime(2025, 5, day, hour, minute, second, microsecond, tzinfo=UTC)


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLES.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir, tables):
    """Write every input table as Parquet and return the directory path. Tables not in ``tables`` are empty."""
    for name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir, name):
    return collect_rows(pq.read_table(Path(data_dir) / f"{name}.parquet"))


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, converting timestamps to UTC and lists to tuples."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return tuple(value) if isinstance(value, list) else value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(normalize, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows(result, expected, tolerance=1e-7):
    """Assert that rows match in any order, including duplicates. Floats use a relative ``tolerance``."""
    actual = Counter(result if isinstance(result, list) else collect_rows(result))
    expected = Counter(expected)

    def sort_rows(rows):
        return sorted(
            rows.elements(),
            key=lambda row: [str(value) for value in sorted(row, key=is_float)],
        )

    def is_float(value):
        return isinstance(value, float)

    def approx_row(row):
        return tuple(
            pytest.approx(value, rel=tolerance) if is_float(value) else value
            for value in row
        )

    assert sort_rows(actual - expected) == [
        approx_row(row) for row in sort_rows(expected - actual)
    ]


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result, statement, data_dir):
    """Assert that ``result`` matches the output of a DuckDB query, and return the number of rows compared."""
    expected = run_sql(statement, data_dir)
    assert result.schema.names == expected.schema.names
    assert_rows(result, collect_rows(expected), tolerance=1e-9)
    return len(expected)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def post_json(post_id, text):
    return json.dumps({"id": post_id, "text": text}, ensure_ascii=False).encode()


def make_message_rows(posts, first_offset=0):
    """Build topic message rows from ``(id, text, timestamp)`` tuples."""
    return [
        (offset, 0, "disaster-posts", None, post_json(post_id, text), timestamp, 0)
        for offset, (post_id, text, timestamp) in enumerate(posts, first_offset)
    ]


def make_topic(spark, posts):
    """Create a ``FileTopic`` from ``(id, text, timestamp)`` tuples."""
    path = new_folder_path(spark, "log")
    make_df(spark, "topic_messages", make_message_rows(posts)).write.parquet(path)
    return FileTopic(spark, path)


def make_reply_body(location, disaster):
    return json.dumps(
        {"response": json.dumps({"location": location, "disaster": disaster})}
    )


def make_flood_model(spark):
    """Build a model that predicts a disaster (confidence 0.8176) if and only if the text has the word "flood"."""
    return LinearModel.from_weights(
        make_df(spark, "token string, weight double", [("flood", 2.0)])
    )


def make_spy_model(log_dir):
    """Return a model that predicts like ``make_flood_model`` and a function listing the texts it has scored."""
    log_path = log_dir / "scored.txt"
    log_path.touch()

    def predict(texts):
        with log_path.open("a") as file:
            file.writelines(f"{text}\n" for text in texts)
        return [[0, 1.5 if "flood" in text else -0.5] for text in texts]

    return BatchModel(lambda: predict), lambda: log_path.read_text().splitlines()


def make_recorded_extractor(spark, responses):
    """Build an extractor from a dict mapping text to ``(location, disaster)``."""
    rows = [
        (call_id, text, may_timestamp(1), 200, 1, make_reply_body(*fields))
        for call_id, (text, fields) in enumerate(responses.items())
    ]
    return RecordedReplies.from_calls(make_df(spark, "extractor_replies", rows))


class PartialWriteTarget:
    """A sink wrapper whose first ``failures`` appends each write a single row and then raise."""

    def __init__(self, target, failures=1):
        self.target = target
        self.failures = failures
        self.read = target.read

    def append(self, df):
        self.failures -= 1
        if self.failures < 0:
            return self.target.append(df)
        self.target.append(df.limit(1))
        raise OSError("The connection broke.")


class FakeLLMService:
    """A fake LLM service that records every prompt it receives.

    It reports a flood, using the prompt's last word as the location. If that word is "timeout" it
    raises ``TimeoutError``, and if it is "overloaded" it returns HTTP 503.
    """

    def __init__(self, log_dir):
        self.path = log_dir / "calls.txt"
        self.path.touch()

    def service(self):
        path = self.path

        def transport(request):
            text = json.loads(request)["prompt"]
            with path.open("a") as call_log:
                call_log.write(text + "\n")
            location = text.split()[-1]
            if location == "timeout":
                raise TimeoutError
            response = json.dumps({"location": location, "disaster": "flood"})
            return 503 if location == "overloaded" else 200, json.dumps(
                {"response": response}
            )

        return LiveService(transport, RequestSettings(template="{text}"))

    def texts(self):
        return sorted(self.path.read_text().splitlines())
