"""Parse and validate daily CSV files, given as rows of ``file_path`` and ``content``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions import csv_text
from postsift.operators.columns import with_column_once

FILE_PREFIX = "posts_"


def parse_file_date(file_path: Column, prefix: str = FILE_PREFIX) -> Column:
    """Parse the date from a ``<prefix>YYYY-MM-DD.csv`` file name. Other names and invalid dates return null."""
    pattern = rf"(?:\A|/)\Q{prefix}\E((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.csv\z"
    return F.regexp_extract(file_path, pattern, 1).try_cast("date")


def _with_header_and_lines(files: DataFrame, content: Column) -> DataFrame:
    parsed = with_column_once(files, "_lines", csv_text.records(content))
    parsed = with_column_once(
        parsed, "_header", csv_text.parse_fields(F.get("_lines", 0))
    )
    return parsed.withColumn("_lines", F.slice("_lines", 2, F.array_size("_lines")))


def file_records(files: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Parse files with valid names into one row per record: ``file_path``, ``run_date`` and a ``record`` map."""
    dated = files.withColumn(
        "run_date", parse_file_date(F.col("file_path"), prefix)
    ).dropna(subset="run_date")
    lines = _with_header_and_lines(dated, F.col("content")).select(
        "file_path", "run_date", "_header", F.explode("_lines").alias("_line")
    )
    lines = with_column_once(lines, "_values", csv_text.parse_fields(F.col("_line")))
    record = csv_text.map_by_header(F.col("_header"), F.col("_values"))
    return lines.select("file_path", "run_date", record.alias("record"))


def extract_post_fields(records: DataFrame) -> DataFrame:
    """Replace the ``record`` map with ``id`` and ``text`` columns. Missing keys become null."""
    return records.withColumns(
        {name: F.col("record")[name] for name in ("id", "text")}
    ).drop("record")


def validate_files(files: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Return each file's run date, record count and ``status`` (the first failed check, or ``ok``)."""
    content = F.col("content")
    header = F.col("_header")
    run_date = F.col("run_date")
    dated = files.withColumn("run_date", parse_file_date(F.col("file_path"), prefix))
    status = (
        F.when(run_date.isNull(), "bad_name")
        .when(header.isNull(), "empty")
        .when(
            ~(F.array_contains(header, "id") & F.array_contains(header, "text")),
            "bad_header",
        )
        .when(~csv_text.has_record_terminator(content), "cut_off")
        .when(
            F.exists(
                "_lines",
                lambda line: F.size(csv_text.split_raw_fields(line)) != F.size(header),
            ),
            "ragged",
        )
        .otherwise("ok")
    )
    return _with_header_and_lines(dated, F.when(run_date.isNotNull(), content)).select(
        "file_path",
        "run_date",
        status.alias("status"),
        F.array_size("_lines").cast("bigint").alias("records"),
    )


def find_missing_days(files: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Return date ranges with no file, between each feed's first date and the latest date across all feeds."""
    path = F.col("file_path")
    feed_dates = files.select(
        F.substring_index(path, "/", 1).alias("feed"),
        parse_file_date(path, prefix).alias("day"),
    )
    feed_dates = feed_dates.dropna(subset="day")
    end_exclusive = feed_dates.select(F.date_add(F.max("day"), 1)).scalar()
    # A feed has one file per day, so window partition size is bounded by the number of days.
    next_day = F.coalesce(
        F.lead("day").over(Window.partitionBy("feed").orderBy("day")), end_exclusive
    )
    return (
        feed_dates.withColumn("next_day", next_day)
        .select(
            "feed",
            F.date_add("day", 1).alias("first_missing"),
            F.date_sub("next_day", 1).alias("last_missing"),
            (F.datediff("next_day", "day") - 1).alias("days"),
        )
        .filter(F.col("days") > 0)
    )
