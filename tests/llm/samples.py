"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that operators use internally, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "_key",
    "_value",
    "_record",
    "_redacted",
    "_winner",
    "doc",
    "row",
    "key",
    "block",
    "size",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, length, vocabulary=5000):
    """Generate random words with a skewed frequency distribution, as in real text."""
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def make_near_duplicate(words, seed, num_edits):
    """Return a copy of ``words`` with ``num_edits`` of them replaced by unique tokens."""
    words = list(words)
    for pos in random.Random(seed).sample(range(len(words)), num_edits):
        words[pos] = f"x{seed}y{pos}"
    return words


def join_words(*parts):
    return " ".join(word for part in parts for word in part)


def edge_case_documents():
    """Return rows covering nulls, blanks, non-ASCII text, duplicate rows, duplicate IDs and very long texts."""
    passage = join_words(generate_words("odd", 80))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "one"),
        (9006, "ÉTÉ été 😀 \x1c İstanbul   K\x00k"),
        (9007, passage),
        (9007, passage),
        (9008, join_words(generate_words("first of an id", 70))),
        (9008, join_words(generate_words("second of an id", 70))),
        (None, passage.upper().replace(" ", " \n ")),
        (None, join_words(generate_words("no id", 60))),
        (None, None),
        (-(2**63), join_words(generate_words("long", 60_000))),
        (2**63 - 1, "again " * 30_000),
        (9009, "z" * 300_000),
    ]


def heavily_duplicated_rows():
    """Return hundreds of exact duplicates, with and without IDs, plus a near-duplicate of each non-null text."""
    with_id = generate_words("with an id", 90)
    without_id = generate_words("without an id", 90)
    duplicates = [
        (8001, join_words(with_id)),
        (None, join_words(without_id)),
        (8002, None),
    ] * 200
    return [
        *duplicates,
        (8003, join_words(with_id, ["more"])),
        (None, join_words(without_id, ["more"])),
    ]


def documents(spark, rows):
    return make_df(spark, DOCS_SCHEMA, rows)


def with_extra_columns(df, *names):
    """Add the ``INTERNAL_COLUMN_NAMES`` and ``names`` columns, each with its own name as a literal value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *names))
    )


def records(df):
    return df.toArrow().to_pylist()


def assert_extra_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )
