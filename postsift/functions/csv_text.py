"""CSV parsing with column expressions.

Spark's CSV reader applies one header to all files and does not distinguish empty fields from missing
ones. Crawler output files each have their own header and may be ragged or truncated, so they are
parsed here instead. All regex quantifiers are possessive, so matching is linear and needs no stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_BODY = r'(?:[^"]++|"")*+'
# A carriage return is literal unless it starts a CRLF, which may be truncated at the end of the file.
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
# A quote is special only at the start of a field; an unclosed quote consumes the rest of the input.
_FIELD = f'(?:"{_QUOTED_BODY}"?+)?+{_UNQUOTED_TEXT}'
_RECORD = rf"(?!\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = f'(?:"{_QUOTED_BODY}"|(?!")){_UNQUOTED_TEXT}'


def records(content: Column) -> Column:
    """Split file content into raw records, including the header. Empty lines are skipped."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def parse_fields(record: Column) -> Column:
    """Parse a record into unquoted values. Whitespace is preserved and backslashes are literal."""
    return F.transform(split_raw_fields(record), _unquote)


def _unquote(field: Column) -> Column:
    # A doubled quote is an escaped quote. Any text after the closing quote is literal.
    pattern = f'(?s)"({_QUOTED_BODY})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def map_by_header(header: Column, values: Column) -> Column:
    """Build a map from column name to value, in header order.

    Missing values become null and extra values are dropped. For duplicate column names, the last
    occurrence is used.
    """
    names = F.array_distinct(header)

    def get_value(name: Column) -> Column:
        return F.get(
            values,
            (F.size(header) - F.array_position(F.reverse(header), name)).cast("int"),
        )

    return F.map_from_arrays(names, F.transform(names, get_value))


def has_record_terminator(content: Column) -> Column:
    """True if the file ends with an unquoted line feed."""
    return content.endswith("\n") & content.rlike(
        rf"\A(?:{_CLOSED_FIELD}(?:,|\r?\n))*+\z"
    )
