"""Strict JSON parsing. By default, ``from_json`` accepts single quotes and ignores trailing text.

The input is parsed as the first element of an array whose second element holds the input's checksum. Only a
single complete value leaves the checksum in second position, and the input cannot contain its own checksum.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse the text into a struct with schema ``fields_ddl``. Return null unless it is exactly one JSON object."""
    item_type = f"struct<{fields_ddl}, checksum string>"
    return _parse_validated_items(
        text, item_type, '{"checksum":"%s"}', lambda item: item["checksum"]
    )[0]


def is_single_json_value(text: Column) -> Column:
    """True if the text is exactly one JSON value of any type."""
    return _parse_validated_items(text, "string", '"%s"', lambda item: item).isNotNull()


def _parse_validated_items(
    text: Column,
    item_type: str,
    checksum_template: str,
    get_checksum: Callable[[Column], Column],
) -> Column:
    checksum = F.xxhash64(text).cast("string")
    prefix, suffix = checksum_template.split("%s")
    document = F.concat(
        F.lit('{"items":['), text, F.lit(f",{prefix}"), checksum, F.lit(f"{suffix}]}}")
    )
    parsed = F.from_json(
        document, f"items array<{item_type}>, broken string", _STRICT_JSON_OPTIONS
    )

    def get_items_if_valid(result: Column) -> Column:
        return F.when(
            result["broken"].isNull()
            & (get_checksum(F.get(result["items"], 1)) == checksum),
            result["items"],
        )

    # Bind the result to a lambda variable via a single-element array, so the document is parsed only once.
    return F.transform(F.array(parsed), get_items_if_valid)[0]
