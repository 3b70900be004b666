"""Store web pages as WARC archives with deduplicated payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.frames import let, empty_if_null
from postsift.llm.warc import read_warc, write_warc
from postsift.operators.lookup import LookupTable

RESPONSE, REVISIT = "response", "revisit"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Base-32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as the payload.

    When pages share a payload of at least ``min_revisit_bytes``, the page with the smallest id is written
    as a response and the rest as revisits that reference it and omit the payload. Null HTML is treated as
    empty, and a null id or URL is omitted from the headers. Null ids sort last. Rows that tie for the
    smallest id are all written as responses with the same record id. Other columns are ignored, and empty
    input writes no files.
    """
    payload = F.col("payload")
    page_id = F.col("page_id")
    payloads = pages.select(
        "page_id", "url", empty_if_null("html").cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    payloads = payloads.withColumn("content", F.unhex(F.sha2(payload, 256)))
    groups = payloads.filter(F.length(payload) >= min_revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        F.min(page_id).alias("original"), F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    payloads = LookupTable(duplicates.drop("copies"), "content").attach(payloads)

    original_id = F.col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": F.lit(
            f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(payload)),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original_id)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": page_id.cast("string"),
        "Refers-To-Page-ID": F.when(is_revisit, original_id.cast("string")),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    http_head = F.format_string(_HTTP_HEAD, F.length(payload)).cast("binary")
    records = payloads.select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_head)
        .otherwise(F.concat(http_head, payload))
        .alias("block"),
    )
    write_warc(records, folder)


def list_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record written by ``archive_pages``: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` (the id of the page that a revisit duplicates) and ``url``.

    Length and digest are computed from the payload for responses and read from the headers for revisits.
    """
    base_schema = "page_id bigint, record_type string, refers_to_page_id bigint, target_uri string"

    def read_records(
        record_type: str, extra_schema: str, length: Column, digest: Column
    ) -> DataFrame:
        records = read_warc(
            spark,
            folder,
            f"{base_schema}, {extra_schema}",
            where=F.col("record_type") == record_type,
        )
        return records.select(
            "page_id",
            length.cast("bigint").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            F.col("refers_to_page_id").alias("refers_to"),
            F.col("target_uri").alias("url"),
        )

    header_length = F.regexp_extract("http_head", r"Content-Length: (\d+)", 1)
    header_digest = F.substring_index("payload_digest", ":", -1)
    responses = read_records(
        RESPONSE, "payload binary", F.length("payload"), base32_sha1(F.col("payload"))
    )
    return responses.union(
        read_records(
            REVISIT,
            "payload_digest string, http_head string",
            header_length,
            header_digest,
        )
    )


def base32_sha1(data: Column) -> Column:
    """Return the Base32 SHA-1 digest used in WARC headers. Each 10 hex digits map to 8 Base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return F.translate(F.concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)

    return let(F.sha1(data), hex_to_base32)


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page id and payload hash, so a revisit can derive its response's id."""
    digest = F.md5(F.concat_ws(":", page_id, F.hex("content")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
