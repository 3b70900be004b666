import gzip
import io
import random

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from postsift.llm import queries
from postsift.llm.page_archive import archive_pages, list_archived_pages
from postsift.llm.warc import SCHEMA, WarcReader, read_warc, write_warc
from postsift.llm.warc_records import CORRUPTION_ERRORS, compress_record, read_records
from tests.helpers import assert_rows, make_df, get_query_plan, read_table, collect_rows
from tests.llm.brute_force import expected_archive_records
from tests.llm.samples import records, with_extra_columns

RECORDS_SCHEMA = "headers map<string, string>, block binary"
# Synthetic pages. One contains text that looks like the start of another WARC record.
PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (
        6,
        "http://c.example/\r\nWARC-Type: forged\r\n\r\n",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nété 😀\x00",
    ),
    (8, "", None),
    (-(2**63), "http://é.example/", ""),
    (None, "http://d.example/", "alone"),
    (
        9,
        "http://e.example/" + "x" * 100_000,
        random.Random(1).randbytes(3_000_000).hex(),
    ),
]


def make_gzip_member(record_type, block, **headers):
    return compress_record(
        [("WARC-Type", record_type), *headers.items()], block, level=6
    )


@pytest.fixture(scope="module")
def mixed_folder(tmp_path_factory):
    """Write the same four records to an uncompressed WARC file and three gzip variants."""
    members = [
        make_gzip_member("warcinfo", b"software: test"),
        make_gzip_member("request", b"GET /", Rank="1"),
        make_gzip_member(
            "response",
            b"HTTP/1.1 200 OK\r\n\r\nbody",
            **{"Content-Type": "application/http", "Rank": "20"},
        ),
        make_gzip_member("resource", b"", Rank="many"),
    ]
    uncompressed = list(map(gzip.decompress, members))
    folder = tmp_path_factory.mktemp("mixed archives")
    (folder / "deeper").mkdir()
    (folder / "plain.warc").write_bytes(b"".join(uncompressed))
    (folder / "skippable.warc.gz").write_bytes(b"".join(members))
    (folder / "deeper" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, uncompressed))
    )
    (folder / "whole.warc.gz").write_bytes(gzip.compress(b"".join(uncompressed)))
    (folder / "empty.warc").touch()
    (folder / "lost-task.warc.gz.open").write_bytes(members[0][:9])
    return str(folder)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_round_trip_preserves_edge_case_pages(
    spark, tmp_path, either_join, min_revisit_bytes
):
    archive_pages(
        with_extra_columns(make_df(spark, "pages", PAGES), "payload", "content"),
        str(tmp_path),
        min_revisit_bytes,
    )
    assert_rows(
        list_archived_pages(spark, str(tmp_path)).drop("url"),
        expected_archive_records(PAGES, min_revisit_bytes),
    )


def test_revisits_resolve_to_original_payload_and_files_are_valid_gzip(spark, tmp_path):
    archive_pages(make_df(spark, "pages", PAGES), str(tmp_path))
    warc_records = records(read_warc(spark, str(tmp_path)))
    payloads = {record["record_id"]: record["payload"] for record in warc_records}
    restored = [
        payloads[record["refers_to"] or record["record_id"]].decode()
        for record in warc_records
    ]
    assert sorted(restored) == sorted(html or "" for _, _, html in PAGES)
    assert all(
        record["payload"] == b""
        for record in warc_records
        if record["record_type"] == "revisit"
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.iterdir()
    )


def test_handles_empty_input(spark, tmp_path):
    archive_pages(make_df(spark, "pages", []), str(tmp_path))
    assert list_archived_pages(spark, str(tmp_path)).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    assert_rows(
        queries.warc_round_trip(spark, data_dir).drop("url"),
        expected_archive_records(read_table(data_dir, "pages")),
    )


def test_reads_uncompressed_and_gzip_files(spark, mixed_folder):
    warc_df = read_warc(
        spark,
        mixed_folder,
        "record_type string, rank bigint, http_head string, payload binary",
    )
    expected = [
        ("warcinfo", None, None, b"software: test"),
        ("request", 1, None, b"GET /"),
        ("response", 20, "HTTP/1.1 200 OK", b"body"),
        ("resource", None, None, b""),
    ]
    assert_rows(warc_df, expected * 4)


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'response'",
        "record_type in ('request', 'resource') and rank is null",
        "record_type like 're%' and record_type not like '%ce' and record_type like '%s%'",
        "rank > 3 and rank <= 20",
        "not rank <=> 1",
        "rank != 1",
    ],
)
def test_predicate_pushdown_matches_spark_filter(spark, mixed_folder, condition):
    schema = "record_type string, rank bigint"
    unfiltered_df = make_df(
        spark, schema, collect_rows(read_warc(spark, mixed_folder, schema))
    )
    assert_rows(
        read_warc(spark, mixed_folder, schema, condition),
        collect_rows(unfiltered_df.filter(condition)),
    )
    assert "PushedFilters: []" not in get_query_plan(
        read_warc(spark, mixed_folder, schema, condition)
    )


def test_dataframe_can_be_reused_with_different_filters(spark, mixed_folder):
    warc_df = read_warc(spark, mixed_folder, where="record_type is not null")
    requests_df = warc_df.filter("record_type = 'request'")
    non_requests_df = warc_df.filter("record_type != 'request'")
    assert [
        requests_df.count(),
        warc_df.count(),
        non_requests_df.count(),
        requests_df.union(non_requests_df).count(),
    ] == [4, 16, 12, 16]
    assert warc_df.union(requests_df).union(warc_df).count() == 36


def test_only_header_predicates_are_pushed_down(spark):
    reader = WarcReader(StructType.fromDDL(SCHEMA), {"pushFilters": "true"})
    payload_filter = ds.IsNotNull(("payload",))
    assert list(
        reader.pushFilters([ds.EqualTo(("record_type",), "response"), payload_filter])
    ) == [payload_filter]


def test_skipped_blocks_are_not_decoded():
    # Deliberately corrupt the middle of the first block.
    corrupt_member = bytearray(
        make_gzip_member("resource", random.Random(2).randbytes(50_000).hex().encode())
    )
    corrupt_member[20_000:20_100] = bytes(100)
    content = bytes(corrupt_member) + make_gzip_member("response", b"fine")
    responses = read_records(
        io.BytesIO(content), lambda headers: headers["warc-type"] == "response", True
    )
    assert [block for _, block in responses] == [b"fine"]
    assert len(list(read_records(io.BytesIO(content), bool, False))) == 2
    with pytest.raises(CORRUPTION_ERRORS):
        list(read_records(io.BytesIO(content), bool, True))


def test_parses_folded_and_repeated_header_fields():
    content = b"WARC/1.0\nNote: one\n  two\nNOTE: three\nContent-Length: 1\n\nx\n\n"
    assert list(read_records(io.BytesIO(content), bool, True)) == [
        ({"note": "one two, three", "content-length": "1"}, b"x")
    ]


@pytest.mark.parametrize("name", ["cut.warc", "cut.warc.gz"])
def test_truncated_file_raises_unless_skip_damaged_is_set(spark, tmp_path, name):
    content = make_gzip_member("resource", b"complete") + make_gzip_member(
        "resource", b"cut off in the middle"
    )
    (tmp_path / name).write_bytes(
        (content if name.endswith("gz") else gzip.decompress(content))[:-12]
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path / name), "record_type string").collect()
    assert_rows(
        read_warc(spark, str(tmp_path), "payload binary", skipDamaged=True),
        [(b"complete",)],
    )


def test_files_roll_over_and_are_packed_into_partitions(spark, tmp_path):
    rows = [
        ({"Rank": str(rank)}, random.Random(rank).randbytes(1000)) for rank in range(40)
    ]
    write_warc(
        make_df(spark, RECORDS_SCHEMA, [*rows, (None, None)]).coalesce(1),
        str(tmp_path),
        maxFileBytes=4000,
    )
    assert len(list(tmp_path.iterdir())) == 11
    warc_df = read_warc(
        spark,
        str(tmp_path),
        "rank bigint",
        maxPartitionBytes=1_100_000,
        minPartitions=1,
    )
    assert warc_df.selectExpr("spark_partition_id()").distinct().count() == 3
    assert_rows(warc_df, [(None,), *((rank,) for rank in range(40))])


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    records_df = spark.range(0, 25_000, 1, 1).selectExpr(
        "map('Rank', string(id)) as headers", "X'00' as block"
    )
    write_warc(
        records_df.mapInArrow(fail_first_attempt, records_df.schema), str(tmp_path)
    )
    assert read_warc(spark, str(tmp_path), "rank bigint").count() == 25_000
