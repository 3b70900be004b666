"""The ``warc`` data source for web archives, with predicate pushdown on header columns.

Each task parses a record's headers first. If they fail the pushed predicates, or the schema has no
block columns, the record's block is skipped without being decoded.
"""

from __future__ import annotations

import io
import logging
import operator
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from postsift.llm.warc_records import (
    CORRUPTION_ERRORS,
    Headers,
    compress_record,
    read_records,
    split_block,
)
from postsift.sources.storage import resolve_file_system, qualify_uri, make_folder

SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, refers_to string, "
    "payload_digest string, content_type string, content_length bigint, "
    "headers map<string, string>, file string, http_head string, payload binary"
)
_HEADER_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_BLOCK_COLUMNS = ("http_head", "payload")
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_SUFFIXES = (".warc", ".warc.gz")
_IN_PROGRESS_SUFFIX = ".open"
_FILE_BYTES = 128 * 1024 * 1024
_OPEN_COST_BYTES = 256 * 1024
_BATCH_BYTES = 4 * 1024 * 1024
_RECORD_BYTES = 1024
_BUFFER_BYTES = 64 * 1024


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read an archive, or all ``.warc`` and ``.warc.gz`` files under a folder, as one row per record.

    ``schema`` may omit any column of ``SCHEMA``, and may add string or bigint columns for other header
    fields, with ``-`` replaced by ``_`` in their names. Missing fields and invalid bigint values are null.
    ``payload`` is the raw block, excluding the ``http_head`` of an HTTP message. Predicates on header
    columns in ``where`` are pushed down. An empty file or folder returns no rows.

    Files are not split. They are bin-packed into partitions of up to ``maxPartitionBytes``, or smaller ones
    if needed to reach ``minPartitions``. A corrupt file fails the read unless the ``skipDamaged`` option is
    set, in which case the records before the corruption are returned.
    """
    register(spark)
    options = {
        "minPartitions": spark.sparkContext.defaultParallelism,
        "pushFilters": True,
        **options,
    }
    scan = (
        spark.read.format(WarcSource.name())
        .schema(schema)
        .options(**options)
        .load(qualify_uri(spark, path))
    )
    # Spark 4.1 caches one planned reader per load, so predicates pushed for one query on a DataFrame would leak
    # into others. Filters are never pushed past a nondeterministic one, so adding one limits pushdown to ``where``.
    return scan.where(where).where(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, folder: str, **options: object) -> None:
    """Append rows of ``headers`` (a map) and ``block`` (null is written as empty) to a folder as ``.warc.gz`` files.

    A task rolls over to a new file on reaching the ``maxFileBytes`` option. Files get their final names only
    after all tasks have succeeded, so readers never see output from failed or duplicate task attempts.
    """
    register(records.sparkSession)
    writer = (
        records.select("headers", "block")
        .write.format(WarcSource.name())
        .options(**options)
    )
    writer.mode("append").save(make_folder(records.sparkSession, folder))


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with a session.

    The ``pushFilters`` read option enables predicate pushdown. A DataFrame loaded with it must always have
    the same filters pushed down, which ``read_warc`` guarantees.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives can only be appended to.")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema = schema
        self.options = options
        self.predicates = []
        non_header_columns = {"headers", "file", *_BLOCK_COLUMNS}
        self.header_types = {
            field.name: field.dataType
            for field in schema
            if field.name not in non_header_columns
        }
        if not set(self.header_types.values()) <= {StringType(), LongType()}:
            raise ValueError(
                "A column for a header field must be a string or a bigint."
            )

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        if not self._is_set("pushFilters"):
            return filters
        self.predicates = [
            predicate for predicate in filters if self._can_test(predicate)
        ]
        return [predicate for predicate in filters if not self._can_test(predicate)]

    def partitions(self) -> list[ds.InputPartition]:
        file_system, path = resolve_file_system(self.options["path"])
        files = [file_system.get_file_info(path)]
        if not files[0].is_file:
            entries = file_system.get_file_info(FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.base_name.endswith(_SUFFIXES)
            ]
        costs = sorted(
            ((file.size + _OPEN_COST_BYTES, file.path) for file in files), reverse=True
        )
        avg_partition_bytes = sum(cost for cost, _ in costs) / int(
            self.options.get("minPartitions", 1)
        )
        max_partition_bytes = min(
            int(self.options.get("maxPartitionBytes", _FILE_BYTES)), avg_partition_bytes
        )
        groups, group_bytes = [[]], 0
        for cost, file in costs:
            if group_bytes and group_bytes + cost > max_partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file)
            group_bytes += cost
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += _RECORD_BYTES + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        file_system, _ = resolve_file_system(self.options["path"])
        include_blocks = any(name in self.schema.names for name in _BLOCK_COLUMNS)

        def matches_predicates(headers: Headers) -> bool:
            return all(self._test(predicate, headers) for predicate in self.predicates)

        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for headers, block in read_records(
                    file, matches_predicates, include_blocks
                ):
                    row = {
                        name: self._value(name, headers) for name in self.header_types
                    }
                    if include_blocks:
                        row.update(zip(_BLOCK_COLUMNS, split_block(headers, block)))
                    yield row | {"headers": headers, "file": path}
            except CORRUPTION_ERRORS as error:
                if not self._is_set("skipDamaged"):
                    raise ValueError(
                        f"The archive {path} is damaged: {error}"
                    ) from error
                logging.getLogger(__name__).warning(
                    "Skipping the rest of %s: %s", path, error
                )

    def _is_set(self, option: str) -> bool:
        return self.options.get(option, "false").lower() == "true"

    def _value(self, column: str, headers: Headers) -> str | int | None:
        value = headers.get(
            _HEADER_BY_COLUMN.get(column) or column.lower().replace("_", "-")
        )
        if value is None or isinstance(self.header_types[column], StringType):
            return value
        return (
            int(value)
            if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
            else None
        )

    def _can_test(self, predicate: ds.Filter) -> bool:
        if isinstance(predicate, ds.Not):
            return self._can_test(predicate.child)
        supported_types = (
            *_COMPARISONS,
            ds.In,
            ds.EqualNullSafe,
            ds.IsNull,
            ds.IsNotNull,
        )
        return (
            isinstance(predicate, supported_types)
            and predicate.attribute[0] in self.header_types
        )

    def _test(self, predicate: ds.Filter, headers: Headers) -> bool | None:
        """Evaluate the predicate using SQL three-valued logic, with None for unknown."""
        if isinstance(predicate, ds.Not):
            result = self._test(predicate.child, headers)
            return None if result is None else not result
        value = self._value(predicate.attribute[0], headers)
        if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
            return (value is None) == isinstance(predicate, ds.IsNull)
        if isinstance(predicate, ds.EqualNullSafe):
            return value == predicate.value
        if value is None or predicate.value is None:
            return None
        if isinstance(predicate, ds.In):
            return value in predicate.value or (
                None if None in predicate.value else False
            )
        return _COMPARISONS[type(predicate)](value, predicate.value)


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.file_bytes = int(options.get("maxFileBytes", _FILE_BYTES))
        self.level = int(options.get("compressionLevel", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, folder = resolve_file_system(self.folder)
        members = (
            compress_record(headers.as_py() or [], block.as_py() or b"", self.level)
            for batch in iterator
            for headers, block in zip(batch["headers"], batch["block"])
        )
        paths = []
        while member := next(members, None):
            paths.append(f"{folder}/part-{uuid.uuid4().hex}.warc.gz")
            temp_path = paths[-1] + _IN_PROGRESS_SUFFIX
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                bytes_written = file.write(member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, _ = resolve_file_system(self.folder)
        for message in messages:
            for path in message.paths:
                file_system.move(path + _IN_PROGRESS_SUFFIX, path)
