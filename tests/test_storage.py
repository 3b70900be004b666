"""Tests for versioned tables, the shared folder, and the options and data passed to connectors."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from postsift.functions.times import DateRange
from postsift.sources.storage import CHECKPOINT_DIR_CONF, new_folder_path, shared_folder
from postsift.sources.tables import ConnectorTable
from postsift.sources.topics import KafkaTopic
from postsift.sources.versioned import VersionedTable
from tests.helpers import assert_rows, may_timestamp, make_df, collect_rows

PAIRS_SCHEMA = "name string, value int"
KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, key=["name"], max_changes=2
    )


def test_upserts_before_and_after_compaction(spark, table, tmp_path):
    expected = {}
    for changes in (
        {"a": 1, "b": 1},
        {"a": 2},
        {"a": None, "c": 3},
        {"b": 4},
        {},
        {"c": 5},
    ):
        table.upsert(make_df(spark, PAIRS_SCHEMA, changes.items()))
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert len(list(tmp_path.glob("*-full"))) == 2
    assert_rows(table.read(before=2), [("a", 2), ("b", 1)])


@pytest.mark.parametrize("write", [VersionedTable.upsert, VersionedTable.replace])
def test_failed_write_is_not_visible_to_readers(spark, table, write):
    table.replace(make_df(spark, PAIRS_SCHEMA, [("a", 1)]))
    failing_df = make_df(spark, PAIRS_SCHEMA, [("a", 2), ("b", 0)]).withColumn(
        "value", (1 / F.col("value")).cast("int")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write(table, failing_df)
    assert collect_rows(table.read()) == [("a", 1)]
    write(table, make_df(spark, PAIRS_SCHEMA, [("a", 3)]))
    assert collect_rows(table.read()) == [("a", 3)]


def test_versions_without_success_marker_are_ignored(spark, table, tmp_path):
    table.replace(make_df(spark, PAIRS_SCHEMA, [("a", 1)]))
    writer = make_df(spark, PAIRS_SCHEMA, [("a", 2)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(str(tmp_path / "v0000000001-0000-full"))
    assert collect_rows(table.read()) == [("a", 1)]
    table.replace(make_df(spark, PAIRS_SCHEMA, [("a", 3)]))
    assert collect_rows(table.read()) == [("a", 3)]


def make_mock_session(master, conf):
    return SimpleNamespace(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_scratch_folders_and_checkpoints_use_configured_folder():
    session = make_mock_session("yarn", {CHECKPOINT_DIR_CONF: "hdfs:///shared/"})
    assert new_folder_path(session, "x").startswith("hdfs:///shared/x-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_local_session_creates_default_shared_folder():
    assert Path(shared_folder(make_mock_session("local[8]", {}))).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_shared_folder(master):
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        shared_folder(make_mock_session(master, {}))


@pytest.fixture
def connector(monkeypatch):
    """Mock a connector: record its settings, capture the saved DataFrame in ``rows`` and return ``rows`` on load."""
    captured = SimpleNamespace(rows=None)

    def make_recorder(name):
        def record_call(self, *args, **options):
            setattr(captured, name, options or args[0])
            return self

        return record_call

    for io_class in (DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(io_class, "format", make_recorder("format"))
        monkeypatch.setattr(io_class, "options", make_recorder("options"))
    monkeypatch.setattr(DataFrameWriter, "mode", make_recorder("mode"))
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: setattr(captured, "rows", writer._df)
    )
    monkeypatch.setattr(DataFrameReader, "load", lambda reader: captured.rows)
    return captured


def test_appends_to_warehouse_table_by_name(spark, connector):
    # These are dummy credentials.
    table = ConnectorTable(spark, "REPORTS", "warehouse", {"password": "not-a-secret"})
    table.append(make_df(spark, PAIRS_SCHEMA, [("a", 1)]))
    assert (connector.format, connector.mode) == ("warehouse", "append")
    assert connector.options == {"password": "not-a-secret", "dbtable": "REPORTS"}
    assert collect_rows(table.read()) == [("a", 1)]
    assert "not-a-secret" not in repr(table)


def test_database_table_uses_partitioned_read(spark, connector):
    connector.rows = make_df(spark, "lowest int, highest int", [(3, 90)])
    ConnectorTable(spark, "REPORTS", split_column="N", readers=4).read()
    partition_options = {
        "partitionColumn": "N",
        "lowerBound": "3",
        "upperBound": "90",
        "numPartitions": "4",
    }
    assert connector.options == {"dbtable": "REPORTS", **partition_options}

    connector.rows = make_df(spark, "lowest int, highest int", [(None, None)])
    ConnectorTable(spark, "EMPTY").read()
    assert connector.options == {"dbtable": "EMPTY"}


def test_kafka_messages_have_no_key_and_preserve_producer_timestamp(spark, connector):
    topic = KafkaTopic(spark, "broker.example:9092")
    topic.append(
        make_df(
            spark,
            "msg_value binary, msg_timestamp timestamp",
            [(b"ours", may_timestamp(1, 6))],
        )
    )
    assert (connector.format, connector.options["topic"]) == ("kafka", "disaster-posts")
    ((value, headers),) = connector.rows.toArrow().to_pandas().itertuples(index=False)

    records = [
        (None, value, topic.name, 0, 7, may_timestamp(9), 0, list(headers)),
        (None, b"theirs", topic.name, 0, 8, may_timestamp(9), 0, None),
    ]
    connector.rows = make_df(spark, KAFKA_SCHEMA, records)
    expected = [
        (7, 0, topic.name, None, b"ours", may_timestamp(1, 6), 0),
        (8, 0, topic.name, None, b"theirs", may_timestamp(9), 0),
    ]
    assert_rows(topic.read(), expected)
    assert (connector.options["subscribe"], connector.options["startingOffsets"]) == (
        topic.name,
        "earliest",
    )
    assert_rows(topic.read(DateRange.of(may_timestamp(1).date())), expected[:1])
    assert (
        int(connector.options["startingTimestamp"])
        == may_timestamp(1).timestamp() * 1000
    )
