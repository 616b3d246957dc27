"""Tests for table, CSV, folder and topic I/O and for scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from cartlake.schema import MESSAGE, ORDER, ORDER_LINE
from cartlake.sources.batch_table import BatchTable
from cartlake.sources.csv_files import csv_export, read_csv
from cartlake.sources.folders import read_folder
from cartlake.sources.inbox import read_drop_folder, read_inbox
from cartlake.sources.location import Location
from cartlake.sources.tables import MissingInputError, table_overwrite, read_table
from cartlake.sources.topic import FolderTopic, KafkaTopic, open_topic
from cartlake.workspace import (
    materialize,
    release,
    create_scratch_folder,
    get_checkpoint_root,
)
from tests.builders import make_event, make_df, tuples, write_rows


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_overwrite_replaces_existing_rows(spark, tmp_path):
    for table_format in ("parquet", "orc"):
        path = str(tmp_path / table_format)
        table_overwrite(spark.range(100), path, table_format)
        table_overwrite(spark.range(2), path, table_format)
        assert tuples(read_table(spark, path, table_format)) == [(0,), (1,)]


def test_overwrite_failure_between_renames_keeps_previous_version_readable(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    original_move_to = Location.move_to
    table_overwrite(spark.range(1), path)

    def fail_move_to_table_path(source, target):
        if target.path == path:
            raise OSError("made up")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(Location, "move_to", fail_move_to_table_path)
        table_overwrite(spark.range(2), path)
    assert read_table(spark, path).count() == 1
    table_overwrite(spark.range(3), path)
    (backup_path,) = tmp_path.glob("_replaced/table/*")
    assert (
        read_table(spark, path).count(),
        read_table(spark, backup_path).count(),
    ) == (3, 1)


def test_overwrite_rejects_non_table_path(spark, tmp_path):
    folder = write_files(tmp_path, {"thesis.txt": "draft"})
    for path in (folder, f"{folder}/thesis.txt"):
        with pytest.raises(FileExistsError, match="other than a table"):
            table_overwrite(spark.range(1), path)
    assert (tmp_path / "thesis.txt").exists()


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    path = write_files(
        tmp_path,
        {
            "a.csv": '\N{BOM}reordered,note,order_id\r\n1.0,"a,""b""",5\r\n\r\nn/a,,06\r\n'
        },
    )
    assert tuples(read_csv(spark, path, ORDER_LINE)) == [
        (5, None, None, 1),
        (6, None, None, None),
    ]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    path = write_files(
        tmp_path,
        {"a.csv": "order_id,product_id\n1,2\n", "b.csv": "product_id,order_id\n2,1\n"},
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, path, ORDER_LINE).collect()


def test_csv_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(2**62, ' a, "b" \\', 1e-4), (None, "ü", 0.1)],
        "id long, name string, x double",
    )
    for single_file, expected_file_count in ((False, 2), (True, 1)):
        csv_export(df.repartitionByRange(2, "x"), str(tmp_path), single_file)
        assert len(list(tmp_path.glob("*.csv"))) == expected_file_count
        assert tuples(read_csv(spark, str(tmp_path), df.schema)) == tuples(df)


def test_csv_export_writes_one_file_per_partition_by_default(spark, tmp_path):
    csv_export(spark.range(30, numPartitions=3), str(tmp_path))
    assert [
        len(part_file.read_text().splitlines()) for part_file in tmp_path.glob("*.csv")
    ] == [11, 11, 11]


def test_read_folder_prefers_csv_and_falls_back_to_parquet(spark, tmp_path):
    write_rows(tmp_path / "orders.parquet", [make_event(8)], ORDER)
    write_rows(tmp_path / "lines.parquet", [make_event(9)], ORDER_LINE)
    path = write_files(tmp_path, {"notes.txt": "order_id\n1\n"})
    assert tuples(read_folder(spark, path), "order_id", "user_id", "product_id") == [
        (8, 10, None),
        (9, None, 100),
    ]

    files = {
        "a 1.csv": "order_id,product_id\n1,2\n",
        "b[2].csv": "\nreordered,order_id\n0,3\n",
        "c.csv": "",
    }
    write_files(tmp_path, files)
    for df in (read_folder(spark, path), read_folder(spark, path, ORDER_LINE)):
        assert tuples(df, "order_id", "product_id", "reordered") == [
            (1, 2, None),
            (3, None, 0),
        ]


def test_read_folder_widens_conflicting_csv_types(spark, tmp_path):
    files = {
        "a.csv": "id,gap,code,new.flag\n1,2,7,true\n",
        "b.csv": "gap,id,code\nn/a,5000000000,x\n.5,N/A,n/a\n",
    }
    df = read_folder(spark, write_files(tmp_path, files))
    assert df.dtypes == [
        ("id", "bigint"),
        ("gap", "double"),
        ("code", "string"),
        ("new.flag", "boolean"),
    ]
    assert tuples(df) == [
        (None, 0.5, "n/a", None),
        (1, 2.0, "7", True),
        (5000000000, None, "x", None),
    ]


def test_read_folder_widens_conflicting_parquet_types(spark, tmp_path):
    row_by_schema = {
        "id int, code int": {"id": 1, "code": 7},
        "code string, id long": {"id": 2**40, "code": "n/a"},
    }
    for index, (schema, row) in enumerate(list(row_by_schema.items()) * 2):
        write_rows(tmp_path / f"[{index}].parquet", [row], StructType.fromDDL(schema))
    assert (
        tuples(read_folder(spark, str(tmp_path)), "id", "code")
        == [(1, "7")] * 2 + [(2**40, "n/a")] * 2
    )


def test_missing_input_error_includes_path(spark, tmp_path):
    missing_path = str(tmp_path / "absent")
    readers = [
        lambda: read_table(spark, missing_path),
        lambda: read_table(spark, missing_path, schema=ORDER),
        lambda: read_csv(spark, missing_path, ORDER),
        lambda: read_inbox(spark, missing_path),
        lambda: read_folder(spark, missing_path),
        lambda: read_folder(spark, write_files(tmp_path / "other", {"notes.txt": "x"})),
        lambda: read_folder(spark, write_files(tmp_path / "blank", {"a.csv": ""})),
        lambda: FolderTopic(missing_path).read(spark),
        lambda: FolderTopic(missing_path).stream(spark),
    ]
    for read in readers:
        with pytest.raises(MissingInputError, match=tmp_path.name):
            read()


def test_read_drop_folder_filters_by_subfolder_and_extension(spark, tmp_path):
    files = {
        "orders/a.csv": "user_id,order_id\n1,2\n",
        "orders/a.log": "x\n1\n",
        "other/a.csv": "order_id\n3\n",
    }
    orders_df = read_drop_folder(
        read_inbox(spark, write_files(tmp_path, files)), "orders", ORDER
    )
    assert tuples(orders_df, "file_path", "order_id", "user_id") == [
        ("orders/a.csv", 2, 1)
    ]


def test_folder_topic_publish_is_idempotent_and_partitions_by_key_with_contiguous_offsets(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"), partitions=3)

    def publish(delivery_id):
        key = (F.col("id") % 20).cast("string").cast("binary").alias("msg_key")
        return topic.publish(
            spark.range(100).select(
                key, F.lit(delivery_id.encode()).alias("msg_value")
            ),
            delivery_id,
        )

    assert [publish("a"), publish("b"), publish("a")] == [100, 100, 0]
    topic_df = topic.read(spark)
    for partition in range(3):
        offsets, values = zip(
            *tuples(
                topic_df.filter(topic_df.msg_partition == partition),
                "msg_offset",
                "msg_value",
            )
        )
        assert list(offsets) == list(range(len(offsets)))
        assert list(values) == [b"a"] * (len(values) // 2) + [b"b"] * (len(values) // 2)
    assert len(set(tuples(topic_df, "msg_partition", "msg_offset"))) == 200
    assert len(set(tuples(topic_df, "msg_key", "msg_partition"))) == 20


def test_open_topic_parses_uri():
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    topic = open_topic("kafka://one:9092,two:9092/orders", max_per_batch=5)
    assert topic == KafkaTopic("one:9092,two:9092", "orders", 5)
    assert (
        topic.source_options().items()
        >= {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "5"}.items()
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic("kafka://one:9092")


def test_kafka_topic_maps_to_and_from_connector_schema(spark, tmp_path, monkeypatch):
    """Use a fake connector with the Kafka connector's columns so that no broker is required."""

    class FakeKafkaReader(DataSourceReader):
        def read(self, partition):
            yield b"7", b"{}", "orders", 3, 41, datetime(2025, 1, 1), 0

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, records):
            for key, value, (header,) in records:
                (tmp_path / f"{header.value.decode()}-{key.decode()}").write_bytes(
                    value
                )
            return WriterCommitMessage()

    class FakeKafkaConnector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, kind int"

        def reader(self, schema):
            assert self.options["subscribe"] == "orders"
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            assert self.options["topic"] == "orders" and schema.names == [
                "key",
                "value",
                "headers",
            ]
            return FakeKafkaWriter()

    spark.dataSource.register(FakeKafkaConnector)
    monkeypatch.setattr(
        "cartlake.sources.topic.KAFKA_CONNECTOR", FakeKafkaConnector.name()
    )
    topic = KafkaTopic("broker:9092", "orders")
    assert topic.read(spark).dtypes == make_df(spark, [], MESSAGE).dtypes
    assert topic.read(spark).first()[:4] == (b"7", b"{}", 3, 41)
    assert topic.publish(topic.read(spark), "again") == 1
    assert (tmp_path / "again-7").read_bytes() == b"{}"


def test_scratch_folders_are_unique_and_under_checkpoint_root(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_root(spark)
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(2), spark.range(2, 3))
    files = [Location(spark, file) for file in scratch_df.inputFiles()]
    assert tuples(scratch_df) == [(0,), (1,), (2,)]
    release(scratch_df)
    assert not any(file.exists() for file in files)
    table_overwrite(spark.range(1), str(tmp_path / "kept"))
    with pytest.raises(KeyError):
        release(read_table(spark, tmp_path / "kept"))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


class TestBatchTable:
    SCHEMA = "id long, value long"

    def rows(self, spark, values_by_id: dict):
        rows = [{"id": key, "value": value} for key, value in values_by_id.items()]
        return make_df(spark, rows, StructType.fromDDL(self.SCHEMA))

    def test_upserts_deletes_and_time_travel(self, spark, tmp_path):
        table = BatchTable(spark, str(tmp_path), self.SCHEMA, key=["id"])
        assert (tuples(table.read()), table.next_batch()) == ([], 0)
        table.upsert(self.rows(spark, {1: 10, 2: 20, 3: 30}), 0)
        table.upsert(self.rows(spark, {2: 21, 3: -1}), 4, deleted=F.col("value") < 0)
        table.upsert(self.rows(spark, {2: 22, 4: 40}), 5)
        assert tuples(table.read()) == [(1, 10), (2, 22), (4, 40)]
        assert tuples(table.read(before=5)) == [(1, 10), (2, 21)]
        assert tuples(table.read(matching=spark.range(2, 4))) == [(2, 22)]
        assert tuples(table.read_batch(4)) == [(2, 21)]
        table.replace(self.rows(spark, {9: 90}), table.next_batch())
        assert tuples(table.read()) == [(9, 90)]

    def test_append_is_atomic_and_idempotent(self, spark, tmp_path):
        table = BatchTable(spark, str(tmp_path), self.SCHEMA)
        failing_df = spark.range(8).withColumn(
            "value", F.when(F.col("id") == 7, F.raise_error("made up")).cast("long")
        )
        with pytest.raises(Exception, match="made up"):
            table.append(failing_df, 1)
        assert tuples(table.read()) == []
        for _ in range(2):
            table.append(self.rows(spark, {1: 1}), 1)
        assert tuples(table.read()) == [(1, 1)]
        with pytest.raises(ValueError, match="already holds batch 1"):
            table.append(self.rows(spark, {1: 1}), 0)

    def test_compaction_deletes_only_folders_written_by_current_run(
        self, spark, tmp_path
    ):
        expected = {key: 0 for key in range(6)}
        BatchTable(spark, str(tmp_path), self.SCHEMA, key=["id"]).upsert(
            self.rows(spark, expected), 0
        )
        table = BatchTable(
            spark,
            str(tmp_path),
            self.SCHEMA,
            key=["id"],
            max_parts=3,
            retained_batches=2,
        )
        for batch_id in range(1, 14):
            updates = {batch_id % 5: batch_id}
            table.upsert(
                self.rows(spark, updates), batch_id, deleted=F.col("value") % 4 == 0
            )
            assert dict(tuples(table.read(before=batch_id))) == expected
            expected = {
                key: value
                for key, value in (expected | updates).items()
                if value == 0 or value % 4
            }
        assert dict(tuples(table.read())) == expected
        assert list(tmp_path.glob("batches_0_0_*/*.parquet"))
        assert len(list(tmp_path.glob("batches_*"))) <= 8

    def test_unused_folders_lists_obsolete_batches(self, spark, tmp_path):
        table = BatchTable(spark, str(tmp_path), self.SCHEMA)
        for batch_id in range(3):
            table.replace(self.rows(spark, {1: batch_id}), batch_id)
        assert table.unused_folders() == [
            str(path) for path in tmp_path.glob("batches_0_0_*")
        ]
