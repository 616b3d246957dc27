"""The order topic, backed by either Kafka or a folder of Parquet files.

Both backends return the columns of `schema.MESSAGE`, so jobs can use them interchangeably.
"""

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cartlake.schema import MESSAGE
from cartlake.sources.location import Location
from cartlake.sources.tables import expecting, staging_folder, read_table_stream
from cartlake.workspace import materialize, release

KAFKA_CONNECTOR = "kafka"
KAFKA_SCHEME = "kafka://"

_OFFSET_SHIFT_SCHEMA = pa.schema(
    {"msg_partition": pa.int32(), "task": pa.int32(), "shift": pa.int64()}
)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. `max_per_batch` limits the number of files per micro-batch."""

    path: str
    max_per_batch: int | None = None
    partitions: int = 12

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        with expecting("topic", self.path):
            return spark.read.schema(MESSAGE).parquet(
                self.path, recursiveFileLookup=True
            )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return read_table_stream(spark, self.path, MESSAGE, self.max_per_batch)

    def publish(self, df: DataFrame, delivery_id: str) -> int:
        """Publish `msg_key` and `msg_value` rows and return their count, or 0 if `delivery_id` was already published.

        Messages are hash-partitioned by key, and offsets continue without gaps from each partition's end offset.
        The files are committed with a single rename, so consumers never see a partial delivery.
        """
        spark = df.sparkSession
        root = Location(spark, self.path)
        if (root / delivery_id).exists():
            return 0
        # Each task assigns a contiguous ID range per topic partition. Shifting each range gives the final offsets
        # without shuffling messages, and the broadcast table of shifts has at most tasks * partitions rows.
        partition_col = F.pmod(F.hash("msg_key"), F.lit(self.partitions)).alias(
            "msg_partition"
        )
        id_cols = {
            "task": F.spark_partition_id(),
            "number": F.monotonically_increasing_id(),
        }
        sorted_df = df.select(
            "msg_key", "msg_value", partition_col
        ).sortWithinPartitions("msg_partition")
        numbered_df = materialize(sorted_df.withColumns(id_cols))
        id_ranges = (
            numbered_df.groupBy("msg_partition", "task")
            .agg(F.min("number"), F.count("*"))
            .collect()
        )

        end_offsets, shifts = self._ends(spark), []
        for partition_id, task, min_id, count in sorted(id_ranges):
            shifts.append(
                {
                    "msg_partition": partition_id,
                    "task": task,
                    "shift": end_offsets[partition_id] - min_id,
                }
            )
            end_offsets[partition_id] += count
        shifts = F.broadcast(
            spark.createDataFrame(pa.Table.from_pylist(shifts, _OFFSET_SHIFT_SCHEMA))
        )
        metadata_cols = {
            "msg_offset": F.col("number") + F.col("shift"),
            "msg_timestamp": F.current_timestamp(),
        }
        with staging_folder(root) as staging:
            output_df = numbered_df.join(shifts, ["msg_partition", "task"]).withColumns(
                metadata_cols
            )
            output_df.select(*MESSAGE.names).write.parquet(staging.path)
            for partition_id, end_offset in end_offsets.items():
                (staging / f"_end_{partition_id}_{end_offset}").touch()
            staging.move_to(root / delivery_id)
        release(numbered_df)
        return sum(id_range[-1] for id_range in id_ranges)

    def _ends(self, spark: SparkSession) -> Counter[int]:
        """Return each partition's next offset.

        Deliveries record their end offsets in marker files, so only files from other producers need to be scanned.
        """
        root = Location(spark, self.path)
        end_offsets = Counter()
        external_names = {
            name for name in root.names() if not name.startswith(("_", "."))
        }
        for marker in root.names("[!_]*/_end_*"):
            delivery_id, partition_id, end_offset = re.fullmatch(
                r"(.*)/_end_(-?\d+)_(\d+)", marker
            ).groups()
            end_offsets |= {int(partition_id): int(end_offset)}
            external_names.discard(delivery_id)
        if external_names:
            paths = (f"{self.path}/{name}" for name in external_names)
            external_df = spark.read.schema(MESSAGE).parquet(
                *paths, recursiveFileLookup=True
            )
            end_offsets |= dict(
                external_df.groupBy("msg_partition")
                .agg(F.max("msg_offset") + 1)
                .collect()
            )
        return end_offsets


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. `max_per_batch` limits the messages per micro-batch."""

    servers: str
    name: str
    max_per_batch: int | None = None

    def source_options(self) -> dict[str, str]:
        """Return the connector options for reading the topic from its earliest offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.max_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_per_batch)
        return options

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._load(spark, spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return self._load(spark, spark.readStream)

    def publish(self, df: DataFrame, delivery_id: str) -> int:
        """Publish `msg_key` and `msg_value` rows with `delivery_id` in a header, and return their count.

        Kafka partitions messages by key. Delivery is at-least-once; the silver layer deduplicates.
        """
        observation = Observation()
        header = F.struct(
            F.lit("delivery").alias("key"),
            F.lit(delivery_id).cast("binary").alias("value"),
        )
        kafka_df = df.select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            F.array(header).alias("headers"),
        )
        writer = (
            kafka_df.observe(observation, F.count("*").alias("messages"))
            .write.format(KAFKA_CONNECTOR)
            .mode("append")
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()
        return observation.get["messages"]

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        """Load the topic, splitting partitions by offset range since there are far fewer partitions than cores."""
        num_tasks = spark.sparkContext.defaultParallelism
        kafka_df = (
            reader.format(KAFKA_CONNECTOR)
            .options(minPartitions=num_tasks, **self.source_options())
            .load()
        )
        return kafka_df.select(
            *(F.col(name.removeprefix("msg_")).alias(name) for name in MESSAGE.names)
        )


Topic = FolderTopic | KafkaTopic


def open_topic(address: str, max_per_batch: int | None = None) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, or a `FolderTopic` for any other address."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, max_per_batch)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {address}")
    return KafkaTopic(servers, name, max_per_batch)
