"""Streaming helpers that use Spark's state store to keep per-batch cost independent of history size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartlake.operators.cleaning import stamp
from cartlake.sources.batch_table import BatchTable
from cartlake.sources.location import Location
from cartlake.sources.tables import staging_folder, read_table_stream


class BatchFeed:
    """A folder that passes micro-batches from one stream to the next, atomically and exactly once.

    A stream in update mode supports only one aggregation, so a second aggregation needs a second stream.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema

    def exists(self) -> bool:
        """Return whether a stream has written to the feed or started reading it."""
        return self._folder.exists()

    def last_batch(self) -> int | None:
        """Return the latest batch ID, or None if there are no batches."""
        return max(map(int, self._folder.names("[0-9]*")), default=None)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. Replays are still computed, since the stream commits no state otherwise."""
        with staging_folder(self._folder) as staging:
            batch_df.select(*self._schema.names).write.parquet(staging.path)
            if not (batch_folder := self._folder / str(batch_id)).exists():
                staging.move_to(batch_folder)

    def stream(self) -> DataFrame:
        """Read all batches as a stream, which may start before the first batch is written."""
        if not self.exists():
            (self._folder / "_started").touch()
        return read_table_stream(self._spark, self._folder.path, self._schema)


def with_known_keys(stream_df: DataFrame, key: str) -> DataFrame:
    """Add an `arrived_at` timestamp to each row, plus a row with `known_since` for each previously seen key."""
    timestamped_df = stamp(stream_df, "arrived_at")
    keys_df = timestamped_df.groupBy(key).agg(F.min("arrived_at").alias("known_since"))
    return timestamped_df.unionByName(
        keys_df.filter(F.col("known_since") < F.current_timestamp()),
        allowMissingColumns=True,
    )


def lookup_existing_rows(
    table: BatchTable,
    batch_df: DataFrame,
    key_cols: list[str],
    batch_id: int,
    time_col: str,
) -> DataFrame:
    """Return the rows stored before `batch_id` for the batch's keys that have a non-null `known_since`.

    New keys need no lookup. For the rest, files whose `time_col` predates the earliest `known_since` are skipped.
    """
    known_df = batch_df.filter(F.col("known_since").isNotNull())
    since_micros = known_df.agg(F.unix_micros(F.min("known_since"))).first()[0]
    if since_micros is None:
        return table.spark.createDataFrame([], table.schema).limit(0)
    return table.read(
        batch_id,
        matching=known_df.select(key_cols),
        recent=F.col(time_col) >= F.timestamp_micros(F.lit(since_micros)),
    )
