"""Load and prepare documents using the input conventions shared by all operators."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.dataset import table_path

T = TypeVar("T")

BATCH_BYTES = 2 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `embeddings` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(df: DataFrame, id_col: str, priority: Column) -> DataFrame:
    """Keep the row with the highest `priority` for each non-null id, breaking ties on the other columns.

    Checks for duplicate ids first, to avoid shuffling full rows when there are none.
    """
    rows_with_id = df.filter(F.col(id_col).isNotNull())
    if rows_with_id.groupBy(id_col).count().filter("count > 1").isEmpty():
        return rows_with_id
    top_row = F.max_by(F.struct("*"), F.struct(priority, F.to_json(F.struct("*"))))
    return rows_with_id.groupBy(id_col).agg(top_row.alias("chosen")).select("chosen.*")


def documents(df: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id`, leaving all columns unchanged."""
    return deduplicate_by_id(df, "doc_id", _text_or_empty())


def prepare_documents(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null `text` and any extra columns."""
    return documents(
        df.select(
            F.col("doc_id").cast("long"), _text_or_empty().alias("text"), *extra_cols
        )
    )


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def encode_text(docs: DataFrame) -> DataFrame:
    """Cast `text` to UTF-8 bytes, which tasks can process without decoding."""
    return docs.withColumn("text", F.col("text").cast("binary"))


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Split items into chunks, yielding each as soon as its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[tuple[np.ndarray, tuple]]:
    """Rebatch a task's rows into (ids, texts) of about `target_bytes`, regardless of document length."""
    rows = (
        (doc_id.as_py(), text.as_py())
        for batch in batches
        for doc_id, text in zip(batch["doc_id"], batch["text"])
    )
    for chunk in chunk_by_size(rows, lambda row: len(row[1]) + 16, target_bytes):
        ids, texts = zip(*chunk)
        yield np.array(ids, np.int64), texts
