"""Shuffle many small records, such as one per word, as packed blocks.

A Spark row takes several times the bytes of such a record and a microsecond to process. Each task therefore
packs all records for the same bucket into one row, with a column per field, and Spark shuffles those rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.arrays import hash_pairs, run_start_mask, sort_order

MIN_BUCKET_BYTES, BUCKET_BYTES = 2 << 20, 24 << 20


def bucket_count(spark: SparkSession, record_count: float, dtype: np.dtype) -> int:
    """Return the shuffle partition count, raised to fit buckets in task memory or lowered to avoid tiny blocks."""
    total_bytes = record_count * dtype.itemsize
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return math.ceil(
        max(
            1,
            total_bytes / BUCKET_BYTES,
            min(shuffle_partitions, total_bytes / MIN_BUCKET_BYTES),
        )
    )


def block_schema(dtype: np.dtype) -> str:
    """Return the DDL schema for blocks that hold records of this dtype."""
    return ", ".join(
        ["bucket int", "records int", *(f"`{name}` binary" for name in dtype.names)]
    )


def repartition_by_bucket(blocks: DataFrame, buckets: int) -> DataFrame:
    """Shuffle blocks so that each task gets exactly one bucket."""
    return blocks.repartitionById(buckets, F.col("bucket"))


def pack(rows: np.ndarray, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Partition records by hash modulo `buckets`, producing one block per non-empty bucket."""
    bucket_ids = hashes % buckets
    order = sort_order(bucket_ids)
    rows = rows.take(order)
    bucket_ids = bucket_ids[order]
    boundaries = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(rows))
    columns = {
        "bucket": bucket_ids[boundaries[:-1]].astype(np.int32),
        "records": np.diff(boundaries).astype(np.int32),
    }
    for name in rows.dtype.names:
        column = np.ascontiguousarray(rows[name])
        buffers = [
            column[start:end].tobytes()
            for start, end in zip(boundaries, boundaries[1:])
        ]
        if codec := _codec(rows.dtype[name]):
            buffers = [codec.compress(buffer, asbytes=True) for buffer in buffers]
        columns[name] = pa.array(buffers, pa.binary())
    return pa.record_batch(columns)


def pack_salted(
    rows: np.ndarray,
    hashes: np.ndarray,
    representative_indices: np.ndarray,
    buckets: int,
) -> pa.RecordBatch:
    """Pack records with salting so that a hot key does not overload a single bucket.

    `representative_indices` maps each record to an equal record, possibly itself, that represents it in the
    unsalted bucket. Duplicates go, with a copy of their representative, to a bucket salted by its document id.
    """
    duplicate_indices = np.flatnonzero(representative_indices != np.arange(len(rows)))
    replicated_indices = np.unique(representative_indices[duplicate_indices])
    partition_hashes = np.concatenate(
        [
            hashes,
            hash_pairs(hashes[replicated_indices], rows["doc"][replicated_indices]),
        ]
    )
    partition_hashes[duplicate_indices] = hash_pairs(
        hashes[duplicate_indices],
        rows["doc"][representative_indices[duplicate_indices]],
    )
    return pack(
        np.concatenate([rows, rows.take(replicated_indices)]), partition_hashes, buckets
    )


def unpack(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """Deserialize blocks into a single structured array of records."""
    batches = list(batches)
    counts = [count for batch in batches for count in batch["records"].to_pylist()]
    rows = np.empty(sum(counts), dtype)
    for name in dtype.names:
        field_dtype = dtype[name]
        buffers = [buffer for batch in batches for buffer in batch[name].to_pylist()]
        if codec := _codec(field_dtype):
            buffers = [
                codec.decompress(buffer, count * field_dtype.itemsize, asbytes=True)
                for buffer, count in zip(buffers, counts)
            ]
        rows[name] = np.frombuffer(b"".join(buffers), field_dtype)
    return rows


def unpack_in_chunks(
    batches: Iterable[pa.RecordBatch],
    dtype: np.dtype,
    find_representatives: Callable[[np.ndarray], np.ndarray],
    limit: int = 2 * BUCKET_BYTES,
) -> Iterator[np.ndarray]:
    """Yield a bucket's records as one array, or in chunks if a hot key makes the bucket too large.

    Each chunk starts with the representatives of all earlier chunks, so duplicates can still be matched
    across chunks and memory usage scales with the number of distinct values.
    """
    representatives = np.empty(0, dtype)
    pending_batches = []
    pending_bytes = 0
    for batch in batches:
        start = 0
        for block_index, count in enumerate(batch["records"].to_pylist()):
            if pending_bytes > max(limit, representatives.nbytes):
                rows = np.concatenate(
                    [
                        representatives,
                        unpack([*pending_batches, batch[start:block_index]], dtype),
                    ]
                )
                yield rows
                representatives = rows.take(np.unique(find_representatives(rows)))
                pending_batches = []
                pending_bytes = 0
                start = block_index
            pending_bytes += count * dtype.itemsize
        pending_batches.append(batch[start:])
    if pending_bytes:
        yield np.concatenate([representatives, unpack(pending_batches, dtype)])


def _codec(field_dtype: np.dtype) -> pa.Codec | None:
    """Return a field's compression codec, or None for uint64 fields, which hold incompressible hashes."""
    return None if field_dtype == np.uint64 else pa.Codec("zstd", 1)
