"""Word-level substring deduplication using prefix doubling.

A window can only be a duplicate if all shorter windows inside it are, so only the first level scans the
whole corpus. Each later level derives a window's hash from the hashes of its two halves (Karp, Miller and
Rosenberg, 1972). It needs no text and shuffles only the duplicates found at the previous level.

Hashes (the `name` field) are 64 bits and are compared only within a bucket chosen by a second hash. The
false positive probability per window is therefore about 1e-13, regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartlake.llm.arrays import (
    first_occurrence_indices,
    hash_pairs,
    duplicate_run_mask,
    concat_ranges,
    records,
    run_start_mask,
    mix64,
    sort_order,
)
from cartlake.llm.corpus import encode_text, iter_text_batches, prepare_documents
from cartlake.llm.exchange import (
    block_schema,
    bucket_count,
    repartition_by_bucket,
    unpack_in_chunks,
    pack,
    pack_salted,
    unpack,
)
from cartlake.llm.spans import SPANS_TYPE, gaps, empty_spans, group_spans_by_document
from cartlake.workspace import materialize_in_turn, release

WINDOW_DTYPE = np.dtype([("name", np.uint64), ("doc", np.int64), ("start", np.int32)])


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, first_length: int = 9, passes: int = 2
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the
    original input and all occurrences are removed, so no tie-breaking is needed. Returns one row per
    document with `doc_id`, `n_words`, the maximal removed `spans` as word offsets, and the remaining words
    joined by single spaces as `text`. No words are removed from texts that are null, empty or shorter than
    `window`. See the package docstring for how irregular rows are handled.

    The window length doubles from `first_length` until no candidates remain or it reaches `window`; the
    two halves may overlap at the last level. The first level is shuffled in `passes` parts to limit disk usage.
    """
    if min(window, first_length, passes) < 1:
        raise ValueError("window, first_length and passes must be positive.")
    spark = docs.sparkSession
    corpus = encode_text(prepare_documents(docs))
    length = min(first_length, window)
    word_count = (
        corpus.mapInArrow(_count_words, "words long").agg(F.sum("words")).first()[0]
        or 0
    )
    hash_buckets, doc_buckets = (
        bucket_count(spark, word_count / divisor, WINDOW_DTYPE)
        for divisor in (passes, 1)
    )

    def find_duplicates(candidates: DataFrame) -> DataFrame:
        keep_repeated = partial(_keep_repeated, buckets=doc_buckets)
        return repartition_by_bucket(candidates, hash_buckets).mapInArrow(
            keep_repeated, block_schema(WINDOW_DTYPE)
        )

    def find_initial_duplicates(part: int) -> DataFrame:
        emit_windows = partial(
            _emit_initial_windows,
            length=length,
            part=part,
            passes=passes,
            buckets=hash_buckets,
        )
        # Sort so that salting is deterministic across task retries.
        return find_duplicates(
            corpus.sortWithinPartitions("doc_id").mapInArrow(
                emit_windows, block_schema(WINDOW_DTYPE)
            )
        )

    duplicates = materialize_in_turn(*map(find_initial_duplicates, range(passes)))
    while length < window and (count := duplicates.agg(F.sum("records")).first()[0]):
        previous_level = duplicates
        by_document = repartition_by_bucket(duplicates, doc_buckets)
        step = min(length, window - length)
        hash_buckets = doc_buckets = bucket_count(spark, count, WINDOW_DTYPE)
        extended = by_document.mapInArrow(
            partial(_extend_windows, step=step, buckets=hash_buckets),
            block_schema(WINDOW_DTYPE),
        )
        duplicates, length = (
            materialize_in_turn(find_duplicates(extended)),
            length + step,
        )
        release(previous_level)

    spans = repartition_by_bucket(duplicates, doc_buckets).mapInArrow(
        partial(_windows_to_spans, length=length), f"doc_id long, spans {SPANS_TYPE}"
    )
    with_spans = corpus.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", empty_spans())
    )
    deduplicated = with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_words long, spans {SPANS_TYPE}, text binary"
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a cheap upper bound on the word count, for sizing buckets.

    Every word ends either before a byte <= 0x20 or at the end of its text.
    """
    total = 0
    for doc_ids, texts in iter_text_batches(batches):
        total += len(doc_ids) + np.count_nonzero(
            np.frombuffer(b"".join(texts), np.uint8) <= ord(" ")
        )
    yield pa.record_batch({"words": pa.array([total], pa.int64())})


def _emit_initial_windows(
    batches: Iterable[pa.RecordBatch], length: int, part: int, passes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in iter_text_batches(batches):
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        word_counts = np.array([len(doc_hashes) for doc_hashes in word_hashes])
        hashes = np.concatenate(word_hashes)
        half_length = 1
        while 2 * half_length < length:
            hashes = hash_pairs(hashes[:-half_length], hashes[half_length:])
            half_length = 2 * half_length

        window_counts = np.maximum(word_counts - length + 1, 0)
        positions = concat_ranges(np.cumsum(word_counts) - word_counts, window_counts)
        left = hashes[positions]
        right = hashes[positions + length - half_length]
        selected = np.flatnonzero(((left >> 32) + (right >> 33)) % passes == part)
        window_doc_ids = np.repeat(doc_ids, window_counts)[selected]
        starts = concat_ranges(0 * window_counts, window_counts)[selected]
        yield _partition_windows(
            left[selected], right[selected], window_doc_ids, starts, buckets
        )


def _partition_windows(
    left: np.ndarray,
    right: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    buckets: int,
) -> pa.RecordBatch:
    """Hash each window from its two halves and assign buckets so that duplicates are co-located."""
    hashes = hash_pairs(left, right)
    partition_keys = hash_pairs(~right, left)
    return pack_salted(
        records(WINDOW_DTYPE, hashes, doc_ids, starts),
        partition_keys,
        first_occurrence_indices(hashes),
        buckets,
    )


def _keep_repeated(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Keep windows whose hash occurs more than once and bucket them by document."""
    for windows in unpack_in_chunks(
        batches, WINDOW_DTYPE, lambda rows: first_occurrence_indices(rows["name"])
    ):
        order = sort_order(windows["name"])
        duplicates = windows.take(
            np.sort(order[duplicate_run_mask(run_start_mask(windows["name"][order]))])
        )
        yield pack(duplicates, mix64(duplicates["doc"]), buckets)


def _extend_windows(
    batches: Iterable[pa.RecordBatch], step: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Extend each window by `step` words if its next `step` windows are also duplicates."""
    windows = unpack(batches, WINDOW_DTYPE)
    windows = windows.take(sort_order(mix64(windows["doc"]), windows["start"]))
    # Deduplicate: the representative of a salted group is emitted by two buckets.
    windows = windows.take(
        np.flatnonzero(run_start_mask(windows["doc"], windows["start"]))
    )
    hashes, doc_ids, starts = (windows[field] for field in WINDOW_DTYPE.names)
    left_indices = np.flatnonzero(
        (doc_ids[step:] == doc_ids[:-step]) & (starts[step:] == starts[:-step] + step)
    )
    yield _partition_windows(
        hashes[left_indices],
        hashes[left_indices + step],
        doc_ids[left_indices],
        starts[left_indices],
        buckets,
    )


def _windows_to_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    windows = unpack(batches, WINDOW_DTYPE)
    yield group_spans_by_document(
        windows["doc"], windows["start"], windows["start"] + length
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_counts, cleaned_texts = [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            words = text.as_py().split()
            word_counts.append(len(words))
            cleaned_texts.append(
                b" ".join(
                    b" ".join(segment) for gap in gaps(spans) if (segment := words[gap])
                )
            )
        columns = [
            batch["doc_id"],
            pa.array(word_counts, pa.int64()),
            batch["spans"],
            pa.array(cleaned_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_words", "spans", "text"])
