"""Exact substring deduplication with suffix arrays: removes byte strings that occur in an earlier document.

The corpus is sharded by content. A string's *anchor* is its minimizer, the smallest hash among its short
substrings, so equal strings have equal anchors and adjacent strings usually share one. A *piece* is a
contiguous range of text whose strings share an anchor, and is shuffled to that anchor's shard. One task
per shard then sorts the suffixes of its pieces, which makes equal strings adjacent. Hashes are used only
for routing; duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import (
    GOLDEN_RATIO,
    first_occurrence_indices,
    concat_ranges,
    records,
    run_start_mask,
    mix64,
)
from cartlake.llm.corpus import (
    encode_text,
    iter_text_batches,
    prepare_documents,
    total_bytes,
)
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
from cartlake.llm.suffix_array import SuffixSorter
from cartlake.workspace import materialize_in_turn

SPAN_DTYPE = np.dtype([("doc", np.int64), ("start", np.int32), ("end", np.int32)])
CACHED_BYTES = 1 << 15
# An anchor is a hot key if it would double a shard's size and has at least this many pieces.
MIN_HOT_PIECES = 4096
SAMPLED_HOT_PIECES = 64
PIECES_PER_SPLIT_BATCH = 1 << 13


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, passes: int = 2
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller ID.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal removed `spans`, and the `kept`
    bytes, which are binary because a span boundary may split a multi-byte character. Duplicates are
    detected on the original input and never cross document boundaries. Substrings repeated only within one
    document are retained. Among identical texts, the one with the smallest ID is retained. Nothing is
    removed from texts that are null, empty or shorter than `min_bytes`. See the package docstring for how
    irregular rows are handled.

    The shuffle is two to three times the size of the text. It runs in `passes` parts, each of which rescans
    the corpus, so that only one part is on executor disks at a time.
    """
    if min_bytes < 1 or passes < 1:
        raise ValueError("min_bytes and passes must be positive.")
    corpus = encode_text(prepare_documents(docs))
    scheme = _AnchorScheme(min_bytes)
    piece_count = total_bytes(corpus) * 2 / (scheme.per_piece + 1)
    shards = bucket_count(docs.sparkSession, piece_count / passes, scheme.layout)
    hot_anchors = _find_hot_anchors(
        corpus, scheme, max(MIN_HOT_PIECES, piece_count / passes / shards)
    )

    def find_duplicate_spans(part: int) -> DataFrame:
        partition_pieces = partial(
            _partition_pieces,
            strings=scheme,
            hot=hot_anchors,
            part=part,
            passes=passes,
            shards=shards,
        )
        # Sort so that salting is deterministic across task retries.
        pieces = corpus.sortWithinPartitions("doc_id").mapInArrow(
            partition_pieces, block_schema(scheme.layout)
        )
        search_shard = partial(_search_shard, strings=scheme, buckets=shards)
        return repartition_by_bucket(pieces, shards).mapInArrow(
            search_shard, block_schema(SPAN_DTYPE)
        )

    duplicate_spans = materialize_in_turn(*map(find_duplicate_spans, range(passes)))
    spans = repartition_by_bucket(duplicate_spans, shards).mapInArrow(
        _merge_document_spans, f"doc_id long, spans {SPANS_TYPE}"
    )
    with_spans = corpus.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", empty_spans())
    )
    return with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    )


@dataclass(frozen=True)
class _AnchorScheme:
    """Computes anchors for fixed-length strings and groups the strings into pieces."""

    length: int

    @property
    def anchor_length(self) -> int:
        return min(24, (2 * self.length + 4) // 5)

    @property
    def per_piece(self) -> int:
        """Maximum number of strings per piece. The average is about half of this."""
        return self.length - self.anchor_length + 1

    @property
    def layout(self) -> np.dtype:
        width = -(-(self.length + self.per_piece - 1) // 8) * 8
        position_fields = [
            ("doc", np.int64),
            ("start", np.int32),
            ("strings", np.min_scalar_type(self.per_piece)),
        ]
        return np.dtype(
            [("anchor", np.uint64), *position_fields, ("bytes", np.uint8, (width,))]
        )

    def filled(self, string_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes in each piece, given its string count."""
        sizes = np.arange(self.per_piece + 1) + self.length - 1
        return (np.arange(self.layout["bytes"].itemsize) < sizes[:, None]).take(
            string_counts, axis=0
        )

    def pieces(
        self,
        doc_ids: np.ndarray,
        texts: tuple[bytes, ...],
        part: int = 0,
        passes: int = 1,
    ) -> np.ndarray:
        """Split documents into pieces and return those whose anchors belong to this pass."""
        width = self.layout["bytes"].itemsize
        text = np.frombuffer(b"".join([*texts, bytes(width + 8)]), np.uint8)
        doc_ends = np.cumsum([len(document) for document in texts])
        doc_starts = np.append(0, doc_ends[:-1])
        start_limits = np.maximum(doc_starts, doc_ends - self.length + 1)

        anchors = self._anchors(text, doc_ends[-1] + 1)
        is_boundary = run_start_mask(anchors)
        is_boundary[doc_starts] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        # Split long runs, since one anchor can repeat indefinitely in periodic text.
        piece_counts = -(-np.diff(boundaries) // self.per_piece)
        starts = (
            np.repeat(boundaries[:-1], piece_counts)
            + concat_ranges(0 * piece_counts, piece_counts) * self.per_piece
        )
        string_counts = np.diff(starts, append=boundaries[-1])
        doc_indices = np.searchsorted(doc_ends, starts, "right")
        anchors = mix64(anchors[starts])

        selected = np.flatnonzero(
            (starts < start_limits[doc_indices]) & ((anchors >> 40) % passes == part)
        )
        starts = starts[selected]
        string_counts = string_counts[selected]
        doc_indices = doc_indices[selected]
        content = sliding_window_view(text, width)[starts] * self.filled(string_counts)
        return records(
            self.layout,
            anchors[selected],
            doc_ids[doc_indices],
            starts - doc_starts[doc_indices],
            string_counts,
            content,
        )

    def singles(self, pieces: np.ndarray) -> np.ndarray:
        """Explode pieces into one piece per string, using the hash of the whole string as its anchor."""
        string_counts = pieces["strings"].astype(np.int64)
        piece_indices = np.repeat(np.arange(len(pieces)), string_counts)
        offsets = concat_ranges(0 * string_counts, string_counts)
        exploded = np.zeros(len(piece_indices), self.layout)
        exploded["doc"], exploded["start"] = (
            pieces["doc"][piece_indices],
            pieces["start"][piece_indices] + offsets,
        )
        exploded["bytes"][:, : self.length] = sliding_window_view(
            pieces["bytes"], self.length, axis=1
        )[piece_indices, offsets]
        exploded["anchor"], exploded["strings"] = _content_hashes(exploded), 1
        return exploded

    def _anchors(self, text: np.ndarray, count: int) -> np.ndarray:
        """Compute the anchor of the string at each position, in chunks that fit in the CPU cache."""
        words = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
        anchors = np.empty(count, np.uint64)
        for start in range(0, count, CACHED_BYTES):
            size = min(CACHED_BYTES, count - start)
            chunk = words[start : start + size + self.length].copy()
            hashes = np.zeros(size + self.per_piece - 1, np.uint64)
            for offset in range(0, self.anchor_length, 8):
                hashes ^= hashes >> 29
                hashes += chunk[offset : offset + len(hashes)] << 8 * max(
                    0, offset + 8 - self.anchor_length
                )
                hashes *= GOLDEN_RATIO
            window_size = 1
            while step := min(window_size, self.per_piece - window_size):
                hashes = np.minimum(hashes[:-step], hashes[step:])
                window_size = window_size + step
            anchors[start : start + size] = hashes
        return anchors


def _content_hashes(pieces: np.ndarray) -> np.ndarray:
    words = np.ascontiguousarray(pieces["bytes"]).view(np.uint64)
    return mix64((words ^ words >> 29) @ (mix64(np.arange(words.shape[1]) + 1) | 1))


def _find_representatives(pieces: np.ndarray) -> np.ndarray:
    """Map each piece to the index of an identical piece in the earliest document that contains it.

    Pieces in that earliest document map to themselves.
    """
    doc_order = np.argsort(pieces["doc"], kind="stable")
    first_indices = np.empty_like(doc_order)
    first_indices[doc_order] = doc_order[
        first_occurrence_indices(_content_hashes(pieces)[doc_order])
    ]
    duplicate_indices = np.flatnonzero(pieces["doc"][first_indices] < pieces["doc"])
    candidates = pieces.take(duplicate_indices)
    originals = pieces.take(first_indices[duplicate_indices])
    metadata_matches = (candidates["anchor"] == originals["anchor"]) & (
        candidates["strings"] == originals["strings"]
    )
    duplicate_indices = duplicate_indices[
        metadata_matches & (candidates["bytes"] == originals["bytes"]).all(axis=1)
    ]
    representatives = np.arange(len(pieces))
    representatives[duplicate_indices] = first_indices[duplicate_indices]
    return representatives


def _find_hot_anchors(
    corpus: DataFrame, strings: _AnchorScheme, min_pieces: float
) -> np.ndarray:
    """Estimate from a sample which anchors have at least `min_pieces` pieces (at most about one per shard).

    Hot anchors come from boilerplate that appears in many different contexts. Estimation errors affect
    performance but not correctness.
    """

    def emit_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_text_batches(batches):
            pieces = strings.pieces(doc_ids, texts)
            yield pa.record_batch(
                {
                    "anchor": pieces["anchor"][
                        np.unique(_find_representatives(pieces))
                    ].view(np.int64)
                }
            )

    sample = corpus.sample(
        min(1.0, SAMPLED_HOT_PIECES / min_pieces), seed=0
    ).mapInArrow(emit_anchors, "anchor long")
    hot_anchors = (
        sample.groupBy("anchor").count().filter(F.col("count") >= SAMPLED_HOT_PIECES)
    )
    return hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64)


def _partition_pieces(
    batches: Iterable[pa.RecordBatch],
    strings: _AnchorScheme,
    hot: np.ndarray,
    part: int,
    passes: int,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    """Partition pieces by anchor. Strings with a hot anchor are partitioned individually to avoid skew."""
    for doc_ids, texts in iter_text_batches(batches):
        pieces = strings.pieces(doc_ids, texts, part, passes)
        representatives = _find_representatives(pieces)
        partition_keys = pieces["anchor"].copy()
        is_hot = np.isin(partition_keys, hot)
        partition_keys[is_hot] += mix64(pieces["doc"][representatives[is_hot]])
        yield pack_salted(pieces, partition_keys, representatives, shards)
        to_split = np.unique(representatives[is_hot])
        for start in range(0, len(to_split), PIECES_PER_SPLIT_BATCH):
            exploded = strings.singles(
                pieces.take(to_split[start : start + PIECES_PER_SPLIT_BATCH])
            )
            yield pack_salted(
                exploded, exploded["anchor"], _find_representatives(exploded), shards
            )


def _search_shard(
    batches: Iterable[pa.RecordBatch], strings: _AnchorScheme, buckets: int
) -> Iterator[pa.RecordBatch]:
    for pieces in unpack_in_chunks(batches, strings.layout, _find_representatives):
        # Skip suffix sorting for anchors found in only one document, since none of their strings can be removed.
        first_indices = first_occurrence_indices(pieces["anchor"])
        is_shared = np.zeros(len(pieces), bool)
        is_shared[first_indices[pieces["doc"] != pieces["doc"][first_indices]]] = True
        if not is_shared.any():
            continue
        pieces = pieces.compress(is_shared[first_indices])
        # Among identical pieces, only the earliest document's enter the suffix array. The rest are removed in full.
        is_duplicate = _find_representatives(pieces) != np.arange(len(pieces))
        ends = pieces["start"] + pieces["strings"] + strings.length - 1
        duplicate_spans = records(
            SPAN_DTYPE, pieces["doc"], pieces["start"], ends
        ).compress(is_duplicate)
        spans = np.concatenate(
            [
                duplicate_spans,
                _find_repeated_spans(pieces.compress(~is_duplicate), strings),
            ]
        )
        yield pack(spans, mix64(spans["doc"]), buckets)


def _find_repeated_spans(pieces: np.ndarray, strings: _AnchorScheme) -> np.ndarray:
    """Group equal strings by suffix sorting and return the spans of occurrences outside each string's earliest document."""
    string_counts = pieces["strings"].astype(np.int64)
    doc_ids = pieces["doc"].copy()
    sizes = string_counts + strings.length - 1
    offsets = np.cumsum(sizes) - sizes
    byte_to_piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
    sorter = SuffixSorter(pieces["bytes"][strings.filled(string_counts)])

    suffixes = []
    is_run_start = []
    previous_suffix = offsets[:1]
    for bucket in sorter.sorted_buckets(concat_ranges(offsets, string_counts)):
        positions = np.concatenate([previous_suffix, bucket])
        suffixes.append(bucket.astype(np.int32))
        is_run_start.append(
            run_start_mask(*sorter.prefixes(positions, strings.length))[1:]
        )
        previous_suffix = positions[-1:]
    suffixes = np.concatenate(suffixes)
    is_run_start = np.concatenate(is_run_start)
    is_run_start[0] = True

    suffix_doc_ids = doc_ids[byte_to_piece[suffixes]]
    run_starts = np.flatnonzero(is_run_start)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(suffix_doc_ids, run_starts),
        np.diff(run_starts, append=len(suffix_doc_ids)),
    )
    is_duplicate = np.zeros(len(byte_to_piece), bool)
    is_duplicate[suffixes[suffix_doc_ids > min_doc_ids]] = True

    boundaries = np.flatnonzero(run_start_mask(is_duplicate, byte_to_piece))
    lengths = (
        np.diff(boundaries, append=len(is_duplicate))[is_duplicate[boundaries]]
        + strings.length
        - 1
    )
    boundaries = boundaries[is_duplicate[boundaries]]
    starts = boundaries + (pieces["start"] - offsets)[byte_to_piece[boundaries]]
    return records(
        SPAN_DTYPE, doc_ids[byte_to_piece[boundaries]], starts, starts + lengths
    )


def _merge_document_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spans = unpack(batches, SPAN_DTYPE)
    yield group_spans_by_document(spans["doc"], spans["start"], spans["end"])


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        cleaned_texts = [
            b"".join(text[gap] for gap in gaps(spans))
            for text, spans in zip(texts, batch["spans"].to_pylist())
        ]
        columns = [
            batch["doc_id"],
            pa.array(map(len, texts), pa.int64()),
            batch["spans"],
            pa.array(cleaned_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
