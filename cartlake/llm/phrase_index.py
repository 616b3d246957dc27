"""A positional inverted index for exact phrase and proximity search over a corpus.

The index is a table with one row per `segment` and `term`, holding the term's `positions`. A segment is a
few megabytes of concatenated whole documents, so even the most frequent term has short posting lists, and
each segment can be searched independently. Each segment has a metadata row, keyed by the empty term, with
the `doc_ids` and their start positions, followed by the end position of the last document.

Terms are runs of a-z, 0-9 and non-ASCII characters, after lowercasing A-Z.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.arrays import concat_ranges, sort_order
from cartlake.llm.corpus import (
    encode_text,
    chunk_by_size,
    iter_text_batches,
    prepare_documents,
)
from cartlake.llm.query_blocks import run_queries_in_blocks
from cartlake.llm.spans import merge_spans

INDEX_SCHEMA = "segment long, term string, positions array<int>, doc_ids array<long>"
MATCHES_SCHEMA = "item_id string, doc_id long, start int, end int"
SEGMENT_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 2 << 20
CANDIDATES_PER_BATCH = 1 << 20

_TO_TERMS = bytes(
    code if code >= 128 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build the postings for all documents, ready to be stored as a table. Requires no shuffle.

    Documents with null text or no terms are listed but have no postings. Malformed rows are handled as
    described in the package docstring.
    """

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_segment(doc_ids, texts)
            for doc_ids, texts in iter_text_batches(batches, segment_bytes)
        )

    return encode_text(prepare_documents(docs)).mapInArrow(build_segments, INDEX_SCHEMA)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return every indexed `doc_id` with its word count, `n_words`."""
    docs = index.filter(F.col("term") == "").select(
        "positions", F.posexplode("doc_ids").alias("place", "doc_id")
    )
    length = F.get("positions", F.col("place") + 1) - F.get("positions", "place")
    return docs.select("doc_id", length.cast("long").alias("n_words"))


def search(
    index: DataFrame,
    items: DataFrame,
    window: int | None = None,
    slack: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find each item's `text` in the index, returning `item_id`, `doc_id` and the `start` and `end` word offsets.

    Terms must appear in order within one document, with at most `slack` intervening words in total; zero
    requires an exact phrase match. Each start position yields only its shortest match. If `window` is set,
    every n-gram of that length is searched (the whole item if it is shorter), and an item's overlapping or
    adjacent matches are merged into one passage. Items with no terms match nothing. Item ids are returned
    as strings, and rows with the same id, including null, are treated as alternative texts of one item.

    Items are broadcast in blocks of `block_bytes`, and the index is scanned once per block.
    """
    if slack < 0 or (window is not None and window < 1):
        raise ValueError("slack must not be negative, and window must be positive.")
    spark = index.sparkSession
    queries = encode_text(
        items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    )

    def search_block(block: list) -> DataFrame:
        phrases = _encode_phrases(block, window)
        terms = spark.createDataFrame(
            pa.table({"term": pa.concat_arrays([phrases["terms"], pa.array([""])])})
        )
        postings = index.join(F.broadcast(terms), "term", "left_semi")
        match = partial(
            _match_segment,
            spark.sparkContext.broadcast(phrases),
            slack,
            window is not None,
        )
        return postings.groupBy("segment").applyInArrow(
            lambda segment: match(segment), MATCHES_SCHEMA
        )

    queries = queries.filter(F.length("text") > 0).distinct()
    return run_queries_in_blocks(
        queries, lambda item: len(item.text), block_bytes, search_block, MATCHES_SCHEMA
    )


def _terms(text: bytes) -> list[bytes]:
    return text.translate(_TO_TERMS).split()


def _build_segment(doc_ids: np.ndarray, texts: tuple[bytes, ...]) -> pa.RecordBatch:
    tokens = [pa.array(_terms(text), pa.binary()) for text in texts]
    doc_offsets = np.cumsum([0, *map(len, tokens)])
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    codes = encoded.indices.to_numpy()
    terms = encoded.dictionary.view(pa.string())
    offsets = np.cumsum(
        np.concatenate([[0, len(doc_offsets)], np.bincount(codes)]), dtype=np.int32
    )
    positions = np.concatenate([doc_offsets, sort_order(codes)]).astype(np.int32)
    return pa.record_batch(
        {
            "segment": np.full(len(terms) + 1, doc_ids[0]),
            "term": pa.concat_arrays([pa.array([""]), terms]),
            "positions": pa.ListArray.from_arrays(offsets, positions),
            "doc_ids": pa.concat_arrays(
                [pa.array([doc_ids]), pa.nulls(len(terms), pa.list_(pa.int64()))]
            ),
        }
    )


def _encode_phrases(block: list, window: int | None) -> dict:
    """Dictionary-encode tokens as `codes` into `terms`; each phrase is an `item`, a `first` offset and a `length`."""
    tokens = [_terms(bytes(item.text)) for item in block]
    encoded = pa.array(chain.from_iterable(tokens), pa.binary()).dictionary_encode()
    encoded_ids = pa.array(
        [item.item_id for item in block], pa.string()
    ).dictionary_encode(null_encoding="encode")
    sizes = np.array([len(item_tokens) for item_tokens in tokens])
    lengths = sizes if window is None else np.minimum(sizes, window)
    phrase_counts = np.where(sizes > 0, sizes - lengths + 1, 0)
    return {
        "terms": encoded.dictionary.view(pa.string()),
        "codes": encoded.indices.to_numpy(),
        "item_ids": encoded_ids.dictionary,
        "item": np.repeat(encoded_ids.indices.to_numpy(), phrase_counts).astype(
            np.int64
        ),
        "first": concat_ranges(np.cumsum(sizes) - sizes, phrase_counts),
        "length": np.repeat(lengths, phrase_counts),
    }


class _Postings:
    """One segment's posting lists for the query terms, stored as a single sorted array of (term, position) keys."""

    NOWHERE = 1 << 31

    def __init__(self, rows: pa.Table, terms: pa.Array):
        posting_lists = rows["positions"].take(pc.index_in(terms, rows["term"]))
        self.counts = (
            pc.list_value_length(posting_lists).fill_null(0).to_numpy().astype(np.int64)
        )
        self._offsets = np.cumsum(self.counts) - self.counts
        keys = (
            np.repeat(np.arange(len(terms)) << 32, self.counts)
            + pc.list_flatten(posting_lists).to_numpy()
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of `terms`."""
        return (
            self._keys[concat_ranges(self._offsets[terms], self.counts[terms])]
            & 0xFFFFFFFF
        )

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or NOWHERE if there is none."""
        bases = terms.astype(np.int64) << 32
        return np.minimum(
            self._keys[np.searchsorted(self._keys, bases + min_positions)] - bases,
            self.NOWHERE,
        )


def _match_segment(
    shared: Broadcast, slack: int, as_passages: bool, rows: pa.Table
) -> pa.Table:
    phrases = shared.value
    postings = _Postings(rows, shared.value["terms"])
    metadata = rows.filter(pc.equal(rows["term"], ""))
    doc_ids, offsets = (
        pc.list_flatten(metadata[name]).to_numpy() for name in ("doc_ids", "positions")
    )

    match_batches = [np.empty((3, 0), np.int64)]
    for phrase_ids, starts, ends in _intersect(phrases, postings, slack):
        docs = np.searchsorted(offsets, starts, "right") - 1
        pair_keys = phrases["item"][phrase_ids] * len(doc_ids) + docs
        matches = np.stack([pair_keys, starts - offsets[docs], ends - offsets[docs]])[
            :, ends <= offsets[docs + 1]
        ]
        match_batches.append(
            np.stack(merge_spans(*matches)) if as_passages else matches
        )
    matches = np.concatenate(match_batches, axis=1)
    pair_keys, starts, ends = merge_spans(*matches) if as_passages else matches
    return pa.table(
        {
            "item_id": phrases["item_ids"].take(pair_keys // len(doc_ids)),
            "doc_id": doc_ids[pair_keys % len(doc_ids)],
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _intersect(
    phrases: dict, postings: _Postings, slack: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Intersect posting lists, rarest term first, and yield the matches as (phrase, start, end) arrays."""
    codes = phrases["codes"]
    n_missing = np.append(0, np.cumsum(postings.counts[codes] == 0))
    eligible = np.flatnonzero(
        n_missing[phrases["first"] + phrases["length"]] == n_missing[phrases["first"]]
    )
    firsts = phrases["first"][eligible]
    lengths = phrases["length"][eligible]

    # Token offsets, grouped by phrase and sorted by ascending term frequency.
    bases = np.cumsum(lengths) - lengths
    phrase_ids = np.repeat(np.arange(len(eligible)), lengths)
    offsets = concat_ranges(0 * lengths, lengths)
    offsets = offsets[
        sort_order(phrase_ids, postings.counts[codes[firsts[phrase_ids] + offsets]])
    ]
    rarest_terms = codes[firsts + offsets[bases]]
    candidate_counts = postings.counts[rarest_terms]

    for chunk in chunk_by_size(
        range(len(eligible)), candidate_counts.item, CANDIDATES_PER_BATCH // (slack + 1)
    ):
        phrase = np.repeat(chunk, candidate_counts[chunk])
        max_starts = postings.positions(rarest_terms[chunk]) - offsets[bases[phrase]]
        candidates = max_starts[:, None] - np.arange(slack + 1)
        phrase, start = np.divmod(
            np.unique(((phrase[:, None] << 32) + candidates)[candidates >= 0]), 1 << 32
        )

        term_rank = 1
        while (active := np.flatnonzero(lengths[phrase] > term_rank)).size:
            offset = offsets[bases[phrase[active]] + term_rank]
            min_pos = start[active] + offset
            pruned = active[
                postings.next_position(codes[firsts[phrase[active]] + offset], min_pos)
                > min_pos + slack
            ]
            phrase = np.delete(phrase, pruned)
            start = np.delete(start, pruned)
            term_rank = term_rank + 1

        end = start + lengths[phrase]
        if slack:
            end = _find_earliest_ends(
                codes, postings, firsts[phrase], lengths[phrase], start
            )
        within_slack = end - start <= lengths[phrase] + slack
        yield eligible[phrase[within_slack]], start[within_slack], end[within_slack]


def _find_earliest_ends(
    codes: np.ndarray,
    postings: _Postings,
    firsts: np.ndarray,
    lengths: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Find each phrase's earliest end by greedily matching its terms in order from its start position."""
    ends = np.where(
        postings.next_position(codes[firsts], starts) == starts,
        starts + 1,
        2 * postings.NOWHERE,
    )
    for offset in range(1, lengths.max(initial=0)):
        active = np.flatnonzero((lengths > offset) & (ends <= postings.NOWHERE))
        ends[active] = (
            postings.next_position(codes[firsts[active] + offset], ends[active]) + 1
        )
    return ends
