"""Test the array helpers and the packing of records into shuffle blocks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.arrays import first_occurrence_indices, records, mix64, sort_order
from cartlake.llm.corpus import documents
from cartlake.llm.exchange import unpack_in_chunks, pack, pack_salted, unpack
from cartlake.llm.spans import merge_spans
from cartlake.llm.substring_dedup import WINDOW_DTYPE
from tests.builders import tuples
from tests.llm.corpora import corpus, contiguous_ranges


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(0, 5) | st.integers(2**64 - 5, 2**64 - 1)
        )
    )
)
def test_sort_order_is_stable_for_small_and_large_keys(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 2).T
    assert sort_order(*keys).tolist() == sorted(range(len(rows)), key=rows.__getitem__)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-1, 1), st.integers(0, 30), st.integers(1, 8))))
def test_merge_spans_preserves_covered_positions(rows):
    groups, starts, sizes = np.array(rows, np.int64).reshape(-1, 3).T
    covered = {group: set() for group in groups}
    for group, start, size in rows:
        covered[group].update(range(start, start + size))
    expected = sorted(
        (group, *span)
        for group, positions in covered.items()
        for span in contiguous_ranges(positions)
    )
    assert sorted(zip(*merge_spans(groups, starts, starts + sizes))) == expected


def make_windows(keys) -> np.ndarray:
    return records(
        WINDOW_DTYPE,
        np.array(keys, np.uint64),
        np.arange(len(keys)),
        np.zeros(len(keys)),
    )


def test_pack_unpack_round_trip():
    rows = make_windows(mix64(np.arange(1000)))
    assert (
        np.sort(unpack([pack(rows, rows["name"], 7)], WINDOW_DTYPE), order="doc")
        == rows
    ).all()
    assert not len(unpack([pack(rows[:0], rows["name"][:0], 7)], WINDOW_DTYPE))


def test_hot_key_sends_one_record_to_unsalted_bucket():
    rows = make_windows([5] * 1000)
    blocks = pack_salted(
        rows, rows["name"], first_occurrence_indices(rows["name"]), 1009
    ).to_pydict()
    assert (
        dict(zip(blocks["bucket"], blocks["records"]))[5] == 1
        and sum(blocks["records"]) == 1001
    )


def test_oversized_bucket_unpacks_in_bounded_chunks_that_colocate_duplicate_keys():
    rows = make_windows([7, *[5] * 998, 7])
    blocks = pa.concat_batches(
        [pack(part, part["name"], 1) for part in np.split(rows, 50)]
    )
    chunks = list(
        unpack_in_chunks(
            [blocks],
            WINDOW_DTYPE,
            lambda chunk: first_occurrence_indices(chunk["name"]),
            limit=100 * WINDOW_DTYPE.itemsize,
        )
    )
    assert max(map(len, chunks)) < 130 and set(np.concatenate(chunks)["doc"]) == set(
        range(1000)
    )
    assert (chunks[-1]["name"] == 7).sum() == 2


def test_documents_deduplicates_by_id_and_preserves_columns(spark):
    df = corpus(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert documents(df).columns == df.columns
    assert sorted(tuples(documents(df), "doc_id", "text")) == [(1, "b"), (2, None)]
