"""Utilities for spans: half-open byte or word ranges within documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.llm.arrays import run_start_mask, mix64, sort_order

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Each group's spans are returned together, sorted."""
    order = sort_order(mix64(groups), starts)
    groups, starts = groups[order], starts[order]
    # Offset each group past the previous one so that a single running maximum works across all groups.
    group_offsets = np.cumsum(run_start_mask(groups)) << 32
    max_ends = np.maximum.accumulate(ends[order] + group_offsets)
    is_span_start = starts + group_offsets > np.append(0, max_ends)[:-1]
    return (
        groups[is_span_start],
        starts[is_span_start],
        (max_ends - group_offsets)[np.roll(is_span_start, -1)],
    )


def group_spans_by_document(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Return one row per document with its merged `spans`."""
    doc_ids, starts, ends = merge_spans(doc_ids, starts, ends)
    doc_offsets = np.flatnonzero(run_start_mask(doc_ids))
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(doc_ids)).astype(np.int32), spans
    )
    return pa.record_batch({"doc_id": doc_ids[doc_offsets], "spans": span_lists})


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def covered_length(spans_col: str) -> Column:
    """Count the positions covered by at least one span. Spans must be sorted and may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(max_end.alias("reach"), total.alias("total"))

    initial = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans_col, initial, add_span)["total"]


def gaps(spans: list[dict]) -> list[slice]:
    """Return the slices before, between and after a document's merged spans."""
    starts = [0, *(span["end"] for span in spans)]
    return list(map(slice, starts, [*(span["start"] for span in spans), None]))
