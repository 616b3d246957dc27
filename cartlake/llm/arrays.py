"""Small NumPy building blocks for the work inside tasks."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly. Different values stay different."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair."""
    return mix64(mix64(left) + right.astype(np.uint64) + GOLDEN_RATIO)


def sort_order(*keys: np.ndarray) -> np.ndarray:
    """The stable order of rows by non-negative integer keys, the most significant first.

    NumPy sorts values several times faster than indices. So each row's number is put into the low
    bits of its key, and only the bits that this displaces are left to a sort of nearly sorted data.
    """
    rows = np.arange(len(keys[0]), dtype=np.uint64)
    row_mask = np.uint64((1 << len(rows).bit_length()) - 1)
    order = None
    for key in reversed(keys):
        values = (key if order is None else key[order]).astype(np.uint64, copy=False)
        spare_bits = 64 - max(1, int(values.max(initial=0)).bit_length())
        tagged = values << spare_bits & ~row_mask | rows
        tagged.sort()
        step = (tagged & row_mask).view(np.int64)
        if spare_bits < len(rows).bit_length():
            step = step[np.argsort(values[step], kind="stable")]
        order = step if order is None else order[step]
    return order


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and every row that differs from the one before it in some column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_start_indices(starts: np.ndarray) -> np.ndarray:
    """For each row, the index of the first row of its run."""
    return np.flatnonzero(starts)[np.cumsum(starts) - 1]


def duplicate_run_mask(starts: np.ndarray) -> np.ndarray:
    """Mark the rows whose run has more than one."""
    return ~(starts & np.roll(starts, -1))


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """For each row, the index of the first row with the same key."""
    order = sort_order(keys)
    first = np.empty_like(order)
    first[order] = order[run_start_indices(run_start_mask(keys[order]))]
    return first


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`range(start, start + count)` for every start and count, one after another."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def records(layout: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """A structured array from one column per field."""
    result = np.empty(len(columns[0]), layout)
    for name, column in zip(layout.names, columns, strict=True):
        result[name] = column
    return result
