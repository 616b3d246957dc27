"""Blockwise suffix sorting with a difference cover, run locally within a single task.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007. The sample suffixes, which
start at the cover's residues, are ranked first. For any two positions, some shift smaller than the period
moves both into the sample. Two suffixes that match for one period can therefore be ordered by comparing
two sample ranks, regardless of the length of their common prefix.
"""

from collections.abc import Iterator

import numpy as np

from cartlake.llm.arrays import (
    duplicate_run_mask,
    run_start_indices,
    run_start_mask,
    mix64,
    sort_order,
)

# A perfect difference cover: every residue modulo the period is the difference of two members.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
BUCKET_SUFFIXES = 1 << 16
SAMPLES_PER_SPLITTER = 16

_IN_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
# For each pair of residues, the smallest shift that moves both into the cover.
_SHIFTS = (_IN_COVER[:, None, :] & _IN_COVER[None, :, :]).argmax(axis=2)
# Sample index of the first position after that shift, relative to the start of its original period.
_SHIFTED_COVER_INDICES = np.searchsorted(
    np.add.outer([0, PERIOD], COVER).ravel(), np.arange(PERIOD)[:, None] + _SHIFTS
)


class SuffixSorter:
    """Sorts the suffixes of a byte string, using memory for the text, the sample ranks and one bucket."""

    def __init__(self, text: np.ndarray):
        self._padded = np.concatenate([text, np.zeros(PERIOD + 8, np.uint8)])
        self._ranks = self._rank_sample(len(text))

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Return `positions` in ascending suffix order, as lazily sorted buckets of about `bucket_size`."""
        sample_indices = mix64(
            np.arange(len(positions) // bucket_size * SAMPLES_PER_SPLITTER)
        ) % max(1, len(positions))
        splitters = self._sort(positions[np.unique(sample_indices)])[
            SAMPLES_PER_SPLITTER // 2 :: SAMPLES_PER_SPLITTER
        ]
        buckets = [[] for _ in range(len(splitters) + 1)]
        for start in range(0, len(positions), bucket_size):
            chunk = positions[start : start + bucket_size]
            bucket_ids = self._bucket_numbers(chunk, splitters)
            boundaries = np.cumsum(np.bincount(bucket_ids, minlength=len(buckets)))[:-1]
            for bucket, bucket_positions in zip(
                buckets, np.split(chunk[sort_order(bucket_ids)], boundaries)
            ):
                bucket.append(bucket_positions)
        return (self._sort(np.concatenate(bucket)) for bucket in buckets if bucket)

    def prefixes(self, positions: np.ndarray, length: int = PERIOD) -> np.ndarray:
        """Encode the `length` bytes at each position as order-preserving uint64 keys, one array per eight bytes."""
        width = -(-length // 8) * 8
        windows = np.ndarray(
            len(self._padded) - width + 1, f"V{width}", self._padded, strides=(1,)
        )
        words = (
            windows[positions]
            .view(">u8")
            .reshape(-1, width // 8)
            .T.astype(np.uint64, order="C")
        )
        words[-1] >>= 8 * (width - length)
        return words

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first `PERIOD` bytes, returning the order and a mask of where each run of ties starts."""
        first_words, *remaining_words = self.prefixes(positions)
        order = sort_order(first_words)
        is_run_start = run_start_mask(first_words[order])
        for words in remaining_words:
            _split_ties(order, is_run_start, np.arange(len(order)), words[order])
        return order, is_run_start

    def _rank_sample(self, length: int) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling. A sample position shifted by whole periods stays in the sample."""
        sample_positions = np.add.outer(
            np.arange(0, length + 2 * PERIOD, PERIOD), COVER
        ).ravel()
        sample_size = np.searchsorted(sample_positions, length)
        order, is_run_start = self._sort_by_period(sample_positions[:sample_size])
        # Ranks past the end of the text are negative, so a suffix sorts before any longer suffix it is a prefix of.
        ranks = sample_size - 1 - np.arange(len(sample_positions))
        ranks[order] = run_start_indices(is_run_start)
        step = len(COVER)
        while (tied := np.flatnonzero(duplicate_run_mask(is_run_start))).size:
            shifted = order[tied] + step
            keys = np.where(
                shifted < sample_size,
                ranks[np.minimum(shifted, sample_size)],
                sample_size - 1 - shifted,
            )
            _split_ties(order, is_run_start, tied, keys + step)
            ranks[order[tied]] = tied[run_start_indices(is_run_start[tied])]
            step *= 2
        return ranks.astype(np.int32)

    def _rank_gap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first `PERIOD` bytes match: negative where `left` is smaller, zero where equal."""
        (left_period, left_residue), (right_period, right_residue) = _locate(
            left
        ), _locate(right)
        left_offset = _SHIFTED_COVER_INDICES.take(left_residue * PERIOD + right_residue)
        right_offset = _SHIFTED_COVER_INDICES.take(
            right_residue * PERIOD + left_residue
        )
        return (
            self._ranks[left_period * len(COVER) + left_offset]
            - self._ranks[right_period * len(COVER) + right_offset]
        )

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort one bucket by the first `PERIOD` bytes, then break ties with a vectorized quicksort on sample ranks."""
        order, is_run_start = self._sort_by_period(positions)
        positions, tied = positions[order], np.arange(len(positions))
        while (tied := tied[duplicate_run_mask(is_run_start[tied])]).size:
            run_starts = np.flatnonzero(is_run_start[tied])
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = positions[
                tied[run_starts]
                + (mix64(tied[run_starts] + run_lengths) >> 33).astype(np.int64)
                % run_lengths
            ]
            comparisons = np.sign(
                self._rank_gap(positions[tied], np.repeat(pivots, run_lengths))
            )
            keys = np.repeat(3 * run_starts + 1, run_lengths) + comparisons
            order = sort_order(keys)
            positions[tied], is_run_start[tied] = positions[
                tied[order]
            ], run_start_mask(keys[order])
        return positions

    def _bucket_numbers(
        self, positions: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Count the sorted splitters that are <= each suffix. Prefix ties are resolved by full suffix order."""
        splitter_keys = self.prefixes(splitters)
        suffix_keys = self.prefixes(positions)
        low = np.searchsorted(splitter_keys[0], suffix_keys[0], "left")
        high = np.searchsorted(splitter_keys[0], suffix_keys[0], "right")
        while (unresolved := np.flatnonzero(low < high)).size:
            middle = (low[unresolved] + high[unresolved]) // 2
            is_less = self._rank_gap(positions[unresolved], splitters[middle]) < 0
            for suffix_key, splitter_key in zip(
                suffix_keys[:0:-1, unresolved], splitter_keys[:0:-1, middle]
            ):
                is_less = np.where(
                    suffix_key == splitter_key, is_less, suffix_key < splitter_key
                )
            high[unresolved[is_less]], low[unresolved[~is_less]] = (
                middle[is_less],
                middle[~is_less] + 1,
            )
        return low


def _locate(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    periods = positions // PERIOD
    return periods, positions - periods * PERIOD


def _split_ties(
    order: np.ndarray, is_run_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> None:
    """Sort the entries at the `tied` indices by `keys` within each run, updating `order` and `is_run_start` in place."""
    run_ids = np.cumsum(is_run_start[tied])
    has_multiple_keys = np.zeros(len(tied) + 1, bool)
    has_multiple_keys[run_ids[run_start_mask(keys) & ~is_run_start[tied]]] = True
    to_sort = np.flatnonzero(has_multiple_keys[run_ids])
    key_order = to_sort[sort_order(run_ids[to_sort], keys[to_sort])]
    order[tied[to_sort]] = order[tied[key_order]]
    is_run_start[tied[to_sort]] |= run_start_mask(keys[key_order])
