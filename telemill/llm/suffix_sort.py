"""Suffix sorting by merge sort, with logarithmic-time suffix comparisons.

Prefix hashes test in constant time whether two suffixes match over a given length. A binary search
over that length finds their longest common prefix (LCP), and the next byte determines their order.
The result is verified against the raw bytes, so a hash collision costs time but never correctness.
"""

from __future__ import annotations

import numpy as np

from telemill.llm.arrays import concat_ranges, find_runs
from telemill.llm.hashing import BASE, powers, prefix_hashes

_LEADING_BYTES = 4
_VERIFY_BATCH_SIZE = 1 << 14


class Suffixes:
    """Suffixes of the byte array `data`, compared by their first `depth` bytes. `base` must be odd."""

    def __init__(self, data: np.ndarray, depth: int, base: int = BASE):
        self._data, self._depth = data, depth
        self._prefix = prefix_hashes(data, base)
        self._shift = powers(base, depth + 1)

    def sort(
        self, positions: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated suffix arrays of each group of `positions`, and each suffix's dense rank.

        Groups are numbered from 0. At least `depth` bytes must follow every position.
        """
        leading_bytes = (
            self._from_each_byte(">u4") if self._depth >= _LEADING_BYTES else self._data
        )
        bucket_keys = groups << 8 * _LEADING_BYTES | leading_bytes[positions]
        bucket_order = np.argsort(bucket_keys)
        suffix_array = positions[bucket_order]
        bucket_keys = bucket_keys[bucket_order]
        self._merge_sort(suffix_array, *find_runs(bucket_keys))
        is_new_rank = self._verify(suffix_array, bucket_keys)
        if is_new_rank is None:
            suffix_array = suffix_array[
                np.lexsort(
                    (self._from_each_byte(f"S{self._depth}")[suffix_array], bucket_keys)
                )
            ]
            is_new_rank = self._verify(suffix_array, bucket_keys)
        return suffix_array, np.cumsum(is_new_rank)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, capped at `depth`. Subject to hash collisions."""

        def hashes_match(length):
            return (
                self._prefix[left + length] - self._prefix[right + length]
                == hash_diff * self._shift[length]
            )

        hash_diff = self._prefix[left] - self._prefix[right]
        lcp = np.full(len(left), self._depth)
        mismatches = np.flatnonzero(~hashes_match(self._depth))
        left, right, hash_diff, match_len = (
            left[mismatches],
            right[mismatches],
            hash_diff[mismatches],
            np.zeros(len(mismatches), np.int64),
        )
        for step in _binary_search_steps(self._depth) if len(mismatches) else ():
            candidate_len = np.minimum(match_len + step, self._depth - 1)
            match_len = np.where(hashes_match(candidate_len), candidate_len, match_len)
        lcp[mismatches] = match_len
        return lcp

    def _in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        compare_offset = np.minimum(self.common_extension(left, right), self._depth - 1)
        return self._data[left + compare_offset] <= self._data[right + compare_offset]

    def _merge_sort(
        self, suffix_array: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Sort each bucket of `suffix_array` in place, bottom-up, vectorizing all merges of the same level."""
        width = 1
        while (is_unsorted := sizes > width).any():
            starts = starts[is_unsorted]
            sizes = sizes[is_unsorted]
            merge_counts = (sizes + width - 1) // (2 * width)
            left = np.repeat(starts, merge_counts) + 2 * width * concat_ranges(
                0, merge_counts
            )
            end = np.minimum(left + 2 * width, np.repeat(starts + sizes, merge_counts))
            needs_merge = ~self._in_order(
                suffix_array[left + width - 1], suffix_array[left + width]
            )
            if needs_merge.any():
                self._merge(suffix_array, left[needs_merge], width, end[needs_merge])
            width *= 2

    def _merge(
        self, suffix_array: np.ndarray, left: np.ndarray, width: int, end: np.ndarray
    ) -> None:
        """Merge each sorted run of `width` suffixes starting at `left` with the next run, which stops at `end`."""
        right_sizes = end - left - width
        right_indices = concat_ranges(left + width, right_sizes)
        left_starts = np.repeat(left, right_sizes)
        right_suffixes = suffix_array[right_indices]
        left_suffixes = suffix_array[(left[:, None] + np.arange(width)).ravel()]
        insert_offsets = np.zeros(len(right_indices), np.int64)
        for step in (*_binary_search_steps(width), 1):
            insert_offsets += step * self._in_order(
                suffix_array[left_starts + insert_offsets + step - 1], right_suffixes
            )
        output_indices = concat_ranges(left, end - left)
        suffix_array[output_indices] = -1
        suffix_array[right_indices - width + insert_offsets] = right_suffixes
        suffix_array[output_indices[suffix_array[output_indices] < 0]] = left_suffixes

    def _verify(
        self, suffix_array: np.ndarray, bucket_keys: np.ndarray
    ) -> np.ndarray | None:
        """Return a mask of the suffixes that differ from their predecessor, or None if any are out of order."""
        strings = self._from_each_byte(f"S{self._depth}")
        is_new_rank = np.ones(len(suffix_array), bool)
        same_bucket_indices = np.flatnonzero(bucket_keys[1:] == bucket_keys[:-1]) + 1
        for start in range(0, len(same_bucket_indices), _VERIFY_BATCH_SIZE):
            batch = same_bucket_indices[start : start + _VERIFY_BATCH_SIZE]
            previous = strings[suffix_array[batch - 1]]
            current = strings[suffix_array[batch]]
            is_new_rank[batch] = differs = previous != current
            if (previous[differs] > current[differs]).any():
                return None
        return is_new_rank

    def _from_each_byte(self, dtype: str) -> np.ndarray:
        """Return a sliding-window view of the data, with one `dtype` value starting at each byte offset."""
        count = max(0, len(self._data) - np.dtype(dtype).itemsize + 1)
        return np.ndarray(count, dtype, self._data, strides=(1,))


def _binary_search_steps(count: int) -> list[int]:
    """Return the descending powers of two a binary search needs to reach any number below `count`."""
    return [1 << bit for bit in reversed(range((count - 1).bit_length()))]
