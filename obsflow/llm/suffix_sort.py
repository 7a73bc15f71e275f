"""Sort suffixes with mergesort, comparing them by prefix hashes.

The polynomial hash of any substring can be derived from two prefix hashes, so a binary search finds
the longest common prefix (LCP) of two suffixes, and the next byte determines their order. Hashes
can collide, so the result is verified against the bytes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from obsflow.llm.arrays import run_start_mask, lengths_to_offsets, powers

_HASH_BASE = 0x9E3779B97F4A7C15

# Maps (left positions, right positions, limits) to the LCP length of each pair, up to its limit.
LcpFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class SuffixArray(NamedTuple):
    """The rank of each suffix (``places``) and each rank's LCP with the previous one (``shared``).

    The LCP is -1 for the first rank in a bucket.
    """

    places: np.ndarray
    shared: np.ndarray

    def classes(self, length: int, suffixes: np.ndarray) -> np.ndarray:
        """Return equivalence class ids that group suffixes by bucket and first ``length`` bytes."""
        return np.cumsum(self.shared < length)[self.places[suffixes]]


def _make_hash_lcp(data: np.ndarray, base: int) -> LcpFunction:
    base_powers = powers(base, len(data))
    prefix_hashes = lengths_to_offsets(data * base_powers)

    def compute_lcp(
        left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        # Scale each hash by the power at the other side's position to make the two comparable.
        left_scale = base_powers[right]
        right_scale = base_powers[left]
        start_diff = (
            prefix_hashes[left] * left_scale - prefix_hashes[right] * right_scale
        )
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limits.max(initial=0)).bit_length())):
            probe = np.minimum(lcp + (1 << bit), limits)
            is_match = (
                prefix_hashes[left + probe] * left_scale
                - prefix_hashes[right + probe] * right_scale
                == start_diff
            )
            lcp = np.where(is_match, probe, lcp)
        return lcp

    return compute_lcp


def _make_bytewise_lcp(data: np.ndarray, width: int) -> LcpFunction:
    windows = sliding_window_view(data, width)

    def compute_lcp(
        left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        mismatches = windows[left] != windows[right]
        mismatches[np.arange(len(left)), limits] = True
        return mismatches.argmax(axis=1)

    return compute_lcp


class _SuffixComparator(NamedTuple):
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    extension: LcpFunction

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each left suffix is <= its right suffix, and their LCP length."""
        limits = np.minimum(self.lengths[left], self.lengths[right])
        lcp = self.extension(self.starts[left], self.starts[right], limits)
        byte_is_less = (
            self.data[self.starts[left] + lcp] < self.data[self.starts[right] + lcp]
        )
        return np.where(lcp == limits, self.lengths[left] == limits, byte_is_less), lcp


def _mergesort(comparator: _SuffixComparator, buckets: np.ndarray) -> np.ndarray:
    """Sort all buckets at once, merging by binary search of the left run for each right suffix."""
    indices = np.arange(len(buckets))
    index_in_bucket = indices - np.maximum.accumulate(indices * run_start_mask(buckets))
    order = indices
    for width in (
        1 << level for level in range(int(index_in_bucket.max()).bit_length())
    ):
        right_indices = np.flatnonzero(index_in_bucket & width)
        low = right_indices - index_in_bucket[right_indices] % (2 * width)
        high = low + width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sorts_after, _ = comparator.compare(
                order[middle], order[right_indices[active]]
            )
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        sort_keys = 2 * indices + 1
        sort_keys[right_indices] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]
    return order


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    buckets: np.ndarray,
    base: int = _HASH_BASE,
) -> SuffixArray:
    """Sort the suffixes ``data[start:end]`` within each run of equal ``buckets``.

    Adjacent suffixes in the result are verified byte by byte. If a hash collision broke the order,
    the sort falls back to bytewise comparison, so the result is exact for any ``base``.
    """
    lengths = ends - starts
    width = int(lengths.max()) + 1
    data = np.concatenate([data, np.zeros(width, np.uint8)])
    hash_comparator = _SuffixComparator(
        data, starts, lengths, _make_hash_lcp(data, base)
    )
    exact_comparator = _SuffixComparator(
        data, starts, lengths, _make_bytewise_lcp(data, width)
    )
    for comparator in (hash_comparator, exact_comparator):
        order = _mergesort(comparator, buckets)
        successors = np.flatnonzero(~run_start_mask(buckets))
        in_order, lcp = exact_comparator.compare(
            order[successors - 1], order[successors]
        )
        if in_order.all():
            break
    lcp_array = np.full(len(order), -1)
    lcp_array[successors] = lcp
    return SuffixArray(np.argsort(order), lcp_array)
