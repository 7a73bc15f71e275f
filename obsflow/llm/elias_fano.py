"""Elias-Fano encoding of non-decreasing integers, searchable without decoding.

The low bits of each value are bit-packed. The high bits are stored in unary: value i sets bit
``high + i`` of a bit vector. n values below u take about 2 + log2(u / n) bits each.
"""

import numpy as np

# Lookup table: for each byte value, the positions of its set bits followed by its unset bits.
_SET_BITS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()


def encode(values: np.ndarray) -> bytes:
    """Encode values as 64-bit words holding the count, low-bit width, low bits and high bits."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    low_bits = (values & ((1 << width) - 1)).astype(np.uint64)
    word, shift = np.divmod(np.arange(count, dtype=np.uint64) * width, 64)
    low = np.zeros(count * width // 64 + 2, "<u8")
    np.add.at(low, word, low_bits << shift)
    np.add.at(low, word + 1, low_bits >> 1 >> (63 - shift))
    high = np.zeros((count + (max_value >> width)) // 64 * 64 + 128, bool)
    high[(values >> width) + np.arange(count)] = True
    header = np.array([count, width], "<u8")
    return b"".join(
        part.tobytes() for part in (header, low, np.packbits(high, bitorder="little"))
    )


class _BitSelectIndex:
    """Finds the k-th set bit of a bit vector using prefix sums of per-byte popcounts."""

    def __init__(self, vector: np.ndarray):
        popcounts = np.bitwise_count(vector)
        self._vector = vector
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.total = int(popcounts.sum())

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        byte_idx = np.searchsorted(self._before, ranks, "right") - 1
        lookup_idx = (
            8 * self._vector[byte_idx].astype(np.int64) + ranks - self._before[byte_idx]
        )
        return 8 * byte_idx + _SET_BITS[lookup_idx]


class EliasFano:
    """A view over the output of ``encode``. The buffer is neither copied nor decoded."""

    def __init__(self, buffer):
        words = np.frombuffer(buffer, "<u8")
        count, self._width = map(int, words[:2])
        self._mask = (1 << self._width) - 1
        self._low, high = np.split(words[2:], [count * self._width // 64 + 2])
        self._one = _BitSelectIndex(high.view(np.uint8))
        self._zero = _BitSelectIndex(~high.view(np.uint8))

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._width
        word = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        bits = self._low[word] >> shift | self._low[word + 1] << 1 << (63 - shift)
        return bits.view(np.int64) & self._mask

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._one(indices) - indices) << self._width | self._low_bits(indices)

    def find(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the index of each value, searching its ``[start, end)`` range, or -1 if absent.

        As in a successor query, two zeros in the bit vector delimit the entries that share the
        value's high bits. A binary search over their low bits then locates the value.
        """
        high, targets = (
            np.minimum(values >> self._width, self._zero.total - 1),
            values & self._mask,
        )
        prev_high = np.maximum(high - 1, 0)
        left = np.maximum((self._zero(prev_high) - prev_high) * (high > 0), starts)
        right = np.minimum(self._zero(high) - high, ends)
        result = np.full(len(values), -1)
        active = np.flatnonzero(left < right)
        left, right, targets = left[active], right[active], targets[active]
        while len(active):
            mid = (left + right) >> 1
            mid_bits = self._low_bits(mid)
            is_match = mid_bits == targets
            is_below = mid_bits < targets
            result[active[is_match]] = mid[is_match]
            left, right = np.where(is_below, mid + 1, left), np.where(
                is_below, right, mid
            )
            remaining = np.flatnonzero((left < right) & ~is_match)
            active, left, right, targets = (
                x[remaining] for x in (active, left, right, targets)
            )
        return result
