"""NumPy helpers for hashing, sorting and ragged arrays."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return (values ^ (values >> 31)).view(np.int64)


def powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base``, starting at 1 and wrapping at 64 bits."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    Sorting values is several times faster than sorting indices, so each index is packed into the
    low bits of its value. If values must be truncated to fit, a second sort over the nearly sorted
    data resolves the dropped bits.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(0, int(values.max(initial=0)).bit_length() + index_bits - 63)
    packed = values >> dropped_bits << index_bits | np.arange(len(values))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    return order[np.argsort(values[order], kind="stable")] if dropped_bits else order


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each non-negative integer."""
    order = stable_argsort(values)
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(run_start_mask(values[order])) - 1
    return ranks
