"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from obsflow.llm.arrays import mix64, lengths_to_offsets, ranges
from obsflow.llm.batches import flatten_bytes


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_lookup_table(b" \t\n\v\f\r")

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
# Longer words are hashed individually; the rest are vectorized, eight bytes per step.
_LONG_WORD_BYTES = 48


def sliding_int64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as an int64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<i8", padded, strides=(1,))


class WordSpans(NamedTuple):
    """Byte ranges of the words in ``data``. Text i has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        windows = sliding_int64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(lengths)
            ^ windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        bounds = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        digests = [
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in bounds
        ]
        hashes[pending] = np.array(digests, np.uint64).view(np.int64)
        return hashes


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> WordSpans:
    """Split texts into words: maximal runs of bytes that are not ``separators``."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = ~separators.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams of ``size`` words. Return the hashes and per-text offsets."""
    ngram_hashes = hashes
    for step in range(1, size):
        ngram_hashes = mix64(ngram_hashes[:-1]) + hashes[step:]
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return ngram_hashes[ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
