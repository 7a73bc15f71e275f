"""Extract n-grams from a block of texts, sort them and partition them by model shard.

N-grams are stored as columns of labels. The first word uses a 63-bit hash. Subsequent words only
need to be unique among the successors of their context, so they use a 32-bit hash.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from obsflow.llm.arrays import dense_ranks, lengths_to_offsets
from obsflow.llm.batches import slice_by_bytes
from obsflow.llm.words import split_words

Ngrams = Sequence[np.ndarray]

MAX_LABEL = (1 << 63) - 1
# Label of the end-of-text token, which also serves as the context of a text's first word.
_END_TOKEN = 1


def extract_ngrams(texts: pa.Array, order: int) -> tuple[Ngrams, np.ndarray]:
    """Return the n-gram starting at each token, and each text's offset into those n-grams.

    A text's end token is placed before its first word. N-grams are padded with end tokens.
    """
    tokens, lengths = [], []
    for text_slice in slice_by_bytes(texts):
        words = split_words(pc.ascii_lower(texts[text_slice]))
        tokens.append(
            np.insert(words.hashes() & MAX_LABEL, words.offsets[:-1], _END_TOKEN)
        )
        lengths.append(np.diff(words.offsets) + 1)
    ngrams = [np.concatenate(tokens)]
    offsets = lengths_to_offsets(np.concatenate(lengths))
    for _ in range(order - 1):
        next_labels = np.roll(ngrams[-1].astype(np.uint32), -1)
        next_labels[offsets[1:] - 1] = _END_TOKEN
        ngrams.append(next_labels)
    return ngrams, offsets


def distinct_ngrams(ngrams: Ngrams) -> tuple[Ngrams, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that reconstruct the input."""
    ranks = dense_ranks(ngrams[0])
    for labels in ngrams[1:]:
        ranks = dense_ranks(ranks << 32 | labels)
    unique_indices = np.empty(ranks.max() + 1, np.int64)
    unique_indices[ranks] = np.arange(len(ranks))
    return [labels[unique_indices] for labels in ngrams], ranks


def _to_sort_keys(ngrams: Ngrams) -> np.ndarray:
    rows = np.stack(ngrams, axis=1, dtype=">i8")
    return rows.view(f"S{8 * len(ngrams)}").ravel()


def partition_by_shard(ngrams: Ngrams, bounds: Ngrams) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted n-grams, returning the non-empty shard ids and their row offsets.

    Shard i covers the range from boundary i to boundary i + 1.
    """
    offsets = np.searchsorted(_to_sort_keys(ngrams), _to_sort_keys(bounds))
    offsets[-1] = len(ngrams[0])
    shards = np.flatnonzero(np.diff(offsets))
    return shards, np.append(offsets[shards], offsets[-1])
