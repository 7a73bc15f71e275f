"""Smith-Waterman local alignment of sequences of hashed words."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.llm.arrays import parent_indices, ranges
from obsflow.llm.batches import flatten_lists

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell packs the alignment's start position into these low bits and its score above them.
_START_BITS = 32
_MAX_BATCH_CELLS = 1 << 15


def _pad_sequences(sequences: pa.Array, pad_value: int) -> np.ndarray:
    values, offsets = flatten_lists(sequences)
    lengths = np.diff(offsets)
    matrix = np.full((len(sequences), lengths.max()), pad_value)
    matrix[parent_indices(offsets), ranges(0, lengths)] = values
    return matrix


def _align_batch(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fill the DP matrices for a batch of pairs row by row, keeping only the latest row."""
    zero_score_row = np.arange(targets.shape[1] + 1)
    gap_penalties = zero_score_row * (GAP << _START_BITS)
    row = np.tile(zero_score_row, (len(targets), 1))
    best = row.copy()
    for word in queries.T:
        match_scores = np.where(
            targets == word[:, None], MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        row[:, 1:] = np.maximum(
            row[:, :-1] + match_scores, row[:, 1:] + (GAP << _START_BITS)
        )
        # With a linear gap penalty, horizontal gaps reduce to a cumulative maximum.
        row = (
            np.maximum.accumulate(
                np.maximum(row, zero_score_row) - gap_penalties, axis=1
            )
            + gap_penalties
        )
        np.maximum(best, row, out=best)
    end = (best >> _START_BITS).argmax(axis=1)
    return np.array(
        [*np.divmod(best[np.arange(len(best)), end], 1 << _START_BITS), end]
    )


def _align(queries: pa.Array, targets: pa.Array) -> pa.Array:
    sizes = queries.value_lengths().to_numpy() + targets.value_lengths().to_numpy() + 1
    pending = np.argsort(-sizes)
    results = np.zeros((3, len(sizes)), np.int64)
    while len(pending):
        indices, pending = np.split(
            pending, [max(1, _MAX_BATCH_CELLS // sizes[pending[0]])]
        )
        # Use different pad values so that padding never counts as a match.
        padded = _pad_sequences(queries.take(indices), -1), _pad_sequences(
            targets.take(indices), -2
        )
        results[:, indices] = _align_batch(*padded)
    return pa.StructArray.from_arrays(list(results), ["score", "start", "end"])


def local_alignment(query: Column | str, target: Column | str) -> Column:
    """Return the best alignment's ``score``, ``start`` and exclusive ``end`` in the target."""
    align_udf = F.arrow_udf(_align, "score bigint, start bigint, end bigint")
    # Mark as nondeterministic so the optimizer doesn't rerun the UDF for a filter on the score.
    return align_udf.asNondeterministic()(query, target)
