"""Split a task's Arrow batches into size-bounded chunks and view them as NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from obsflow.llm.arrays import lengths_to_offsets

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
_ROW_BYTES = 256


def slice_by_bytes(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    start = 0
    while start < len(texts):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, stop_at_limit)
        yield slice(start, stop)
        start = stop


def text_chunks(batches: Batches, max_bytes: int = CHUNK_BYTES) -> Batches:
    """Split each batch into chunks by applying ``slice_by_bytes`` to its ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans two batches."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        carryover = [combined[last_group_start:]]
    yield from carryover


def iter_rows(batches: Batches) -> Iterator[pa.StructScalar]:
    """Yield one row at a time. Intended for large rows."""
    for batch in batches:
        yield from batch.to_struct_array()


def take_with_columns(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Select rows from a batch by index and add the given columns."""
    selected = batch.take(row_indices)
    return pa.record_batch(
        {**dict(zip(selected.schema.names, selected.columns)), **columns}
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of numeric lists, treating null lists as empty."""
    lengths = pc.list_value_length(values).fill_null(0).to_numpy()
    return values.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. The inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
