"""Serialise slices of numeric columns into shuffle payloads (parcels), one per Spark row.

A block of texts produces one payload per shard it touches, so payloads become smaller and more
numerous as the corpus grows. Splitting and concatenation are therefore vectorised, keeping Python
overhead independent of the payload count. Only large payloads, which are necessarily few, are
compressed individually.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from obsflow.llm.arrays import run_start_mask, lengths_to_offsets
from obsflow.llm.batches import Batches, to_binary_array, flatten_bytes, to_list_array

PAYLOAD_SCHEMA = "struct<size:bigint,columns:array<binary>>"

_DTYPE_BY_WIDTH = {1: np.uint8, 4: np.uint32, 8: np.int64}
_COMPRESSION_THRESHOLD = 128
_UNPACK_BATCH_SIZE = 1 << 18


def _apply_codec(
    buffers: pa.Array, sizes: np.ndarray, codec: Callable[[bytes], bytes]
) -> pa.Array:
    is_large = pa.array(sizes >= _COMPRESSION_THRESHOLD)
    converted = pa.array(map(codec, buffers.filter(is_large).to_pylist()), buffers.type)
    return pc.replace_with_mask(buffers, is_large, converted)


def pack(columns: Sequence[np.ndarray], offsets: np.ndarray | None = None) -> pa.Array:
    """Serialise the rows between consecutive ``offsets`` into payloads (by default, just one)."""
    offsets = np.array([0, len(columns[0])]) if offsets is None else offsets
    sizes = np.diff(offsets)
    compress = zstandard.ZstdCompressor().compress
    buffers = [
        _apply_codec(
            to_binary_array(np.ascontiguousarray(column), offsets * column.itemsize),
            sizes,
            compress,
        )
        for column in columns
    ]
    payload_order = (
        np.arange(len(buffers) * len(sizes)).reshape(len(buffers), -1).T.ravel()
    )
    contents = to_list_array(
        pa.concat_arrays(buffers).take(payload_order),
        np.arange(len(offsets)) * len(buffers),
    )
    return pa.StructArray.from_arrays([sizes, contents], ["size", "columns"])


def payload_offsets(payloads: pa.Array) -> np.ndarray:
    """Return each payload's unpacked row offset, plus the end offset. Nulls count as empty."""
    return lengths_to_offsets(pc.struct_field(payloads, "size").fill_null(0).to_numpy())


def unpack(payloads: pa.Array) -> list[np.ndarray]:
    """Deserialise payloads into ``uint8``, ``uint32`` or ``int64`` columns.

    The payloads must contain at least one row in total.
    """
    sizes = payloads.field("size").to_numpy()
    contents = payloads.field("columns")
    decompress = zstandard.ZstdDecompressor().decompress
    columns = [
        flatten_bytes(
            _apply_codec(pc.list_element(contents, index), sizes, decompress)
        )[0].copy()
        for index in range(len(contents[0]))
    ]
    return [data.view(_DTYPE_BY_WIDTH[len(data) // sizes.sum()]) for data in columns]


def _bundles(batches: Batches, key: str) -> Batches:
    for batch in batches:
        chunk_ids = payload_offsets(batch["parcel"])[:-1] // _UNPACK_BATCH_SIZE
        starts = np.flatnonzero(
            run_start_mask(batch[key].to_numpy()) | run_start_mask(chunk_ids)
        )
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def group_batches_by(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Group rows already sorted by ``key``, splitting them into batches of bounded unpacked size."""
    return groupby(_bundles(batches, key), lambda batch: batch[key][0].as_py())
