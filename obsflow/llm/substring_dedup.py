"""Remove long repeated substrings from a corpus using a sparse suffix array.

A *window* is a byte string of the minimum match length. Its *anchor* (minimizer) is the substring
of a quarter of that length with the lowest hash, so equal windows have equal anchors at equal
offsets. A *run* is a sequence of consecutive windows that share an anchor.

1. Count the anchors. If an anchor occurs once, its windows are unique.
2. Bucket the remaining runs by anchor. Deduplicate the runs in oversized buckets, and split any
   bucket that is still oversized by hashing more of their bytes.
3. In each bucket, sort the suffixes that start at the anchors and the reversed prefixes that end
   there. Two windows are equal if their common prefixes are long enough in both directions.
4. Join the unique windows back to their documents and remove all other windows. Duplicates need
   not be traced to their documents, so any number of them can be merged in earlier steps.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.arrays import run_start_mask, dense_ranks, mix64, parent_indices
from obsflow.llm.batches import (
    Batches,
    take_with_columns,
    flatten_bytes,
    flatten_lists,
    text_chunks,
    rebatch_by_key,
)
from obsflow.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts
from obsflow.llm.suffix_sort import sort_suffixes
from obsflow.llm.words import sliding_int64_windows
from obsflow.llm.workspace import Workspace, materialise_table
from obsflow.operators.partitioning import join_lookup, union_by_name

# ``first`` is the run's position in its text and ``lead`` is the anchor's offset in ``content``.
_RUNS_SCHEMA = f"{KEY_SCHEMA}, first bigint, bucket bigint, lead bigint, content binary, copies bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
# A range of window positions is packed into one integer: start in the high bits, end in the low.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# The anchor search makes many passes over 8 bytes per input byte, which should fit in CPU cache.
_CHUNK_BYTES = 1 << 16


class _Runs(NamedTuple):
    """Runs as parallel arrays. A run's windows start in ``[first, stop)`` within text ``row``."""

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def _anchor_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes starting at each position. ``size`` must be at least 8."""
    hashes = mix64(sliding_int64_windows(data))
    covered = 8
    while covered < size:
        step = min(covered, size - covered)
        hashes = (hashes ^ hashes >> 29)[:-step] * _HASH_MULTIPLIER + hashes[step:]
        covered += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_runs(texts: pa.Array, window: int) -> _Runs:
    data, offsets = flatten_bytes(texts)
    hashes = _anchor_hashes(data, window // 4)
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    packed = hashes & ~_POSITION_MASK | np.arange(len(hashes))
    minimizers = _sliding_minimum(packed, window - window // 4 + 1)
    first = np.union1d(np.flatnonzero(run_start_mask(minimizers)), offsets)
    first, stop = first[:-1], first[1:]
    row = np.searchsorted(offsets, first, "right") - 1
    stop = np.minimum(stop, offsets[row + 1] - window + 1)
    row, first, stop = (values[first < stop] for values in (row, first, stop))
    anchor_pos = minimizers[first] & _POSITION_MASK
    return _Runs(
        row,
        first - offsets[row],
        stop - offsets[row],
        anchor_pos - first,
        hashes[anchor_pos],
    )


def _extract_anchors(window: int, batches: Batches) -> Batches:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        runs = _find_runs(chunk["text"], window)
        windows = runs.first << _POSITION_BITS | runs.stop
        yield take_with_columns(
            chunk.select(KEY), runs.row, anchor=runs.anchor, windows=windows
        )


def _extract_candidate_runs(window: int, batches: Batches) -> Batches:
    """Yield the runs not marked ``unique``, with their bytes, deduplicated within each chunk."""
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        runs = _find_runs(chunk["text"], window)
        unique_ranges, offsets = flatten_lists(chunk["unique"])
        unique_keys = (
            parent_indices(offsets) << _POSITION_BITS | unique_ranges >> _POSITION_BITS
        )
        is_candidate = ~np.isin(
            runs.row << _POSITION_BITS | runs.first, unique_keys, assume_unique=True
        )
        runs = _Runs(*(values[is_candidate] for values in runs))
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        seen: dict[bytes, int] = {}
        bounds = enumerate(
            zip(runs.row.tolist(), runs.first.tolist(), runs.stop.tolist())
        )
        first_occurrences = [
            seen.setdefault(texts[row][first : stop + window - 1], index)
            for index, (row, first, stop) in bounds
        ]
        distinct_indices, counts = np.unique(
            np.array(first_occurrences, np.int64), return_counts=True
        )
        yield take_with_columns(
            chunk.select(KEY),
            runs.row[distinct_indices],
            first=runs.first[distinct_indices],
            bucket=runs.anchor[distinct_indices],
            lead=runs.lead[distinct_indices],
            content=pa.array(list(seen), pa.binary()),
            copies=counts,
        )


def _merge_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate the runs in each bucket, summing their ``copies``."""
    # A run's origin only matters if it has no duplicates.
    origin_aggs = [F.min(name).alias(name) for name in (*KEY, "first")]
    return runs.groupBy("bucket", "lead", "content").agg(
        *origin_aggs, F.sum("copies").alias("copies")
    )


def _narrowed(runs: DataFrame, window: int, width: int) -> DataFrame:
    """Split runs into at most ``width`` windows each, bucketed by the bytes those windows share."""
    lead = F.col("lead")
    last_lead = lead - F.length("content") + window
    low = F.col("low")
    offset = F.greatest(lead - (low + width - 1), F.lit(0))
    length = lead - offset - F.greatest(last_lead, low) + window
    common_bytes = F.substring("content", lead - low + 1, window - width + 1)
    lower_bounds = F.sequence(last_lead - last_lead % width, lead, F.lit(width))
    split_runs = runs.withColumn("low", F.explode(lower_bounds)).select(
        *KEY,
        (F.col("first") + offset).alias("first"),
        F.xxhash64(low, common_bytes).alias("bucket"),
        (lead - offset).alias("lead"),
        F.substring("content", offset + 1, length).alias("content"),
        "copies",
    )
    return _merge_duplicate_runs(split_runs)


def _split_oversized_buckets(
    workspace: Workspace, runs: DataFrame, window: int, max_runs: int
) -> Iterator[DataFrame]:
    """Split oversized buckets in stages, down to one bucket per distinct window if needed.

    Duplicates are merged first, so each run is split once however many documents contain it.
    """
    split_steps = [
        partial(_narrowed, window=window, width=width)
        for width in (math.isqrt(window), 1)
    ]
    for reduce_skew in (_merge_duplicate_runs, *split_steps):
        runs = workspace.table(runs, "runs")
        sizes = runs.groupBy("bucket").count()
        oversized = workspace.table(
            sizes.filter(F.col("count") > max_runs).select("bucket"), "crowded"
        )
        if oversized.isEmpty():
            break
        yield join_lookup(runs, oversized, ["bucket"], "anti")
        runs = reduce_skew(join_lookup(runs, oversized, ["bucket"], "semi"))
    yield runs


def _find_unique_in_buckets(window: int, batches: Batches) -> Batches:
    """Yield the ranges of windows that occur exactly once in their bucket."""
    for runs in rebatch_by_key(batches, "bucket"):
        data, offsets = flatten_bytes(runs["content"])
        first, bucket, lead, copies = (
            runs[name].to_numpy() for name in ("first", "bucket", "lead", "copies")
        )
        anchors = offsets[:-1] + lead
        last_lead = lead - np.diff(offsets) + window
        forward = sort_suffixes(data, anchors, offsets[1:], bucket)
        backward = sort_suffixes(
            data[::-1], len(data) - anchors, len(data) - offsets[:-1], bucket
        )
        is_unique = np.zeros((len(runs), lead.max() + 1), bool)
        for anchor_offset in range(lead.max() + 1):
            candidates = np.flatnonzero(
                (last_lead <= anchor_offset) & (anchor_offset <= lead)
            )
            forward_keys = forward.classes(window - anchor_offset, candidates) * (
                len(runs) + 1
            )
            class_ids = dense_ranks(
                forward_keys + backward.classes(anchor_offset, candidates)
            )
            singletons = candidates[
                np.bincount(class_ids, copies[candidates])[class_ids] == 1
            ]
            is_unique[singletons, lead[singletons] - anchor_offset] = True
        run, bounds = np.nonzero(
            np.diff(is_unique, axis=1, prepend=False, append=False)
        )
        bounds = bounds + first[run]
        windows = bounds[::2] << _POSITION_BITS | bounds[1::2]
        yield take_with_columns(runs.select(KEY), run[::2], windows=windows)


def _find_repeated_spans(
    unique_ranges: list[int], size: int, window: int
) -> list[tuple[int, int]]:
    """Return the maximal byte ranges covered by windows outside the sorted ``unique_ranges``."""
    spans, prev_end = [], 0
    for packed in [*unique_ranges, max(size - window + 1, 0) << _POSITION_BITS]:
        first = packed >> _POSITION_BITS
        if prev_end < first:
            start = spans.pop()[0] if spans and spans[-1][1] >= prev_end else prev_end
            spans.append((start, first + window - 1))
        prev_end = packed & _POSITION_MASK
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _remove_repeated_spans(window: int, batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        unique_ranges, offsets = flatten_lists(chunk["unique"])
        spans = [
            _find_repeated_spans(sorted(doc_ranges.tolist()), len(text), window)
            for text, doc_ranges in zip(texts, np.split(unique_ranges, offsets[1:-1]))
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            }
        )


def _collect_ranges_by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*KEY).agg(F.collect_list("windows").alias("unique"))


def _find_unique_by_anchor(texts: DataFrame, window: int) -> DataFrame:
    schema = f"{KEY_SCHEMA}, anchor bigint, windows bigint"
    origin_aggs = [F.min(name).alias(name) for name in (*KEY, "windows")]
    anchors = texts.mapInArrow(partial(_extract_anchors, window), schema)
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("count"), *origin_aggs
    )
    return _collect_ranges_by_document(anchor_counts.filter(F.col("count") == 1))


def _find_unique_by_sorting(runs: DataFrame, window: int) -> DataFrame:
    buckets = runs.repartition("bucket").sortWithinPartitions("bucket")
    schema = f"{KEY_SCHEMA}, windows bigint"
    return _collect_ranges_by_document(
        buckets.mapInArrow(partial(_find_unique_in_buckets, window), schema)
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_bucket_runs: int = 512
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including repeats within a text. Matches never cross document
    boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` (``start``, exclusive ``end``) and the ``kept`` bytes, which may end mid-character.
    Nothing is removed from null, empty or short texts. Duplicate rows count as separate
    occurrences. ``max_bucket_runs`` limits how many runs are sorted at once and does not affect
    the result.
    """
    if min_bytes < 32:
        raise ValueError("min_bytes must be at least 32.")
    texts = select_keyed_texts(docs)
    with Workspace() as workspace:
        by_anchor = materialise_table(
            _find_unique_by_anchor(texts, min_bytes), "unique-anchors"
        )
        texts_with_ranges = texts.drop("doc_id").join(by_anchor, KEY, "left")
        runs = texts_with_ranges.mapInArrow(
            partial(_extract_candidate_runs, min_bytes), _RUNS_SCHEMA
        )
        runs = union_by_name(
            *_split_oversized_buckets(workspace, runs, min_bytes, max_bucket_runs)
        )
        by_sorting = materialise_table(
            _find_unique_by_sorting(runs, min_bytes), "unique-windows"
        )
    combined_ranges = F.flatten(F.collect_list("unique")).alias("unique")
    unique_ranges = (
        union_by_name(by_anchor, by_sorting).groupBy(*KEY).agg(combined_ranges)
    )
    return texts.join(unique_ranges, KEY, "left").mapInArrow(
        partial(_remove_repeated_spans, min_bytes), _RESULT_SCHEMA
    )
