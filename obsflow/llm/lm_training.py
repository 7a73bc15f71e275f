"""Train an n-gram language model on a full corpus and store it as a sharded Elias-Fano trie.

N-grams are range-partitioned into shards with equal token counts, so a frequent context spans
several shards. Each shard is counted and smoothed independently, except for the few contexts that
cross a shard boundary; their totals are aggregated between those two stages.
"""

import uuid
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.batches import (
    Batches,
    flatten_lists,
    to_list_array,
    iter_rows,
    text_chunks,
)
from obsflow.llm.documents import select_texts
from obsflow.llm.ngram_blocks import (
    MAX_LABEL,
    Ngrams,
    partition_by_shard,
    distinct_ngrams,
    extract_ngrams,
)
from obsflow.llm.ngram_trie import CountedLevel, node_starts, write_trie
from obsflow.llm.parcels import PAYLOAD_SCHEMA, group_batches_by, pack, unpack
from obsflow.llm.workspace import Workspace, num_shuffle_partitions
from obsflow.operators.ordering import with_position
from obsflow.operators.partitioning import union_by_name
from obsflow.scratch import create_scratch_folder
from obsflow.sources import files

BLOCK_BYTES = 8 << 20

_SAMPLES_PER_SHARD = 64
# Limits the shard list sent to every task. Past this limit, shards get larger instead.
_MAX_SHARDS = 1 << 20
_SHARD_COUNTS_SCHEMA = (
    f"shard bigint, levels array<{PAYLOAD_SCHEMA}>, tokens bigint, inner_words bigint,"
    " edges array<struct<gram:array<bigint>,count:bigint,passed_on:double>>"
)
_BOUNDARY_NODE_TYPE = pa.struct(
    {"gram": pa.list_(pa.int64()), "count": pa.int64(), "passed_on": pa.float64()}
)


class LanguageModel(NamedTuple):
    """Shard boundaries and files, plus the training token count and vocabulary size."""

    bounds: Ngrams
    folder: str
    shard_files: list[str]
    tokens: int
    vocabulary: int


class Smoothing(NamedTuple):
    """Absolute discounting. N-grams with a count below ``min_count`` back off to a lower order."""

    discount: float = 0.75
    min_count: int = 1

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts >= self.min_count, counts - self.discount, 0.0)


def repartition_by_destination(payloads: DataFrame, destination: Column) -> DataFrame:
    """Assign destinations to partitions round-robin, avoiding the skew of hash partitioning."""
    num_partitions = num_shuffle_partitions(payloads)
    partition_id = F.pmod(destination, F.lit(num_partitions)).cast("int")
    return payloads.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shard"
    )


def _sample_ngrams(order: int, stride: int, batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        ngrams, _ = extract_ngrams(chunk["text"], order)
        offset = int(ngrams[0].sum()) % stride
        sample = np.column_stack([labels[offset::stride] for labels in ngrams])
        yield pa.record_batch(
            {"gram": to_list_array(sample.ravel(), np.arange(len(sample) + 1) * order)}
        )


def _shard_bounds(
    workspace: Workspace, texts: DataFrame, order: int, shard_tokens: int
) -> Ngrams:
    """Return n-gram quantiles as shard boundaries. They balance shards without affecting scores."""
    stride = max(1, shard_tokens // _SAMPLES_PER_SHARD)
    sample = texts.mapInArrow(
        partial(_sample_ngrams, order, stride), "gram array<bigint>"
    )
    sample = workspace.table(sample, "gram-sample")
    step = max(_SAMPLES_PER_SHARD, sample.count() // _MAX_SHARDS + 1)
    quantile_rows = (
        with_position(sample, ["gram"]).filter(F.col("position") % step == 0).toArrow()
    )
    quantiles = flatten_lists(quantile_rows["gram"].combine_chunks())[0].reshape(
        -1, order
    )
    outer_bounds = [[0] * order, [MAX_LABEL] + [0] * (order - 1)]
    first, *rest = np.unique(np.vstack([outer_bounds, quantiles]), axis=0).T
    return [first, *(labels.astype(np.uint32) for labels in rest)]


def _count_block_ngrams(bounds: Broadcast, batches: Batches) -> Batches:
    for block in text_chunks(batches, BLOCK_BYTES):
        ngrams, ngram_indices = distinct_ngrams(
            extract_ngrams(block["text"], len(bounds.value))[0]
        )
        shards, shard_offsets = partition_by_shard(ngrams, bounds.value)
        payloads = pack([*ngrams, np.bincount(ngram_indices)], shard_offsets)
        yield pa.record_batch({"shard": shards, "parcel": payloads})


def _merge_ngram_counts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    *ngrams, counts = map(np.concatenate, zip(*parts))
    ngrams, ngram_indices = distinct_ngrams(ngrams)
    return [*ngrams, np.bincount(ngram_indices, counts).astype(np.int64)]


def _aggregate_shard_counts(
    shard_bounds: Ngrams, shard_batches: Batches
) -> list[np.ndarray]:
    """Return a shard's n-gram columns and counts. The first and last rows are its boundaries."""
    parts = [[*shard_bounds, np.zeros(2, np.int64)]]
    pending_rows = 0
    for payloads in filter(
        len, (batch["parcel"].drop_null() for batch in shard_batches)
    ):
        parts.append(unpack(payloads))
        pending_rows += len(parts[-1][0])
        if pending_rows > max(len(parts[0][0]), 1 << 21):
            parts = [_merge_ngram_counts(parts)]
            pending_rows = 0
    return _merge_ngram_counts(parts)


def _build_pruned_levels(
    ngrams: Ngrams, counts: np.ndarray, smoothing: Smoothing
) -> list[CountedLevel]:
    """Build pruned trie levels, keeping each level's first and last nodes as they span shards."""
    levels, parent_starts = [], np.zeros(1, np.int64)
    for labels, starts in zip(ngrams, node_starts(ngrams)):
        totals = np.add.reduceat(counts, starts)
        keep_mask = totals >= (smoothing.min_count if levels else 0)
        keep_mask[[0, -1]] = True
        starts = starts[keep_mask]
        totals = totals[keep_mask]
        parents = np.searchsorted(parent_starts, starts, "right") - 1
        if levels:
            np.add.at(levels[-1].passed_on, parents[1:-1], smoothing.kept(totals[1:-1]))
        levels.append(
            CountedLevel(parents, labels[starts], totals, np.zeros(len(totals)))
        )
        parent_starts = starts
    return levels


def _boundary_nodes(bounds: Ngrams, shard: int) -> dict[tuple[int, ...], int]:
    """Map each n-gram shared with an adjacent shard to its index within its trie level."""
    return {
        tuple(int(labels[bound]) for labels in bounds[:size]): index
        for bound, index in ((shard, 0), (shard + 1, -1))
        for size in range(1, len(bounds) + 1)
    }


def _pack_levels(levels: list[CountedLevel]) -> pa.Array:
    payloads = [
        pack([*columns, child_mass.view(np.int64)]) for *columns, child_mass in levels
    ]
    return to_list_array(pa.concat_arrays(payloads), np.array([0, len(levels)]))


def _unpack_levels(payloads: pa.Array) -> list[CountedLevel]:
    levels = (unpack(payloads[depth : depth + 1]) for depth in range(len(payloads)))
    return [
        CountedLevel(*columns, child_mass.view(np.float64))
        for *columns, child_mass in levels
    ]


def _count_shard_ngrams(
    bounds: Broadcast, smoothing: Smoothing, batches: Batches
) -> Batches:
    for shard, shard_batches in group_batches_by(batches, "shard"):
        shard_bounds = [labels[shard : shard + 2] for labels in bounds.value]
        *ngrams, counts = _aggregate_shard_counts(shard_bounds, shard_batches)
        levels = _build_pruned_levels(ngrams, counts, smoothing)
        boundary_nodes = [
            {
                "gram": list(ngram),
                "count": levels[len(ngram) - 1].counts[index],
                "passed_on": levels[len(ngram) - 1].passed_on[index],
            }
            for ngram, index in _boundary_nodes(bounds.value, shard).items()
        ]
        yield pa.record_batch(
            {
                "shard": [shard],
                "levels": _pack_levels(levels),
                "tokens": [counts.sum()],
                "inner_words": [len(levels[0].counts[1:-1])],
                "edges": pa.array([boundary_nodes], pa.list_(_BOUNDARY_NODE_TYPE)),
            }
        )


def _aggregate_boundary_totals(shards: DataFrame, smoothing: Smoothing) -> DataFrame:
    """Sum ``count`` and ``passed_on`` across shards for each boundary n-gram."""
    sums = [F.sum(name).alias(name) for name in ("count", "passed_on")]
    totals = shards.select(F.inline("edges")).groupBy("gram").agg(*sums)
    is_retained_child = (F.size("gram") > 1) & (F.col("count") >= smoothing.min_count)
    child_contributions = totals.filter(is_retained_child).select(
        F.slice("gram", 1, F.size("gram") - 1).alias("gram"),
        (F.col("count") - smoothing.discount).alias("passed_on"),
    )
    return union_by_name(totals, child_contributions).groupBy("gram").agg(*sums)


def _with_boundary_totals(shards: DataFrame, totals: DataFrame) -> DataFrame:
    boundary_totals = shards.select(
        "shard", F.explode("edges.gram").alias("gram")
    ).join(totals, "gram")
    boundary_nodes = F.collect_list(F.struct("gram", "count", "passed_on")).alias(
        "edges"
    )
    return shards.select("shard", "levels").join(
        boundary_totals.groupBy("shard").agg(boundary_nodes), "shard"
    )


def _write_shards(
    bounds: Broadcast, smoothing: Smoothing, folder: str, batches: Batches
) -> Batches:
    for row in iter_rows(batches):
        shard, levels = row["shard"].as_py(), _unpack_levels(row["levels"].values)
        node_indices = _boundary_nodes(bounds.value, shard)
        for node in row["edges"].as_py():
            level, index = (
                levels[len(node["gram"]) - 1],
                node_indices[tuple(node["gram"])],
            )
            level.counts[index], level.passed_on[index] = (
                node["count"],
                node["passed_on"],
            )
        # Each task attempt writes a unique file; only successful attempts' files are recorded.
        file_name = f"{shard}-{uuid.uuid4().hex[:12]}.trie"
        write_trie(
            f"{folder}/{file_name}",
            levels,
            [smoothing.kept(level.counts) for level in levels],
        )
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": file_name}])


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    folder: str | None = None,
    shard_tokens: int = 1 << 20,
) -> LanguageModel:
    """Count all n-grams in the corpus and write an interpolated language model.

    Texts are ASCII-lowercased and tokenised on whitespace, with one end token each. A null or empty
    text has only the end token, duplicate rows are counted each time, and empty input produces an
    empty model. ``folder`` must be shared by all executors and accessible to Arrow. It defaults to
    a new subfolder of the checkpoint folder that lasts for the lifetime of the application.
    """
    if order < 2:
        raise ValueError("order must be at least 2.")
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    folder = files.qualify_path(
        spark, folder or create_scratch_folder(spark, "language-model")
    )
    files.make_folder(spark, folder)
    with Workspace() as workspace:
        shard_bounds = _shard_bounds(workspace, texts, order, shard_tokens)
        bounds = spark.sparkContext.broadcast(shard_bounds)
        payloads = texts.mapInArrow(
            partial(_count_block_ngrams, bounds),
            f"shard bigint, parcel {PAYLOAD_SCHEMA}",
        )
        payloads = union_by_name(
            payloads, spark.range(len(shard_bounds[0]) - 1).toDF("shard")
        )
        payloads = repartition_by_destination(payloads, F.col("shard"))
        shard_counts = payloads.mapInArrow(
            partial(_count_shard_ngrams, bounds, smoothing), _SHARD_COUNTS_SCHEMA
        )
        shards = workspace.table(shard_counts, "counted-shards")
        totals = workspace.table(
            _aggregate_boundary_totals(shards, smoothing), "shard-edges"
        )
        write = partial(_write_shards, bounds, smoothing, folder)
        manifest = _with_boundary_totals(shards, totals).mapInArrow(
            write, "shard bigint, file string"
        )
        shard_files = (
            workspace.table(manifest, "shard-files")
            .toArrow()
            .sort_by("shard")["file"]
            .to_pylist()
        )
        num_tokens, num_interior_words = shards.agg(
            F.sum("tokens"), F.sum("inner_words")
        ).first()
        num_boundary_words = totals.filter(
            (F.size("gram") == 1) & (F.col("count") > 0)
        ).count()
    return LanguageModel(
        shard_bounds,
        folder,
        shard_files,
        num_tokens,
        num_interior_words + num_boundary_words,
    )
