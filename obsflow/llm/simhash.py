"""Group near duplicates by SimHash fingerprint, using multi-index hashing to find candidates.

Fingerprints within d bits of each other are within d // 2 bits in one of their two 32-bit
segments (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing",
2012). Each fingerprint is inserted into a segment's hash table under every value in a Hamming ball
of half that radius, so two such segments share a cell (hash bucket). For 4 bits this takes 66
entries, whereas one-sided probing would take over a thousand. Full Hamming distances are verified
within each cell, and each task emits only a spanning forest of the resulting edges.

An oversized cell is first searched in blocks of bounded size, which connects most of a large
cluster of near duplicates. Further edges within that component would be redundant, so only the
members outside it are then compared with the whole cell.
"""

from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.arrays import ranges
from obsflow.llm.batches import Batches, rebatch_by_key
from obsflow.llm.documents import (
    KEY,
    select_keyed_rows,
    select_keyed_texts,
    apply_text_udf,
)
from obsflow.llm.words import split_words
from obsflow.llm.workspace import Workspace, materialise_table, num_shuffle_partitions
from obsflow.operators.components import connected_components
from obsflow.operators.partitioning import first_per_key, join_lookup, union_by_name

_SEED = 42
_SEGMENT_BITS = 32
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    lowered = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = split_words(pc.binary_join(pc.ascii_split_whitespace(lowered), " "))
    word_counts = np.diff(words.offsets)
    shingle_sizes = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - shingle_sizes + 1
    row = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word = ranges(words.offsets[:-1], shingle_counts)
    bounds = zip(
        words.starts[first_word].tolist(),
        words.ends[first_word + shingle_sizes[row] - 1].tolist(),
    )
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[start:end], _SEED) for start, end in bounds], "<u8")
    bit_counts = [
        np.bincount(row * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def simhash(shingle_words: int = 4) -> Column:
    """Compute the SimHash of ``text``: the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. Short texts form a single shingle. Texts without words hash to 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")


def _build_hash_table_entries(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    radius = (max_distance // 2 + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in flipped)
        for distance in range(radius + 1)
        for flipped in combinations(range(_SEGMENT_BITS), distance)
    ]
    low = F.col("fingerprint").bitwiseAND((1 << _SEGMENT_BITS) - 1)
    high = F.shiftrightunsigned("fingerprint", _SEGMENT_BITS) + (1 << _SEGMENT_BITS)
    return (
        fingerprints.withColumn("segment", F.explode(F.array(low, high)))
        .withColumn("flips", F.explode(F.lit(flip_masks)))
        .select(
            F.col("segment").bitwiseXOR(F.col("flips")).alias("cell"), "fingerprint"
        )
    )


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("cell", "fingerprint"), num_blocks)


def _build_candidate_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering every pair in a cell, except pairs within its largest ``group``.

    A tile is a pair of blocks. The ``outer`` blocks are numbered first and hold the other groups.
    """
    group_sizes = members.groupBy("cell", "group").count()
    cell_stats = group_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.ceil(F.max("count") / block_size).alias("inner"),
        F.ceil((F.sum("count") - F.max("count")) / block_size).alias("outer"),
    )
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    in_largest = F.col("group") == F.col("largest")
    block = F.when(in_largest, num_outer + _block_id(num_inner)).otherwise(
        _block_id(num_outer)
    )
    num_paired_blocks = F.when(in_largest, num_outer).otherwise(num_outer + num_inner)
    tile = F.xxhash64("cell", F.least(block, "other"), F.greatest(block, "other"))
    return (
        join_lookup(members, cell_stats.filter(num_outer > 0), ["cell"], "inner")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(tile.alias("tile"), "fingerprint")
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return every node's root (vectorized union-find)."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_spanning_edges(max_distance: int, batches: Batches) -> Batches:
    for entries in rebatch_by_key(batches, "tile"):
        tiles = entries["tile"].to_numpy()
        fingerprints = entries["fingerprint"].to_numpy()
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        left = np.arange(len(tiles))
        tile_ends = np.searchsorted(tiles, tiles, "right")
        for lag in count(1):
            left = left[left + lag < tile_ends[left]]
            if not len(left):
                break
            distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + lag]).view(np.uint64)
            )
            matches = left[distances <= max_distance]
            roots = _union_components(roots, nodes[matches], nodes[matches + lag])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": distinct[non_roots], "b": distinct[roots[non_roots]]}
        )


def _find_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(
        partial(_find_spanning_edges, max_distance), "a bigint, b bigint"
    ).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled = join_lookup(df, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def hamming_groups(
    df: DataFrame, max_distance: int = 4, block_size: int = 1024
) -> DataFrame:
    """Add a ``group`` column: the connected component of each ``fingerprint`` by Hamming distance.

    Fingerprints are deduplicated before the search. ``block_size`` limits how many are compared at
    once and does not affect the result.
    """
    with Workspace() as workspace:
        distinct = workspace.table(df.select("fingerprint").distinct(), "fingerprints")
        # Each fingerprint explodes into dozens of entries, so don't partition by file size.
        distinct = distinct.repartition(num_shuffle_partitions(df), "fingerprint")
        entries = _build_hash_table_entries(distinct, max_distance)
        block_counts = entries.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
        oversized_cells = workspace.table(
            block_counts.filter(F.col("blocks") > 1), "crowded-cells"
        )
        tile = F.xxhash64("cell", _block_id(F.coalesce("blocks", F.lit(1)))).alias(
            "tile"
        )
        blocks = join_lookup(entries, oversized_cells, ["cell"]).select(
            tile, "fingerprint"
        )
        labels = connected_components(
            workspace.table(_find_edges(blocks, max_distance), "links")
        )
        labels = workspace.table(labels, "groups")
        grouped = _relabel(
            df.withColumn("group", F.col("fingerprint")), "group", labels
        )
        if not oversized_cells.isEmpty():
            members = join_lookup(entries, oversized_cells, ["cell"], "semi")
            members = members.withColumn("group", F.col("fingerprint"))
            members = workspace.table(_relabel(members, "group", labels), "crowds")
            edges = _find_edges(
                _build_candidate_tiles(members, block_size), max_distance
            )
            group_edges = workspace.table(
                _relabel(_relabel(edges, "a", labels), "b", labels), "links"
            )
            grouped = _relabel(grouped, "group", connected_components(group_edges))
        return materialise_table(grouped, "hamming-groups")


def _keyed_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints = select_keyed_texts(docs).select(
        *KEY, "doc_id", simhash(shingle_words).alias("fingerprint")
    )
    with Workspace() as workspace:
        return hamming_groups(workspace.table(fingerprints, "simhashes"), max_distance)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Texts without words have fingerprint 0 and are matched like any other text.
    """
    groups = _keyed_groups(docs, shingle_words, max_distance)
    component_ids = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(groups, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _find_keys_with_duplicates(groups: DataFrame) -> DataFrame:
    """Return the document keys that have rows to drop. Keys marked ``is_first`` keep one row."""
    key = F.struct(*KEY)
    row_count = F.count("*").alias("rows")
    first_keys = groups.groupBy("group").agg(F.min(key).alias("first"), row_count)
    first_keys = first_keys.filter(F.col("rows") > 1).drop("rows")
    return (
        join_lookup(groups, first_keys, ["group"], "inner")
        .groupBy(*KEY, (key == F.col("first")).alias("is_first"))
        .agg(row_count)
        .filter(~F.col("is_first") | (F.col("rows") > 1))
        .drop("rows")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first document of each group in ``near_duplicate_groups``, with all its columns.

    Rows with the same id and text are also deduplicated. The input is anti-joined with the keys to
    drop, so the texts aren't shuffled if those keys are small enough for Spark to broadcast.
    """
    groups = _keyed_groups(docs, shingle_words, max_distance)
    duplicate_keys = materialise_table(
        _find_keys_with_duplicates(groups), "near-duplicates"
    )
    keyed_docs = select_keyed_rows(docs)
    deduplicated = join_lookup(keyed_docs, duplicate_keys, KEY, "anti")
    repeated_keys = duplicate_keys.filter("is_first")
    if not repeated_keys.isEmpty():
        exact_duplicates = join_lookup(keyed_docs, repeated_keys, KEY, "semi")
        deduplicated = union_by_name(
            deduplicated, first_per_key(exact_duplicates, KEY, "doc_key")
        )
    return deduplicated.select("document.*")
