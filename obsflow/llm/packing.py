"""Pack document chunks (pieces) into training sequences using bounded-space online best-fit.

Pieces are hash-partitioned into buckets (lanes), and each lane is streamed through one packer in
descending length order. Heavily duplicated rows are salted across lanes to limit skew. The result
depends only on the pieces, so task retries are deterministic.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.batches import Batches
from obsflow.llm.workspace import materialise_table, num_shuffle_partitions
from obsflow.operators.partitioning import join_lookup, union_by_name

# A sequence id stores the bin index in this many low bits and the lane in the high bits.
_SEQUENCE_BITS = 32
# Duplicate rows are assigned to lanes in groups, sized so that this many groups fill a lane.
_PORTIONS_PER_LANE = 8


class BestFitPacker:
    """Best-fit packer with at most ``max_open`` open bins. At the limit, the fullest is closed."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        # Bit n is set while some open bin has exactly n tokens free.
        self._spaces = 0
        self._open = self._started = 0

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop(), free_space

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin index and the piece's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens can't go in {self._capacity}."
            )
        if self._spaces >> length:
            bin_index, free_space = self._take_tightest(length)
        else:
            bin_index = self._started
            free_space = self._capacity
            self._started += 1
        if free_space > length:
            if self._open == self._max_open:
                self._take_tightest(0)
            self._bins_by_space[free_space - length].append(bin_index)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_index, self._capacity - free_space


def _pack_lanes(capacity: int, max_open: int, batches: Batches) -> Batches:
    current_lane, packer = None, None
    for batch in batches:
        lanes, placements = batch["lane"].to_numpy(), []
        for lane, length in zip(lanes.tolist(), batch["length"].to_numpy().tolist()):
            if lane != current_lane:
                current_lane = lane
                packer = BestFitPacker(capacity, max_open)
            placements.append(packer.place(length))
        bin_indices, offsets = np.array(placements).T
        sequence_ids = lanes << _SEQUENCE_BITS | bin_indices
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )


def _assign_lanes(df: DataFrame, num_lanes: int, max_copies: int) -> DataFrame:
    """Add ``lane`` and ``copies``, salting rows that occur more than ``max_copies`` times."""
    copies = F.count("*").alias("copies")
    hot_keys = (
        df.groupBy("hash")
        .agg(copies)
        .filter(F.col("copies") > max_copies)
        .select("hash")
    )
    hot_keys = materialise_table(hot_keys, "crowded-pieces")
    salt = F.col("turn")
    groups = df.withColumns({"copies": F.lit(1), "turn": F.lit(0)})
    if not hot_keys.isEmpty():
        hot_counts = (
            join_lookup(df, hot_keys, ["hash"], "semi").groupBy(*df.columns).agg(copies)
        )
        salts = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col("copies") / max_copies) - 1)
        )
        group_size = F.least(F.col("copies") - salt * max_copies, F.lit(max_copies))
        salted = hot_counts.withColumn("turn", salts).withColumn("copies", group_size)
        groups = union_by_name(join_lookup(groups, hot_keys, ["hash"], "anti"), salted)
    return groups.withColumn(
        "lane", (F.pmod("hash", F.lit(num_lanes)) + salt) % num_lanes
    ).drop("turn")


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int,
    max_open_bins: int = 8192,
    lane_pieces: int = 32_768,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length`` in tokens.

    Sequences are filled contiguously from offset 0. Existing ``sequence_id`` and ``offset`` columns
    are overwritten; all others are preserved. Ties are broken by row hash, duplicate rows are
    placed separately, and empty input yields empty output. Lengths must be between 1 and
    ``max_tokens``.
    """
    pieces = materialise_table(pieces.drop("sequence_id", "offset"), "pieces")
    num_lanes = pieces.count() // lane_pieces + 1
    rows = pieces.select(F.struct("*").alias("row"), "length").withColumn(
        "hash", F.xxhash64("row")
    )
    output_template = rows.select(
        "row", F.col("hash").alias("sequence_id"), F.col("hash").alias("offset")
    )
    num_partitions = min(num_lanes, num_shuffle_partitions(pieces))
    return (
        _assign_lanes(rows, num_lanes, max(lane_pieces // _PORTIONS_PER_LANE, 1))
        .repartitionById(num_partitions, (F.col("lane") % num_partitions).cast("int"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .sortWithinPartitions("lane", F.desc("length"), "hash")
        .select("row", "length", "lane")
        .mapInArrow(
            partial(_pack_lanes, max_tokens, max_open_bins), output_template.schema
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and piece ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
        )
    )
