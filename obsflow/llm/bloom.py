"""A size-bounded Bloom filter for pruning non-matching rows before a join."""

from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_CELLS = 1 << 22
_CELLS_PER_KEY = 8
# Offsets of three 6-bit fields in a hash's high bits. Each selects one bit of its 64-bit cell.
_BIT_FIELDS = (46, 52, 58)


class BloomFilter(NamedTuple):
    """A broadcast Bloom filter of at most 32 MiB.

    The false positive rate grows with the number of keys, but there are no false negatives.
    """

    cells: Broadcast

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells.value[hashes & (len(self.cells.value) - 1)]
        bits = [cells >> (hashes >> shift & 63) for shift in _BIT_FIELDS]
        return (np.bitwise_and.reduce(bits) & 1).astype(bool)


def build_bloom_filter(df: DataFrame, column: str) -> BloomFilter:
    """Build a Bloom filter from a column of uniformly distributed 64-bit hashes."""
    n_cells = min(_MAX_CELLS, 1 << (_CELLS_PER_KEY * df.count()).bit_length())
    cell_index = F.col(column).bitwiseAND(n_cells - 1).alias("cell")
    bit_positions = F.array(
        *[F.shiftright(column, shift).bitwiseAND(63) for shift in _BIT_FIELDS]
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("field").cast("int")
    )
    nonzero_cells = (
        df.select(cell_index, F.explode(bit_positions).alias("field"))
        .groupBy("cell")
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(df.sparkSession.sparkContext.broadcast(cells))
