"""Compute global row numbers and running counts without a single-partition sort.

Rows are range-partitioned by the sort key, with the partition id stored in ``slice``. Partitions
are counted independently, and only one row of totals per partition is collected to compute offsets.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.scratch import materialize

SLICE_COLUMNS = "slice int, place bigint"


def _with_slice_positions(partitioned: DataFrame, order_by: Sequence[str]) -> DataFrame:
    position_columns = {
        "slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return partitioned.sortWithinPartitions(*order_by).withColumns(position_columns)


def range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``rows``, adding a partition id (``slice``) and a row id (``place``).

    ``place`` increases with ``order_by`` and is consecutive within a partition. The partition
    bounds are sampled, so the result must be materialized before it is used.
    """
    return _with_slice_positions(rows.repartitionByRange(*order_by), order_by)


def range_partition_like(
    rows: DataFrame, column: str, reference_df: DataFrame
) -> DataFrame:
    """Like ``range_partition``, but take the bounds from the materialized ``reference_df``.

    ``column`` must be numeric and have the same values in both DataFrames. The bounds target one
    partition per file of ``reference_df``. Sampling ``rows`` instead would evaluate it twice.
    """
    num_files = max(len(reference_df.inputFiles()), 1)
    fractions = [(index + 1) / num_files for index in range(num_files)]
    quantiles = (
        reference_df.agg(
            F.percentile_approx(column, fractions, 100 * num_files)
        ).first()[0]
        or []
    )
    bounds = sorted(set(map(float, quantiles[:-1])))
    if not bounds:
        return range_partition(rows, [column])
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_value", outputCol="slice"
    )
    value = F.coalesce(F.col(column).cast("double"), F.lit(-math.inf))
    bucketed = bucketizer.transform(rows.withColumn("_value", value)).drop("_value")
    partitioned = bucketed.repartitionById(len(bounds) + 1, F.col("slice").cast("int"))
    return _with_slice_positions(partitioned.drop("slice"), [column])


def materialize_slices(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Apply ``range_partition`` and materialize the result in the scratch directory."""
    return materialize(range_partition(rows, order_by), "slices")


class SliceTotals:
    """Per-partition counts of all rows and of the rows matching each named condition."""

    def __init__(self, rows: DataFrame, conditions: Mapping[str, Column] | None = None):
        self._conditions = {None: F.lit(True), **(conditions or {})}
        row_ids = [
            F.when(condition, F.col("place")) for condition in self._conditions.values()
        ]
        totals = rows.groupBy("slice").agg(
            F.array(*map(F.count, row_ids)).alias("counts"),
            F.array(*map(F.min, row_ids)).alias("firsts"),
        )
        # Safe to collect: there is at most one row per shuffle partition.
        partition_totals = sorted(totals.collect())
        self._slices = [row.slice for row in partition_totals]
        self._counts, self._firsts = {}, {}
        for index, name in enumerate(self._conditions):
            self._counts[name] = [row.counts[index] for row in partition_totals]
            self._firsts[name] = [row.firsts[index] for row in partition_totals]

    def _earlier(self, name: str | None) -> list[int]:
        return list(accumulate(self._counts[name], initial=0))

    def _by_slice(self, values: Sequence[int]) -> Column:
        by_partition = dict(zip(self._slices, values))
        lookup = [
            by_partition.get(index, 0)
            for index in range(max(by_partition, default=0) + 1)
        ]
        # Encode as JSON so the plan has a single literal regardless of the partition count.
        return F.get(F.from_json(F.lit(json.dumps(lookup)), "array<bigint>"), "slice")

    def count(self, name: str | None = None) -> int:
        """Count the rows matching the named condition, or all rows if ``name`` is None."""
        return sum(self._counts[name])

    def position(self) -> Column:
        """Return the 1-based global row number."""
        starts = zip(self._earlier(None), self._firsts[None])
        return F.col("place") + self._by_slice(
            [offset + 1 - first_id for offset, first_id in starts]
        )

    def has_occurred(self, name: str) -> Column:
        """Check whether this or any earlier row matches the condition, without a shuffle."""
        first_ids = [row_id for row_id in self._firsts[name] if row_id is not None]
        return F.col("place") >= first_ids[0] if first_ids else F.lit(False)

    def with_running_counts(self, rows: DataFrame) -> DataFrame:
        """Add a running count named after each condition, inclusive of the current row.

        ``rows`` may omit rows that match none of the conditions.
        """
        counts = {
            name: F.lit(0).cast("bigint")
            for name in self._conditions
            if name is not None
        }
        matched_names = [name for name in counts if self.count(name)]
        running_window = Window.partitionBy("slice").orderBy("place")
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for name in matched_names:
            local_count = F.count_if(self._conditions[name]).over(running_window)
            counts[name] = self._by_slice(self._earlier(name)) + local_count
        if matched_names:
            rows = rows.repartitionById(self._slices[-1] + 1, "slice")
        return rows.withColumns(counts)


def with_position(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, the 1-based global row number when sorted ascending by ``order_by``."""
    partitioned = materialize_slices(rows, order_by)
    return partitioned.withColumn("position", SliceTotals(partitioned).position()).drop(
        "slice", "place"
    )
