"""Helpers for balancing work across tasks when inputs are small or keys are skewed."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark doesn't create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 64 << 10
_SIZE_RATIO_THRESHOLD = 8


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_far_smaller(df: DataFrame, other_df: DataFrame) -> bool:
    """Return whether ``df`` is much smaller than ``other_df``, based on file size estimates."""
    return _estimated_bytes(df) * _SIZE_RATIO_THRESHOLD < _estimated_bytes(other_df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split, to parallelize expensive per-row work.

    Larger inputs, and those with at least one file per core, are returned unchanged, so this never
    shuffles more than a few megabytes of input files per core.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(df)
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    is_small = num_partitions > 1 and size_bytes < cores * _MIN_SPLIT_BYTES
    return (
        df.repartition(num_partitions)
        if is_small and len(df.inputFiles()) < cores
        else df
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *conditions: Column,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` with one row per key.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution splits a
    hot key across tasks, but only if no aggregation before or after the join shares its shuffle.
    Adding a hash of the keys to the join condition gives the join a dedicated shuffle.
    """
    lookup_keys = {name: f"_lookup_{name}" for name in keys}
    hashes_match = F.xxhash64(*keys) == F.xxhash64(*lookup_keys.values())
    keys_match = [F.col(name) == F.col(lookup_keys[name]) for name in keys]
    lookup = lookup.withColumnsRenamed(lookup_keys)
    return df.join(lookup, [hashes_match, *keys_match, *conditions], how).drop(
        *lookup_keys.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that both sides are shuffled.

    Spark decides whether to broadcast from compressed file size, which is a poor estimate for
    response bodies or for rows that have fanned out since the scan.
    """
    return df.hint("merge")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Return the row with the smallest ``order_by`` per key. Tied rows must be exact duplicates.

    Uses an aggregation instead of a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *[F.min_by(name, order_by).alias(name) for name in value_columns]
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the largest integer ``order_by`` per key. See ``first_per_key``."""
    return first_per_key(df, keys, F.bitwise_not(order_by))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A single aggregation over the result can replace one outer join per input.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
