"""Find the plausible range of high temperatures per city and calendar month by sigma clipping.

Each iteration removes values more than three standard deviations from the mean of the remaining
values, until none are removed. Clipping runs on a histogram of each group's values.
Low-cardinality groups are clipped within a single task; the others use iterative Spark jobs.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.operators.days import filter_valid_dates
from obsflow.operators.partitioning import join_lookup, union_by_name
from obsflow.schemas import HIGH, column_names
from obsflow.scratch import materialize

# Pickle the UDF by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The tolerance retains values exactly on the threshold despite floating-point rounding.
_SIGMA_THRESHOLD = 3 * (1 + 1e-10)

_GROUP_KEYS = ["city", "calendar_month"]
_STATS_SCHEMA = """
    rounds bigint, kept_count bigint, removed_count bigint, mean_high_f double, min_high_f double,
    max_high_f double
"""


def _clip_histograms(histograms: pa.Array) -> pa.Array:
    """Sigma-clip a batch of histograms, each a list of (value, weight) in ascending order."""
    num_groups = len(histograms)
    group_ids = np.repeat(np.arange(num_groups), histograms.value_lengths().to_numpy())
    values, weights = (column.to_numpy() for column in histograms.flatten().flatten())
    initial_counts = np.bincount(group_ids, weights, num_groups)
    rounds = np.zeros(num_groups, np.int64)
    while True:
        kept_counts = np.bincount(group_ids, weights, num_groups)
        mean = np.bincount(group_ids, weights * values, num_groups) / kept_counts
        distance = np.abs(values - mean[group_ids])
        stddev = np.sqrt(
            np.bincount(group_ids, weights * distance**2, num_groups) / kept_counts
        )
        is_outlier = (distance > _SIGMA_THRESHOLD * stddev[group_ids]) & (
            stddev[group_ids] > 0
        )
        if not is_outlier.any():
            break
        rounds[np.unique(group_ids[is_outlier])] += 1
        group_ids = group_ids[~is_outlier]
        values = values[~is_outlier]
        weights = weights[~is_outlier]
    all_group_ids = np.arange(num_groups)
    stats = {
        "rounds": rounds,
        "kept_count": kept_counts.astype(np.int64),
        "removed_count": (initial_counts - kept_counts).astype(np.int64),
        "mean_high_f": mean,
        "min_high_f": values[np.searchsorted(group_ids, all_group_ids)],
        "max_high_f": values[
            np.searchsorted(group_ids, all_group_ids, side="right") - 1
        ],
    }
    return pa.StructArray.from_arrays(list(stats.values()), list(stats))


def _clip_in_tasks(histogram: DataFrame) -> DataFrame:
    bins = F.sort_array(F.collect_list(F.struct("value", "weight")))
    clipped = F.arrow_udf(_clip_histograms, _STATS_SCHEMA)("bars")
    return (
        histogram.groupBy(*_GROUP_KEYS)
        .agg(bins.alias("bars"))
        .select(*_GROUP_KEYS, clipped.alias("clipped"))
        .select(*_GROUP_KEYS, "clipped.*")
    )


def _compute_retained_stats(histogram: DataFrame, state: DataFrame) -> DataFrame:
    """Compute per-group stats for values from ``low`` to ``high`` and flag groups with outliers.

    Like the in-task version, this computes the mean first and the variance in a second pass. A sum
    of squares around any other centre would lose precision after an extreme value was removed.
    """
    value, weight = F.col("value"), F.col("weight")
    mean, min_value, max_value, threshold = map(
        F.col, ("mean_high_f", "min_high_f", "max_high_f", "reach")
    )

    def aggregate_retained(groups: DataFrame, *aggregates: Column) -> DataFrame:
        in_bounds = value.between(F.col("low"), F.col("high"))
        bins = join_lookup(histogram, groups, _GROUP_KEYS, "inner").filter(in_bounds)
        return bins.groupBy(*groups.columns).agg(*aggregates)

    first_pass_stats = aggregate_retained(
        state,
        F.sum(weight).alias("kept_count"),
        (F.col("size") - F.sum(weight)).alias("removed_count"),
        (F.sum(weight * value) / F.sum(weight)).alias("mean_high_f"),
        F.min(value).alias("min_high_f"),
        F.max(value).alias("max_high_f"),
    )
    variance = F.sum(weight * (value - mean) ** 2) / F.sum(weight)
    has_variance = (min_value < max_value) & (threshold > 0) & ~F.isnan(threshold)
    has_outliers = has_variance & (
        (min_value < mean - threshold) | (max_value > mean + threshold)
    )
    stats = aggregate_retained(
        first_pass_stats, (_SIGMA_THRESHOLD * F.sqrt(variance)).alias("reach")
    )
    return stats.withColumn("removes", has_outliers)


def _clip_in_jobs(histogram: DataFrame, groups: DataFrame) -> DataFrame:
    """Sigma-clip with two aggregations per iteration, tracking retained values as a range."""
    state = groups.withColumn("rounds", F.lit(0).cast("bigint"))
    converged = []
    mean = F.col("mean_high_f")
    threshold = F.col("reach")
    while not state.isEmpty():
        stats = materialize(_compute_retained_stats(histogram, state), "clipping")
        converged.append(
            stats.filter(~F.col("removes")).select(
                *_GROUP_KEYS, *column_names(_STATS_SCHEMA)
            )
        )
        state = stats.filter("removes").select(
            *_GROUP_KEYS,
            "size",
            (F.col("rounds") + 1).alias("rounds"),
            F.greatest("min_high_f", mean - threshold).alias("low"),
            F.least("max_high_f", mean + threshold).alias("high"),
        )
    return union_by_name(*converged)


def clip_highs(observations: DataFrame, values_per_task: int = 50_000) -> DataFrame:
    """Sigma-clip highs per city and calendar month, returning iteration counts and final stats."""
    histogram = (
        filter_valid_dates(observations.filter(F.isnotnull(HIGH)))
        .groupBy(
            "city", F.month("day").alias("calendar_month"), F.col(HIGH).alias("value")
        )
        .agg(F.count("*").alias("weight"))
    )
    histogram = materialize(histogram, "histogram")
    large_groups = (
        histogram.groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("bars"),
            F.sum("weight").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .filter(F.col("bars") > values_per_task)
        .drop("bars")
    )
    large_groups = materialize(large_groups, "large-groups")
    if large_groups.isEmpty():
        return _clip_in_tasks(histogram)
    small_group_bins = join_lookup(
        histogram, large_groups.select(*_GROUP_KEYS), _GROUP_KEYS, "left_anti"
    )
    return union_by_name(
        _clip_in_tasks(small_group_bins), _clip_in_jobs(histogram, large_groups)
    )
