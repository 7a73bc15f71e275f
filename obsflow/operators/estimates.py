"""Single-pass approximate aggregations that shuffle only small, mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.dates import utc_day
from obsflow.operators.ledger import run_duration_seconds
from obsflow.schemas import HIGH

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def _percentiles(
    column: str, quantiles: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Estimate percentiles. Each is an input value with relative rank error <= 1 / ``accuracy``."""
    estimates = F.percentile_approx(column, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def high_percentiles(observations: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each city's high temperatures."""
    quantiles = {"p05_high_f": 0.05, "p50_high_f": 0.5, "p95_high_f": 0.95}
    return (
        observations.filter(F.isnotnull(HIGH))
        .groupBy("city")
        .agg(F.count("*").alias("value_count"), *_percentiles(HIGH, quantiles, 400))
    )


def run_durations(runs: DataFrame) -> DataFrame:
    """Compute the p50, p95, p99 and maximum durations of finished runs by type and status."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return (
        runs.withColumn("seconds", run_duration_seconds())
        .filter(F.isnotnull("seconds"))
        .groupBy("run_type", "status")
        .agg(
            F.count("*").alias("run_count"),
            *_percentiles("seconds", quantiles, 10_000),
            F.max("seconds").alias("max_seconds"),
        )
    )


def request_coverage(responses: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cities and keys per UTC day, per month and overall.

    Only daily HLL sketches are built from the rows; they are merged for months and the total.
    """

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), _HLL_PRECISION)

    day = F.col("day").cast("string")
    return (
        responses.groupBy(utc_day("requested_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("city").alias("cities"),
            build_sketch("city", "source", "requested_date").alias("keys"),
        )
        .withColumn(
            "period", F.explode(F.array(day, F.substring(day, 1, 7), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("distinct_cities"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("distinct_keys"),
        )
    )


def top_requesters(responses: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return (city, source) pairs estimated to account for at least ``min_share`` of all rows.

    The frequent-items sketch tracks enough pairs to keep the count error below a sixth of that
    threshold, regardless of row order. ``k`` is twice the number of pairs that could reach it.
    """
    k = F.lit(int(2 / min_share))
    max_items_tracked = F.lit(int(20 / min_share))
    requester = F.to_json(F.array("city", "source"))
    frequent_items = F.call_function("approx_top_k", requester, k, max_items_tracked)
    pair = F.from_json("item", "array<string>")
    return (
        responses.agg(
            frequent_items.alias("frequent"), F.count("*").alias("total_rows")
        )
        .select(F.inline("frequent"), "total_rows")
        .filter(F.col("count") >= min_share * F.col("total_rows"))
        .select(
            pair[0].alias("city"),
            pair[1].alias("source"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
