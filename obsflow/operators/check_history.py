"""Analyze historical data quality check results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions import first_match
from obsflow.operators.ordering import SliceTotals, materialize_slices
from obsflow.operators.quality import GATE_FAILURE_PREFIX, STANDARD_CHECKS, Check


def get_batch_gate_status(
    results: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return each batch's quality gate status, based on the latest result of each check.

    Failed checks are listed in ``checks`` order, followed by any others sorted by name.
    """
    check_name = F.col("check_name")
    check_order = first_match(
        (check_name == check.name, index) for index, check in enumerate(checks)
    )
    sort_key = F.struct(check_order.otherwise(len(checks)).alias("order"), check_name)
    all_passed = F.col("checks_failed") == 0
    message = F.concat(
        F.lit(GATE_FAILURE_PREFIX), F.array_join("failing.check_name", ", ")
    )
    return (
        results.groupBy("batch_id", "check_name")
        .agg(F.max_by(F.col("status") == "FAIL", "check_id").alias("failed"))
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("checks_run"),
            F.count_if("failed").alias("checks_failed"),
            F.sort_array(F.collect_list(F.when(F.col("failed"), sort_key))).alias(
                "failing"
            ),
        )
        .withColumn("verdict", F.when(all_passed, "SUCCESS").otherwise("FAILED"))
        .withColumn("message", F.when(~all_passed, message))
        .drop("failing")
    )


def find_failure_episodes(results: DataFrame) -> DataFrame:
    """Find episodes of consecutive failures for each check, with their resolution times.

    There are only a few checks, so a window partitioned by check would put a fifth of the table
    in one task. Instead, the count of preceding non-failures serves as an episode ID, shared by
    the failures and the result that resolves them.
    """
    failed = F.col("failed")
    timestamped = results.dropna(subset="checked_at").withColumn(
        "failed", F.col("status") == "FAIL"
    )
    sorted_results = materialize_slices(
        timestamped.drop("status", "details"), ["check_name", "checked_at", "check_id"]
    )
    episode_id = F.col("breaks") - (~failed).cast("int")
    previous_failed = F.lag(failed, 1, True).over(
        Window.partitionBy("slice").orderBy("place")
    )
    return (
        SliceTotals(sorted_results, {"breaks": ~failed})
        .with_running_counts(sorted_results)
        .withColumns({"episode": episode_id, "matters": failed | previous_failed})
        .filter("matters")
        .groupBy("check_name", "episode")
        .agg(
            F.min_by("check_id", "place").alias("first_check_id"),
            F.min_by("batch_id", "place").alias("first_batch_id"),
            F.min("checked_at").alias("started_at"),
            F.max(F.when(failed, F.col("checked_at"))).alias("last_failed_at"),
            F.max(F.when(~failed, F.col("checked_at"))).alias("resolved_at"),
            F.count_if(failed).alias("failed_results"),
            F.max(F.when(failed, F.col("failed_count"))).alias("max_failed_count"),
        )
        .filter(F.col("failed_results") > 0)
        .select(
            "first_check_id",
            "check_name",
            "first_batch_id",
            "started_at",
            "last_failed_at",
            "resolved_at",
            "failed_results",
            "max_failed_count",
        )
    )
