"""Update the run ledger and report on it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import first_match, is_true
from obsflow.functions.dates import seconds_between, utc_day
from obsflow.operators.check_history import get_batch_gate_status
from obsflow.operators.loading import DateSpan
from obsflow.operators.partitioning import first_per_key, join_lookup, last_per_key
from obsflow.operators.quality import STANDARD_CHECKS

_UPDATE_COLUMNS = ["status", "finished_at", "rows_loaded", "error_message"]


def run_duration_seconds() -> Column:
    """Return the run duration in seconds, or null if it is negative or the run is unfinished."""
    seconds = seconds_between("started_at", "finished_at")
    return F.when(seconds >= 0, seconds)


def apply_updates(runs: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each run's latest completion report and record its id as ``applied_update_id``."""
    reports = updates.select(
        "batch_id",
        F.col("update_id").alias("applied_update_id"),
        F.struct(*_UPDATE_COLUMNS).alias("report"),
    )
    updated_columns = {
        name: F.when(F.isnull("report"), F.col(name)).otherwise(F.col(f"report.{name}"))
        for name in _UPDATE_COLUMNS
    }
    return (
        runs.join(
            last_per_key(reports, ["batch_id"], "applied_update_id"), "batch_id", "left"
        )
        .withColumns(updated_columns)
        .drop("report")
    )


def daily_health(runs: DataFrame) -> DataFrame:
    """The runs of each UTC day and type by outcome. A FAILED run that loaded failed its checks."""
    status = F.col("status")
    has_loaded_rows = is_true(F.col("rows_loaded") > 0)
    return runs.groupBy(utc_day("started_at").alias("run_day"), "run_type").agg(
        F.count("*").alias("run_count"),
        F.count_if(status == "SUCCESS").alias("succeeded"),
        F.count_if(status == "SKIPPED").alias("skipped"),
        F.count_if(status == "RUNNING").alias("running"),
        F.count_if((status == "FAILED") & has_loaded_rows).alias("quality_failures"),
        F.count_if((status == "FAILED") & ~has_loaded_rows).alias("errors"),
        F.zeroifnull(F.sum("rows_loaded")).alias("rows_loaded"),
        F.avg(run_duration_seconds()).alias("avg_seconds"),
    )


def find_retry_candidates(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """Find city-days with no observation and a run that is still RUNNING or failed to load."""
    status = F.col("status")
    is_retryable = (status == "RUNNING") | (status == "FAILED") & (
        F.zeroifnull("rows_loaded") == 0
    )
    latest_first = F.when(
        is_retryable, F.struct(-F.unix_micros("started_at"), "batch_id")
    )
    run_details = F.struct(
        F.col("batch_id").alias("last_batch_id"),
        status.alias("last_status"),
        F.col("error_message").alias("last_error"),
    )
    span = DateSpan.of(
        runs.filter(is_retryable).select(
            F.col("requested_date").alias("observation_date")
        )
    )
    stored = span.restrict(observations).withColumnRenamed(
        "observation_date", "requested_date"
    )
    request_key = ["city", "requested_date"]
    return (
        runs.groupBy(*request_key)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_retryable).alias("broken_runs"),
            F.min_by(run_details, latest_first).alias("last"),
        )
        .filter(F.col("broken_runs") > 0)
        .join(stored.select(*request_key).distinct(), request_key, "left_anti")
        .select(*request_key, "attempts", "broken_runs", "last.*")
    )


def match_reports_within_timeout(
    open_runs: DataFrame, reports: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Match each open run to its earliest report within ``timeout_seconds`` of its start."""
    on_time_reports = (
        join_lookup(
            reports, open_runs.select("batch_id", "started_at"), ["batch_id"], "inner"
        )
        .filter(run_duration_seconds() <= timeout_seconds)
        .select(
            "batch_id",
            "update_id",
            F.col("status").alias("final_status"),
            "finished_at",
        )
    )
    earliest = first_per_key(
        on_time_reports, ["batch_id"], F.struct("finished_at", "update_id")
    )
    matched = open_runs.join(earliest, "batch_id", "left")
    return matched.withColumn("timed_out", F.isnull("update_id"))


def infer_final_states(
    open_runs: DataFrame, observations: DataFrame, results: DataFrame
) -> DataFrame:
    """Infer ``status``, ``rows_loaded`` and ``error_message`` for abandoned runs.

    A run with loaded rows and a full set of check results is missing only its final ledger update,
    so it takes the quality gate's status. All other runs are marked FAILED.
    """
    batches = open_runs.select("batch_id")
    batch_rows = join_lookup(
        observations.select("batch_id"), batches, ["batch_id"], "left_semi"
    )
    row_counts = batch_rows.groupBy("batch_id").agg(F.count("*").alias("rows_loaded"))
    gate_statuses = get_batch_gate_status(
        join_lookup(results, batches, ["batch_id"], "left_semi")
    )
    error = (
        F.when(F.isnull("rows_loaded"), "Abandoned before loading")
        .when(
            F.zeroifnull("checks_run") < len(STANDARD_CHECKS),
            "Abandoned before its checks",
        )
        .otherwise(F.col("message"))
    )
    return (
        batches.join(row_counts, "batch_id", "left")
        .join(gate_statuses, "batch_id", "left")
        .select(
            "batch_id",
            F.when(error.isNull(), "SUCCESS").otherwise("FAILED").alias("status"),
            F.zeroifnull("rows_loaded").alias("rows_loaded"),
            error.alias("error_message"),
        )
    )


def find_gate_conflicts(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Find finished runs whose status contradicts their recorded check results."""
    status = F.col("status")
    gate_status = F.col("verdict")
    all_passed = (gate_status == "SUCCESS") & (
        F.col("checks_run") >= len(STANDARD_CHECKS)
    )
    conflict_rules = [
        (
            (status == "SUCCESS") & (gate_status == "FAILED"),
            "succeeded_despite_failures",
        ),
        (
            (status == "FAILED") & (F.col("rows_loaded") > 0) & all_passed,
            "failed_despite_passing",
        ),
        (status == "SKIPPED", "checked_though_skipped"),
    ]
    return (
        runs.join(get_batch_gate_status(results), "batch_id")
        .withColumn("conflict", first_match(conflict_rules))
        .filter(F.isnotnull("conflict"))
        .select("batch_id", "conflict", "status", "checks_run", "checks_failed")
    )
