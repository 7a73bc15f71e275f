"""Trace batch lineage across the four warehouse tables and reconcile the curated and raw layers.

Tables are aggregated to one row per batch before joining. This prevents join fan-out and avoids
skew from bulk imports that wrote a large share of a table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators import loading
from obsflow.operators.partitioning import join_lookup, disable_broadcast, union_by_name
from obsflow.operators.quality import STANDARD_CHECKS
from obsflow.schemas import KEY, MEASURES
from obsflow.scratch import materialize


def trace_lineage(
    observations: DataFrame, runs: DataFrame, raw_events: DataFrame, results: DataFrame
) -> DataFrame:
    """Join each observation to its run, first raw event and check result counts."""
    batch_metadata = union_by_name(
        raw_events.select("batch_id", "raw_event_id"),
        results.select("batch_id", (F.col("status") == "FAIL").alias("failed")),
    )
    batch_metadata = batch_metadata.groupBy("batch_id").agg(
        F.min("raw_event_id").alias("raw_event_id"),
        F.count("failed").alias("check_results"),
        F.count_if("failed").alias("failed_results"),
    )
    ledger = runs.select(
        "batch_id",
        "run_type",
        F.col("status").alias("run_status"),
        F.col("started_at").alias("run_started_at"),
    )
    batches = ledger.join(batch_metadata, "batch_id", "full")
    return (
        join_lookup(observations.select(*KEY, "batch_id"), batches, ["batch_id"])
        .select(*KEY, *batches.columns)
        .fillna(0, ["check_results", "failed_results"])
    )


def batch_counts(
    observations: DataFrame, raw_events: DataFrame, results: DataFrame
) -> DataFrame:
    """Count raw events, observations, check results and distinct check names per batch."""
    combined = union_by_name(
        raw_events.select("batch_id", F.lit(True).alias("raw")),
        observations.select("batch_id", F.lit(True).alias("observation")),
        results.groupBy("batch_id", "check_name").agg(F.count("*").alias("results")),
    )
    return combined.groupBy("batch_id").agg(
        F.count("raw").alias("raw_rows"),
        F.count("observation").alias("observation_rows"),
        F.zeroifnull(F.sum("results")).alias("check_rows"),
        F.count("results").alias("check_names"),
    )


def find_integrity_violations(
    observations: DataFrame, runs: DataFrame, raw_events: DataFrame, results: DataFrame
) -> DataFrame:
    """Check the tables against the run ledger and return one row per batch and violation."""
    status = F.col("status")
    rows_loaded = F.col("rows_loaded")
    is_finished = status != "RUNNING"
    # Bulk imports write neither raw events nor check results.
    expects_audit_rows = is_finished & (F.col("run_type") != "import")
    has_response = status.isin("SUCCESS", "SKIPPED") | (rows_loaded > 0)
    has_missing_checks = F.col("check_names") < len(STANDARD_CHECKS)
    violations = F.array(
        F.when(status.isNull(), "no_run"),
        F.when(
            is_finished & (rows_loaded != F.col("observation_rows")),
            "row_count_differs",
        ),
        F.when(expects_audit_rows & has_response & (F.col("raw_rows") == 0), "no_raw"),
        F.when(
            expects_audit_rows & (rows_loaded > 0) & has_missing_checks,
            "checks_incomplete",
        ),
    )
    count_columns = ["raw_rows", "observation_rows", "check_rows"]
    return (
        runs.join(batch_counts(observations, raw_events, results), "batch_id", "full")
        .fillna(0, [*count_columns, "check_names"])
        .select("batch_id", F.explode(violations).alias("problem"), *count_columns)
        .filter(F.isnotnull("problem"))
    )


def reconcile(raw_events: DataFrame, observations: DataFrame) -> DataFrame:
    """Report whether each loadable raw key exists in the curated table with the same measures."""
    measures = F.struct(*MEASURES)
    first_events = loading.get_first_loadable_raw_events(raw_events)
    expected = materialize(
        first_events.select(*KEY, "raw_event_id", measures.alias("raw")), "expected"
    )
    stored = loading.DateSpan.of(expected).restrict(observations)
    versions = stored.groupBy(*KEY, measures.alias("stored")).count()
    row_count = F.col("count")
    is_mismatch = F.col("stored") != F.col("raw")
    counts = (
        join_lookup(versions, disable_broadcast(expected), KEY, "inner")
        .groupBy(*KEY)
        .agg(
            F.sum(row_count).alias("stored_rows"),
            F.sum(F.when(is_mismatch, row_count)).alias("differing_rows"),
        )
    )
    match_status = (
        F.when(F.col("stored_rows") == 0, "MISSING")
        .when(F.col("differing_rows") > 0, "DIFFERS")
        .otherwise("MATCHES")
    )
    return (
        expected.drop("raw")
        .join(counts, KEY, "left")
        .fillna(0, ["stored_rows", "differing_rows"])
        .withColumn("verdict", match_status)
    )
