"""Jobs that audit the warehouse and its upstream API requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import climate, estimates, fetches, ledger, lineage
from obsflow.sources.dataset import Dataset

# Default reference date for freshness checks.
AS_OF = date(2025, 10, 31)


def observation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each curated row to its run, raw event and check results."""
    data = Dataset(spark, data_dir)
    return lineage.trace_lineage(
        data.observations, data.runs, data.raw_events, data.quality_results
    )


def lineage_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations on batch id across the four tables."""
    data = Dataset(spark, data_dir)
    return lineage.find_integrity_violations(
        data.observations, data.runs, data.raw_events, data.quality_results
    )


def raw_curated_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile against the raw layer to find curated rows lost or modified after loading."""
    data = Dataset(spark, data_dir)
    return lineage.reconcile(data.raw_events, data.observations)


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's runs by type and outcome, with rows loaded and durations."""
    return ledger.daily_health(Dataset(spark, data_dir).runs)


def ledger_gate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose ledger status contradicts their recorded check results."""
    data = Dataset(spark, data_dir)
    return ledger.find_gate_conflicts(data.runs, data.quality_results)


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour ranges in which most requests to a source failed and need refetching."""
    requests = fetches.classify_responses(Dataset(spark, data_dir).responses)
    return fetches.detect_outages(fetches.hourly_health(requests))


def city_freshness(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report data freshness and completeness for each listed city as of a given date."""
    data = Dataset(spark, data_dir)
    return climate.freshness(data.observations, data.cities, as_of)


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure discrepancies between sources on days where the views combine them."""
    return climate.source_disagreement(Dataset(spark, data_dir).observations)


def approx_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cities and keys requested per day, per month and overall."""
    return estimates.request_coverage(Dataset(spark, data_dir).responses)


def approx_busiest_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: city and source pairs with a disproportionate share of all requests."""
    return estimates.top_requesters(Dataset(spark, data_dir).responses)


def approx_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations of finished runs by type and status."""
    return estimates.run_durations(Dataset(spark, data_dir).runs)
