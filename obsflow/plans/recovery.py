"""Jobs that rebuild, repair and backfill the curated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import nearby, null_days
from obsflow.operators.partitioning import join_lookup
from obsflow.plans.ingestion import DAILY_SOURCE
from obsflow.schemas import HIGH, KEY, LOW, PRECIPITATION
from obsflow.scratch import create_scratch_folder
from obsflow.sources.dataset import Dataset
from obsflow.warehouse import derived, missing_days, other_loads, repairs
from obsflow.warehouse.layout import Warehouse


def rebuild_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated table in a new location from the raw layer alone, and validate it."""
    dataset = Dataset(spark, data_dir)
    return repairs.rebuild_curated(
        Warehouse.in_scratch(spark), dataset.raw_events, dataset.codes
    )


def observation_dedupe_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the curated table into a new location, keeping the first row written per key."""
    observations = Dataset(spark, data_dir).observations
    return repairs.deduplicate(Warehouse.in_scratch(spark), observations)


def incident_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly metrics affected by null temperatures, and whether the API sent the nulls."""
    dataset = Dataset(spark, data_dir)
    return null_days.summarize_null_impact(dataset.observations, dataset.raw_events)


def incident_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove null temperatures from a copy of the curated table, reloading available raw data."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, observations=dataset.observations)
    return repairs.repair_null_temperatures(
        warehouse, dataset.raw_events, dataset.codes
    )


def archive_fallback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the curated table from the archive where the API returned only nulls."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, observations=dataset.observations)
    return other_loads.fill_from_archive(
        warehouse, dataset.responses, dataset.archive, dataset.cities, dataset.codes
    )


def recover_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing, failed and null-temperature days in a warehouse copy from any source."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(
        spark,
        observations=dataset.observations,
        raw_events=dataset.raw_events,
        runs=dataset.runs,
    )
    inputs = dataset.responses, dataset.archive, dataset.cities, dataset.codes
    return missing_days.recover(warehouse, *inputs, default_source=DAILY_SOURCE)


def quality_gate_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows in a copy of the curated table and return them with run metadata."""
    dataset = Dataset(spark, data_dir)
    quarantined = repairs.quarantine_invalid_rows(
        Warehouse.in_scratch(spark, observations=dataset.observations)
    )
    quarantined = quarantined.select(
        *KEY, HIGH, LOW, PRECIPITATION, "batch_id", "failed_checks"
    )
    runs = dataset.runs.select(
        "batch_id", "run_type", F.col("status").alias("run_status")
    )
    return join_lookup(quarantined, runs, ["batch_id"])


def pending_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a placeholder for every day that was skipped for null temperatures."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "placeholders")
    return derived.store_placeholders(
        folder, dataset.responses, dataset.cities, dataset.observations
    )


def nearest_city_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing day's temperatures from the nearest city with data within 50 km."""
    dataset = Dataset(spark, data_dir)
    return nearby.fill_from_nearest(dataset.observations, dataset.cities)


def abandoned_run_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close abandoned runs in a copy of the ledger, based on the rows they wrote."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(
        spark,
        runs=dataset.runs,
        observations=dataset.observations,
        quality_results=dataset.quality_results,
    )
    return repairs.close_abandoned_runs(warehouse)


def condition_rewording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh missing and stale condition descriptions in a copy of the curated table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, observations=dataset.observations)
    return repairs.refresh_condition_descriptions(warehouse, dataset.codes)
