"""Jobs that serve the curated table: views, the materialized summary, exports and the report."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import inspection, loading, views
from obsflow.operators.partitioning import union_by_name
from obsflow.scratch import create_scratch_folder
from obsflow.session import run_concurrently
from obsflow.sources import csv_export
from obsflow.sources.dataset import Dataset
from obsflow.warehouse import derived

_log = logging.getLogger(__name__)


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view of every observation with its average temperature."""
    return views.register_view(
        "daily_weather_summary", Dataset(spark, data_dir).observations
    )


def monthly_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view of temperatures, precipitation and counts per city and month."""
    return views.register_view(
        "monthly_weather_summary", Dataset(spark, data_dir).observations
    )


def city_weather_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view of each city's date range, mean and extremes."""
    return views.register_view(
        "city_weather_dimension", Dataset(spark, data_dir).observations
    )


def responses_to_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly summary directly from the first loadable response per key."""
    dataset = Dataset(spark, data_dir)
    return views.monthly_summary(
        loading.get_first_loadable_responses(dataset.responses, dataset.cities)
    )


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly summary, then incrementally refresh city-months with new data."""
    dataset = Dataset(spark, data_dir)
    summary = derived.monthly_summary_table(
        spark, create_scratch_folder(spark, "summary")
    )
    _, new_observations = run_concurrently(
        spark,
        lambda: derived.store_monthly_summary(summary, dataset.observations),
        lambda: loading.get_new_observations(
            dataset.responses, dataset.cities, dataset.observations
        ),
    )
    return derived.refresh_monthly_summary(
        summary, dataset.observations, new_observations
    )


def export_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated table and both summaries, then read them back and return statistics."""
    folder = create_scratch_folder(spark, "export")
    row_counts = csv_export.export_tables(Dataset(spark, data_dir).observations, folder)
    observations_per_record = {
        "weather_observations": F.lit(1),
        "monthly_weather_summary": F.col("observation_count").cast("bigint"),
        "city_weather_dimension": F.col("total_observations").cast("bigint"),
    }
    export_stats = []
    for name, row_count in row_counts.items():
        export_path = f"{folder}/{name}"
        _log.info("Exported %d rows to %s", row_count, export_path)
        export_stats.append(
            csv_export.read_csv(spark, export_path).agg(
                F.lit(name).alias("export_name"),
                F.lit(csv_export.read_header(spark, export_path)).alias("header"),
                F.count("*").alias("row_count"),
                F.count_distinct("city").alias("city_count"),
                F.zeroifnull(F.sum(observations_per_record[name])).alias(
                    "observations_covered"
                ),
            )
        )
    return union_by_name(*export_stats)


def export_observation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated table and return its records as unparsed CSV text."""
    folder = create_scratch_folder(spark, "export")
    csv_export.export_observations(Dataset(spark, data_dir).observations, folder)
    return csv_export.read_records(spark, f"{folder}/weather_observations")


def inspection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspection report outline and register each section as view report_<section>."""
    dataset = Dataset(spark, data_dir)
    report = inspection.report(
        dataset.runs, dataset.observations, dataset.quality_results, dataset.raw_events
    )
    for name, section in report.items():
        _log.info("Section %s has %d rows", name, section.row_count)
        section.rows.createOrReplaceTempView(f"report_{name}")
    return inspection.build_report_outline(report)


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently started runs."""
    return inspection.latest_runs(Dataset(spark, data_dir).runs)


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten observations with the latest dates."""
    return inspection.latest_observations(Dataset(spark, data_dir).observations)


def latest_quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent quality check results."""
    return inspection.latest_quality_results(Dataset(spark, data_dir).quality_results)


def latest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested raw events, without their payloads."""
    return inspection.latest_raw_events(Dataset(spark, data_dir).raw_events)


def warehouse_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and runs in each of the four warehouse tables."""
    dataset = Dataset(spark, data_dir)
    return inspection.table_counts(
        {
            "raw_weather_events": dataset.raw_events,
            "weather_observations": dataset.observations,
            "ingest_runs": dataset.runs,
            "data_quality_results": dataset.quality_results,
        }
    )
