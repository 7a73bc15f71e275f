"""Jobs that run data quality checks on the curated table and analyze past results."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.dates import real_date
from obsflow.operators import check_history, loading, outliers, quality
from obsflow.operators.days import is_plausible
from obsflow.operators.ordering import materialize_slices
from obsflow.operators.quality import GroupCheck, LookupCheck, RowCheck
from obsflow.schemas import HIGH, LOW, PRECIPITATION
from obsflow.session import in_background
from obsflow.sources.dataset import Dataset
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.records import record_checks


def quality_check_run(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Run the five standard checks, append their results under a batch id and return them."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    check_run = record_checks(
        warehouse, batch_id or str(uuid.uuid4()), observations=dataset.observations
    )
    return check_run.results.select(
        "check_name", "check_order", "status", "failed_count", "details"
    )


def plausibility_checks(cities: DataFrame, codes: DataFrame) -> list[quality.Check]:
    """Build checks that supplement the standard five, with an example of each check type."""
    is_out_of_range = ~is_plausible(HIGH) | ~is_plausible(LOW)
    has_multiple_cities = F.count_distinct("city") > 1
    return [
        RowCheck(
            "temperature_in_range", is_out_of_range, "A temperature is out of range."
        ),
        RowCheck(
            "observation_date_is_real", real_date().isNull(), "A date is malformed."
        ),
        LookupCheck(
            "weather_code_is_listed", "weather_code", codes, "A code is not listed."
        ),
        LookupCheck("city_is_listed", "city", cities, "A city is not listed."),
        GroupCheck(
            "one_city_per_batch",
            ("batch_id",),
            has_multiple_cities,
            "A run mixes cities.",
        ),
    ]


def custom_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and record five plausibility checks, with the number of affected cities per check."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    checks = plausibility_checks(dataset.cities, dataset.codes)
    check_run = record_checks(
        warehouse,
        str(uuid.uuid4()),
        checks,
        observations=dataset.observations,
        affecting="city",
    )
    cities_affected = F.col("affected").alias("cities_affected")
    return check_run.results.select(
        "check_name", "failed_count", cities_affected, "status"
    )


def quality_results_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five check results for each run that would load rows, without ingesting."""
    dataset = Dataset(spark, data_dir)
    with in_background(
        spark, lambda: quality.violation_counts(dataset.observations)
    ) as baseline_future:
        new_observations = loading.get_new_observations(
            dataset.responses, dataset.cities, dataset.observations
        )
        runs = materialize_slices(
            new_observations.select("request_id", HIGH, LOW, PRECIPITATION),
            ["request_id"],
        )
    results = quality.QualityGate(runs, F.lit(True), baseline_future.result()).results(
        "request_id"
    )
    return results.select("request_id", "check_name", "failed_count", "status")


def quality_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate status and failure message for each checked run."""
    return check_history.get_batch_gate_status(Dataset(spark, data_dir).quality_results)


def quality_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each check kept failing before the table was repaired."""
    return check_history.find_failure_episodes(Dataset(spark, data_dir).quality_results)


def duplicate_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, whether their rows have identical or conflicting values."""
    return quality.find_duplicate_keys(Dataset(spark, data_dir).observations)


def temperature_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip outliers to estimate the plausible range of highs per city and calendar month."""
    return outliers.clip_highs(Dataset(spark, data_dir).observations)
