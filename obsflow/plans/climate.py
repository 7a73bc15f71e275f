"""Climate analytics and modeling jobs on the curated table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import climate, estimates, models, nearby
from obsflow.sources.dataset import Dataset

# Training cutoff: models are trained on earlier dates and applied from this date onward.
TRAIN_BEFORE = date(2025, 7, 1)


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7- and 30-day rolling means of each city's daily average temperature."""
    return climate.rolling_temperature(Dataset(spark, data_dir).observations)


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city-month with the same calendar month in the city's other years."""
    return climate.monthly_anomalies(Dataset(spark, data_dir).observations)


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city's record high or low was broken."""
    return climate.find_record_breaking_days(Dataset(spark, data_dir).observations)


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least seven consecutive days without precipitation for each city."""
    return climate.dry_spells(Dataset(spark, data_dir).observations)


def monthly_condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weather condition distribution per city-month and flag the most frequent."""
    dataset = Dataset(spark, data_dir)
    return climate.condition_distribution(dataset.observations, dataset.codes)


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily high temperatures per city."""
    return estimates.high_percentiles(Dataset(spark, data_dir).observations)


def nearby_city_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities linked directly or transitively within 15 km to find likely aliases."""
    return nearby.group_nearby_cities(Dataset(spark, data_dir).cities)


def seasonal_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal temperature curve for each city with at least a year of data."""
    return models.fit_seasonal_curves(Dataset(spark, data_dir).observations)


def next_day_high_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day's high from the preceding days and return it with the actual value."""
    return models.forecast_highs(Dataset(spark, data_dir).observations, TRAIN_BEFORE)


def weather_code_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather codes and predict codes for held-out rows for evaluation."""
    dataset = Dataset(spark, data_dir)
    return models.impute_codes(dataset.observations, dataset.codes, TRAIN_BEFORE)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into six climate types."""
    return models.cluster_cities_by_climate(Dataset(spark, data_dir).observations)
