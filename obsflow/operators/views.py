"""Daily, monthly and per-city views for downstream consumers.

Aggregates combine all sources, include duplicate rows and ignore nulls. Results are rounded last,
half away from zero. The views are unordered; sorting is left to the consumer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.dates import year_month
from obsflow.functions.rounding import mean_midpoint, midpoint, total
from obsflow.schemas import HIGH, LOW, PRECIPITATION

CITY_MONTH = ["city", "year_month"]


def with_month(observations: DataFrame) -> DataFrame:
    return observations.withColumn("year_month", year_month())


def daily_summary(observations: DataFrame) -> DataFrame:
    """Return each observation with the average of its high and low temperatures."""
    return observations.select(
        "city",
        "observation_date",
        HIGH,
        LOW,
        midpoint(HIGH, LOW).alias("avg_temperature_f"),
        PRECIPITATION,
        "weather_condition",
        "weather_code",
    )


def monthly_summary(observations: DataFrame, *figures: Column) -> DataFrame:
    """Aggregate by city and month, including any extra aggregates in ``figures``.

    Malformed dates are grouped under a null month.
    """
    return (
        with_month(observations)
        .groupBy(*CITY_MONTH)
        .agg(
            mean_midpoint(HIGH, LOW).alias("avg_temperature_f"),
            F.round(F.max(HIGH), 1).alias("max_temperature_f"),
            F.round(F.min(LOW), 1).alias("min_temperature_f"),
            total(PRECIPITATION).alias("total_precipitation_inches"),
            F.count("*").alias("observation_count"),
            *figures,
        )
    )


def city_dimension(observations: DataFrame) -> DataFrame:
    """Return one row per city with its date range (compared as strings) and all-time statistics."""
    return observations.groupBy("city").agg(
        F.count("*").alias("total_observations"),
        F.min("observation_date").alias("first_observation_date"),
        F.max("observation_date").alias("last_observation_date"),
        mean_midpoint(HIGH, LOW).alias("overall_avg_temperature_f"),
        F.round(F.max(HIGH), 1).alias("record_high_f"),
        F.round(F.min(LOW), 1).alias("record_low_f"),
        total(PRECIPITATION).alias("total_precipitation_inches"),
    )


VIEWS = {
    "daily_weather_summary": daily_summary,
    "monthly_weather_summary": monthly_summary,
    "city_weather_dimension": city_dimension,
}


def register_view(name: str, observations: DataFrame) -> DataFrame:
    """Register the named entry in ``VIEWS`` as a temporary view and return it."""
    view = VIEWS[name](observations)
    view.createOrReplaceTempView(name)
    return view


def register_views(observations: DataFrame) -> None:
    for name in VIEWS:
        register_view(name, observations)
