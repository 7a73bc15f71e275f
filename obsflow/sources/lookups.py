"""Default lookup tables, used when callers don't supply their own."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# WMO weather interpretation codes and the descriptions stored with observations.
WEATHER_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}


def weather_codes(spark: SparkSession) -> DataFrame:
    """Return ``WEATHER_CODES`` as a DataFrame of ``weather_code`` and ``description``."""
    columns = {
        "weather_code": list(WEATHER_CODES),
        "description": list(WEATHER_CODES.values()),
    }
    return spark.createDataFrame(pa.table(columns))
