"""Explicit schemas for all tables. Schemas are never inferred from files.

Dates are stored as strings to preserve the values from the API or the caller, even when
malformed. Temperatures are in degrees Fahrenheit and precipitation is in inches.
"""

CITIES = "city string, latitude double, longitude double, timezone string"

WEATHER_CODES = "weather_code bigint, description string"

RESPONSES = """
    request_id bigint, run_type string, city string, source string, requested_date string,
    requested_at timestamp, request_url string, response_text string, fetch_error string
"""

ARCHIVE_RESPONSES = """
    response_id bigint, city string, source string, start_date string, end_date string,
    fetched_at timestamp, response_text string
"""

BACKFILLS = """
    backfill_id bigint, city string, source string, start_date string, end_date string,
    submitted_at timestamp
"""

RUN_UPDATES = """
    update_id bigint, batch_id string, status string, finished_at timestamp,
    rows_loaded bigint, error_message string
"""

RAW_EVENTS = """
    raw_event_id bigint, batch_id string, source string, city string, requested_date string,
    ingestion_timestamp timestamp, raw_payload string, created_at timestamp
"""

OBSERVATIONS = """
    city string, source string, observation_date string, high_temperature_f double,
    low_temperature_f double, precipitation_inches double, weather_condition string,
    weather_code bigint, batch_id string, updated_at timestamp
"""

RUNS = """
    batch_id string, run_type string, city string, requested_date string, status string,
    started_at timestamp, finished_at timestamp, rows_loaded bigint, error_message string
"""

QUALITY_RESULTS = """
    check_id bigint, batch_id string, check_name string, status string, failed_count bigint,
    details string, checked_at timestamp
"""

MONTHLY_SUMMARY = """
    city string, year_month string, avg_temperature_f double, max_temperature_f double,
    min_temperature_f double, total_precipitation_inches double, observation_count bigint
"""

HIGH = "high_temperature_f"
LOW = "low_temperature_f"
PRECIPITATION = "precipitation_inches"

# An observation's natural key, its measures, and both combined with the weather code description.
KEY = ["city", "source", "observation_date"]
MEASURES = [HIGH, LOW, PRECIPITATION, "weather_code"]
READING_COLUMNS = [*KEY, HIGH, LOW, PRECIPITATION, "weather_condition", "weather_code"]

REQUIRED_OBSERVATION_COLUMNS = [*KEY, "batch_id"]


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return [column.split()[0] for column in schema.split(",")]
