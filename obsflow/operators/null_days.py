"""Report on and backfill days for which the service returned null temperatures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.operators import loading
from obsflow.operators.backfills import SERIES_KEY
from obsflow.operators.bodies import parse_archive_days, with_first_day
from obsflow.operators.days import has_temperatures
from obsflow.operators.partitioning import first_per_key, join_lookup
from obsflow.operators.views import CITY_MONTH, with_month
from obsflow.schemas import KEY, MEASURES
from obsflow.scratch import materialize


def summarize_null_impact(observations: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Count null-temperature rows per affected city-month, and how many the raw events confirm."""
    # Valid rows need no batch id, so they aggregate to one row per city and month.
    affected_batch_id = F.when(~has_temperatures(), F.col("batch_id")).alias("batch_id")
    batches = with_month(observations).groupBy(*CITY_MONTH, affected_batch_id).count()
    # JSON has only one null literal, so a substring filter avoids parsing most payloads.
    candidates = raw_events.filter(F.col("raw_payload").contains("null"))
    confirmed_batches = (
        with_first_day(
            candidates.select("batch_id", "raw_payload"), "raw_payload", wrapped=True
        )
        .filter("has_null_temperature")
        .select("batch_id", F.lit(True).alias("confirmed"))
        .distinct()
    )
    row_count = F.col("count")
    return (
        join_lookup(batches, confirmed_batches, ["batch_id"])
        .groupBy(*CITY_MONTH)
        .agg(
            F.sum(row_count).alias("observation_count"),
            F.sum(F.when(F.isnotnull("batch_id"), row_count)).alias("damaged_rows"),
            F.count("batch_id").alias("damaged_batches"),
            F.sum(F.when(F.col("confirmed"), row_count).otherwise(0)).alias(
                "confirmed_rows"
            ),
        )
        .filter(F.col("damaged_batches") > 0)
    )


def _get_null_attempts(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Summarize the attempts for each key with at least one null-temperature response."""
    is_null = F.col("has_null_temperature")
    is_numeric = F.col("is_numeric")
    keys = (
        loading.parse_responses(responses, "requested_at")
        .filter(F.col("has_temperature_arrays") & F.isnotnull("observation_date"))
        .select(
            *KEY,
            "request_id",
            "requested_at",
            is_null,
            has_temperatures().alias("is_numeric"),
        )
        .distinct()
        .groupBy(*KEY)
        .agg(
            F.count_if(is_null).alias("null_attempts"),
            F.count_if(~is_null).alias("other_attempts"),
            F.max(F.when(is_null, F.col("requested_at"))).alias("last_attempt_at"),
            F.min(F.when(is_numeric, F.col("request_id"))).alias("resolved_by"),
        )
        .filter(F.col("null_attempts") > 0)
    )
    return materialize(loading.filter_known_cities(keys, cities), "null-attempts")


def build_placeholders(
    responses: DataFrame, cities: DataFrame, observations: DataFrame
) -> DataFrame:
    """Build one placeholder row per skipped day.

    A placeholder is PENDING until a response or a stored row has both temperatures.
    """
    keys = _get_null_attempts(responses, cities)
    complete = (
        loading.DateSpan.of(keys).restrict(observations).filter(has_temperatures())
    )
    is_resolved = F.isnotnull("resolved_by") | F.col("already_stored")
    return loading.with_stored_flag(keys, complete).select(
        *KEY,
        F.when(is_resolved, "RESOLVED").otherwise("PENDING").alias("status"),
        "null_attempts",
        "last_attempt_at",
        "resolved_by",
    )


def find_null_only_days(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Find keys for which the service never returned both temperatures."""
    return (
        _get_null_attempts(responses, cities)
        .filter(F.col("other_attempts") == 0)
        .select(*KEY)
    )


def from_archive(
    keys: DataFrame, archive: DataFrame, is_usable: Column | None = None
) -> DataFrame:
    """Return each key with values from the first archive day that satisfies ``is_usable``, if any.

    By default, a day is usable if it has both temperatures.
    """
    responses = join_lookup(
        archive, keys.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )
    days = parse_archive_days(responses).filter(
        has_temperatures() if is_usable is None else is_usable
    )
    days = join_lookup(days, keys, KEY, "left_semi")
    first_matches = first_per_key(days, KEY, F.struct("response_id", "position"))
    status = F.when(F.isnull("response_id"), "UNAVAILABLE").otherwise("FILLED")
    return keys.join(first_matches, KEY, "left").select(
        *KEY, status.alias("status"), "response_id", "position", *MEASURES, "code_text"
    )
