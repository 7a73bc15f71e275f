"""Track source health over time and detect outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.dates import utc_hour
from obsflow.operators.bodies import with_first_day
from obsflow.operators.loading import has_problem


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's source, UTC hour and error flags. Supports streaming input."""
    bodies = responses.select("request_id", "source", "requested_at", "response_text")
    return with_first_day(bodies, "response_text").select(
        "request_id",
        "source",
        utc_hour("requested_at").alias("hour_start"),
        has_problem("fetch_failed").alias("fetch_failed"),
        has_problem("invalid_json").alias("invalid_body"),
        "has_null_temperature",
    )


def hourly_health(requests: DataFrame) -> DataFrame:
    """Deduplicate ``classify_responses`` output and count requests and errors by source and hour."""
    return (
        requests.distinct()
        .groupBy("source", "hour_start")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if("fetch_failed").alias("fetch_failures"),
            F.count_if("invalid_body").alias("invalid_bodies"),
            F.count_if("has_null_temperature").alias("null_temperatures"),
        )
    )


def detect_outages(hours: DataFrame, min_failure_rate: float = 0.5) -> DataFrame:
    """Group each source's consecutive unhealthy hours from ``hourly_health`` into outages.

    An hour is unhealthy if at least ``min_failure_rate`` of its requests returned no valid JSON.
    Hours without requests neither end an outage nor count toward it. ``recovered_at`` is the next
    healthy hour. All outages are reported, even those with a single request.
    """
    failure_count = F.col("fetch_failures") + F.col("invalid_bodies")
    is_unhealthy = failure_count >= min_failure_rate * F.col("request_count")
    source_window = Window.partitionBy("source").orderBy("hour_start")
    window_cols = {
        "good_hours_before": F.count_if(~is_unhealthy).over(source_window),
        "next_hour": F.lead("hour_start").over(source_window),
    }
    return (
        hours.withColumns(window_cols)
        .filter(is_unhealthy)
        .groupBy("source", "good_hours_before")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            F.max_by("next_hour", "hour_start").alias("recovered_at"),
            F.sum("request_count").alias("request_count"),
            F.sum(failure_count).alias("failed_requests"),
        )
        .drop("good_hours_before")
    )
