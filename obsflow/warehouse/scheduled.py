"""Daily loads and backfills, which are scheduled by date rather than driven by landed data."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.dates import now, parse_date
from obsflow.operators import backfill_walks, backfills, loading
from obsflow.operators.partitioning import first_per_key
from obsflow.operators.quality import STANDARD_CHECKS, Check
from obsflow.scratch import materialized
from obsflow.warehouse.ingest import Ingest
from obsflow.warehouse.layout import Warehouse


def resolve_date(date_str: str, today: date | None = None) -> str:
    """Resolve 'today' to the current UTC date. Return any other string unchanged."""
    return (
        (today or datetime.now(UTC).date()).isoformat()
        if date_str == "today"
        else date_str
    )


def build_daily_requests(
    cities: DataFrame, source: str, run_date: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Build one request per known city, or per name in ``only`` even if the city is unknown."""
    if only is not None:
        city_names = F.lit(sorted(set(only))).cast("array<string>")
        cities = cities.sparkSession.range(1).select(
            F.explode(city_names).alias("city")
        )
    request_columns = {"source": F.lit(source), "requested_date": F.lit(run_date)}
    return cities.select("city").withColumns(request_columns)


def run_daily(
    warehouse: Warehouse,
    responses: DataFrame,
    cities: DataFrame,
    codes: DataFrame | None = None,
    *,
    source: str,
    run_date: str = "today",
    run_type: str = "daily",
    only: Sequence[str] | None = None,
    today: date | None = None,
    name: str | None = None,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> Ingest:
    """Ingest the earliest ``run_date`` response for each known city, or each city in ``only``.

    A city with no response gets a FAILED run. Cities are processed independently.
    """
    run_date = resolve_date(run_date, today)
    daily_responses = responses.filter(
        (F.col("source") == source) & (F.col("requested_date") == run_date)
    )
    ingest = Ingest(warehouse, name, checks)
    if not ingest.has_begun:
        requests = build_daily_requests(cities, source, run_date, only)
        runs = loading.join_responses(
            requests, loading.get_earliest_responses(daily_responses), cities
        )
        ingest.begin(runs.withColumn("run_type", F.lit(run_type)), ["city"], codes)
    return ingest.complete(daily_responses)


def build_backfill_command(
    spark: SparkSession, city: str, source: str, start_date: str, end_date: str
) -> DataFrame:
    """Build a one-command DataFrame. Raises ValueError unless both dates are valid YYYY-MM-DD."""
    return spark.range(1).select(
        F.col("id").alias("backfill_id"),
        F.lit(city).alias("city"),
        F.lit(source).alias("source"),
        F.lit(parse_date(start_date).isoformat()).alias("start_date"),
        F.lit(parse_date(end_date).isoformat()).alias("end_date"),
        now().alias("submitted_at"),
    )


def run_backfills(
    warehouse: Warehouse,
    commands: DataFrame,
    responses: DataFrame,
    cities: DataFrame,
    codes: DataFrame | None = None,
    *,
    name: str | None = None,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> Ingest:
    """Run backfill commands in id order, day by day, stopping each at its first error.

    Existing days are skipped, and failed quality checks don't stop a command. Commands with a
    malformed date are not run; ``backfills.get_malformed_commands`` lists them.
    """
    ingest = Ingest(warehouse, name, checks)
    responses = backfills.filter_by_date_bounds(responses, commands)
    if not ingest.has_begun:
        # Parse the bodies first so that only the extracted values are shuffled by city.
        parsed = loading.parse_for_runs(responses)
        in_range = backfills.filter_by_series_bounds(
            parsed, "requested_date", commands, "inner"
        )
        deduped = first_per_key(in_range, loading.REQUESTED_DAY_KEY, "request_id")
        with materialized(deduped, "answers") as first_responses:
            invalid_df = first_responses.filter(
                loading.has_candidate_key() & ~loading.is_loadable()
            )
            existing = warehouse.observations_near(invalid_df)
            runs = backfill_walks.resolve_executed_days(
                commands, first_responses, existing, cities
            )
            ingest.begin(
                runs.withColumn("run_type", F.lit("backfill")),
                backfills.EXECUTION_ORDER,
                codes,
            )
    return ingest.complete(responses)


def run_backfill(
    warehouse: Warehouse,
    responses: DataFrame,
    cities: DataFrame,
    codes: DataFrame | None = None,
    *,
    city: str,
    source: str,
    start_date: str,
    end_date: str,
) -> Ingest:
    """Backfill one city over an inclusive date range. See ``run_backfills``."""
    command = build_backfill_command(
        warehouse.spark, city, source, start_date, end_date
    )
    return run_backfills(warehouse, command, responses, cities, codes)
