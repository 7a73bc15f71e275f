"""Jobs that find missing data and plan, fetch and run backfills."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import backfill_walks, backfills, ledger
from obsflow.scratch import create_scratch_folder
from obsflow.sources import service
from obsflow.sources.dataset import Dataset
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.live_backfill import backfill_live
from obsflow.warehouse.scheduled import run_backfills


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each day of each backfill command."""
    data = Dataset(spark, data_dir)
    requests = service.with_request_url(
        backfills.get_requested_days(data.backfills), data.cities
    )
    return requests.select(
        "backfill_id", "requested_date", "city", "known_city", "request_url"
    )


def live_response_fetch(spark: SparkSession, data_dir: str, **calling) -> DataFrame:
    """Call the service once per planned city, source and day, and land the responses and errors.

    Keyword arguments in ``calling`` are passed to ``service.live_service``.
    """
    data = Dataset(spark, data_dir)
    landing_path = f"{create_scratch_folder(spark, 'landing')}/responses"
    requested_days = backfills.get_requested_days(data.backfills)
    live_service = service.live_service(data.cities, **calling)
    return service.fetch(
        requested_days, live_service, landing_path, run_type="backfill"
    )


def fail_fast_backfill(
    spark: SparkSession, data_dir: str, answering: service.Service | None = None
) -> DataFrame:
    """Backfill a copy of the curated table, rejecting or stopping commands to avoid wasted calls.

    ``answering`` is the service to call; by default, landed responses are replayed. The
    ``refused_backfills`` view lists the reason for each rejection.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, observations=data.observations)
    if answering is None:
        responses_in_range = backfills.filter_by_series_bounds(
            data.responses, "requested_date", data.backfills
        )
        answering = service.recorded_service(responses_in_range)
    commands = backfill_live(
        warehouse, data.backfills, answering, data.cities, data.codes
    ).commands
    commands.dropna(subset="reason").createOrReplaceTempView("refused_backfills")
    return commands.drop("reason")


def backfill_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all backfill commands against a copy of the curated table and return per-day outcomes."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, observations=data.observations)
    ingest = run_backfills(
        warehouse, data.backfills, data.responses, data.cities, data.codes
    )
    return ingest.outcomes.select(
        "backfill_id", "requested_date", "request_id", "outcome"
    )


def backfill_availability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the service's history covers each backfill command before it runs."""
    data = Dataset(spark, data_dir)
    return backfills.check_availability(data.backfills, data.cities)


def backfill_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce overlapping commands to the date ranges that still need fetching."""
    data = Dataset(spark, data_dir)
    return backfills.find_missing_ranges(data.backfills, data.cities, data.observations)


def backfill_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retries each backfill needs given the landed responses, and report where it aborts."""
    data = Dataset(spark, data_dir)
    return backfill_walks.count_retry_rounds(
        data.backfills, data.responses, data.cities
    )


def observation_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the history of each city and source as date ranges to backfill."""
    return backfills.find_temperature_gaps(Dataset(spark, data_dir).observations)


def failed_run_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cities and dates with failed or stuck runs that still have no observation."""
    data = Dataset(spark, data_dir)
    return ledger.find_retry_candidates(data.runs, data.observations)
