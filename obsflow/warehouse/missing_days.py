"""Detect and recover missing days.

Gaps, failed runs and days skipped for nulls become backfill commands. Each day is loaded from the
first valid live response, falling back to the archive, or stays pending until the next recovery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions.dates import explode_date_range, now, real_date
from obsflow.operators import backfills, loading, null_days
from obsflow.operators.backfills import SERIES_KEY
from obsflow.operators.partitioning import union_by_name
from obsflow.schemas import KEY, MEASURES
from obsflow.scratch import materialize, materialized
from obsflow.warehouse.ingest import Ingest, loads
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.other_loads import ArchiveIngest, load_archive_days
from obsflow.warehouse.table import Table, generate_load_name

_PENDING_SCHEMA = "city string, source string, observation_date string, status string, tried_at timestamp"


def commands_table(warehouse: Warehouse) -> Table:
    """Return the table of backfill commands run by each ``recovery``."""
    return warehouse.table("recovery_commands", f"{schemas.BACKFILLS}, recovery string")


def pending_table(warehouse: Warehouse) -> Table:
    """Return the table of expected days that the last recovery couldn't load."""
    return warehouse.table("pending_days", _PENDING_SCHEMA)


def find_days_to_recover(
    warehouse: Warehouse, cities: DataFrame, default_source: str
) -> DataFrame:
    """Return missing days for known cities that are in a gap, previously requested or pending.

    Imported runs have no source, so FAILED or RUNNING ones with no raw event use ``default_source``.
    """
    observations = warehouse.observations.read()
    raw_events = warehouse.raw_events.read()
    day = F.col("requested_date").alias("observation_date")
    incomplete_runs = warehouse.runs.read().filter(
        F.col("status").isin("FAILED", "RUNNING")
    )
    runs_without_events = incomplete_runs.join(
        raw_events.select("batch_id"), "batch_id", "left_anti"
    )
    is_single_day = ~F.col("load_mode").eqNullSafe(ArchiveIngest.mode)
    requested = union_by_name(
        raw_events.filter(is_single_day).select(*SERIES_KEY, day),
        runs_without_events.filter(is_single_day)
        .fillna({"source": default_source})
        .select(*SERIES_KEY, day),
        pending_table(warehouse).read().select(*KEY),
    )
    gap_days = backfills.find_date_gaps(observations).withColumn(
        "day", explode_date_range("gap_start", "gap_end")
    )
    gap_days = gap_days.select(
        *SERIES_KEY, F.col("day").cast("string").alias("observation_date")
    )
    with materialized(
        requested.filter(real_date().isNotNull()).distinct(), "asked"
    ) as requested:
        missing = union_by_name(
            gap_days,
            loading.exclude_existing_keys(
                requested, warehouse.observations_near(requested)
            ),
        )
        return materialize(
            loading.filter_known_cities(missing.distinct(), cities), "due-days"
        )


def _run_live_backfill(
    ingest: Ingest,
    commands: DataFrame,
    responses: DataFrame,
    cities: DataFrame,
    codes: DataFrame,
) -> DataFrame:
    """Ingest every requested day, marking those without a valid response FAILED and continuing."""
    responses = backfills.filter_by_date_bounds(responses, commands)
    days = backfills.get_requested_days(commands)
    valid_responses = loading.get_earliest_valid_responses(responses)
    runs = loading.join_responses(days, valid_responses, cities)
    ingest.begin(
        runs.withColumn("run_type", F.lit("backfill")), backfills.EXECUTION_ORDER, codes
    )
    ingest.complete(responses)
    return ingest.outcomes.withColumn("observation_date", F.col("requested_date"))


def recover(
    warehouse: Warehouse,
    responses: DataFrame,
    archive: DataFrame,
    cities: DataFrame,
    codes: DataFrame,
    *,
    default_source: str,
) -> DataFrame:
    """Load the available days from ``find_days_to_recover`` without overwriting existing rows.

    Returns each missing day's ``outcome``: LIVE or ARCHIVE, with the source ``answer_id`` and the
    loaded measures, or PENDING.
    """
    warehouse.require_idle()
    name = generate_load_name("recovery")
    command_log = commands_table(warehouse)
    commands = backfills.build_backfill_commands(
        find_days_to_recover(warehouse, cities, default_source)
    )
    command_log.append(commands.withColumn("recovery", F.lit(name)), name)
    live_runs = _run_live_backfill(
        Ingest(warehouse, name), command_log.read_load(name), responses, cities, codes
    )

    remaining = null_days.from_archive(
        live_runs.filter(~loads()).select(*KEY), archive, F.col("is_loadable")
    )
    remaining = materialize(remaining, "archive-days")
    is_filled = F.isnotnull("response_id")
    load_archive_days(warehouse, remaining.filter(is_filled), archive, cities, codes)
    pending = remaining.filter(~is_filled).withColumns(
        {"status": F.lit("PENDING"), "tried_at": now()}
    )
    pending_table(warehouse).replace(pending, name)

    fallback_outcome = F.when(is_filled, "ARCHIVE").otherwise("PENDING")
    loaded = live_runs.filter(loads()).select(
        *KEY, F.lit("LIVE"), "request_id", *MEASURES
    )
    outcomes = loaded.union(
        remaining.select(*KEY, fallback_outcome, "response_id", *MEASURES)
    )
    return outcomes.toDF(*KEY, "outcome", "answer_id", *MEASURES)
