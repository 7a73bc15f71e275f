"""Backfill from the live service while avoiding unnecessary API calls.

Commands outside the service's available history are refused. The rest advance in parallel, one day
per iteration, so the iteration count is about the days of history, however many commands run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators import backfills, loading
from obsflow.operators.backfills import SERIES_KEY, EXECUTION_ORDER
from obsflow.operators.bodies import with_first_day
from obsflow.operators.partitioning import union_by_name
from obsflow.scratch import materialize
from obsflow.sources.service import Service
from obsflow.warehouse.ingest import Ingest, loads
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.table import generate_load_name


@dataclass(frozen=True)
class LiveBackfill:
    """Result of a live backfill: its ingest, the response landing folder and one row per command.

    A command's ``outcome`` is COMPLETED, STOPPED on the date ``stopped_at``, or REFUSED with a
    ``reason`` from ``backfills.check_availability``.
    """

    ingest: Ingest
    landing_folder: str
    commands: DataFrame


def _has_days_left() -> Column:
    return F.col("day") < F.col("last_day")


def _next_days(calls: DataFrame) -> DataFrame:
    next_day = (F.col("day") + 1).alias("day")
    return calls.filter(_has_days_left()).select(
        "backfill_id", *SERIES_KEY, next_day, "last_day"
    )


def _fetch_until_invalid(service: Service, days: DataFrame) -> list[DataFrame]:
    """Fetch from ``days`` onward until each command's last day or first invalid response."""
    can_continue = loading.is_loadable() | loading.has_problem("null_temperature")
    batches = []
    while True:
        requests = days.withColumn(
            "requested_date", F.date_from_unix_date("day").cast("string")
        )
        responses = with_first_day(
            service(requests).withColumn("body", F.col("response_text")), "body"
        )
        metrics = Observation()
        responses = responses.observe(
            metrics, F.count_if(can_continue & _has_days_left()).alias("count")
        )
        # Materialize responses before reading them, so only a retried task repeats its API calls.
        batches.append(materialize(responses, "calls"))
        if not metrics.get["count"]:
            return batches
        days = _next_days(batches[-1].filter(can_continue))


def _fetch_all(
    warehouse: Warehouse, service: Service, first_days: DataFrame
) -> DataFrame:
    """Fetch each command's days, continuing past invalid responses whose key is already loaded."""
    calls = materialize(
        union_by_name(*_fetch_until_invalid(service, first_days)), "calls"
    )
    while True:
        may_resume = (
            loading.has_candidate_key() & ~loading.is_loadable() & _has_days_left()
        )
        existing = warehouse.observations_near(calls.filter(may_resume))
        outcomes = loading.with_outcomes(calls, existing, F.struct(*EXECUTION_ORDER))
        resume_days = _next_days(
            outcomes.filter(may_resume & (F.col("outcome") == "SKIPPED"))
        )
        pending = materialize(
            resume_days.join(calls, ["backfill_id", "day"], "left_anti"), "waiting"
        )
        if pending.isEmpty():
            return calls
        calls = materialize(
            union_by_name(calls, *_fetch_until_invalid(service, pending)), "calls"
        )


def _build_report(availability: DataFrame, runs: DataFrame) -> DataFrame:
    failed_day = F.when(
        F.col("outcome") == "FAILED", F.col("requested_date").cast("date")
    )
    totals = runs.groupBy("backfill_id").agg(
        F.count("*").alias("calls_made"),
        F.count_if(loads()).alias("rows_loaded"),
        F.min(failed_day).alias("stopped_at"),
    )
    reason = F.nullif("verdict", F.lit("AVAILABLE"))
    outcome = F.when(reason.isNotNull(), "REFUSED").when(
        F.isnull("stopped_at"), "COMPLETED"
    )
    return availability.join(totals, "backfill_id", "left").select(
        "backfill_id",
        outcome.otherwise("STOPPED").alias("outcome"),
        *[F.zeroifnull(name).alias(name) for name in ("calls_made", "rows_loaded")],
        "stopped_at",
        reason.alias("reason"),
    )


def backfill_live(
    warehouse: Warehouse,
    commands: DataFrame,
    service: Service,
    cities: DataFrame,
    codes: DataFrame | None = None,
) -> LiveBackfill:
    """Fetch and load each command's days up to its first error, as if commands ran sequentially.

    Existing days are skipped, and failed quality checks don't stop a command.
    """
    warehouse.require_idle()
    name = generate_load_name("backfill")
    availability = backfills.check_availability(commands, cities)
    available = availability.filter(F.col("verdict") == "AVAILABLE")
    valid_ranges = backfills.get_valid_ranges(
        commands.join(available, "backfill_id", "left_semi")
    )
    calls = _fetch_all(
        warehouse, service, valid_ranges.withColumnRenamed("first_day", "day")
    )

    landing_folder = f"{warehouse.root}/fetched/{name}"
    metadata = {
        "request_id": F.monotonically_increasing_id() + 1,
        "run_type": F.lit("backfill"),
    }
    calls.withColumns(metadata).write.parquet(landing_folder)
    responses = warehouse.spark.read.parquet(landing_folder)
    ingest = Ingest(warehouse, name)
    ingest.begin(
        loading.with_body_checksum(responses).drop("response_text"),
        EXECUTION_ORDER,
        codes,
    )
    ingest.complete(responses.select(*schemas.column_names(schemas.RESPONSES)))
    return LiveBackfill(
        ingest, landing_folder, _build_report(availability, ingest.outcomes)
    )
