"""Queries for inspecting pipeline state, and the report that combines them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from obsflow.functions import ColumnOrName
from obsflow.functions.dates import ledger_time, stamp_time
from obsflow.operators import views
from obsflow.operators.ordering import SliceTotals, materialize_slices
from obsflow.operators.partitioning import union_by_name
from obsflow.schemas import HIGH, KEY, LOW, PRECIPITATION
from obsflow.scratch import materialize
from obsflow.session import run_concurrently


def _top_n(
    rows: DataFrame,
    limit: int,
    order: Sequence[Column],
    columns: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the top rows with their ``position``. Each task keeps only its local top ``limit``."""
    position = F.row_number().over(Window.orderBy(*order))
    return (
        rows.orderBy(*order).limit(limit).select(position.alias("position"), *columns)
    )


def latest_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    started_at = ledger_time("started_at").alias("started_at")
    columns = [
        "batch_id",
        "run_type",
        "city",
        "requested_date",
        "status",
        started_at,
        "rows_loaded",
    ]
    return _top_n(runs, limit, [F.desc("started_at"), F.asc("batch_id")], columns)


def latest_observations(
    observations: DataFrame, limit: int = 10, by_source: bool = False
) -> DataFrame:
    """Return the latest observations, sorting dates as strings.

    If ``by_source`` is true, include the source column and use it as a tiebreaker.
    """
    key_cols = ["city", "source"] if by_source else ["city"]
    value_cols = [HIGH, LOW, PRECIPITATION, "weather_condition"]
    order = [
        F.desc("observation_date"),
        *map(F.asc_nulls_last, [*key_cols, "batch_id", *value_cols]),
    ]
    return _top_n(
        observations,
        limit,
        order,
        [*key_cols, "observation_date", *value_cols, "batch_id"],
    )


def latest_quality_results(results: DataFrame, limit: int = 10) -> DataFrame:
    checked_at = stamp_time("checked_at").alias("checked_at")
    columns = ["batch_id", "check_name", "status", "failed_count", checked_at]
    return _top_n(
        results, limit, [F.desc_nulls_last("checked_at"), F.desc("check_id")], columns
    )


def latest_raw_events(raw_events: DataFrame, limit: int = 5) -> DataFrame:
    ingested_at = ledger_time("ingestion_timestamp").alias("ingestion_timestamp")
    columns = ["raw_event_id", "city", "requested_date", ingested_at, "batch_id"]
    return _top_n(
        raw_events,
        limit,
        [F.desc("ingestion_timestamp"), F.desc("raw_event_id")],
        columns,
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct batches in each table."""
    counts = F.count("*").alias("row_count"), F.count_distinct("batch_id").alias(
        "batch_count"
    )
    return union_by_name(
        *[
            rows.agg(F.lit(name).alias("table_name"), *counts)
            for name, rows in tables.items()
        ]
    )


@dataclass(frozen=True)
class Section:
    """A report section holding all columns of a listing or view, numbered by ``position``."""

    rows: DataFrame
    row_count: int


def _build_listing_section(rows: DataFrame) -> Section:
    write_metrics = Observation()
    rows = materialize(
        rows.observe(write_metrics, F.count("*").alias("rows")), "listing"
    )
    return Section(rows, write_metrics.get["rows"])


def _build_view_section(rows: DataFrame, order: Sequence[str]) -> Section:
    slices = materialize_slices(rows, order)
    totals = SliceTotals(slices)
    numbered = slices.select(totals.position().alias("position"), *rows.columns)
    return Section(numbered, totals.count())


def report(
    runs: DataFrame, observations: DataFrame, results: DataFrame, raw_events: DataFrame
) -> dict[str, Section]:
    """Build a report of the latest runs, observations, checks and events, plus two summary views."""
    builders = {
        "runs": partial(_build_listing_section, latest_runs(runs)),
        "observations": partial(
            _build_listing_section, latest_observations(observations, by_source=True)
        ),
        "monthly": partial(
            _build_view_section, views.monthly_summary(observations), views.CITY_MONTH
        ),
        "cities": partial(
            _build_view_section, views.city_dimension(observations), ["city"]
        ),
        "quality": partial(_build_listing_section, latest_quality_results(results)),
        "raw": partial(_build_listing_section, latest_raw_events(raw_events)),
    }
    return dict(zip(builders, run_concurrently(runs.sparkSession, *builders.values())))


def build_report_outline(sections: Mapping[str, Section]) -> DataFrame:
    """Return one outline entry per report row, identified by an ``item`` label."""
    label_cols = {
        "runs": ["batch_id"],
        "observations": KEY,
        "monthly": ["city", F.coalesce("year_month", F.lit("None"))],
        "cities": ["city"],
        "quality": ["batch_id", "check_name"],
        "raw": ["batch_id"],
    }
    count_cols = {
        "monthly": F.col("observation_count"),
        "cities": F.col("total_observations"),
    }
    section_outlines = [
        section.rows.select(
            F.lit(name).alias("section"),
            F.col("position").cast("bigint"),
            F.concat_ws("|", *label_cols[name]).alias("item"),
            count_cols.get(name, F.lit(None)).cast("bigint").alias("observation_count"),
        )
        for name, section in sections.items()
    ]
    return union_by_name(*section_outlines)
