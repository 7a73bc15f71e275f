"""Additional ingest modes: pre-write validation, upsert and archive load.

Like the default ingest, each mode journals its decisions, stores every JSON body for known cities,
logs every run and records quality results. Each can resume after an interruption at any write.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions.dates import now
from obsflow.operators import bodies, loading, null_days, quality
from obsflow.operators.ordering import SliceTotals
from obsflow.operators.partitioning import first_per_key, join_lookup, union_by_name
from obsflow.operators.quality import STANDARD_CHECKS, Check
from obsflow.schemas import KEY, MEASURES, READING_COLUMNS
from obsflow.scratch import materialize, materialized
from obsflow.session import run_concurrently
from obsflow.warehouse.ingest import Ingest, loads
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.table import Table


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of rejected or removed rows, with their values and failed checks."""
    schema = f"{schemas.OBSERVATIONS}, failed_checks string"
    return warehouse.table("quarantined_observations", schema, "request_id bigint")


class ScreenedIngest(Ingest):
    """Ingest that validates rows before writing, so an invalid row can't fail all later runs.

    A loadable run's ``disposition`` is PUBLISHED, SKIPPED or QUARANTINED. Quarantined runs are
    logged as FAILED and reserve no key, so a later valid response for that day is still published.
    """

    mode = "screen"

    def _decide(self, runs: DataFrame, run_order: Column) -> DataFrame:
        row_checks = [
            check for check in self.checks if isinstance(check, quality.RowCheck)
        ]
        failed_checks = F.when(
            loading.is_loadable(), quality.failed_check_names(row_checks)
        )
        is_quarantined = F.isnotnull("failed_checks")
        error_columns = {
            "problem": F.when(is_quarantined, "quarantined").otherwise(
                F.col("problem")
            ),
            "field": F.coalesce("failed_checks", "field"),
        }
        validated = runs.withColumn("failed_checks", failed_checks).withColumns(
            error_columns
        )
        disposition = F.when(is_quarantined, "QUARANTINED").when(loads(), "PUBLISHED")
        result_columns = {
            "disposition": disposition.when(loading.is_loadable(), "SKIPPED"),
            "outcome": F.when(is_quarantined, "FAILED").otherwise(F.col("outcome")),
        }
        return super()._decide(validated, run_order).withColumns(result_columns)

    def _add_observations(self, rows: DataFrame) -> None:
        quarantined = self.outcomes.filter(F.isnotnull("failed_checks")).withColumn(
            "updated_at", now()
        )
        quarantine_table(self.warehouse).append(quarantined, self.name)
        super()._add_observations(rows)


class _BulkIngest(Ingest):
    """Ingest that writes in one step, so all LOADED runs share the post-write quality results."""

    @cached_property
    def _totals(self) -> SliceTotals:
        return SliceTotals(self.outcomes)

    @cached_property
    def _gate(self) -> quality.QualityGate:
        violations = self.warehouse.observations.note(self.name)["violations"]
        return quality.QualityGate(
            self.outcomes, loads(), violations, self.checks, already_counted=True
        )

    def _note_after(self, added: DataFrame, removed: DataFrame) -> dict:
        """Return updated violation counts. ``removed`` is every stored row with an ``added`` key."""
        added_counts, removed_counts = run_concurrently(
            self.warehouse.spark,
            lambda: quality.violation_counts(added, self.checks),
            lambda: quality.violation_counts(removed, self.checks),
        )
        baseline = self._stock["violations"]
        return self._counts_note(
            {
                name: baseline[name] + added_counts[name] - removed_counts[name]
                for name in baseline
            }
        )


class Upsert(_BulkIngest):
    """Ingest that upserts the latest loadable response for each key.

    Only affected month partitions are rewritten. A LOADED run's ``action`` is 'inserted' or
    'updated'.
    """

    mode = "update"

    def _decide(self, runs: DataFrame, run_order: Column) -> DataFrame:
        is_loadable = loading.is_loadable()
        latest_first = F.bitwise_not(run_order)
        existing = self.warehouse.observations_near(runs.filter(is_loadable))
        outcome = (
            F.when(is_loadable & (latest_first == F.col("first_turn")), "LOADED")
            .when(is_loadable | loading.has_problem("null_temperature"), "SKIPPED")
            .otherwise("FAILED")
        )
        action = F.when(F.col("already_stored"), "updated").otherwise("inserted")
        ranked = loading.with_key_precedence(runs, existing, is_loadable, latest_first)
        return ranked.withColumn("outcome", outcome).withColumn(
            "action", F.when(loads(), action)
        )

    def _add_observations(self, rows: DataFrame) -> None:
        table = self.warehouse.observations
        keys = rows.select(*KEY)
        periods = table.periods_of(rows)
        existing = table.read(periods)
        metadata = self._note_after(rows, join_lookup(existing, keys, KEY, "left_semi"))
        unchanged = join_lookup(existing, keys, KEY, "left_anti")
        table.replace(
            union_by_name(unchanged, rows.select(*unchanged.columns)),
            self.name,
            periods,
            metadata,
        )


def archive_to_responses(archive: DataFrame) -> DataFrame:
    """Map archive responses to the landed response schema, dated by their ``start_date``."""
    return archive.select(
        F.col("response_id").alias("request_id"),
        F.lit("archive").alias("run_type"),
        "city",
        "source",
        F.col("start_date").alias("requested_date"),
        F.col("fetched_at").alias("requested_at"),
        F.lit(None).cast("string").alias("request_url"),
        "response_text",
        F.lit(None).cast("string").alias("fetch_error"),
    )


class ArchiveIngest(_BulkIngest):
    """Ingest with one multi-day run per archive response, using its id as the ``request_id``."""

    mode = "archive"

    def add_days(
        self, days: DataFrame, archive: DataFrame, cities: DataFrame, codes: DataFrame
    ) -> "Ingest":
        """Ingest the archive responses, loading only ``days``, whose keys must not exist yet."""
        responses = archive_to_responses(archive)
        if not self.has_begun:
            day = F.struct("position", "observation_date", *READING_COLUMNS[len(KEY) :])
            enriched = loading.with_weather_condition(days, codes)
            by_run = enriched.groupBy(F.col("response_id").alias("request_id"))
            runs = bodies.with_archive_validation(
                loading.with_body_checksum(responses), "response_text"
            )
            runs = loading.flag_unknown_cities(runs.drop("daily"), cities)
            runs = runs.join(
                by_run.agg(F.collect_list(day).alias("days")), "request_id", "left"
            )
            outcome = F.when(F.isnotnull("days"), "LOADED").when(
                loading.is_loadable(), "SKIPPED"
            )
            with self._opening(["request_id"]) as write_journal, materialized(
                runs, "runs"
            ) as runs:
                write_journal(
                    runs, runs.withColumn("outcome", outcome.otherwise("FAILED"))
                )
        return self.complete(responses)

    def run(self, archive: DataFrame, cities: DataFrame, codes: DataFrame) -> "Ingest":
        """Load all missing days, deduplicating by lowest response id, then lowest position."""
        candidates = loading.filter_known_cities(
            bodies.parse_archive_days(archive).filter("is_loadable"), cities
        )
        deduped = first_per_key(candidates, KEY, F.struct("response_id", "position"))
        with materialized(deduped, "archive-days") as deduped:
            new_days = loading.exclude_existing_keys(
                deduped, self.warehouse.observations_near(deduped)
            )
            return self.add_days(new_days, archive, cities, codes)

    def _runs(self) -> DataFrame:
        rows_loaded = F.zeroifnull(F.array_size("days")).cast("bigint")
        result_columns = {
            "rows_loaded": rows_loaded,
            "positions": F.col("days.position"),
        }
        return super()._runs().withColumns(result_columns)

    def _add_observations(self, rows: DataFrame) -> None:
        days = rows.select("city", "source", "batch_id", "updated_at", F.inline("days"))
        self.warehouse.observations.append(
            days, self.name, self._note_after(days, days.limit(0))
        )


INGEST_CLASSES_BY_MODE = {
    cls.mode: cls for cls in (Ingest, ScreenedIngest, Upsert, ArchiveIngest)
}


def resume_ingest(
    warehouse: Warehouse,
    responses: DataFrame | None = None,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> Ingest | None:
    """Resume the interrupted ingest, if any, reusing the ids it already assigned.

    ``responses`` is required only if the ingest stopped before storing their bodies. Convert
    archive responses with ``archive_to_responses`` first.
    """
    name = warehouse.unfinished_ingest()
    if not name:
        return None
    mode = warehouse.journal.note(name).get("mode", Ingest.mode)
    return INGEST_CLASSES_BY_MODE[mode](warehouse, name, checks).complete(responses)


def load_archive_days(
    warehouse: Warehouse,
    days: DataFrame,
    archive: DataFrame,
    cities: DataFrame,
    codes: DataFrame,
) -> Ingest:
    """Load materialized ``bodies.parse_archive_days`` rows, ingesting only their responses."""
    referenced = archive.join(
        days.select("response_id").distinct(), "response_id", "left_semi"
    )
    return ArchiveIngest(warehouse).add_days(days, referenced, cities, codes)


def fill_from_archive(
    warehouse: Warehouse,
    responses: DataFrame,
    archive: DataFrame,
    cities: DataFrame,
    codes: DataFrame,
) -> DataFrame:
    """Use the source's archive to fill days for which the live service returned only nulls.

    Returns one row per null-only day not already stored: FILLED with its values, or UNAVAILABLE.
    """
    warehouse.require_idle()
    keys = null_days.find_null_only_days(responses, cities)
    missing = loading.exclude_existing_keys(keys, warehouse.observations_near(keys))
    with materialized(missing, "missing") as missing:
        days = materialize(null_days.from_archive(missing, archive), "archive-days")
    load_archive_days(
        warehouse, days.filter(F.col("status") == "FILLED"), archive, cities, codes
    )
    return days.select(*KEY, "status", "response_id", *MEASURES)
