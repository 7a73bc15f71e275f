"""Ingest responses in a single pass, with the same result as processing them sequentially.

Every response is a run with its own batch id. An ingest has three steps:

1. ``begin`` determines each run's order and outcome, and writes them to the journal.
2. ``load`` marks the runs RUNNING in the ledger, stores their raw bodies, appends the new
   observations and records their quality results.
3. ``finish`` records the final statuses.

The later steps only copy from the journal. Each write is idempotent: it is a load named after the
ingest, skipped if it exists. An ingest interrupted at any point can thus resume with the same ids.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import first_match, is_true
from obsflow.functions.dates import now
from obsflow.operators import loading, quality
from obsflow.operators.ordering import (
    SliceTotals,
    range_partition,
    range_partition_like,
)
from obsflow.operators.quality import STANDARD_CHECKS, Check
from obsflow.scratch import materialized
from obsflow.session import run_concurrently, in_background
from obsflow.sources.lookups import weather_codes
from obsflow.warehouse.layout import Warehouse, final_status_load_name
from obsflow.warehouse.records import last_id, build_raw_events
from obsflow.warehouse.table import generate_load_name


def _error_message() -> Column:
    messages = {
        "unknown_city": F.format_string("Unknown city: %s", "city"),
        "no_response": "No response has arrived",
        "fetch_failed": F.coalesce("fetch_error", F.lit("The fetch failed")),
        "invalid_json": "The response is not JSON",
        "no_daily": "The response has no daily data",
        "missing_array": F.format_string("The response has no value under %s", "field"),
        "null_time": "The response has no date",
        "not_numeric": F.format_string("The response has no number under %s", "field"),
        "uneven_arrays": F.format_string(
            "The response has more or fewer days under %s", "field"
        ),
        "quarantined": F.format_string("Held in quarantine for breaking %s", "field"),
    }
    return first_match(
        (loading.has_problem(problem), message) for problem, message in messages.items()
    )


def loads() -> Column:
    """Return a predicate for journal runs that add rows to the curated table."""
    return F.col("outcome") == "LOADED"


class Ingest:
    """A named, resumable ingest of a set of runs, with ``checks`` as its quality gate.

    Inserts only keys that don't exist yet. The modes in ``other_loads`` determine outcomes
    differently but write the same audit records.
    """

    mode = "insert"

    def __init__(
        self,
        warehouse: Warehouse,
        name: str | None = None,
        checks: Sequence[Check] = STANDARD_CHECKS,
    ):
        quality.validate_gate_checks(checks)
        self.warehouse = warehouse
        self.name = name or generate_load_name("ingest")
        self.checks = tuple(checks)

    @property
    def has_begun(self) -> bool:
        return self.warehouse.journal.has(self.name)

    def begin(
        self, runs: DataFrame, order_by: Sequence[str], codes: DataFrame | None = None
    ) -> None:
        """Determine and journal each parsed run's outcome. ``order_by`` must be a unique key."""
        codes = weather_codes(self.warehouse.spark) if codes is None else codes
        sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
        with (
            self._opening(order_by) as write_journal,
            materialized(loading.with_weather_condition(runs, codes), "runs") as runs,
        ):
            write_journal(runs, self._decide(runs, sort_key))

    def load(self, responses: DataFrame | None = None, *, checked: bool = True) -> None:
        """Mark the runs RUNNING, store their raw bodies, and append and validate the observations.

        If ``checked`` is false, recording the quality results is deferred to ``finish``.
        """

        def append_and_validate() -> None:
            if not self.warehouse.observations.has(self.name):
                self._add_observations(
                    self.outcomes.filter(loads()).withColumn("updated_at", now())
                )
            if checked:
                self._record_quality(self._gate)

        write_raw_events = partial(self._keep_bodies, self._totals, responses)
        run_concurrently(
            self.warehouse.spark,
            write_raw_events,
            append_and_validate,
            self._open_ledger,
        )

    def finish(self) -> None:
        """Record each run's final status. This is the last write and marks the ingest complete."""
        if not self.warehouse.quality_results.has(self.name):
            self._record_quality(self._gate)
        self._close_ledger(self._gate)

    def complete(self, responses: DataFrame | None = None) -> "Ingest":
        if not self.warehouse.runs.has(final_status_load_name(self.name)):
            self.load(responses)
            self.finish()
        return self

    def run(
        self, responses: DataFrame, cities: DataFrame, codes: DataFrame | None
    ) -> "Ingest":
        """Execute all three steps, skipping completed ones, with one run per landed request."""
        if not self.has_begun:
            self.begin(
                loading.build_response_runs(responses, cities), ["request_id"], codes
            )
        return self.complete(responses)

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per run with its ``outcome`` before the quality gate: LOADED, SKIPPED or FAILED."""
        return self.warehouse.journal.read_load(self.name)

    def ledger_rows(self) -> DataFrame:
        """Return the ledger rows of the completed ingest."""
        return self.warehouse.runs.read_load(final_status_load_name(self.name))

    @contextmanager
    def _opening(
        self, order_by: Sequence[str]
    ) -> Iterator[Callable[[DataFrame, DataFrame], None]]:
        """Compute the warehouse baseline in the background while run outcomes are determined.

        Yields a journal writer that takes the materialized runs and the runs with their outcomes.
        """
        self.warehouse.require_idle()
        self.warehouse.create()
        journal_columns = {
            "ingest": F.lit(self.name),
            "batch_id": F.uuid(),
            "started_at": now(),
            "error_message": F.when(F.col("outcome") == "FAILED", _error_message()),
            "keeps_body": is_true("is_json") & ~loading.has_problem("unknown_city"),
        }

        def write_journal(runs: DataFrame, outcomes: DataFrame) -> None:
            one_run_per_request = list(order_by) == ["request_id"]
            if one_run_per_request:
                df = range_partition_like(outcomes, "request_id", runs)
            else:
                df = range_partition(outcomes, order_by)
            metadata = {"mode": self.mode, "one_run_each": one_run_per_request}
            self.warehouse.journal.append(
                df.withColumns(journal_columns), self.name, metadata | baseline.result()
            )

        with in_background(self.warehouse.spark, self._take_stock) as baseline:
            yield write_journal

    def _decide(self, runs: DataFrame, sort_key: Column) -> DataFrame:
        existing_rows = self.warehouse.observations_near(
            runs.filter(loading.has_candidate_key())
        )
        return loading.with_outcomes(runs, existing_rows, sort_key)

    def _take_stock(self) -> dict:
        """Return the ingest's baseline: violation counts per check and the last assigned ids.

        Every ingest saves its final counts in the curated table's metadata, so the table is
        scanned only if another operation modified it last.
        """
        observations = self.warehouse.observations
        metadata = observations.note()
        if metadata.get("checks") == repr(self.checks):
            violations = metadata["violations"]
        elif observations.loads():
            violations = quality.violation_counts(observations.read(), self.checks)
        else:
            violations = {check.name: 0 for check in self.checks}
        return {
            **self._counts_note(violations),
            "last_raw_event_id": last_id(self.warehouse.raw_events, "raw_event_id"),
            "last_check_id": last_id(self.warehouse.quality_results, "check_id"),
        }

    @cached_property
    def _stock(self) -> dict:
        baseline = self.warehouse.journal.note(self.name)
        if baseline["checks"] != repr(self.checks):
            raise ValueError(
                f"Ingest {self.name} began with other checks: {baseline['checks']}"
            )
        return baseline

    @cached_property
    def _gate(self) -> quality.QualityGate:
        return quality.QualityGate(
            self.outcomes, loads(), self._stock["violations"], self.checks
        )

    @cached_property
    def _totals(self) -> SliceTotals:
        return self._gate.totals

    def _runs(self) -> DataFrame:
        """Return the journal rows with ``load_mode`` and the final ``rows_loaded``."""
        load_columns = {
            "load_mode": F.lit(self.mode),
            "rows_loaded": loads().cast("bigint"),
        }
        return self.outcomes.withColumns(load_columns)

    def _open_ledger(self) -> None:
        running_columns = {
            "status": F.lit("RUNNING"),
            "finished_at": F.lit(None).cast("timestamp"),
            "rows_loaded": F.lit(0).cast("bigint"),
            "error_message": F.lit(None).cast("string"),
        }
        self.warehouse.runs.append(self._runs().withColumns(running_columns), self.name)

    def _keep_bodies(self, totals: SliceTotals, responses: DataFrame | None) -> None:
        table = self.warehouse.raw_events
        id_offset = self._stock["last_raw_event_id"]
        if table.has(self.name):
            return
        if responses is None:
            raise ValueError(
                f"Ingest {self.name} hasn't kept its bodies yet; pass the responses."
            )
        runs = (
            self._runs()
            .filter("keeps_body")
            .withColumn("raw_event_id", totals.position() + id_offset)
        )
        events = build_raw_events(runs, responses, self._stock["one_run_each"])
        table.append(events, self.name, {"last_id": id_offset + totals.count()})

    def _counts_note(self, violations: dict[str, int]) -> dict:
        return {"checks": repr(self.checks), "violations": violations}

    def _add_observations(self, df: DataFrame) -> None:
        metadata = self._counts_note(self._gate.violations_after())
        self.warehouse.observations.append(df, self.name, metadata)

    def _record_quality(self, gate: quality.QualityGate) -> None:
        id_offset = self._stock["last_check_id"]
        checks_per_run = len(self.checks)
        check_id = (
            (F.col("position") - 1) * checks_per_run + F.col("check_order") + id_offset
        )
        results = gate.results("batch_id").withColumns(
            {"check_id": check_id, "checked_at": now()}
        )
        metadata = {"last_id": id_offset + gate.totals.count() * checks_per_run}
        self.warehouse.quality_results.append(results, self.name, metadata)

    def _close_ledger(self, gate: quality.QualityGate) -> None:
        error = F.when(loads(), gate.message()).otherwise(F.col("error_message"))
        status = (
            F.when(error.isNotNull(), "FAILED")
            .when(loads(), "SUCCESS")
            .otherwise("SKIPPED")
        )
        final_columns = {"status": status, "finished_at": now(), "error_message": error}
        finished_runs = self._runs().withColumns(final_columns)
        self.warehouse.runs.supersede(
            self.name, finished_runs, final_status_load_name(self.name)
        )


def ingest_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    cities: DataFrame,
    codes: DataFrame | None = None,
    *,
    name: str | None = None,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> Ingest:
    """Ingest all landed responses in request id order.

    Existing observations are never overwritten or duplicated. A row that fails a check is still
    loaded, but its run and all later runs that load rows are FAILED until the table is repaired.
    Calling this again with the same ``name`` executes only the remaining steps.
    """
    return Ingest(warehouse, name, checks).run(responses, cities, codes)
