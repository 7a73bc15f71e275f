"""Table definitions for a warehouse directory."""

from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from obsflow import schemas
from obsflow.functions.dates import utc_month
from obsflow.operators import loading
from obsflow.operators.ordering import SLICE_COLUMNS
from obsflow.operators.partitioning import join_lookup, union_by_name
from obsflow.scratch import create_scratch_folder
from obsflow.session import run_concurrently
from obsflow.sources import files
from obsflow.warehouse.table import COMPACTION, Table, generate_load_name

_IMPORT_LOAD_NAME = "import"

# Ingested raw events and runs record their request and load mode; imported rows don't.
_PROVENANCE_FIELDS = ("request_id bigint", "load_mode string")

_JOURNAL_SCHEMA = f"""
    ingest string, {SLICE_COLUMNS}, batch_id string, request_id bigint, run_type string,
    city string, source string, requested_date string, started_at timestamp, outcome string,
    error_message string, keeps_body boolean, body_checksum bigint
"""
_DAY_FIELDS = (
    "observation_date string",
    "high_temperature_f double",
    "low_temperature_f double",
    "precipitation_inches double",
    "weather_condition string",
    "weather_code bigint",
)
# A run covers one day, or many for an archive run. The other fields are specific to ingest types.
_JOURNAL_MODE_FIELDS = (
    *_DAY_FIELDS,
    f"days array<struct<position int, {', '.join(_DAY_FIELDS)}>>",
    "backfill_id bigint",
    "disposition string",
    "failed_checks string",
    "action string",
)


class UnfinishedIngest(RuntimeError):
    """Raised when an earlier ingest was interrupted and must be resumed first."""


def final_status_load_name(ingest: str) -> str:
    """Return the name of the load that writes the final status of an ingest's runs."""
    return f"{ingest}.closed"


class Warehouse:
    """Raw events, curated observations, the run ledger and quality results under one root path.

    ``batch_id`` is the join key across the four tables and identifies the run that wrote a row.
    The ``journal`` is a write-ahead log of each ingest's decisions, used to write all four.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.raw_events = self.table(
            "raw_weather_events", schemas.RAW_EVENTS, *_PROVENANCE_FIELDS
        )
        self.observations = self.table(
            "weather_observations", schemas.OBSERVATIONS, period=loading.period()
        )
        # For archive runs, ``positions`` lists the loaded indexes of the response body's arrays.
        self.runs = self.table(
            "ingest_runs",
            schemas.RUNS,
            *_PROVENANCE_FIELDS,
            "source string",
            "positions array<int>",
            period=utc_month("started_at"),
            in_time_order=True,
        )
        self.quality_results = self.table(
            "data_quality_results", schemas.QUALITY_RESULTS
        )
        self.journal = self.table(
            "ingest_journal", _JOURNAL_SCHEMA, *_JOURNAL_MODE_FIELDS
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the warehouse at ``root``, or raise so a mistyped path isn't treated as empty."""
        warehouse = cls(spark, root)
        if not files.exists(spark, warehouse.observations.path):
            raise FileNotFoundError(f"There is no warehouse at {root}")
        return warehouse

    @classmethod
    def in_scratch(cls, spark: SparkSession, **table_dfs: DataFrame) -> "Warehouse":
        """Create a temporary warehouse scoped to the application, seeded by ``import_tables``."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"))
        warehouse.import_tables(**table_dfs)
        return warehouse

    def table(self, name: str, schema: str, *optional: str, **options) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", schema, optional=optional, **options
        )

    def tables(self) -> dict[str, Table]:
        """Return the four core tables, keyed by name."""
        tables = [self.raw_events, self.observations, self.runs, self.quality_results]
        return {table.path.rpartition("/")[2]: table for table in tables}

    def create(self) -> None:
        """Create the four core tables if they don't exist."""
        for table in self.tables().values():
            files.make_folder(self.spark, table.path)

    def import_tables(self, **table_dfs: DataFrame) -> None:
        """Append each DataFrame as is to the table named by its keyword, e.g. ``raw_events``."""
        self.require_idle()
        name = generate_load_name(_IMPORT_LOAD_NAME)
        writes = [
            partial(getattr(self, attr).append, df, name)
            for attr, df in table_dfs.items()
        ]
        run_concurrently(self.spark, self.create, *writes)

    def observations_near(self, df: DataFrame) -> DataFrame:
        """Read the observations that could share a date with ``df``, pruning all other months."""
        if not self.observations.loads():
            return self.observations.read()
        span = loading.DateSpan.of(df)
        return span.restrict(self.observations.read(span.periods))

    def traced_observations(self, *journal_columns: str) -> DataFrame:
        """Return the curated table with ``request_id`` and ``journal_columns`` on ingested rows."""
        loaded_runs = self.journal.read().filter("outcome = 'LOADED'")
        lineage = loaded_runs.select("batch_id", "request_id", *journal_columns)
        load_names = self.observations.loads()
        imports = list(
            takewhile(lambda name: name.startswith(f"{_IMPORT_LOAD_NAME}-"), load_names)
        )
        if not imports or not set(imports).isdisjoint(self.journal.loads()):
            return join_lookup(self.observations.read(), lineage, ["batch_id"])
        # Rows imported before the first ingest can't match a journal batch id, so skip their join.
        imported_rows, later_rows = self.observations.read_split_at(imports[-1])
        return union_by_name(
            join_lookup(later_rows, lineage, ["batch_id"]), imported_rows
        )

    def unfinished_ingest(self) -> str | None:
        """Return the name of the ingest that started but never finalized its runs, if any."""
        started = [
            name
            for name in self.journal.loads()
            if not name.startswith(f"{COMPACTION}-")
        ]
        return (
            started[-1]
            if started and not self.runs.has(final_status_load_name(started[-1]))
            else None
        )

    def require_idle(self) -> None:
        name = self.unfinished_ingest()
        if name:
            raise UnfinishedIngest(f"Ingest {name} stopped midway. Resume it first.")
