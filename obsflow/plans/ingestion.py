"""Jobs that load landed responses into a warehouse and verify idempotency and recovery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.dates import ledger_time, utc_day
from obsflow.operators import loading
from obsflow.operators.partitioning import union_by_name
from obsflow.schemas import HIGH, KEY, LOW, READING_COLUMNS
from obsflow.sources.dataset import Dataset
from obsflow.warehouse import repairs
from obsflow.warehouse.ingest import Ingest, ingest_responses
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.other_loads import (
    ArchiveIngest,
    ScreenedIngest,
    Upsert,
    resume_ingest,
)
from obsflow.warehouse.records import append_responses
from obsflow.warehouse.scheduled import run_daily
from obsflow.warehouse.schema_contract import verify_curated

DAILY_SOURCE = "gridvane"


def ingest_new_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses into an empty warehouse and list every run's status from the ledger."""
    dataset = Dataset(spark, data_dir)
    ingest = ingest_responses(
        Warehouse.in_scratch(spark), dataset.responses, dataset.cities, dataset.codes
    )
    return ingest.ledger_rows().select(
        "request_id",
        "run_type",
        "city",
        "requested_date",
        "status",
        "rows_loaded",
        F.when(F.col("rows_loaded") > 0, F.col("error_message")).alias(
            "quality_message"
        ),
    )


def ingest_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses into a copy of the warehouse and return its curated table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, **dataset.warehouse_tables())
    ingest_responses(warehouse, dataset.responses, dataset.cities, dataset.codes)
    return warehouse.traced_observations().select(*READING_COLUMNS, "request_id")


def ingest_rerun_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the same responses twice and count the rows each pass adds to the four tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    counts = []
    for pass_number in (1, 2):
        snapshots_before = {
            name: table.read() for name, table in warehouse.tables().items()
        }
        ingest_responses(warehouse, dataset.responses, dataset.cities, dataset.codes)
        for name, table in warehouse.tables().items():
            tagged_rows = union_by_name(
                snapshots_before[name].select(F.lit(True).alias("before")),
                table.read().select(F.lit(True).alias("after")),
            )
            counts.append(
                tagged_rows.agg(
                    F.lit(pass_number).alias("pass_number"),
                    F.lit(name).alias("table_name"),
                    F.count("after").alias("row_count"),
                    (F.count("after") - F.count("before")).alias("rows_added"),
                )
            )
    return union_by_name(*counts)


def _count_rows_per_batch(
    runs: DataFrame, ledger_aggs: Sequence[Column], **tables: DataFrame
) -> DataFrame:
    """Aggregate each batch's ledger rows with ``ledger_aggs`` and count its rows in each table."""
    tagged_tables = [
        df.select("batch_id", F.lit(1).alias(name)) for name, df in tables.items()
    ]
    count_aggs = [F.count(name).alias(name) for name in tables]
    return (
        union_by_name(runs, *tagged_tables)
        .groupBy("batch_id")
        .agg(*ledger_aggs, *count_aggs)
        .drop("batch_id")
    )


def _count_rows_per_request(warehouse: Warehouse) -> DataFrame:
    raw_events, curated, runs, quality_results = (
        table.read() for table in warehouse.tables().values()
    )
    tables = {
        "raw_rows": raw_events,
        "observation_rows": curated,
        "quality_rows": quality_results,
    }
    ledger_aggs = [
        F.max("request_id").alias("request_id"),
        F.count("status").alias("ledger_rows"),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.bool_and(F.col("status") != "RUNNING").alias("finished"),
    ]
    batch_counts = _count_rows_per_batch(runs, ledger_aggs, **tables)
    return batch_counts.select(
        "request_id", *tables, "ledger_rows", "rows_loaded", "finished"
    )


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an ingest after it writes observations, resume it and count each run's rows."""
    dataset = Dataset(spark, data_dir)
    interrupted_ingest = Ingest(Warehouse.in_scratch(spark))
    interrupted_ingest.begin(
        loading.build_response_runs(dataset.responses, dataset.cities),
        ["request_id"],
        dataset.codes,
    )
    interrupted_ingest.load(dataset.responses, checked=False)

    # Simulate a crash by reopening the warehouse from its path, with no in-memory state.
    warehouse = Warehouse(spark, interrupted_ingest.warehouse.root)
    resume_ingest(warehouse)
    return _count_rows_per_request(warehouse)


def daily_run_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for every listed city, using the latest request's UTC date as today."""
    dataset = Dataset(spark, data_dir)
    today = dataset.responses.agg(utc_day(F.max("requested_at"))).first()[0]
    warehouse = Warehouse.in_scratch(spark, observations=dataset.observations)
    ingest = run_daily(
        warehouse,
        dataset.responses,
        dataset.cities,
        dataset.codes,
        source=DAILY_SOURCE,
        today=today,
    )
    is_loaded = F.col("outcome") == "LOADED"
    return ingest.outcomes.select(
        "city",
        F.col("requested_date").alias("run_date"),
        "request_id",
        "outcome",
        *[
            F.when(is_loaded, F.col(name)).alias(name)
            for name in ("observation_date", HIGH, LOW)
        ],
    )


def raw_event_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fetched payloads to a copy of the raw layer and return the new events."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, raw_events=dataset.raw_events)
    append_responses(warehouse, dataset.responses, dataset.cities, name="landed")
    return warehouse.raw_events.read_load("landed").select(
        "request_id",
        "raw_event_id",
        "source",
        "city",
        "requested_date",
        ledger_time("ingestion_timestamp").alias("ingestion_timestamp"),
        "raw_payload",
    )


def incoming_key_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by classifying incoming keys as new or existing."""
    dataset = Dataset(spark, data_dir)
    return loading.preview_keys(dataset.responses, dataset.cities, dataset.observations)


def upsert_last_writer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses into a copy of the curated table, keeping the latest response per key."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, observations=dataset.observations)
    Upsert(warehouse).run(dataset.responses, dataset.cities, dataset.codes)
    merged = warehouse.traced_observations("action")
    return merged.select(*READING_COLUMNS, "request_id", "action").fillna(
        {"action": "kept"}
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into a copy of the curated table, quarantining rows that would fail a quality check."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, observations=dataset.observations)
    outcomes = (
        ScreenedIngest(warehouse)
        .run(dataset.responses, dataset.cities, dataset.codes)
        .outcomes
    )
    loadable = outcomes.dropna(subset="disposition")
    return loadable.select("request_id", *KEY, "disposition", "failed_checks")


def audited_load_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run screened, upsert and archive loads in order, then verify that a rebuild matches."""
    dataset = Dataset(spark, data_dir)
    is_manual = F.col("run_type") == "manual"
    warehouse = Warehouse.in_scratch(spark)
    rebuild_warehouse = Warehouse.in_scratch(spark)
    ScreenedIngest(warehouse).run(
        dataset.responses.filter(~is_manual), dataset.cities, dataset.codes
    )
    Upsert(warehouse).run(
        dataset.responses.filter(is_manual), dataset.cities, dataset.codes
    )
    ArchiveIngest(warehouse).run(dataset.archive, dataset.cities, dataset.codes)
    raw_events, curated, runs, _ = (
        table.read() for table in warehouse.tables().values()
    )
    rebuilt = repairs.rebuild_curated(
        rebuild_warehouse, raw_events, dataset.codes, runs
    )
    repairs.require_same_observations(curated, rebuilt)
    lineage_aggs = [
        F.max("load_mode").alias("load_mode"),
        F.max("request_id").alias("input_id"),
    ]
    tables = {"raw_rows": raw_events, "curated_rows": curated, "rebuilt_rows": rebuilt}
    return _count_rows_per_batch(
        runs, [*lineage_aggs, F.count("status").alias("ledger_rows")], **tables
    )


def curated_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into a copy of the curated table and verify its files' columns, types and nulls."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, observations=dataset.observations)
    ingest = ingest_responses(
        warehouse, dataset.responses, dataset.cities, dataset.codes
    )
    return verify_curated(warehouse, ingest.name)


def run_ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all run completion updates into the ledger, then write and return it."""
    dataset = Dataset(spark, data_dir)
    return repairs.merge_run_updates(
        Warehouse.in_scratch(spark), dataset.run_updates, dataset.runs
    )
