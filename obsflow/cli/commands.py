"""CLI command handlers. Each prints a short summary and returns the exit code."""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from obsflow import schemas
from obsflow.operators import backfills, inspection
from obsflow.plans.catalog import JOBS
from obsflow.sources import csv_export, landing, service
from obsflow.sources.dataset import Dataset
from obsflow.sources.lookups import weather_codes
from obsflow.streaming import monitors
from obsflow.streaming.ingest import ingest_landed
from obsflow.streaming.instalments import Landing
from obsflow.warehouse import missing_days, other_loads, repairs, scheduled
from obsflow.warehouse.ingest import Ingest, ingest_responses
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.live_backfill import backfill_live
from obsflow.warehouse.records import record_checks
from obsflow.warehouse.schema_contract import SchemaViolation, verify_curated
from obsflow.warehouse.table import generate_load_name

Options = argparse.Namespace


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or a manually maintained .csv file with a header."""
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(path)


def _load_weather_codes(spark: SparkSession, options: Options) -> DataFrame:
    if options.codes:
        return _read(spark, options.codes, schemas.WEATHER_CODES)
    return weather_codes(spark)


def _load_lookups(spark: SparkSession, options: Options) -> tuple[DataFrame, DataFrame]:
    return _read(spark, options.cities, schemas.CITIES), _load_weather_codes(
        spark, options
    )


def _read_landed_responses(spark: SparkSession, options: Options) -> DataFrame:
    if options.format == "json":
        rejects_path = f"{options.warehouse}/rejected_lines"
        return landing.read_responses(spark, options.responses, rejects_path)
    return spark.read.schema(schemas.RESPONSES).parquet(options.responses)


def _read_archive(spark: SparkSession, options: Options) -> DataFrame:
    """Read the archive responses, or return an empty DataFrame if no path was given."""
    return spark.read.schema(schemas.ARCHIVE_RESPONSES).parquet(
        *filter(None, [options.archive])
    )


def _read_or_fetch_responses(
    requests: DataFrame, cities: DataFrame, run_type: str, options: Options
) -> DataFrame:
    """Read landed responses if a path was given; otherwise fetch them from the live service."""
    if options.responses:
        return _read_landed_responses(requests.sparkSession, options)
    landing_path = f"{options.warehouse}/fetched/{generate_load_name(run_type)}"
    print(f"Landing the responses in {landing_path}")
    client = service.live_service(cities, options.endpoint)
    return service.fetch(requests, client, landing_path, run_type=run_type)


def _show_counts(title: str, df: DataFrame, column: str) -> dict[str, int]:
    """Print and return the row count for each non-null value of a low-cardinality column."""
    counts = dict(sorted(df.dropna(subset=column).groupBy(column).count().collect()))
    print(
        f"{title}: {', '.join(f'{count} {value}' for value, count in counts.items()) or 'none'}"
    )
    return counts


def _summarise_ingests(*ingests: Ingest) -> int:
    status_counts = [
        _show_counts(load.name, load.ledger_rows(), "status") for load in ingests
    ]
    return int(any("FAILED" in counts for counts in status_counts))


def import_tables(spark: SparkSession, options: Options) -> int:
    """Initialise a warehouse from existing Parquet copies of its four tables."""
    dataset = Dataset(spark, options.data)
    warehouse = Warehouse(spark, options.warehouse)
    if any(table.loads() for table in warehouse.tables().values()):
        raise FileExistsError(f"The warehouse at {options.warehouse} isn't empty")
    warehouse.import_tables(**dataset.warehouse_tables())
    return 0


def ingest(spark: SparkSession, options: Options) -> int:
    """Ingest all landed responses."""
    warehouse = Warehouse(spark, options.warehouse)
    responses = _read_landed_responses(spark, options)
    cities, codes = _load_lookups(spark, options)
    return _summarise_ingests(
        ingest_responses(warehouse, responses, cities, codes, name=options.name)
    )


def upsert(spark: SparkSession, options: Options) -> int:
    """Upsert the latest landed response for each key."""
    load = other_loads.Upsert(Warehouse(spark, options.warehouse), options.name)
    exit_code = _summarise_ingests(
        load.run(_read_landed_responses(spark, options), *_load_lookups(spark, options))
    )
    _show_counts("rows", load.outcomes, "action")
    return exit_code


def screen(spark: SparkSession, options: Options) -> int:
    """Ingest landed responses, quarantining those that would fail a quality check."""
    load = other_loads.ScreenedIngest(Warehouse(spark, options.warehouse), options.name)
    exit_code = _summarise_ingests(
        load.run(_read_landed_responses(spark, options), *_load_lookups(spark, options))
    )
    _show_counts("requests", load.outcomes, "disposition")
    return exit_code


def load_archive(spark: SparkSession, options: Options) -> int:
    """Load all days in the archive responses that are missing from the curated table."""
    load = other_loads.ArchiveIngest(Warehouse(spark, options.warehouse), options.name)
    return _summarise_ingests(
        load.run(_read_archive(spark, options), *_load_lookups(spark, options))
    )


def recover(spark: SparkSession, options: Options) -> int:
    """Backfill gaps, failed runs and pending days from landed responses, then from the archive."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    inputs = (
        _read_landed_responses(spark, options),
        _read_archive(spark, options),
        *_load_lookups(spark, options),
    )
    outcomes = missing_days.recover(warehouse, *inputs, default_source=options.source)
    _show_counts("days", outcomes, "outcome")
    return 0


def daily(spark: SparkSession, options: Options) -> int:
    """Ingest one date for all listed cities or a selected subset."""
    cities, codes = _load_lookups(spark, options)
    run_date = scheduled.resolve_date(options.date)
    requests = scheduled.build_daily_requests(
        cities, options.source, run_date, options.city
    )
    load = scheduled.run_daily(
        Warehouse(spark, options.warehouse),
        _read_or_fetch_responses(requests, cities, options.run_type, options),
        cities,
        codes,
        source=options.source,
        run_date=run_date,
        run_type=options.run_type,
        only=options.city,
    )
    return _summarise_ingests(load)


def _run_commands(commands: DataFrame, options: Options) -> int:
    spark = commands.sparkSession
    warehouse, (cities, codes) = Warehouse(spark, options.warehouse), _load_lookups(
        spark, options
    )
    if options.responses:
        responses = _read_landed_responses(spark, options)
        return _summarise_ingests(
            scheduled.run_backfills(warehouse, commands, responses, cities, codes)
        )
    client = service.live_service(cities, options.endpoint)
    result = backfill_live(warehouse, commands, client, cities, codes)
    print(f"Landed the responses in {result.landing_folder}")
    rejection_counts = _show_counts("refused", result.commands, "reason")
    return _summarise_ingests(result.ingest) or int(bool(rejection_counts))


def backfill(spark: SparkSession, options: Options) -> int:
    """Backfill a date range for one city, stopping at the first error."""
    date_range = options.start_date, options.end_date
    command = scheduled.build_backfill_command(
        spark, options.city, options.source, *date_range
    )
    return _run_commands(command, options)


def backfill_table(spark: SparkSession, options: Options) -> int:
    """Run the backfill commands listed in a table."""
    commands = _read(spark, options.commands, schemas.BACKFILLS)
    malformed_count = backfills.get_malformed_commands(commands).count()
    if malformed_count:
        print(f"Rejected {malformed_count} commands with malformed dates")
    return _run_commands(commands, options) or int(malformed_count > 0)


def stream(spark: SparkSession, options: Options) -> int:
    """Incrementally ingest the files that have landed since the last invocation."""
    warehouse = Warehouse(spark, options.warehouse)
    landing_zone = Landing(options.landing, options.max_bytes)
    return _summarise_ingests(
        *ingest_landed(warehouse, landing_zone, *_load_lookups(spark, options))
    )


def resume(spark: SparkSession, options: Options) -> int:
    """Resume an interrupted ingest."""
    responses = _read_landed_responses(spark, options) if options.responses else None
    if options.archive:
        responses = other_loads.archive_to_responses(_read_archive(spark, options))
    resumed_ingest = other_loads.resume_ingest(
        Warehouse.existing(spark, options.warehouse), responses
    )
    if resumed_ingest is None:
        print("No ingest is unfinished")
        return 0
    return _summarise_ingests(resumed_ingest)


def check(spark: SparkSession, options: Options) -> int:
    """Run the quality checks on the entire curated table and record the results."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    check_run = record_checks(warehouse, options.batch_id or str(uuid.uuid4()))
    for result in check_run.results.orderBy("check_order").collect():
        print(f"{result.status} {result.check_name} ({result.failed_count})")
    return int(bool(check_run.failing))


def repair(spark: SparkSession, options: Options) -> int:
    """Repair one type of data issue."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    codes = _load_weather_codes(spark, options)
    match options.damage:
        case "null-temperatures":
            keys = repairs.repair_null_temperatures(
                warehouse, warehouse.raw_events.read(), codes
            )
            _show_counts("keys", keys, "action")
        case "duplicates":
            keys = repairs.deduplicate(warehouse).filter("rows_removed > 0")
            print(f"keys that were repeated: {keys.count()}")
        case "failing-checks":
            _show_counts(
                "rows moved",
                repairs.quarantine_invalid_rows(warehouse),
                "failed_checks",
            )
        case "abandoned-runs":
            _show_counts("runs", repairs.close_abandoned_runs(warehouse), "status")
        case "wording":
            print(
                f"wordings replaced: {repairs.refresh_condition_descriptions(warehouse, codes).count()}"
            )
    return 0


def rebuild(spark: SparkSession, options: Options) -> int:
    """Rebuild the curated table from the raw layer in a new directory."""
    source = Warehouse.existing(spark, options.warehouse)
    target = Warehouse(spark, options.output)
    if target.observations.loads():
        raise FileExistsError(f"There already is a curated table at {options.output}")
    rebuilt_df = repairs.rebuild_curated(
        target,
        source.raw_events.read(),
        _load_weather_codes(spark, options),
        source.runs.read(),
    )
    print(f"observations: {rebuilt_df.count()}")
    return int(
        "FAIL" in _show_counts("checks", target.quality_results.read(), "status")
    )


def export(spark: SparkSession, options: Options) -> int:
    """Export the curated table and both summaries as CSV."""
    observations = Warehouse.existing(spark, options.warehouse).observations.read()
    for name, row_count in csv_export.export_tables(
        observations, options.output
    ).items():
        print(f"{options.output}/{name}: {row_count} rows")
    return 0


def report(spark: SparkSession, options: Options) -> int:
    """Show the latest runs, observations, checks and raw events, and both summaries."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    tables = (
        warehouse.runs,
        warehouse.observations,
        warehouse.quality_results,
        warehouse.raw_events,
    )
    for name, section in inspection.report(*[table.read() for table in tables]).items():
        print(f"{name}: {section.row_count} rows")
        section.rows.orderBy("position").show(options.rows, truncate=False)
    return 0


def verify_schema(spark: SparkSession, options: Options) -> int:
    """Validate the curated table's files against the declared columns, types and nullability."""
    try:
        column_report = verify_curated(Warehouse.existing(spark, options.warehouse))
    except SchemaViolation as violation:
        print(violation)
        return 1
    column_report.drop("added_null_count").orderBy("position").show(truncate=False)
    return 0


def compact(spark: SparkSession, options: Options) -> int:
    """Compact each table's loads into one and list the obsolete directories."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    warehouse.require_idle()
    monitor_logs = [
        log
        for path in options.monitor
        for log in monitors.list_monitor_logs(spark, path)
    ]
    for table in [*warehouse.tables().values(), warehouse.journal, *monitor_logs]:
        table.compact()
        for path in table.obsolete_folders():
            print(path)
    return 0


def job(spark: SparkSession, options: Options) -> int:
    """Run a predefined job on a warehouse or a directory of tables without modifying the input."""
    result = JOBS[options.job](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return 0
