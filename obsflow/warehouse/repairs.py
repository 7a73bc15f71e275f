"""Repair invalid or inconsistent warehouse data.

Each repair writes a new load without modifying existing files, so an interruption loses no data.
Repairs that affect few rows rewrite only the affected month partitions.
"""

from contextlib import ExitStack
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions.dates import now
from obsflow.operators import ledger, loading, quality
from obsflow.operators.backfills import SERIES_KEY
from obsflow.operators.days import has_temperatures
from obsflow.operators.partitioning import join_lookup, union_by_name
from obsflow.operators.replay import replay_raw_events
from obsflow.schemas import HIGH, KEY, LOW, MEASURES, PRECIPITATION, READING_COLUMNS
from obsflow.scratch import materialize, materialized
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.other_loads import quarantine_table
from obsflow.warehouse.records import record_checks
from obsflow.warehouse.table import generate_load_name

# Sorting a key's duplicates by these columns (ascending, nulls last) identifies its first write.
_FIRST_WRITE_SORT_COLUMNS = [
    "updated_at",
    "batch_id",
    HIGH,
    LOW,
    PRECIPITATION,
    "weather_code",
    "weather_condition",
]


def _first_write_sort_key() -> Column:
    return F.struct(
        *[expr for name in _FIRST_WRITE_SORT_COLUMNS for expr in (F.isnull(name), name)]
    )


def rebuild_curated(
    warehouse: Warehouse,
    raw_events: DataFrame,
    codes: DataFrame,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the curated table from ``raw_events`` and record its quality results.

    Without the ledger's ``runs``, every event is treated as a default-mode ingest. Returns the
    rebuilt rows with their source ``raw_event_id``.
    """
    warehouse.require_idle()
    name = generate_load_name("rebuild")
    table = warehouse.observations.with_columns("raw_event_id bigint")
    rows = (
        loading.get_first_loadable_raw_events(raw_events)
        if runs is None
        else replay_raw_events(raw_events, runs)
    )
    table.replace(
        loading.with_weather_condition(rows, codes).withColumn("updated_at", now()),
        name,
    )
    record_checks(warehouse, batch_id=name)
    return table.read().select(*READING_COLUMNS, "batch_id", "raw_event_id")


def require_same_observations(loaded: DataFrame, rebuilt: DataFrame) -> None:
    """Raise if two curated tables differ in keys, values, conditions or batch ids."""
    combined = union_by_name(
        loaded.withColumn("side", F.lit(1)), rebuilt.withColumn("side", F.lit(-1))
    )
    count_diffs = combined.groupBy(*READING_COLUMNS, "batch_id").agg(
        F.sum("side").alias("surplus")
    )
    if mismatch := count_diffs.filter(F.col("surplus") != 0).first():
        raise RuntimeError(
            f"The rebuilt table differs from the loaded one, as in {mismatch}"
        )


def deduplicate(
    warehouse: Warehouse, observations: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the curated table, keeping the first row written for each key.

    Uses ``observations`` as input if given. Returns the written rows with ``rows_removed`` per key.
    """
    warehouse.require_idle()
    rows = warehouse.observations.read() if observations is None else observations
    value_struct = F.struct(*[name for name in rows.columns if name not in KEY])
    deduped = rows.groupBy(*KEY).agg(
        F.min_by(value_struct, _first_write_sort_key()).alias("first"),
        (F.count("*") - 1).alias("rows_removed"),
    )
    table = warehouse.observations.with_columns("rows_removed bigint")
    table.replace(
        deduped.select(*KEY, "first.*", "rows_removed"),
        generate_load_name("deduplicate"),
    )
    written = table.read()
    quality.assert_checks_pass(written, [quality.UNIQUE_KEYS])
    return written.select(*schemas.column_names(schemas.OBSERVATIONS), "rows_removed")


def repair_null_temperatures(
    warehouse: Warehouse, raw_events: DataFrame, codes: DataFrame
) -> DataFrame:
    """Remove rows with a null temperature and reload their keys from raw events where possible.

    Returns one row per affected key, with the ``action`` taken and any reloaded values.
    """
    warehouse.require_idle()
    table = warehouse.observations
    action = (
        F.when(F.col("already_stored"), "kept_other")
        .when(F.isnotnull("raw_event_id"), "reloaded")
        .otherwise("removed")
    )
    invalid_df = table.read().filter(~has_temperatures())
    invalid_df = invalid_df.groupBy(*KEY).agg(F.count("*").alias("rows_removed"))
    with materialized(invalid_df, "damaged") as invalid_df:
        periods = table.periods_of(invalid_df)
        valid_df = table.read(periods).filter(has_temperatures())
        events = join_lookup(
            raw_events,
            invalid_df.select(*SERIES_KEY).distinct(),
            SERIES_KEY,
            "left_semi",
        )
        reloadable = loading.get_first_loadable_raw_events(events).withColumn(
            "already_stored", F.lit(False)
        )
        repairs = loading.with_stored_flag(invalid_df, valid_df)
        repairs = repairs.join(reloadable, [*KEY, "already_stored"], "left")
        repairs = materialize(repairs.withColumn("action", action), "repairs")
    reloaded = loading.with_weather_condition(
        repairs.filter(F.col("action") == "reloaded"), codes
    )
    reloaded = reloaded.select(*READING_COLUMNS, "batch_id", now().alias("updated_at"))
    table.replace(
        union_by_name(valid_df, reloaded), generate_load_name("repair"), periods
    )
    quality.assert_checks_pass(
        table.read(), [quality.HIGH_NOT_NULL, quality.LOW_NOT_NULL]
    )
    return repairs.select(*KEY, "rows_removed", "action", "raw_event_id", *MEASURES)


def quarantine_invalid_rows(warehouse: Warehouse) -> DataFrame:
    """Quarantine every row that fails a standard check, so later runs can pass.

    The remaining rows are deduplicated, keeping the first write per key. Returns the quarantined
    rows as written, with their ``failed_checks``. The load name is derived from the table's initial
    state, so retrying after an interruption between the two writes is idempotent.
    """
    warehouse.require_idle()
    table = warehouse.observations
    quarantine = quarantine_table(warehouse)
    name = f"restore-{len(table.loads())}"
    violations = quality.failed_check_names(quality.ROW_CHECKS)
    needs_repair = (F.count("*") > 1) | (F.count(violations) > 0)
    keys = (
        table.read()
        .groupBy(*KEY)
        .agg(needs_repair.alias("suspect"))
        .filter("suspect")
        .select(*KEY)
    )
    with ExitStack() as stack:
        keys = stack.enter_context(materialized(keys, "suspect-keys"))
        periods = table.periods_of(keys)
        existing = table.read(periods)
        # Exact duplicates can only be distinguished by a unique row id.
        helper_columns = {
            "number": F.monotonically_increasing_id(),
            "failed_checks": violations,
        }
        rows = join_lookup(existing, keys, KEY, "left_semi").withColumns(helper_columns)
        rows = stack.enter_context(materialized(rows, "suspect-rows"))
        is_valid = F.isnull("failed_checks")
        first_row_id = F.min_by(
            "number", F.struct(_first_write_sort_key(), "number")
        ).alias("first")
        duplicate_violation = F.when(
            F.col("number") != F.col("first"), quality.UNIQUE_KEYS.name
        )
        rows = join_lookup(
            rows, rows.filter(is_valid).groupBy(*KEY).agg(first_row_id), KEY
        )
        rows = rows.withColumn(
            "failed_checks", F.coalesce("failed_checks", duplicate_violation)
        )
        quarantine.append(rows.filter(~is_valid), name)
        unchanged = join_lookup(existing, keys, KEY, "left_anti")
        table.replace(union_by_name(unchanged, rows.filter(is_valid)), name, periods)
    if failed_checks := record_checks(warehouse, batch_id=name).failing:
        raise quality.QualityCheckError(
            quality.GATE_FAILURE_PREFIX + ", ".join(failed_checks)
        )
    return quarantine.read_load(name).drop("request_id")


def merge_run_updates(
    warehouse: Warehouse, updates: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Merge completion updates into the ledger, or ``runs`` if given, and return the new ledger.

    When updating the ledger, only the month partitions in which those runs started are rewritten.
    """
    warehouse.require_idle()
    table = warehouse.runs.with_columns("applied_update_id bigint")
    periods = None
    if runs is None:
        batch_ids = updates.select("batch_id").distinct()
        periods = table.periods_of(
            warehouse.runs.read().join(batch_ids, "batch_id", "left_semi")
        )
        runs = warehouse.runs.read(periods)
    table.replace(
        ledger.apply_updates(runs, updates), generate_load_name("reports"), periods
    )
    return table.read().select(*schemas.column_names(schemas.RUNS), "applied_update_id")


def close_abandoned_runs(
    warehouse: Warehouse,
    timeout: timedelta = timedelta(hours=1),
    as_of: datetime | None = None,
) -> DataFrame:
    """Finalize runs that have been RUNNING for at least ``timeout`` at ``as_of`` (default: now).

    Returns these runs as written; see ``ledger.infer_final_states``. Their end time stays unknown.
    """
    warehouse.require_idle()
    name = generate_load_name("abandoned")
    cutoff = (as_of or datetime.now(UTC)) - timeout
    is_abandoned = (F.col("status") == "RUNNING") & (
        F.col("started_at") <= F.lit(cutoff)
    )
    periods = warehouse.runs.periods_of(warehouse.runs.read().filter(is_abandoned))
    runs = warehouse.runs.read(periods)
    table = warehouse.runs.with_columns("was_abandoned boolean")
    with materialized(runs.filter(is_abandoned), "abandoned") as abandoned_runs:
        run_outputs = warehouse.observations.read(), warehouse.quality_results.read()
        closed = abandoned_runs.drop("status", "rows_loaded", "error_message")
        closed = closed.join(
            ledger.infer_final_states(abandoned_runs, *run_outputs), "batch_id"
        )
        closed = closed.withColumn("was_abandoned", F.lit(True))
        table.replace(union_by_name(runs.filter(~is_abandoned), closed), name, periods)
    return (
        table.read_load(name)
        .filter("was_abandoned")
        .select(*schemas.column_names(schemas.RUNS))
    )


def refresh_condition_descriptions(warehouse: Warehouse, codes: DataFrame) -> DataFrame:
    """Update every observation with a known weather code to that code's current description.

    Returns the number of changed rows per code and previous description.
    """
    warehouse.require_idle()
    table = warehouse.observations
    is_stale = F.isnotnull("description") & ~F.equal_null(
        "weather_condition", "description"
    )
    changes = (
        join_lookup(table.read(), codes, ["weather_code"], "inner")
        .filter(is_stale)
        .groupBy(
            table.period.alias("period"),
            "weather_code",
            "weather_condition",
            "description",
        )
        .count()
    )
    changes = materialize(changes, "wordings")
    periods = [row.period for row in changes.select("period").distinct().collect()]
    rows = join_lookup(table.read(periods), codes, ["weather_code"])
    description = F.coalesce("description", "weather_condition")
    table.replace(
        rows.withColumn("weather_condition", description),
        generate_load_name("reword"),
        periods,
    )
    return changes.groupBy(
        "weather_code",
        F.col("weather_condition").alias("old_condition"),
        F.col("description").alias("new_condition"),
    ).agg(F.sum("count").alias("rows_changed"))
