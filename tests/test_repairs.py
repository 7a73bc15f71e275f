"""Tests for warehouse table contents after repairs and other loads."""

import pytest

from obsflow import schemas
from obsflow.operators import loading, quality, views
from obsflow.operators.days import has_temperatures
from obsflow.schemas import KEY, MEASURES, READING_COLUMNS
from obsflow.sources.dataset import Dataset
from obsflow.warehouse import derived, other_loads, repairs
from obsflow.warehouse.ingest import ingest_responses
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.records import record_checks
from tests.support import assert_same_rows, column, observation, observations, to_tuples


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture
def filled(warehouse, data):
    warehouse.import_tables(observations=data.observations)
    return warehouse


def read_curated(warehouse):
    return warehouse.observations.read().select(
        *schemas.column_names(schemas.OBSERVATIONS)
    )


def get_added_rows(warehouse, baseline_df):
    """Assert that all of ``baseline_df`` is still present and return the other curated rows."""
    assert baseline_df.exceptAll(read_curated(warehouse)).count() == 0
    return read_curated(warehouse).exceptAll(baseline_df)


def assert_traceable(warehouse, df):
    """Assert that ledger row counts match ``df`` and each run that loaded rows has a raw event."""
    loaded_runs_df = (
        warehouse.runs.read()
        .filter("rows_loaded > 0")
        .select("batch_id", "rows_loaded")
    )
    assert_same_rows(
        to_tuples(df.groupBy("batch_id").count()), to_tuples(loaded_runs_df)
    )
    assert (
        loaded_runs_df.join(warehouse.raw_events.read(), "batch_id").count()
        == loaded_runs_df.count()
        > 0
    )


def test_rebuild_from_raw_layer_matches_ingested_rows(spark, warehouse, awkward_dir):
    data = Dataset(spark, awkward_dir)
    for predicate in ("request_id < 0", "request_id >= 0"):
        ingest_responses(
            warehouse, data.responses.filter(predicate), data.cities, data.codes
        )
    rebuilt_df = repairs.rebuild_curated(
        Warehouse.in_scratch(spark), warehouse.raw_events.read(), data.codes
    )
    loaded_rows = to_tuples(
        read_curated(warehouse).select(*READING_COLUMNS, "batch_id")
    )
    assert loaded_rows
    assert_same_rows(to_tuples(rebuilt_df.drop("raw_event_id")), loaded_rows)


def test_null_repair_preserves_valid_rows_and_is_idempotent(filled, data):
    repairs_df = repairs.repair_null_temperatures(filled, data.raw_events, data.codes)
    added_df = get_added_rows(filled, data.observations.filter(has_temperatures()))
    reloaded_df = repairs_df.join(
        data.raw_events.select("raw_event_id", "batch_id"), "raw_event_id"
    )
    compare_columns = [*KEY, *MEASURES, "batch_id"]
    assert_same_rows(
        to_tuples(added_df.select(*compare_columns)),
        to_tuples(reloaded_df.select(*compare_columns)),
    )
    assert reloaded_df.count() > 0 and None not in column(added_df, "weather_condition")
    assert repairs.repair_null_temperatures(
        filled, data.raw_events, data.codes
    ).isEmpty()


def test_deduplicate_is_idempotent(filled, data):
    removed_counts = column(repairs.deduplicate(filled), "rows_removed")
    assert (
        sum(removed_counts) > 0
        and sum(removed_counts) + len(removed_counts) == data.observations.count()
    )
    assert set(column(repairs.deduplicate(filled), "rows_removed")) == {0}


def test_upsert_records_lineage_and_rerun_preserves_values(filled, data):
    other_loads.Upsert(filled).run(data.responses, data.cities, data.codes)
    first_run_df = read_curated(filled)
    assert_traceable(filled, first_run_df.exceptAll(data.observations))
    other_loads.Upsert(filled).run(data.responses, data.cities, data.codes)
    assert_same_rows(
        to_tuples(read_curated(filled).select(*READING_COLUMNS)),
        to_tuples(first_run_df.select(*READING_COLUMNS)),
    )


def test_quarantine_prevents_new_quality_violations(filled, data):
    screened_ingest = other_loads.ScreenedIngest(filled)
    outcomes_df = screened_ingest.run(data.responses, data.cities, data.codes).outcomes
    assert quality.violation_counts(read_curated(filled)) == quality.violation_counts(
        data.observations
    )
    quarantined_ids = column(other_loads.quarantine_table(filled).read(), "request_id")
    assert (
        quarantined_ids
        == column(outcomes_df.filter("disposition = 'QUARANTINED'"), "request_id")
        != []
    )
    added_df = get_added_rows(filled, data.observations)
    assert added_df.count() == outcomes_df.filter("disposition = 'PUBLISHED'").count()
    assert_traceable(filled, added_df)


def test_archive_backfill_is_append_only_and_idempotent(filled, data):
    inputs = data.responses, data.archive, data.cities, data.codes
    backfilled_df = other_loads.fill_from_archive(filled, *inputs).filter(
        "status = 'FILLED'"
    )
    added_df = get_added_rows(filled, data.observations)
    assert_same_rows(
        to_tuples(added_df.select(*KEY, *MEASURES)),
        to_tuples(backfilled_df.select(*KEY, *MEASURES)),
    )
    assert_traceable(filled, added_df)
    assert set(column(other_loads.fill_from_archive(filled, *inputs), "status")) == {
        "UNAVAILABLE"
    }


def test_description_refresh_updates_only_conditions_and_is_idempotent(filled, data):
    changed_count = sum(
        column(
            repairs.refresh_condition_descriptions(filled, data.codes), "rows_changed"
        )
    )
    assert (
        read_curated(filled).exceptAll(data.observations).count() == changed_count > 0
    )
    before_df = data.observations.drop("weather_condition")
    assert_same_rows(
        to_tuples(read_curated(filled).drop("weather_condition")), to_tuples(before_df)
    )
    assert repairs.refresh_condition_descriptions(filled, data.codes).isEmpty()


def test_ledger_repairs_preserve_all_runs_and_are_idempotent(filled, data):
    filled.import_tables(runs=data.runs, quality_results=data.quality_results)
    merged_rows = to_tuples(repairs.merge_run_updates(filled, data.run_updates))
    assert_same_rows(
        to_tuples(repairs.merge_run_updates(filled, data.run_updates)), merged_rows
    )
    assert repairs.close_abandoned_runs(filled).count() > 0
    assert repairs.close_abandoned_runs(filled).isEmpty()
    assert column(filled.runs.read(), "batch_id") == column(data.runs, "batch_id")


def test_incremental_summary_refresh_matches_full_recompute(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    summary = derived.monthly_summary_table(spark, str(tmp_path))
    derived.store_monthly_summary(summary, data.observations)
    added_df = loading.get_new_observations(
        data.responses, data.cities, data.observations
    )
    derived.refresh_monthly_summary(summary, data.observations, added_df)
    combined_df = data.observations.unionByName(added_df, allowMissingColumns=True)
    assert_same_rows(
        to_tuples(summary.read()), to_tuples(views.monthly_summary(combined_df))
    )


def test_record_checks_assigns_new_ids_and_lists_failures_in_order(spark, warehouse):
    df = observations(
        spark, observation(rain=-1.0), observation(high=None), observation()
    )
    expected_failures = [
        "high_temperature_not_null",
        "precipitation_not_negative",
        "no_duplicate_observations",
    ]
    for batch_id in ("first", "second"):
        assert (
            record_checks(warehouse, batch_id, observations=df).failing
            == expected_failures
        )
    results_df = warehouse.quality_results.read()
    assert column(results_df, "check_id") == list(range(1, 11))
    assert column(results_df, "failed_count", "check_id") == [1, 0, 0, 1, 1] * 2
    with pytest.raises(quality.QualityCheckError, match="no_duplicate_observations"):
        quality.assert_checks_pass(df, [quality.UNIQUE_KEYS])
