"""Test that ingest matches sequential runs in all four tables and resumes after any failed write."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from obsflow.operators import lineage, loading
from obsflow.operators.quality import STANDARD_CHECKS, GroupCheck, RowCheck
from obsflow.sources.dataset import Dataset
from obsflow.warehouse.ingest import Ingest, ingest_responses
from obsflow.warehouse.layout import UnfinishedIngest, Warehouse
from obsflow.warehouse.other_loads import resume_ingest
from obsflow.warehouse.records import record_checks
from obsflow.warehouse.scheduled import run_daily
from obsflow.warehouse.table import Table
from tests.one_by_one import INVALID_JSON, SequentialWarehouse, parse_json
from tests.support import (
    ABSENT,
    body,
    cities,
    column,
    collect_dicts,
    read_distinct_responses,
    group_by_key,
    observation,
    observations,
    response,
    responses,
    read_table_rows,
    to_tuples,
)


def ingest(warehouse, *bodies, **options):
    responses_df = responses(
        warehouse.spark, *[response(n, text) for n, text in enumerate(bodies)]
    )
    return ingest_responses(
        warehouse, responses_df, cities(warehouse.spark, "Ash"), **options
    )


def collect_run_results(ingest_result):
    runs = ingest_result.ledger_rows().orderBy("request_id")
    return to_tuples(runs.select("status", "rows_loaded", "error_message"))


def row_counts(warehouse):
    return [table.read().count() for table in warehouse.tables().values()]


@pytest.mark.parametrize("starts_empty", [True, False])
@pytest.mark.usefixtures("many_partitions")
def test_all_tables_match_sequential_reference(warehouse, awkward_dir, starts_empty):
    dataset = Dataset(warehouse.spark, awkward_dir)
    existing_rows = (
        [] if starts_empty else read_table_rows(awkward_dir, "weather_observations")
    )
    if not starts_empty:
        warehouse.import_tables(
            observations=dataset.observations,
            raw_events=dataset.raw_events,
            quality_results=dataset.quality_results,
        )
    ingest_result = ingest_responses(
        warehouse, dataset.responses, dataset.cities, dataset.codes
    )
    runs = {
        run["request_id"]: run for run in collect_dicts(ingest_result.ledger_rows())
    }
    events = collect_dicts(warehouse.raw_events.read().orderBy("raw_event_id"))
    results = collect_dicts(warehouse.quality_results.read().orderBy("check_id"))
    failed_counts = group_by_key(
        (result["batch_id"], result["failed_count"]) for result in results
    )

    reference = SequentialWarehouse(
        read_table_rows(awkward_dir, "cities"), existing_rows
    )
    expected_events = []
    for row in read_distinct_responses(awkward_dir):
        run, payload = runs.pop(row["request_id"]), parse_json(row["response_text"])
        outcome = reference.run(row["city"], row["source"], row["response_text"])
        if outcome == "LOADED":
            assert run["status"] == (
                "FAILED" if any(reference.violations) else "SUCCESS"
            )
            assert (run["rows_loaded"], failed_counts[run["batch_id"]]) == (
                1,
                reference.violations,
            )
        else:
            assert (run["status"], run["rows_loaded"]) == (outcome, 0)
            assert run["batch_id"] not in failed_counts
        assert (run["error_message"] is not None) == (run["status"] == "FAILED")
        assert run["started_at"] <= run["finished_at"]
        if row["city"] in reference.cities and payload is not INVALID_JSON:
            expected_events.append(
                (
                    run["batch_id"],
                    {"payload": payload, "request_url": row["request_url"]},
                )
            )

    assert not runs
    new_events = events[0 if starts_empty else dataset.raw_events.count() :]
    assert [
        (event["batch_id"], json.loads(event["raw_payload"])) for event in new_events
    ] == expected_events
    assert len({event["raw_event_id"] for event in events}) == len(events)
    assert len({result["check_id"] for result in results}) == len(results)


def test_rerun_is_logged_without_changing_observations(warehouse):
    assert collect_run_results(ingest(warehouse, body(high=93.1))) == [
        ("SUCCESS", 1, None)
    ]
    loaded_rows = collect_dicts(warehouse.observations.read())
    assert collect_run_results(ingest(warehouse, body(high=99.0))) == [
        ("SKIPPED", 0, None)
    ]
    assert collect_dicts(warehouse.observations.read()) == loaded_rows
    assert loaded_rows[0]["weather_condition"] == "Moderate rain showers"
    assert row_counts(warehouse) == [2, 1, 2, 5]


def test_records_status_and_error_message_for_each_response_type(warehouse):
    ingest_result = ingest(
        warehouse,
        None,
        "<html>",
        '{"error": true}',
        body(low=[]),
        body(high=None),
        body(rain=ABSENT),
        body(day=None),
        body(code="n/a"),
        body(),
        body(rain=ABSENT),
    )
    assert collect_run_results(ingest_result) == [
        ("FAILED", 0, "timed out"),
        ("FAILED", 0, "The response is not JSON"),
        ("FAILED", 0, "The response has no daily data"),
        ("FAILED", 0, "The response has no value under temperature_2m_min"),
        ("SKIPPED", 0, None),
        ("FAILED", 0, "The response has no value under precipitation_sum"),
        ("FAILED", 0, "The response has no date"),
        ("FAILED", 0, "The response has no number under weather_code"),
        ("SUCCESS", 1, None),
        ("SKIPPED", 0, None),
    ]


def test_invalid_row_persists_and_fails_later_ingests_until_removed(warehouse):
    message = (
        "Quality checks failed: low_temp_below_high_temp, precipitation_not_negative"
    )
    first_result = ingest(
        warehouse, body("2025-11-01"), body("2025-11-02", high=50, low=50, rain=-0.1)
    )
    assert collect_run_results(first_result) == [
        ("SUCCESS", 1, None),
        ("FAILED", 1, message),
    ]
    assert collect_run_results(ingest(warehouse, body("2025-12-03"))) == [
        ("FAILED", 1, message)
    ]
    valid_df = warehouse.observations.read().filter("precipitation_inches > 0")
    warehouse.observations.replace(valid_df, "by-hand")
    assert collect_run_results(ingest(warehouse, body("2025-12-04"))) == [
        ("SUCCESS", 1, None)
    ]
    assert column(warehouse.quality_results.read(), "check_id") == list(range(1, 21))
    assert column(warehouse.raw_events.read(), "raw_event_id") == [1, 2, 3, 4]


def test_quality_gate_applies_custom_row_checks_and_rejects_group_checks(warehouse):
    max_temp_check = RowCheck("mild", "high_temperature_f > 90", "Too hot.")
    ingest_result = ingest(warehouse, body(), checks=[*STANDARD_CHECKS, max_temp_check])
    assert collect_run_results(ingest_result) == [
        ("FAILED", 1, "Quality checks failed: mild")
    ]
    with pytest.raises(ValueError, match="can't gate"):
        ingest(
            warehouse,
            body(),
            checks=[GroupCheck("few", ("city",), "count(*) > 9", "Many.")],
        )


@pytest.mark.parametrize(
    ("table_name", "load"),
    [
        ("raw_weather_events", "night"),
        ("weather_observations", "night"),
        ("ingest_runs", "night"),
        ("data_quality_results", "night"),
        ("ingest_runs", "night.closed"),
    ],
)
def test_ingest_resumes_after_any_write_failure(
    spark, warehouse, monkeypatch, table_name, load
):
    responses_df = responses(
        spark, response(1, body()), response(2, body()), response(3, "{")
    )
    original_write_files = Table._write_files

    def write_then_fail(table, df, folder):
        write_result = original_write_files(table, df, folder)
        if table.path.endswith(table_name) and folder.startswith(f"load-{load}-"):
            raise OSError("stopped")
        return write_result

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_write_files", write_then_fail)
        ingest_responses(warehouse, responses_df, cities(spark, "Ash"), name="night")
    batch_ids = column(warehouse.journal.read(), "batch_id", "request_id")
    assert set(column(warehouse.runs.read(), "status")) <= {"RUNNING"}
    with pytest.raises(UnfinishedIngest):
        ingest(warehouse, body())
    with pytest.raises(UnfinishedIngest):
        record_checks(warehouse, "would take the same ids")

    reopened_warehouse = Warehouse(spark, warehouse.root)
    resume_ingest(reopened_warehouse, responses_df)
    raw_events, curated, runs, results = (
        table.read() for table in reopened_warehouse.tables().values()
    )
    assert column(runs, "batch_id", "request_id") == batch_ids
    assert column(runs, "status", "request_id") == ["SUCCESS", "SKIPPED", "FAILED"]
    assert row_counts(reopened_warehouse) == [2, 1, 3, 5]
    assert lineage.find_integrity_violations(
        curated, runs, raw_events, results
    ).isEmpty()
    assert resume_ingest(reopened_warehouse) is None


def test_resume_rejects_missing_or_changed_responses(spark, warehouse):
    response_rows = [response(1, body()), response(2, "[]")]
    runs = loading.build_response_runs(
        responses(spark, *response_rows), cities(spark, "Ash")
    )
    Ingest(warehouse).begin(runs, ["request_id"])
    with pytest.raises(ValueError, match="pass the responses"):
        resume_ingest(warehouse)
    for mismatched_rows in (response_rows[:1], [response_rows[0], response(2, "{}")]):
        with pytest.raises(
            PySparkException, match="request 2 is missing or has changed"
        ):
            resume_ingest(warehouse, responses(spark, *mismatched_rows))
    resume_ingest(warehouse, responses(spark, *response_rows, response(3, body())))
    assert row_counts(warehouse) == [2, 1, 2, 5]


def test_ingest_is_idempotent_per_load_name(warehouse):
    for _ in range(2):
        assert collect_run_results(ingest(warehouse, body(), name="monday")) == [
            ("SUCCESS", 1, None)
        ]
    assert row_counts(warehouse) == [1, 1, 1, 5]


def test_daily_run_logs_missing_responses_and_unknown_cities(spark, warehouse):
    ingest_result = run_daily(
        warehouse,
        responses(spark, response(5, body(high=80.0)), response(9, body(high=90.0))),
        cities(spark, "Ash", "Birch", "Cedar"),
        source="vane",
        run_type="manual",
        only=["Ash", "Birch", "ash"],
        today=date(2025, 11, 4),
    )
    runs = ingest_result.ledger_rows().orderBy("city")
    assert to_tuples(
        runs.select("city", "run_type", "requested_date", "error_message")
    ) == [
        ("Ash", "manual", "2025-11-04", None),
        ("Birch", "manual", "2025-11-04", "No response has arrived"),
        ("ash", "manual", "2025-11-04", "Unknown city: ash"),
    ]
    assert column(warehouse.observations.read(), "high_temperature_f") == [80.0]


def test_key_lookup_prunes_partitions_to_incoming_months(spark, warehouse):
    days = ["2024-01-05", "2025-11-04", "2025-11-20", "unknown"]
    warehouse.import_tables(observations=observations(spark, *map(observation, days)))
    pruned_df = warehouse.observations_near(
        observations(spark, observation("2025-11-04"))
    )
    assert {path.split("/")[-2] for path in pruned_df.inputFiles()} == {
        "period=2025-11"
    }
    assert column(pruned_df, "observation_date") == ["2025-11-04"]
