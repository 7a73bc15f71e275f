"""Test that every load mode records full lineage, resumes after a failure and can be rebuilt."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators import lineage, quality
from obsflow.sources.lookups import weather_codes
from obsflow.warehouse import missing_days, other_loads, repairs
from obsflow.warehouse.ingest import Ingest, ingest_responses
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.schema_contract import SchemaViolation, verify_curated
from obsflow.warehouse.table import Table
from tests.support import (
    NOON,
    archive_response,
    body,
    cities,
    column,
    make_df,
    observation,
    observations,
    response,
    responses,
    to_tuples,
)

TWO_DAY_BODY = body(["2025-11-04", "2025-11-05"], [80, 81], [60, 61], [0, -1], [3, 3])
BODIES = [body(rain=-1), None, TWO_DAY_BODY, body(high=None)]
EXPECTED_STATUSES = {
    "screen": ["FAILED", "FAILED", "SUCCESS", "SKIPPED"],
    "update": ["SKIPPED", "FAILED", "SUCCESS", "SKIPPED"],
    "archive": ["FAILED", "FAILED", "FAILED", "SKIPPED"],
}


def run_with_write_failure(monkeypatch, table_name, action):
    original_write_files = Table._write_files

    def write_or_fail(table, df, folder):
        if table.path.endswith(table_name):
            raise OSError("stopped")
        return original_write_files(table, df, folder)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_write_files", write_or_fail)
        action()


def archive(spark, *bodies):
    rows = [archive_response(index, text) for index, text in enumerate(bodies)]
    return make_df(spark, schemas.ARCHIVE_RESPONSES, rows)


def assert_rebuildable(warehouse):
    raw_events, curated, runs, results = (
        table.read() for table in warehouse.tables().values()
    )
    assert lineage.find_integrity_violations(
        curated, runs, raw_events, results
    ).isEmpty()
    target = Warehouse.in_scratch(warehouse.spark)
    codes = weather_codes(warehouse.spark)
    repairs.require_same_observations(
        curated, repairs.rebuild_curated(target, raw_events, codes, runs)
    )


@pytest.mark.parametrize(
    "mode, table_name",
    [
        ("screen", "quarantined_observations"),
        ("screen", "weather_observations"),
        ("update", "weather_observations"),
        ("update", "ingest_runs"),
        ("archive", "raw_weather_events"),
        ("archive", "data_quality_results"),
    ],
)
def test_interrupted_load_resumes_in_original_mode(
    spark, warehouse, monkeypatch, mode, table_name
):
    input_df = responses_df = responses(
        spark, *[response(n, text) for n, text in enumerate(BODIES)]
    )
    if mode == "archive":
        input_df = archive(spark, *BODIES)
        responses_df = other_loads.archive_to_responses(input_df)
    ingest = other_loads.INGEST_CLASSES_BY_MODE[mode](warehouse)
    lookups = cities(spark, "Ash"), weather_codes(spark)
    run_with_write_failure(
        monkeypatch, table_name, lambda: ingest.run(input_df, *lookups)
    )
    runs = (
        other_loads.resume_ingest(warehouse, responses_df)
        .ledger_rows()
        .orderBy("request_id")
    )
    assert to_tuples(runs.select("load_mode", "status")) == [
        (mode, status) for status in EXPECTED_STATUSES[mode]
    ]
    assert column(warehouse.raw_events.read(), "request_id") == [0, 2, 3]
    assert other_loads.quarantine_table(warehouse).read().count() == (mode == "screen")
    assert_rebuildable(warehouse)


def test_upsert_clears_quality_violations_of_replaced_rows(spark, warehouse):
    existing_rows = [
        observation(rain=-1.0),
        observation(),
        observation("2024-01-01", high=None),
    ]
    warehouse.import_tables(observations=observations(spark, *existing_rows))
    responses_df = responses(spark, response(1, body()))
    upsert_result = other_loads.Upsert(warehouse).run(
        responses_df, cities(spark, "Ash"), None
    )
    expected_counts = quality.violation_counts(warehouse.observations.read())
    assert column(warehouse.quality_results.read(), "failed_count", "check_id") == [
        *expected_counts.values()
    ]
    message = "Quality checks failed: high_temperature_not_null"
    assert column(upsert_result.ledger_rows(), "error_message") == [message]


def test_table_comparison_detects_extra_duplicate_row(spark):
    with pytest.raises(RuntimeError, match="differs"):
        single_df = observations(spark, observation())
        duplicated_df = observations(spark, *[observation()] * 2)
        repairs.require_same_observations(single_df, duplicated_df)


def test_recovery_skips_unavailable_days_and_retries_them_on_next_run(spark, warehouse):
    def make_responses(*days):
        dates = {day: f"2025-11-0{day}" for day in days}
        return responses(
            spark, *[response(n, body(date), day=date) for n, date in dates.items()]
        )

    def run_recovery(responses_df):
        inputs = (
            responses_df,
            archive(spark, TWO_DAY_BODY),
            cities(spark, "Ash"),
            weather_codes(spark),
        )
        outcomes_df = missing_days.recover(warehouse, *inputs, default_source="vane")
        return to_tuples(
            outcomes_df.orderBy("observation_date").select("outcome", "answer_id")
        )

    ingest_responses(warehouse, make_responses(1, 6), cities(spark, "Ash"))
    assert run_recovery(make_responses(3, 5)) == [
        ("PENDING", None),
        ("LIVE", 3),
        ("ARCHIVE", 0),
        ("LIVE", 5),
    ]
    commands = missing_days.commands_table(warehouse).read()
    assert to_tuples(commands.select("start_date", "end_date")) == [
        ("2025-11-02", "2025-11-05")
    ]
    assert column(missing_days.pending_table(warehouse).read(), "observation_date") == [
        "2025-11-02"
    ]
    assert run_recovery(make_responses(2, 3)) == [("LIVE", 2)]
    assert missing_days.pending_table(warehouse).read().isEmpty()
    assert warehouse.observations.read().count() == 6
    assert_rebuildable(warehouse)


def test_invalid_rows_are_quarantined_exactly_once_after_failure(
    spark, warehouse, monkeypatch
):
    existing_rows = [
        observation(),
        observation(),
        observation(high=None),
        observation("2024-01-01"),
    ]
    warehouse.import_tables(observations=observations(spark, *existing_rows))
    unaffected_files = warehouse.observations.read(["2024-01"]).inputFiles()
    run_with_write_failure(
        monkeypatch,
        "weather_observations",
        lambda: repairs.quarantine_invalid_rows(warehouse),
    )
    failed_checks = column(repairs.quarantine_invalid_rows(warehouse), "failed_checks")
    assert failed_checks == ["high_temperature_not_null", "no_duplicate_observations"]
    assert repairs.quarantine_invalid_rows(warehouse).isEmpty()
    assert other_loads.quarantine_table(warehouse).read().count() == 2
    assert column(warehouse.observations.read(), "observation_date") == [
        "2024-01-01",
        "2025-11-04",
    ]
    assert warehouse.observations.read(["2024-01"]).inputFiles() == unaffected_files


@pytest.mark.parametrize(
    "name, value",
    [
        ("weather_code", "CAST(weather_code AS int)"),
        ("batch_id", "CAST(NULL AS string)"),
    ],
)
def test_schema_violation_reports_column_name(spark, warehouse, name, value):
    df = observations(spark, observation())
    warehouse.import_tables(observations=df)
    assert verify_curated(warehouse).count() == 10
    warehouse.import_tables(observations=df.withColumn(name, F.expr(value)))
    with pytest.raises(SchemaViolation, match=name):
        verify_curated(warehouse)


def make_unfinished_runs_df(spark, **ages):
    rows = [
        {"batch_id": k, "status": "RUNNING", "started_at": NOON - age}
        for k, age in ages.items()
    ]
    return make_df(spark, schemas.RUNS, rows)


def test_latest_abandoned_run_is_closed_after_grace_period(spark, warehouse):
    ages = {"old": timedelta(hours=1), "last": timedelta(minutes=59)}
    warehouse.import_tables(runs=make_unfinished_runs_df(spark, **ages))
    closed_runs = repairs.close_abandoned_runs(warehouse, as_of=NOON)
    assert to_tuples(closed_runs.select("batch_id", "status", "error_message")) == [
        ("old", "FAILED", "Abandoned before loading")
    ]
    assert column(repairs.close_abandoned_runs(warehouse), "batch_id") == ["last"]


def test_merge_run_updates_does_not_rewrite_other_partitions(spark, warehouse):
    warehouse.import_tables(
        runs=make_unfinished_runs_df(spark, july=timedelta(100), november=timedelta(0))
    )
    july_files = warehouse.runs.read(["2025-07"]).inputFiles()
    update = {"update_id": 1, "batch_id": "november", "status": "SUCCESS"}
    merged_df = repairs.merge_run_updates(
        warehouse, make_df(spark, schemas.RUN_UPDATES, [update])
    )
    assert column(merged_df, "status", "batch_id") == ["RUNNING", "SUCCESS"]
    assert warehouse.runs.read(["2025-07"]).inputFiles() == july_files != []


def test_outcomes_are_computed_once_and_ids_follow_request_order(
    spark, warehouse, many_partitions
):
    evaluation_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_evaluation(outcome):
        evaluation_count.add(1)
        return outcome

    class CountingIngest(Ingest):
        def _decide(self, runs, run_order):
            return (
                super()
                ._decide(runs, run_order)
                .withColumn("outcome", count_evaluation("outcome"))
            )

    ids = [-5, *range(1, 60), *range(2**62, 2**62 + 40)]
    responses_df = responses(
        spark, *[response(request_id, body()) for request_id in ids]
    )
    ingest = CountingIngest(warehouse).run(responses_df, cities(spark, "Ash"), None)
    assert (
        evaluation_count.value == len(ids)
        and len(set(column(ingest.outcomes, "slice"))) > 1
    )
    events = warehouse.raw_events.read().select("raw_event_id", "request_id")
    assert sorted(to_tuples(events)) == list(enumerate(ids, start=1))
