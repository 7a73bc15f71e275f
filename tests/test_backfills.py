"""Test that backfills batched into one job match sequential, day-by-day execution."""

import random
from datetime import date

import pytest

from obsflow import schemas
from obsflow.operators import backfill_walks, backfills, lineage
from obsflow.plans.backfills import backfill_date_ranges, fail_fast_backfill
from obsflow.sources.service import live_service
from obsflow.warehouse.live_backfill import backfill_live
from obsflow.warehouse.scheduled import (
    build_backfill_command,
    run_backfill,
    run_backfills,
)
from tests.one_by_one import SequentialWarehouse
from tests.support import (
    ABSENT,
    NOON,
    assert_same_rows,
    body,
    cities,
    column,
    make_df,
    observation,
    observations,
    response,
    responses,
    read_table_rows,
    to_tuples,
)


def november_date(day):
    return f"2025-11-{day:02d}"


def make_backfill_command(backfill_id, start_date, end_date, source="vane"):
    date_fields = {"start_date": start_date, "end_date": end_date, "submitted_at": NOON}
    return {"backfill_id": backfill_id, "city": "Ash", "source": source, **date_fields}


def test_backfill_dates_and_outcomes_match_sequential_model(spark, data_dir):
    model = SequentialWarehouse(
        read_table_rows(data_dir, "cities"),
        read_table_rows(data_dir, "weather_observations"),
    )
    expected = model.backfill(
        read_table_rows(data_dir, "backfill_requests"),
        read_table_rows(data_dir, "api_responses"),
    )
    assert_same_rows(to_tuples(backfill_date_ranges(spark, data_dir)), expected)


def test_live_backfill_matches_sequential_model(spark, data_dir):
    model = SequentialWarehouse(
        read_table_rows(data_dir, "cities"),
        read_table_rows(data_dir, "weather_observations"),
    )
    expected = model.backfill_live(
        read_table_rows(data_dir, "backfill_requests"),
        read_table_rows(data_dir, "api_responses"),
    )
    assert_same_rows(to_tuples(fail_fast_backfill(spark, data_dir)), expected)


def test_live_backfill_makes_no_api_calls_after_error_or_refusal(
    spark, warehouse, tmp_path
):
    # Day 2 is malformed but has the same key as day 1, so it is skipped and the backfill continues.
    call_log = tmp_path / "calls.txt"
    bodies = [
        body(november_date(1)),
        body(november_date(1), rain=ABSENT),
        "<html>",
    ]

    def fake_download(url):
        with call_log.open("a") as log:
            log.write(f"{url[-10:]}\n")
        return bodies[int(url[-1]) - 1]

    date_ranges = [
        (november_date(1), november_date(5)),
        ("2025-09-30", november_date(1)),
        (november_date(5), november_date(6)),
    ]
    commands_df = make_df(
        spark,
        schemas.BACKFILLS,
        [make_backfill_command(n, *dates) for n, dates in enumerate(date_ranges)],
    )
    cities_df = cities(spark, "Ash")
    result = backfill_live(
        warehouse,
        commands_df,
        live_service(cities_df, download=fake_download),
        cities_df,
    )
    assert call_log.read_text().split() == [
        november_date(1),
        november_date(2),
        november_date(3),
    ]
    assert to_tuples(result.commands.orderBy("backfill_id")) == [
        (0, "STOPPED", 3, 1, date(2025, 11, 3), None),
        (1, "REFUSED", 0, 0, None, "PARTIAL"),
        (2, "REFUSED", 0, 0, None, "PARTIAL"),
    ]
    assert [table.read().count() for table in warehouse.tables().values()] == [
        2,
        1,
        3,
        5,
    ]


def test_malformed_response_is_skipped_only_if_key_is_already_loaded(spark, warehouse):
    # Most payload dates differ from the requested date, so a backfill affects where later ones stop.
    rng = random.Random(3)
    sources = ["a", "b", "c", "d"]
    response_rows = [
        response(
            index * 100 + day,
            body(november_date(rng.randint(1, 5)), rain=rng.choice([0.0, ABSENT])),
            day=november_date(day),
            source=source,
        )
        for index, source in enumerate(sources)
        for day in range(1, 21)
    ]
    commands = [
        make_backfill_command(
            backfill_id,
            november_date(rng.randint(1, 18)),
            november_date(20),
            rng.choice(sources),
        )
        for backfill_id in range(40)
    ]
    result = run_backfills(
        warehouse,
        make_df(spark, schemas.BACKFILLS, commands),
        responses(spark, *response_rows),
        cities(spark, "Ash"),
    )
    outcomes_df = result.outcomes.select(
        "backfill_id", "requested_date", "request_id", "outcome"
    )
    model = SequentialWarehouse([{"city": "Ash"}])
    assert_same_rows(to_tuples(outcomes_df), model.backfill(commands, response_rows))
    raw_events_df, curated_df, runs_df, check_results_df = (
        table.read() for table in warehouse.tables().values()
    )
    assert raw_events_df.count() == runs_df.count() == outcomes_df.count()
    assert lineage.find_integrity_violations(
        curated_df, runs_df, raw_events_df, check_results_df
    ).isEmpty()


def test_backfill_stops_on_error_but_not_on_failed_quality_check(spark, warehouse):
    bodies = [
        body(november_date(1), rain=-1),
        body(november_date(2)),
        "<html>",
        body(november_date(4)),
    ]
    response_rows = [
        response(day, text, day=november_date(day))
        for day, text in enumerate(bodies, start=1)
    ]
    result = run_backfill(
        warehouse,
        responses(spark, *response_rows),
        cities(spark, "Ash"),
        city="Ash",
        source="vane",
        start_date=november_date(1),
        end_date="9999-12-31",
    )
    runs_df = result.ledger_rows().orderBy("requested_date")
    assert to_tuples(
        runs_df.select("run_type", "requested_date", "status", "rows_loaded")
    ) == [
        ("backfill", november_date(1), "FAILED", 1),
        ("backfill", november_date(2), "FAILED", 1),
        ("backfill", november_date(3), "FAILED", 0),
    ]


@pytest.mark.parametrize(
    "text", ["2025-02-30", "2025-2-3", "20250203", "today", "2025-02-03\n"]
)
def test_malformed_date_is_rejected_before_execution(spark, text):
    with pytest.raises(ValueError):
        build_backfill_command(spark, "Ash", "vane", text, november_date(1))
    commands_df = make_df(
        spark, schemas.BACKFILLS, [make_backfill_command(1, text, november_date(1))]
    )
    assert backfills.get_malformed_commands(commands_df).count() == 1
    assert backfills.get_requested_days(commands_df).isEmpty()


def test_date_range_is_inclusive_and_reversed_range_is_empty(spark):
    commands = [
        make_backfill_command(1, "2024-02-28", "2024-03-01"),
        make_backfill_command(2, november_date(2), november_date(1)),
    ]
    days_df = backfills.get_requested_days(make_df(spark, schemas.BACKFILLS, commands))
    assert column(days_df, "requested_date") == [
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
    ]


def test_full_calendar_ranges_are_not_exploded_into_days(spark):
    full_range_commands = [
        make_backfill_command(backfill_id, "0001-01-01", "9999-12-31")
        for backfill_id in range(2_000)
    ]
    commands_df = make_df(spark, schemas.BACKFILLS, full_range_commands)
    cities_df = cities(spark, "Ash")
    missing_df = backfills.find_missing_ranges(
        commands_df, cities_df, observations(spark, observation())
    )
    assert sum(column(missing_df, "day_count")) == 3_652_058
    retries_df = backfill_walks.count_retry_rounds(
        commands_df, responses(spark, response(1, body())), cities_df
    )
    assert set(to_tuples(retries_df.select("rounds", "days_done", "completed"))) == {
        (1, 0, False)
    }
