"""Test jobs on small datasets against hand-computed results covering ties, nulls and boundaries."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from obsflow.operators.quality import STANDARD_CHECKS
from obsflow.plans.catalog import JOBS
from tests.awkward import SCHEMAS, write_dataset
from tests.support import (
    ABSENT,
    NOON,
    archive_response,
    assert_same_rows,
    body,
    observation,
    response,
    to_tuples,
)

ASH_CITY = {
    "city": "Ash",
    "latitude": 12.0,
    "longitude": -0.00005,
    "timezone": "Etc/GMT+1 é",
}
LOOKUP_TABLES = {
    "cities": [ASH_CITY],
    "weather_codes": [{"weather_code": 3, "description": "Overcast"}],
}
OBSERVATION_KEY = ("Ash", "vane", "2025-11-04")


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    rows: list[tuple]


def example(*expected_rows, **tables):
    return Example(
        {**dict.fromkeys(SCHEMAS, []), **LOOKUP_TABLES, **tables}, list(expected_rows)
    )


def hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


def november_date(day):
    return date(2025, 11, day)


def observation_on(day, **overrides):
    return observation(str(november_date(day)), **overrides)


def run(batch_id, status="SUCCESS", hours=0, rows_loaded=1, day="2025-11-04"):
    request = {
        "run_type": "daily",
        "city": "Ash",
        "requested_date": day,
        "started_at": hours_after_noon(hours),
    }
    return {
        "batch_id": batch_id,
        "status": status,
        "rows_loaded": rows_loaded,
        **request,
    }


def result(check_id, batch_id, status, check_name="z", hours=0, count=None):
    check = {"check_name": check_name, "status": status, "failed_count": count}
    checked_at = None if hours is None else hours_after_noon(hours)
    return {
        "check_id": check_id,
        "batch_id": batch_id,
        "checked_at": checked_at,
        **check,
    }


def make_raw_event(raw_event_id, batch_id, response_body=body(), hours=0):
    request = dict(zip(["city", "source", "requested_date"], OBSERVATION_KEY))
    payload = {
        "raw_payload": f'{{"payload": {response_body}}}',
        "ingestion_timestamp": hours_after_noon(hours),
    }
    return {"raw_event_id": raw_event_id, "batch_id": batch_id, **request, **payload}


def make_backfill_command(backfill_id, start_date, end_date, city="Ash"):
    dates = {"start_date": start_date, "end_date": end_date, "submitted_at": NOON}
    return {"backfill_id": backfill_id, "city": city, "source": "vane", **dates}


def make_landed_responses(*response_bodies):
    """Build responses one hour apart, duplicating the first to simulate redelivery."""
    rows = [
        response(index, response_body, requested_at=hours_after_noon(index))
        for index, response_body in enumerate(response_bodies)
    ]
    return rows[:1] + rows


CLIMATE_EXAMPLES = {
    "rolling_temperature": example(
        ("Ash", november_date(1), 55.0, 55.0, 1, 55.0, 1),
        ("Ash", november_date(7), 65.0, 60.0, 2, 60.0, 2),
        ("Ash", november_date(8), 60.0, 62.5, 2, 60.0, 3),
        weather_observations=[
            observation_on(1),
            observation_on(1, low=30.0),
            observation_on(7, high=80.0),
            observation_on(8),
            observation_on(9, low=None),
        ],
    ),
    "monthly_anomalies": example(
        ("Ash", "2024-11", 50.0, 1, 60.0, -10.0),
        ("Ash", "2025-11", 60.0, 1, 50.0, 10.0),
        ("Ash", "2025-12", 60.0, 0, None, None),
        weather_observations=[
            observation_on(1),
            observation("2024-11-30", low=30.0),
            observation("2024-11-31", low=0.0),
            observation("2025-12-01"),
        ],
    ),
    "record_breaking_days": example(
        ("Ash", november_date(3), "high", 71.0, 70.0, november_date(1)),
        ("Ash", november_date(3), "low", 49.0, 50.0, november_date(2)),
        weather_observations=[
            observation_on(1, low=None),
            observation_on(2),
            observation_on(3, high=71.0),
            observation_on(3, low=49.0),
            observation_on(4, high=71.0),
        ],
    ),
    "dry_spells": example(
        ("Ash", november_date(1), november_date(7), 7, 90.0),
        weather_observations=[
            *[
                observation_on(day, rain=None if day == 15 else 0.0)
                for day in range(1, 22)
            ],
            observation_on(3, high=90.0, rain=-1.0),
            observation_on(8, rain=0.001),
        ],
    ),
    "monthly_condition_mix": example(
        ("Ash", "2025-11", 7, "Unknown weather code: 7", 1, 0.5, True),
        ("Ash", "2025-11", None, "Unknown weather code: None", 1, 0.5, False),
        ("Ash", None, 3, "Overcast", 1, 1.0, True),
        weather_observations=[
            observation_on(1, weather_code=None),
            observation_on(2, weather_code=7),
            observation("unknown"),
        ],
    ),
    "city_freshness": example(
        ("Ash", date(2025, 10, 2), 29, 1, "BEHIND"),
        ("Elm", None, None, 0, "NO_DATA"),
        cities=[ASH_CITY, {**ASH_CITY, "city": "Elm"}],
        weather_observations=[
            *map(observation, ["2025-10-01", "2025-10-02", "2025-10-02", "2025-11-01"]),
            observation("2025-10-31", high=None),
        ],
    ),
    "source_disagreement": example(
        ("Ash", "2025-11-01", 2, 0.0, 5.0, "b", "vane"),
        weather_observations=[
            observation_on(1),
            observation_on(1, source="b", low=55.0),
            observation_on(1, source="a", low=None),
            observation_on(2),
            observation_on(2),
        ],
    ),
}

CHECK_EXAMPLES = {
    "quality_gate_verdicts": example(
        ("mended", 1, 0, "SUCCESS", None),
        (
            "broken",
            3,
            2,
            "FAILED",
            "Quality checks failed: no_duplicate_observations, a",
        ),
        data_quality_results=[
            result(1, "mended", "FAIL"),
            result(2, "mended", "PASS", count=9),
            result(3, "broken", "FAIL", "a"),
            result(4, "broken", "FAIL", "no_duplicate_observations"),
            result(5, "broken", "fail"),
        ],
    ),
    "quality_failure_episodes": example(
        (
            5,
            "z",
            "a",
            hours_after_noon(0),
            hours_after_noon(2),
            hours_after_noon(2),
            2,
            4,
        ),
        (3, "z", "d", hours_after_noon(2), hours_after_noon(2), None, 1, None),
        data_quality_results=[
            result(5, "a", "FAIL", count=4),
            result(4, "untimed", "PASS", hours=None),
            result(1, "b", "FAIL", hours=2),
            result(2, "c", "PASS", hours=2),
            result(3, "d", "FAIL", hours=2),
        ],
    ),
    "custom_quality_checks": example(
        ("temperature_in_range", 1, 1, "FAIL"),
        ("observation_date_is_real", 1, 1, "FAIL"),
        ("weather_code_is_listed", 0, 0, "PASS"),
        ("city_is_listed", 2, 1, "FAIL"),
        ("one_city_per_batch", 1, 2, "FAIL"),
        weather_observations=[
            observation_on(1, high=135.0, low=-80.0),
            observation("2025-02-29", high=135.1, low=-80.1),
            *[observation_on(2, city="ash", high=None, weather_code=None)] * 2,
        ],
    ),
    "ledger_gate_conflicts": example(
        ("a", "succeeded_despite_failures", "SUCCESS", 1, 1),
        ("b", "failed_despite_passing", "FAILED", 5, 0),
        ("d", "checked_though_skipped", "SKIPPED", 1, 0),
        ingest_runs=[
            run("a"),
            run("b", "FAILED"),
            run("c", "FAILED"),
            run("d", "SKIPPED"),
            run("e"),
        ],
        data_quality_results=[
            *[
                result(check_id, "b", "PASS", check.name)
                for check_id, check in enumerate(STANDARD_CHECKS)
            ],
            result(7, "a", "FAIL"),
            result(8, "c", "PASS"),
            result(9, "d", "PASS"),
        ],
    ),
    "incident_blast_radius": example(
        ("Ash", "2025-11", 4, 3, 2, 2),
        weather_observations=[
            observation_on(1),
            observation_on(2, low=None),
            *[observation_on(3, high=None, batch_id="sent")] * 2,
        ],
        raw_weather_events=[
            make_raw_event(1, "sent", body(high=None)),
            make_raw_event(2, "sent", body(low=None)),
            make_raw_event(3, "stored", body(low=[], rain=None)),
        ],
    ),
    "observation_lineage": example(
        (*OBSERVATION_KEY, "stored", "daily", "SUCCESS", NOON, 4, 2, 1),
        (*OBSERVATION_KEY, "lost", None, None, None, None, 0, 0),
        weather_observations=[observation(), observation(batch_id="lost")],
        ingest_runs=[run("stored")],
        raw_weather_events=[make_raw_event(9, "stored"), make_raw_event(4, "stored")],
        data_quality_results=[result(1, "stored", "FAIL"), result(2, "stored", "PASS")],
    ),
    "raw_curated_reconciliation": example(
        (*OBSERVATION_KEY, 2, 2, 1, "DIFFERS"),
        ("Ash", "vane", "2025-11-05", 4, 0, 0, "MISSING"),
        weather_observations=[
            observation(rain=None),
            observation(rain=0.0),
            observation_on(9),
        ],
        raw_weather_events=[
            make_raw_event(1, "a", body(high=None)),
            make_raw_event(2, "b", body(high="70", low=50, rain=None, code=3.0)),
            make_raw_event(3, "c"),
            make_raw_event(4, "d", body("2025-11-05")),
        ],
    ),
}

BACKFILL_EXAMPLES = {
    "failed_run_retry_list": example(
        ("Ash", "2025-11-04", 3, 2, "a", "RUNNING", None),
        weather_observations=[observation_on(1, high=None)],
        ingest_runs=[
            run("b", "FAILED", rows_loaded=None),
            run("a", "RUNNING"),
            run("failed its checks", "FAILED", hours=1),
            run("stored since", "RUNNING", day="2025-11-01"),
        ],
    ),
    "backfill_availability_check": example(
        (1, "AVAILABLE", 36, 36, date(2025, 10, 1), november_date(5)),
        (2, "PARTIAL", 2, 1, november_date(5), november_date(5)),
        (3, "UNAVAILABLE", 1, 0, None, None),
        (4, "EMPTY", 0, 0, None, None),
        (5, "UNKNOWN_CITY", 0, 0, None, None),
        (6, "INVALID_DATES", 0, 0, None, None),
        backfill_requests=[
            make_backfill_command(1, "2025-10-01", "2025-11-05"),
            make_backfill_command(2, "2025-11-05", "2025-11-06"),
            make_backfill_command(3, "2025-09-30", "2025-09-30"),
            make_backfill_command(4, "2025-11-02", "2025-11-01"),
            make_backfill_command(5, "2025-11-02", "2025-11-01", "ash"),
            make_backfill_command(6, "2025-11-01", "2025-11-31", "ash"),
        ],
    ),
    "observation_gap_ranges": example(
        ("Ash", "vane", november_date(3), november_date(5), 3),
        weather_observations=[
            observation_on(1),
            observation_on(2),
            observation_on(2),
            observation_on(3, source="b"),
            observation_on(4, low=None),
            observation_on(6),
            observation_on(9, low=None),
        ],
    ),
    "request_manifest": example(
        (
            1,
            "2024-02-29",
            "Ash",
            True,
            "https://vane.example/v1/forecast?latitude=12.0&longitude=-0.00005&daily="
            "temperature_2m_max%2Ctemperature_2m_min%2Cprecipitation_sum%2Cweather_code"
            "&temperature_unit=fahrenheit&wind_speed_unit=mph&precipitation_unit=inch"
            "&timezone=Etc%2FGMT%2B1+%C3%A9&start_date=2024-02-29&end_date=2024-02-29",
        ),
        (2, "2024-02-29", "ash", False, None),
        (2, "2024-03-01", "ash", False, None),
        backfill_requests=[
            make_backfill_command(1, "2024-02-29", "2024-02-29"),
            make_backfill_command(2, "2024-02-29", "2024-03-01", "ash"),
            make_backfill_command(3, "2024-03-01", "2024-02-29"),
        ],
    ),
}

RESPONSE_EXAMPLES = {
    "fetch_outages": example(
        ("vane", hours_after_noon(0), hours_after_noon(1), hours_after_noon(2), 2, 2),
        ("vane", hours_after_noon(3), hours_after_noon(3), None, 1, 1),
        api_responses=make_landed_responses(None, "<html>", "null", None),
    ),
    "pending_placeholders": example(
        (*OBSERVATION_KEY, "RESOLVED", 2, hours_after_noon(2), 1),
        ("Ash", "vane", "2025-11-05", "PENDING", 1, hours_after_noon(3), None),
        weather_observations=[observation_on(5, low=None)],
        api_responses=make_landed_responses(
            body(high=None),
            body(high="70"),
            body(low=None),
            body("2025-11-05", high=None),
            body("2025-11-05", high="n/a"),
        ),
    ),
    "response_revisions": example(
        (*OBSERVATION_KEY, 4, 2, 93.1, 93.1, False),
        api_responses=make_landed_responses(
            body(), body(code="81.0"), body(rain=None), body(high=None), body()
        ),
    ),
    "payload_schema_drift": example(
        ("daily", "object", 2, hours_after_noon(0), hours_after_noon(1)),
        ("daily", "null", 1, hours_after_noon(3), hours_after_noon(3)),
        ("daily.a", "array", 2, hours_after_noon(0), hours_after_noon(1)),
        ("daily.a[0]", "string", 1, hours_after_noon(0), hours_after_noon(0)),
        api_responses=make_landed_responses(
            '{"daily": {"a": ["1", 2]}}',
            '{"daily": {"a": []}}',
            "[]",
            '{"daily": 1, "daily": null}',
        ),
    ),
    "requested_date_mismatches": example(
        (0, *OBSERVATION_KEY, "2025-10-31", -4),
        (1, *OBSERVATION_KEY, "2025-11-4", None),
        api_responses=make_landed_responses(
            body("2025-10-31", high=ABSENT),
            body("2025-11-4"),
            body(),
            body(None),
            body(7),
        ),
    ),
    "weather_code_lookup": example(
        ("3", 3, True, "Overcast", 1),
        ("3.0", 3, True, "Overcast", 1),
        ("7.5", None, False, "Unknown weather code: 7.5", 1),
        ("None", None, False, "Unknown weather code: None", 1),
        api_responses=make_landed_responses(
            *[body(code=code) for code in (3, 3.0, 7.5, None, "3", [])]
        ),
    ),
    "incoming_key_probe": example(
        (*OBSERVATION_KEY, 2, 0, True),
        ("Ash", "vane", "2025-11-04 ", 1, 3, False),
        weather_observations=[observation(high=None)] * 2,
        api_responses=make_landed_responses(
            body(), body(rain="n/a"), body(rain=None), body("2025-11-04 ")
        ),
    ),
    "archive_payload_explode": example(
        (1, 0, *OBSERVATION_KEY, 70.5, None, 0.0, 61),
        (1, 1, "Ash", "vane", None, None, 50.0, None, None),
        archive_responses=[
            archive_response(
                1,
                body(
                    [OBSERVATION_KEY[2], None],
                    ["70.5", "n/a"],
                    [None, 50],
                    [0, None],
                    [61.0, 7.5],
                ),
            ),
            archive_response(2, body(code=[1, 2])),
        ],
    ),
    "archive_rejections": example(
        (0, "Ash", "vane", "fetch_failed", None),
        (1, "Ash", "vane", "invalid_json", None),
        (2, "Ash", "vane", "no_daily", None),
        (3, "Ash", "vane", "missing_array", "precipitation_sum"),
        (4, "Ash", "vane", "uneven_arrays", "weather_code"),
        archive_responses=[
            archive_response(index, response_body)
            for index, response_body in enumerate(
                [None, "", "[]", body(rain=ABSENT), body(code=[]), body()]
            )
        ],
    ),
}

LISTING_EXAMPLES = {
    "latest_runs": example(
        (
            1,
            "k",
            "daily",
            "Ash",
            OBSERVATION_KEY[2],
            "RUNNING",
            "2025-11-05T13:00:00+00:00",
            None,
        ),
        *[
            (
                rank,
                batch_id,
                "daily",
                "Ash",
                OBSERVATION_KEY[2],
                "SUCCESS",
                "2025-11-05T12:00:00+00:00",
                1,
            )
            for rank, batch_id in enumerate("Zabcdefgh", start=2)
        ],
        ingest_runs=[
            *map(run, "ihgfedcbaZ"),
            run("k", "RUNNING", hours=1, rows_loaded=None),
        ],
    ),
    "latest_observations": example(
        (1, "Ash", "unknown", 70.0, 50.0, 0.0, "Overcast", "stored"),
        (2, "Ash", OBSERVATION_KEY[2], 70.0, 50.0, 0.0, "Overcast", "stored"),
        (3, "Ash", OBSERVATION_KEY[2], 70.0, 50.0, 0.0, "Overcast", "stored"),
        (4, "Ash", OBSERVATION_KEY[2], None, 50.0, 0.0, "Overcast", "stored"),
        weather_observations=[
            observation(high=None),
            observation(),
            observation(),
            observation("unknown"),
        ],
    ),
    "latest_quality_results": example(
        (1, "b", "z", "FAIL", 3, "2025-11-05 12:00:00"),
        (2, "a", "z", "PASS", None, "2025-11-05 12:00:00"),
        (3, "c", "z", "PASS", None, None),
        data_quality_results=[
            result(1, "a", "PASS"),
            result(2, "b", "FAIL", count=3),
            result(3, "c", "PASS", hours=None),
        ],
    ),
    "latest_raw_events": example(
        (1, 0, "Ash", OBSERVATION_KEY[2], "2025-11-05T13:00:00+00:00", "late"),
        *[
            (
                rank,
                7 - rank,
                "Ash",
                OBSERVATION_KEY[2],
                "2025-11-05T12:00:00+00:00",
                "a",
            )
            for rank in range(2, 6)
        ],
        raw_weather_events=[
            make_raw_event(0, "late", hours=1),
            *[make_raw_event(raw_event_id, "a") for raw_event_id in range(1, 6)],
        ],
    ),
    "inspection_report": example(
        ("runs", 1, "a", None),
        ("runs", 2, "b", None),
        ("observations", 1, "Ash|vane|unknown", None),
        ("observations", 2, "Ash|vane|2025-11-04", None),
        ("monthly", 1, "Ash|None", 1),
        ("monthly", 2, "Ash|2025-11", 1),
        ("cities", 1, "Ash", 2),
        ("quality", 1, "a|z", None),
        ("quality", 2, "b|z", None),
        weather_observations=[observation(), observation("unknown")],
        ingest_runs=[run("b"), run("a")],
        data_quality_results=[
            result(1, "a", "PASS"),
            result(2, "b", "PASS", hours=None),
        ],
    ),
}

EXAMPLES = (
    CLIMATE_EXAMPLES
    | CHECK_EXAMPLES
    | BACKFILL_EXAMPLES
    | RESPONSE_EXAMPLES
    | LISTING_EXAMPLES
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_job(name, data_dir):
        return to_tuples(
            JOBS[name](spark, write_dataset(data_dir, EXAMPLES[name].tables))
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
