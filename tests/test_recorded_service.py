"""Tests for replaying recorded responses in place of the live service."""

from obsflow.sources.service import recorded_service
from tests.support import (
    body,
    get_executed_plan,
    make_df,
    response,
    responses,
    settings,
    to_tuples,
)


def test_only_requested_bodies_are_shuffled(spark):
    recorded_responses = [
        response(n, body(high=n), city=f"City {n % 2_000}") for n in range(4_000)
    ]
    common_fields = {"source": "vane", "requested_date": "2025-11-04"}
    requests = [
        {"city": city, **common_fields} for city in ("City 7", "City 7", "Nowhere")
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        service = recorded_service(responses(spark, *recorded_responses))
        responses_df = service(
            make_df(
                spark, "city string, source string, requested_date string", requests
            )
        )
        lines = get_executed_plan(responses_df).splitlines()
    (scan_index,) = [i for i, line in enumerate(lines) if "recorded-answers" in line]
    nodes_above_scan = [
        line for line in lines[:scan_index] if "Exchange" in line or "Join" in line
    ]
    assert (
        "BroadcastHashJoin" in nodes_above_scan[-1]
        and "LeftSemi" in nodes_above_scan[-1]
    )
    assert to_tuples(
        responses_df.select("city", "response_text", "fetch_error").orderBy("city")
    ) == [
        ("City 7", body(high=7), None),
        ("City 7", body(high=7), None),
        ("Nowhere", None, "No response is recorded for this day"),
    ]
