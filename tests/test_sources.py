"""Tests for CSV exports, landing files and service calls. None of them use the network."""

import csv
import io
import json
import threading
import time
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest

from obsflow.plans.backfills import live_response_fetch
from obsflow.sources import csv_export, landing, service
from obsflow.sources.dataset import Dataset
from obsflow.warehouse.ingest import ingest_responses
from tests.awkward import write_dataset
from tests.support import (
    NOON,
    body,
    cities,
    column,
    collect_dicts,
    make_df,
    observation,
    observations,
    response,
    to_tuples,
)

SCHEMA = "number bigint, name string, value double"
NAMES = [
    "plain",
    "a,b",
    'say "hi"',
    " spaced ",
    "one\r\ntwo",
    "one\ntwo",
    "cr\r",
    "",
    None,
    "#雨\\",
]


def make_names_df(spark, names):
    rows = [{"number": n, "name": name, "value": n / 8} for n, name in enumerate(names)]
    return make_df(spark, SCHEMA, rows)


def read_part_files(folder):
    return [path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))]


def test_export_matches_stdlib_csv_writer(spark, tmp_path):
    df = make_names_df(spark, NAMES).orderBy("number")
    export_path = str(tmp_path / "new" / "names")
    assert (
        csv_export.write_csv(df, str(tmp_path / "new"), "names", records_per_file=4)
        == 10
    )
    expected = io.StringIO()
    header = "number,name,value\r\n"
    csv.writer(expected).writerows(to_tuples(df))
    file_contents = read_part_files(export_path)
    assert [text.startswith(header) for text in file_contents] == [True] * 3
    assert (
        "".join(text.removeprefix(header) for text in file_contents)
        == expected.getvalue()
    )
    lines = column(csv_export.read_records(spark, export_path), "line")
    assert "".join(f"{line}\r\n" for line in lines) == expected.getvalue()
    round_trip_rows = sorted(to_tuples(csv_export.read_csv(spark, export_path)))
    assert round_trip_rows == [
        (str(n), name or "", str(n / 8)) for n, name in enumerate(NAMES)
    ]


def test_empty_export_replaces_previous_export(spark, tmp_path):
    csv_export.write_csv(make_names_df(spark, NAMES), str(tmp_path), "names")
    assert csv_export.write_csv(make_names_df(spark, []), str(tmp_path), "names") == 0
    assert "".join(read_part_files(tmp_path / "names")) == "number,name,value\r\n"
    (previous_export,) = (tmp_path / "_previous").iterdir()
    assert "plain" in "".join(read_part_files(previous_export))


def test_export_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "names").mkdir()
    (tmp_path / "names" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        csv_export.write_csv(make_names_df(spark, NAMES), str(tmp_path), "names")


@pytest.mark.usefixtures("many_partitions")
def test_monthly_export_is_sorted_across_part_files(spark, sample_dir, tmp_path):
    counts = csv_export.export_tables(
        Dataset(spark, sample_dir).observations, str(tmp_path)
    )
    file_contents = read_part_files(tmp_path / "monthly_weather_summary")
    records = [
        row
        for text in file_contents
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]
    keys = [(record["city"], record["year_month"]) for record in records]
    assert len(file_contents) > 1 and keys == sorted(keys)
    assert len(keys) == counts["monthly_weather_summary"]


def test_part_files_have_csv_extension_and_target_size(spark, sample_dir, tmp_path):
    observations_df = Dataset(spark, sample_dir).observations
    csv_export.export_observations(observations_df, str(tmp_path), file_bytes=200_000)
    parts = list((tmp_path / "weather_observations").glob("part-*"))
    assert {part.suffix for part in parts} == {".csv"}
    assert 180_000 < max(part.stat().st_size for part in parts) < 300_000


def test_part_files_stay_near_target_size_when_later_records_are_longer(
    spark, tmp_path
):
    rows = [observation(city="Ash")] * 2_000 + [observation(city="Long" * 200)] * 2_000
    observations_df = observations(spark, *rows).coalesce(1)
    observations_df.write.parquet(str(tmp_path / "stored"))
    observations_df = spark.read.parquet(str(tmp_path / "stored"))
    assert (
        csv_export.export_observations(
            observations_df, str(tmp_path), file_bytes=200_000
        )
        == 4_000
    )
    sizes = [
        part.stat().st_size
        for part in (tmp_path / "weather_observations").glob("part-*")
    ]
    assert 180_000 < max(sizes) < 210_000


def test_payload_lines_are_counted_by_status_and_date(spark, tmp_path):
    # The last two lines are synthetic corrupt records.
    valid_line = f'{{"request_id": 1, "payload": {body()}}}'
    no_date_line = '{"request_id": 2, "payload": []}'
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "lines.json").write_text(
        "\n".join([valid_line, valid_line, no_date_line, valid_line[:-1], "<p>"])
    )
    counts_df = landing.scan_payload_lines(
        spark, str(tmp_path / "landed"), str(tmp_path / "rejects")
    )
    assert to_tuples(counts_df.orderBy("line_status")) == [
        ("corrupt", None, 2, None),
        ("no_data", None, 1, 1),
        ("ok", "2025-11-04", 2, 1),
    ]
    assert "".join(read_part_files(tmp_path / "rejects")).splitlines() == [
        valid_line[:-1],
        "<p>",
    ]


def test_corrupt_landing_lines_are_written_to_rejects_verbatim(spark, tmp_path):
    # The last three lines are synthetic invalid records.
    valid_line = json.dumps(
        response(0, body()), default=lambda timestamp: timestamp.isoformat()
    )
    corrupt_lines = [valid_line[:-1], valid_line + " trailing", '{"request_id": 3}']
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "lines.json").write_text(
        "\n".join([valid_line, *corrupt_lines])
    )
    responses_df = landing.read_responses(
        spark, str(tmp_path / "landed"), str(tmp_path / "rejects")
    )
    assert to_tuples(responses_df.select("requested_at", "response_text")) == [
        (NOON, body())
    ]
    assert "".join(read_part_files(tmp_path / "rejects")).splitlines() == corrupt_lines


def test_fetch_deduplicates_requests_and_records_errors(spark, tmp_path, warehouse):
    call_log = tmp_path / "calls.txt"
    body_template = body("DAY")

    def fake_download(url):
        (day,) = parse_qs(urlsplit(url).query)["start_date"]
        with call_log.open("a") as log:
            log.write(f"{urlsplit(url).netloc} {day}\n")
        if day == "2025-11-02":
            raise TimeoutError("too slow")
        return body_template.replace("DAY", day)

    request_keys = [("Ash", "2025-11-01")] * 2 + [
        ("Ash", "2025-11-02"),
        ("Elm", "2025-11-03"),
    ]
    requests_df = make_df(
        spark,
        "city string, source string, requested_date string",
        [
            {"city": city, "source": "vane", "requested_date": day}
            for city, day in request_keys
        ],
    )
    cities_df = cities(spark, "Ash")
    folder = str(tmp_path / "landed")
    live_service = service.live_service(cities_df, download=fake_download)
    responses_df = service.fetch(requests_df, live_service, folder, run_type="manual")
    runs = collect_dicts(
        ingest_responses(warehouse, responses_df, cities_df)
        .ledger_rows()
        .orderBy("request_id")
    )
    assert [run["error_message"] for run in runs] == [
        None,
        "TimeoutError: too slow",
        "Unknown city: Elm",
    ]
    assert sorted(call_log.read_text().splitlines()) == [
        "vane.example 2025-11-01",
        "vane.example 2025-11-02",
    ]


def test_http_get_raises_on_timeout(tmp_path):
    response_file = tmp_path / "answer.json"
    response_file.write_text('"é"', "utf-8")
    assert service.http_get(response_file.as_uri()) == '"é"'
    with pytest.raises(TimeoutError):
        service.http_get(response_file.as_uri(), seconds=0)


@pytest.mark.parametrize("stalls_in", ["headers", "body"])
def test_timeout_is_enforced_when_server_stalls(monkeypatch, stalls_in):
    release_event = threading.Event()

    def fake_urlopen(url, timeout):
        if stalls_in == "headers":
            release_event.wait(20)
        return nullcontext(
            SimpleNamespace(read1=lambda: release_event.wait(20) and b"")
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    start_time = time.monotonic()
    with pytest.raises(TimeoutError):
        service.within(0.2, service.http_get, "https://vane.example")
    assert time.monotonic() - start_time < 5
    release_event.set()


def test_fetch_job_records_response_bodies_and_timeouts(spark, tmp_path):
    date_range = {"start_date": "2025-11-01", "end_date": "2025-11-02"}
    tables = {
        "cities": [
            {"city": "Ash", "latitude": 1.0, "longitude": 2.0, "timezone": "UTC"}
        ],
        "backfill_requests": [
            {"backfill_id": 1, "city": "Ash", "source": "vane", **date_range}
        ],
    }

    def fake_download(url):
        time.sleep(60 if url.endswith("02") else 0)
        return "{}"

    data_dir = write_dataset(tmp_path, tables)
    responses_df = live_response_fetch(
        spark, data_dir, download=fake_download, seconds=1
    )
    assert to_tuples(
        responses_df.orderBy("request_id").select("response_text", "fetch_error")
    ) == [
        ("{}", None),
        (None, "TimeoutError: No complete answer within 1 s"),
    ]
