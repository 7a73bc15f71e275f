"""A small synthetic dataset with a high rate of edge cases.

Keys, dates, timestamps and values are drawn from narrow ranges to force collisions and ties.
Every kind of malformed response body occurs many times.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq

from obsflow import schemas
from obsflow.operators.quality import STANDARD_CHECKS
from obsflow.sources.lookups import WEATHER_CODES
from tests.support import ABSENT, make_arrow_table, body

SCHEMAS = {
    "cities": schemas.CITIES,
    "weather_codes": schemas.WEATHER_CODES,
    "api_responses": schemas.RESPONSES,
    "archive_responses": schemas.ARCHIVE_RESPONSES,
    "backfill_requests": schemas.BACKFILLS,
    "run_updates": schemas.RUN_UPDATES,
    "raw_weather_events": schemas.RAW_EVENTS,
    "weather_observations": schemas.OBSERVATIONS,
    "ingest_runs": schemas.RUNS,
    "data_quality_results": schemas.QUALITY_RESULTS,
}

CITY_ROWS = [
    ("Ash", 10.0, 179.95, "Etc/GMT+12"),
    ('Birch, "Old Quay"', 10.1, -179.9, "a b*~/é"),
    (" Cedar\r\nLine ", 10.1, -179.9, "UTC"),
    ("雨町", 0.00005, -0.0007, "Asia/Tokyo"),
    ("\U0001f327 Élm", 89.9, 40.0, "UTC"),
    ("\uffee O'Fir\\\n${x}", 89.95, -140.0, "UTC"),
    ("Unused", -45.0, 45.0, "UTC"),
]
CITY_NAMES = [city[0] for city in CITY_ROWS[:-1]] + ["Ash", "Ash", "ash", ""]
SOURCES = ["gridvane", "gridvane", "gridvane", "skytally"]
MALFORMED_DATES = [
    "2024-02-30",
    "2024-2-3",
    "2024-13-05",
    "2025-10-30T00:00",
    "unknown",
    "",
    " 2025-10-30",
    "2025-10-30\n",
    "0000-01-01",
    "it's",
]
START_TIME = datetime(2025, 10, 31, 23, 40, tzinfo=UTC)


class _DatasetGenerator(random.Random):
    def sometimes(self, probability, edge_cases, default):
        return self.choice(edge_cases) if self.random() < probability else default

    def day(self, start_date=date(2025, 10, 24), days=10):
        valid_date = str(start_date + timedelta(days=self.randrange(days)))
        return self.sometimes(0.06, MALFORMED_DATES, valid_date)

    def instant(self):
        minutes = self.choice([0, 5, 10, 15, 20, 25, 30, 90])
        return START_TIME + timedelta(
            minutes=minutes, microseconds=self.choice([0, 0, 0, 1, 750_000])
        )

    def batch(self):
        return f"batch-{self.randrange(90)}"

    def measure(self, *values):
        malformed = [
            None,
            None,
            "n/a",
            "",
            "1d",
            " 1",
            True,
            str(values[0]),
            [],
            ABSENT,
            [{"a": 1}],
        ]
        return self.sometimes(0.09, malformed, self.choice(values))

    def body(self, requested_date):
        day = self.sometimes(
            0.2,
            [self.day(), self.day(), self.day(), None, 20251030, []],
            requested_date,
        )
        text = body(
            day,
            self.measure(70.1, 70.1, 60.05, -3.1, 55),
            self.measure(50.0, 50.0, -9.0, -9.0, -9.0, -9.0, 60.05),
            self.measure(0.0, 0.0, 0.0, 0.0005, 0.142, 0.142, -0.001),
            self.measure(3, 3, 61, 61.0, 7, 7.0, 7.5, -4),
        )
        edge_cases = [
            None,
            "",
            "null",
            "12",
            "[]",
            f"[{text}]",
            text[:-1],
            text + "}",
            text + text,
            "<html>\r\n</html>",
            '{"error": true}',
            '{"daily": []}',
            '{"daily": {}}',
            text.replace("[0.0]", "0.0"),
            text.replace("[50.0]", '"[50.0]"'),
            text.replace("[70.1]", "[70.1, null]"),
            text.replace(", ", ",\n\t"),
        ]
        return self.sometimes(0.12, edge_cases, text)

    def series(self):
        return {"city": self.choice(CITY_NAMES), "source": self.choice(SOURCES)}

    def response(self, request_id):
        requested_date = self.day()
        return {
            **self.series(),
            "request_id": request_id,
            "run_type": self.choice(["daily", "manual"]),
            "requested_date": requested_date,
            "requested_at": self.instant(),
            "request_url": self.choice([None, 'https://vane.example/?q="é"']),
            "response_text": self.body(requested_date),
        }

    def archive_response(self, response_id):
        def sample_values(*choices):
            return [
                self.choice(choices) for _ in range(self.sometimes(0.04, [0, 5], 6))
            ]

        text = body(
            [self.sometimes(0.1, [None, 7], self.day()) for _ in range(6)],
            sample_values(80.5, 81.5, None, "82.5", "n/a"),
            sample_values(40.5, 41.5, 42.5, None),
            self.sometimes(0.05, [ABSENT], sample_values(0.0, None, "x")),
            sample_values(3, 61.0, 7.5, None),
        )
        return {
            **self.series(),
            "response_id": response_id,
            "start_date": self.day(),
            "end_date": self.day(),
            "fetched_at": self.instant(),
            "response_text": self.sometimes(0.1, [None, text[:-3], "{}", "[]"], text),
        }

    def backfill(self, backfill_id):
        return {
            **self.series(),
            "backfill_id": backfill_id,
            "start_date": self.day(date(2025, 10, 22), 10),
            "end_date": self.day(date(2025, 10, 26), 10),
            "submitted_at": self.instant()
            + timedelta(days=self.choice([0, 0, 30, 33, 60])),
        }

    def raw_event(self, raw_event_id):
        requested_date = self.day()
        return {
            **self.series(),
            "raw_event_id": raw_event_id,
            "batch_id": self.batch(),
            "requested_date": requested_date,
            "ingestion_timestamp": self.instant(),
            "raw_payload": f'{{"payload": {self.body(requested_date)}, "request_url": {json.dumps(None)}}}',
            "created_at": self.choice([None, self.instant()]),
        }

    def observation(self):
        year = self.choice([2023, 2024, 2025, 2025])
        return {
            **self.series(),
            "observation_date": self.day(date(year, 10, 8), 20 if year == 2025 else 26),
            "high_temperature_f": self.choice(
                [70.1, 70.1, 60.05, -3.1, 55.0, 81.0, 999.9, None]
            ),
            "low_temperature_f": self.choice(
                [50.0, 50.0, 60.0, -9.0, 60.05, -99.9, None]
            ),
            "precipitation_inches": self.sometimes(
                0.2, [None, None, -9.999, 0.0005, 0.142], 0.0
            ),
            "weather_condition": self.choice(["Overcast", 'Rain, "heavy"', "", None]),
            "weather_code": self.choice([3, 3, 61, 7, None]),
            "batch_id": self.sometimes(
                0.05, [self.batch()], f"import-{self.randrange(3)}"
            ),
            "updated_at": self.choice([None, self.instant()]),
        }

    def report(self):
        return {
            "status": self.choice(
                ["RUNNING", "RUNNING", "SUCCESS", "SKIPPED", "FAILED", "LOST"]
            ),
            "finished_at": self.instant(),
            "rows_loaded": self.choice([0, 1, 2]),
            "error_message": self.choice([None, "line one\nline two"]),
        }

    def run(self, batch_number):
        return {
            **self.report(),
            **self.sometimes(0.3, [{"finished_at": None}, {"rows_loaded": None}], {}),
            "batch_id": f"batch-{batch_number}",
            "run_type": self.choice(["daily", "daily", "import"]),
            "city": self.choice(CITY_NAMES[:3]),
            "requested_date": self.day(date(2025, 10, 26), 5),
            "started_at": self.instant(),
        }

    def result(self, check_id):
        return {
            "check_id": check_id,
            "batch_id": self.batch(),
            "check_name": self.choice(
                [*[check.name for check in STANDARD_CHECKS], "Z", "a"]
            ),
            "status": self.choice(["PASS", "FAIL", "FAIL", "FAIL", "fail"]),
            "failed_count": self.choice([None, 0, 1, 9]),
            "checked_at": self.sometimes(0.1, [None], self.instant()),
        }

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def tables(seed):
    generator = _DatasetGenerator(seed)
    request_ids = sorted(generator.sample(range(-(10**6), 10**6), 699)) + [2**62]
    updates = [
        {"update_id": n, "batch_id": generator.batch(), **generator.report()}
        for n in range(150)
    ]
    return {
        "cities": [
            dict(zip(schemas.column_names(schemas.CITIES), city)) for city in CITY_ROWS
        ],
        "weather_codes": [
            {"weather_code": k, "description": v} for k, v in WEATHER_CODES.items()
        ],
        "api_responses": generator.with_repeats(
            [generator.response(n) for n in request_ids]
        ),
        "archive_responses": [generator.archive_response(n) for n in range(60)],
        "backfill_requests": [generator.backfill(n * 7) for n in range(120)],
        "run_updates": generator.with_repeats(updates),
        "raw_weather_events": [generator.raw_event(n * 3) for n in range(300)],
        "weather_observations": generator.with_repeats(
            [generator.observation() for _ in range(900)]
        ),
        "ingest_runs": [generator.run(n) for n in range(80)],
        "data_quality_results": [generator.result(n) for n in range(400)],
    }


def write_dataset(folder, rows_by_table):
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)
