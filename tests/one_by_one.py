"""Pure-Python reference model of the warehouse that processes runs sequentially.

The set-based ingestion must produce the same results.
"""

import json
import re
from collections import Counter
from datetime import date, timedelta

from obsflow.schemas import HIGH, KEY, LOW, PRECIPITATION

_JSON_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_DAILY_ARRAY_FIELDS = [
    "time",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "weather_code",
]
INVALID_JSON = object()


def _reject_constant(constant):
    raise ValueError(constant)


def parse_json(text, **kwargs):
    try:
        return json.loads(text, parse_constant=_reject_constant, **kwargs)
    except (TypeError, ValueError):
        return INVALID_JSON


def _first_elements(response_text):
    """Return the first element of each non-empty daily array, keyed by field index."""
    body = parse_json(response_text)
    daily = body.get("daily") if isinstance(body, dict) else None
    arrays = (
        [daily.get(name) for name in _DAILY_ARRAY_FIELDS]
        if isinstance(daily, dict)
        else []
    )
    return {
        i: array[0]
        for i, array in enumerate(arrays)
        if isinstance(array, list) and array
    }


def _is_numeric_or_null(value):
    if isinstance(value, str):
        return bool(_JSON_NUMBER_PATTERN.fullmatch(value))
    return value is None or type(value) in (int, float)


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


class SequentialWarehouse:
    def __init__(self, cities, observations=()):
        self.cities = {row["city"] for row in cities}
        self.keys, self.violations = Counter(), [0] * 5
        for row in observations:
            self._store(
                tuple(row[name] for name in KEY),
                row[HIGH],
                row[LOW],
                row[PRECIPITATION],
            )

    def _store(self, key, high, low, precipitation):
        self.keys[key] += 1
        is_inverted = None not in (high, low) and low >= high
        violation_flags = [
            high is None,
            low is None,
            is_inverted,
            (precipitation or 0) < 0,
            self.keys[key] == 2,
        ]
        self.violations = [
            count + flag for count, flag in zip(self.violations, violation_flags)
        ]

    def run(self, city, source, response_text):
        """Ingest one response and return its outcome: LOADED, SKIPPED or FAILED."""
        fields = _first_elements(response_text)
        if city not in self.cities or not {0, 1, 2} <= fields.keys():
            return "FAILED"
        day = fields[0] if isinstance(fields[0], str) else None
        if None in (fields[1], fields[2]) or (city, source, day) in self.keys:
            return "SKIPPED"
        if (
            day is None
            or len(fields) < 5
            or not all(_is_numeric_or_null(fields[i]) for i in range(1, 5))
        ):
            return "FAILED"
        measurements = [
            None if fields[i] is None else float(fields[i]) for i in (1, 2, 3)
        ]
        self._store((city, source, day), *measurements)
        return "LOADED"

    def backfill(self, commands, responses):
        """Yield (backfill ID, date, request ID, outcome) for each attempted day."""
        responses_by_key = {
            (row["city"], row["source"], row["requested_date"]): row
            for row in sorted(responses, key=lambda row: -row["request_id"])
        }
        for command in sorted(commands, key=lambda row: row["backfill_id"]):
            series_key = command["city"], command["source"]
            start = parse_iso_date(command["start_date"])
            end = parse_iso_date(command["end_date"])
            for offset in range((end - start).days + 1 if start and end else 0):
                day = str(start + timedelta(offset))
                response = responses_by_key.get((*series_key, day), {})
                outcome = self.run(*series_key, response.get("response_text"))
                yield command["backfill_id"], day, response.get("request_id"), outcome
                if outcome == "FAILED":
                    break

    def backfill_live(self, commands, responses):
        """Yield (backfill ID, outcome, API calls, rows loaded, failure date) for each command."""
        for command in sorted(commands, key=lambda row: row["backfill_id"]):
            start = parse_iso_date(command["start_date"])
            end = parse_iso_date(command["end_date"])
            today = command["submitted_at"].date()
            is_valid_range = (
                start and end and today - timedelta(35) <= start <= end <= today
            )
            if not is_valid_range or command["city"] not in self.cities:
                yield command["backfill_id"], "REFUSED", 0, 0, None
                continue
            _, days, _, outcomes = zip(*self.backfill([command], responses))
            failure_date = (
                parse_iso_date(days[-1]) if outcomes[-1] == "FAILED" else None
            )
            status = "STOPPED" if failure_date else "COMPLETED"
            yield command["backfill_id"], status, len(days), outcomes.count(
                "LOADED"
            ), failure_date
