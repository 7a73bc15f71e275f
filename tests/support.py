"""Helpers to build inputs and compare results. All cities, sources and payloads are synthetic."""

import io
import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from obsflow import schemas

ABSENT = object()
NOON = datetime(2025, 11, 5, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema and dict rows, filling missing columns with null."""
    fields = [field.split() for field in schema.split(",")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_dicts(df):
    return df.toArrow().to_pylist()


def read_table_rows(data_dir, table_name):
    """Read a Parquet table from ``data_dir`` as a list of dicts, without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_distinct_responses(data_dir):
    responses_by_id = {
        row["request_id"]: row for row in read_table_rows(data_dir, "api_responses")
    }
    return [responses_by_id[request_id] for request_id in sorted(responses_by_id)]


def group_by_key(pairs):
    groups = {}
    for key, value in pairs:
        groups.setdefault(key, []).append(value)
    return groups


def column(df, name, *order_by):
    return df.orderBy(*(order_by or [name])).toArrow()[name].to_pylist()


def body(day="2025-11-04", high=93.1, low=77.0, rain=0.142, code=81):
    """Build a one-day JSON response body. Pass a list to set a whole array or ABSENT to omit it."""
    arrays = {
        "time": day,
        "temperature_2m_max": high,
        "temperature_2m_min": low,
        "precipitation_sum": rain,
        "weather_code": code,
    }
    daily = {
        k: v if isinstance(v, list) else [v]
        for k, v in arrays.items()
        if v is not ABSENT
    }
    return json.dumps({"latitude": 12.5, "daily": daily})


def response(request_id, text, city="Ash", day="2025-11-04", source="vane", **other):
    return {
        "request_id": request_id,
        "run_type": "daily",
        "city": city,
        "source": source,
        "requested_date": day,
        "requested_at": NOON + timedelta(seconds=request_id % 86_400),
        "request_url": f"https://{source}.example/{request_id}",
        "response_text": text,
        "fetch_error": "timed out" if text is None else None,
        **other,
    }


def archive_response(response_id, text, city="Ash", source="vane"):
    date_fields = {
        "start_date": "2025-11-01",
        "end_date": "2025-11-30",
        "fetched_at": NOON,
    }
    return {
        "response_id": response_id,
        "city": city,
        "source": source,
        "response_text": text,
        **date_fields,
    }


def observation(day="2025-11-04", high=70.0, low=50.0, rain=0.0, city="Ash", **other):
    return {
        "city": city,
        "source": "vane",
        "observation_date": day,
        "high_temperature_f": high,
        "low_temperature_f": low,
        "precipitation_inches": rain,
        "weather_condition": "Overcast",
        "weather_code": 3,
        "batch_id": "stored",
        "updated_at": NOON,
        **other,
    }


def responses(spark, *rows):
    return make_df(spark, schemas.RESPONSES, rows)


def observations(spark, *rows):
    return make_df(spark, schemas.OBSERVATIONS, rows)


def cities(spark, *names):
    rows = [
        {"city": n, "latitude": 12.5, "longitude": -3.0, "timezone": "UTC"}
        for n in names
    ]
    return make_df(spark, schemas.CITIES, rows)


def _sort_key(row):
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def to_tuples(table):
    if not isinstance(table, pa.Table):
        table = table.toArrow()
    columns = [
        (
            values.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(values.type)
            else values
        )
        for values in table.columns
    ]
    return list(zip(*[values.to_pylist() for values in columns]))


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result, query, data_dir):
    expected = run_sql(query, data_dir)
    assert result.column_names == expected.column_names
    assert_same_rows(to_tuples(result), to_tuples(expected))


def run_jobs_concurrently(spark, jobs, data_dir):
    """Run jobs in a thread pool and return futures of their Arrow results, keyed by job name.

    Running small jobs sequentially would leave most cores idle.
    """

    def run_job(job):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
