"""Test each job against the schema its consumers rely on and its reference SQL, if any."""

from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from obsflow.plans import sql
from obsflow.plans.catalog import JOBS
from tests.support import assert_matches_sql, run_jobs_concurrently

SQL_STATEMENTS = sql.load_statements()
EXPECTED_COLUMNS = dict(
    entry.split(":")
    for entry in Path(__file__)
    .with_name("result_columns.txt")
    .read_text()
    .split("\n\n")
)


def assert_declared_columns(job_name, schema):
    actual_columns = [[field.name, field.dataType.simpleString()] for field in schema]
    assert actual_columns == [
        column.split() for column in EXPECTED_COLUMNS[job_name].split(",")
    ]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    items = [item for item in request.session.items if item.module is request.module]
    job_names = {item.callspec.params.get("name") for item in items} - {None}
    return run_jobs_concurrently(
        spark, {name: JOBS[name] for name in sorted(job_names)}, data_dir
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_output_matches_reference_sql(results, data_dir, name):
    assert_matches_sql(results[name].result(), SQL_STATEMENTS[name], data_dir)
    assert_declared_columns(name, from_arrow_schema(results[name].result().schema))


@pytest.mark.parametrize("job", sorted(JOBS.keys() - SQL_STATEMENTS.keys()))
def test_job_without_sql_matches_declared_schema(spark, empty_dir, job):
    assert_declared_columns(job, JOBS[job](spark, empty_dir).schema)
