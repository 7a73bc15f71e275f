"""Tables derived from the curated table: the monthly summary and the placeholders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators import loading, null_days, views
from obsflow.operators.partitioning import union_by_name
from obsflow.schemas import HIGH, LOW, PRECIPITATION
from obsflow.scratch import materialized
from obsflow.warehouse.table import Table, generate_load_name

_PLACEHOLDERS_SCHEMA = """
    city string, source string, observation_date string, status string, null_attempts bigint,
    last_attempt_at timestamp, resolved_by bigint
"""


def monthly_summary_table(spark: SparkSession, folder: str) -> Table:
    """Return the monthly summary table, partitioned by year."""
    year = F.coalesce(F.substring("year_month", 1, 4), F.lit("undated"))
    return Table(spark, folder, schemas.MONTHLY_SUMMARY, year)


def store_monthly_summary(summary: Table, observations: DataFrame) -> None:
    """Recompute the full summary and overwrite the table."""
    summary.replace(views.monthly_summary(observations), generate_load_name("summary"))


def refresh_monthly_summary(
    summary: Table, existing_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Recompute each city and month in ``new_rows`` from both the new and existing rows.

    Returns the updated summary rows, each with its ``rows_added`` count.
    """
    load_name = generate_load_name("refresh")
    columns = ["city", "observation_date", HIGH, LOW, PRECIPITATION]
    has_new_rows = F.col("rows_added") > 0
    with materialized(
        new_rows.select(*columns, F.lit(True).alias("added")), "added"
    ) as new_rows:
        existing_in_range = (
            loading.DateSpan.of(new_rows).whole_months(existing_rows).select(*columns)
        )
        combined = union_by_name(new_rows, existing_in_range)
        changes = views.monthly_summary(
            combined, F.count("added").alias("rows_added")
        ).filter(has_new_rows)
        summary.merge(changes, views.CITY_MONTH, load_name, "rows_added bigint")
    return (
        summary.with_columns("rows_added bigint")
        .read_load(load_name)
        .filter(has_new_rows)
    )


def store_placeholders(
    folder: str, responses: DataFrame, cities: DataFrame, observations: DataFrame
) -> DataFrame:
    """Write and return days skipped for null temperatures. See ``null_days.build_placeholders``."""
    table = Table(responses.sparkSession, folder, _PLACEHOLDERS_SCHEMA)
    placeholders = null_days.build_placeholders(responses, cities, observations)
    table.replace(placeholders, generate_load_name("placeholders"))
    return table.read()
