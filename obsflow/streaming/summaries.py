"""Update summaries incrementally as observations arrive, including arbitrarily late ones.

The batch views run unchanged as streaming aggregations. They keep one state row per result row,
and each micro-batch upserts only the rows it changed.
"""

from pyspark.sql import DataFrame, SparkSession

from obsflow import schemas
from obsflow.operators import climate, views
from obsflow.streaming.instalments import Landing, upsert_stream
from obsflow.warehouse.derived import monthly_summary_table
from obsflow.warehouse.table import Table

_CITY_RECORDS_SCHEMA = """
    city string, total_observations bigint, record_high_f double, record_high_date string,
    record_low_f double, record_low_date string
"""


def update_monthly_summary(
    spark: SparkSession, landing: Landing, folder: str
) -> DataFrame:
    """Update the monthly summary in ``folder`` from new files in ``landing`` and return it."""
    summary = views.monthly_summary(landing.stream(spark, schemas.OBSERVATIONS))
    return upsert_stream(
        monthly_summary_table(spark, folder), summary, views.CITY_MONTH
    )


def update_city_records(
    spark: SparkSession, landing: Landing, folder: str
) -> DataFrame:
    """Update and return each city's observation count and record temperatures in ``folder``."""
    records = climate.city_records(landing.stream(spark, schemas.OBSERVATIONS))
    return upsert_stream(Table(spark, folder, _CITY_RECORDS_SCHEMA), records, ["city"])
