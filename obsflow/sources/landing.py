"""Read JSON Lines files from landing folders and quarantine corrupt lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import all_of
from obsflow.functions.json_text import with_parsed_json
from obsflow.operators.bodies import first_date, with_dates
from obsflow.scratch import materialize

_REQUIRED_COLUMNS = [
    "request_id",
    "run_type",
    "city",
    "source",
    "requested_date",
    "requested_at",
]


def _quarantine_corrupt_lines(
    parsed: DataFrame, is_corrupt: Column, rejects_folder: str
) -> DataFrame:
    """Parse once, append corrupt lines to ``rejects_folder`` verbatim and return all lines."""
    lines = parsed.withColumn("corrupt_line", F.when(is_corrupt, F.col("value"))).drop(
        "value"
    )
    lines = materialize(lines, "lines")
    lines.select("corrupt_line").dropna().write.mode("append").text(rejects_folder)
    return lines


def read_responses(spark: SparkSession, folder: str, rejects_folder: str) -> DataFrame:
    """Read JSON Lines files with one response object per line.

    Lines that are invalid JSON or lack a required column are written to ``rejects_folder``.
    """
    parsed = with_parsed_json(spark.read.text(folder), "value", schemas.RESPONSES)
    is_complete = all_of(F.isnotnull(f"json.{name}") for name in _REQUIRED_COLUMNS)
    lines = _quarantine_corrupt_lines(parsed, ~is_complete, rejects_folder).filter(
        F.isnull("corrupt_line")
    )
    return lines.select(
        *[f"json.{name}" for name in schemas.column_names(schemas.RESPONSES)]
    )


def scan_payload_lines(
    spark: SparkSession, folder: str, rejects_folder: str
) -> DataFrame:
    """Count lines of the form {"request_id": ..., "payload": BODY} by status and date.

    A line is corrupt if it isn't valid JSON, ok if its body has a date, and no_data otherwise.
    Corrupt lines are written verbatim to ``rejects_folder``.
    """
    lines = with_dates(
        spark.read.text(folder), "value", "payload.daily", "request_id bigint"
    )
    observation_date = first_date("payload.daily")
    status = (
        F.when(~F.col("is_json"), "corrupt")
        .when(observation_date.isNull(), "no_data")
        .otherwise("ok")
    )
    parsed = lines.select(
        "value",
        "json.request_id",
        status.alias("line_status"),
        observation_date.alias("observation_date"),
    )
    is_corrupt = F.col("line_status") == "corrupt"
    return (
        _quarantine_corrupt_lines(parsed, is_corrupt, rejects_folder)
        .groupBy("line_status", "observation_date")
        .agg(
            F.count("*").alias("line_count"),
            F.when(~is_corrupt, F.count_distinct("request_id")).alias("request_count"),
        )
    )
