"""Jobs that inspect response payloads without loading them."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import bodies, payloads
from obsflow.scratch import materialize
from obsflow.schemas import KEY, MEASURES
from obsflow.sources.dataset import Dataset


def payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's date and measures, with its null-temperature check result."""
    return payloads.extract_measures(Dataset(spark, data_dir).responses)


def payload_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unusable request by the first error that prevents loading it."""
    dataset = Dataset(spark, data_dir)
    return payloads.classify_errors(dataset.responses, dataset.cities)


def weather_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every weather code in the responses, with its description and frequency."""
    dataset = Dataset(spark, data_dir)
    return payloads.code_usage(dataset.responses, dataset.codes)


def canonical_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize each payload so that refetches with identical content can be detected."""
    return payloads.canonicalize_bodies(Dataset(spark, data_dir).responses)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types found in payloads, and when each first appeared."""
    return payloads.schema_drift(Dataset(spark, data_dir).responses)


def requested_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose observation date differs from the requested date."""
    return payloads.find_date_mismatches(Dataset(spark, data_dir).responses)


def response_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with API revisions, which the first-writer-wins rule excludes from the table."""
    dataset = Dataset(spark, data_dir)
    return payloads.find_revisions(dataset.responses, dataset.cities)


def archive_payload_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid archive response into one row per day.

    Invalid responses are materialized with their rejection reasons and registered as the
    temporary view ``rejected_archive_responses``.
    """
    archive = Dataset(spark, data_dir).archive
    rejected = materialize(
        bodies.get_rejected_archive_responses(archive), "rejected-archive"
    )
    rejected.createOrReplaceTempView("rejected_archive_responses")
    return bodies.parse_archive_days(archive).select(
        "response_id", "position", *KEY, *MEASURES
    )


def archive_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected archive responses with the rejection reason and the affected array."""
    return bodies.get_rejected_archive_responses(Dataset(spark, data_dir).archive)
