"""Profile landed responses for content, errors, schema drift and revisions.

Duplicate deliveries of a request count once. Bodies are parsed before deduplication so that only
the few extracted values are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions import evaluate_once, is_true
from obsflow.functions.dates import real_date
from obsflow.functions.json_documents import body_shape, canonical_json
from obsflow.functions.json_text import parse_bigint, with_parsed_json
from obsflow.operators import loading
from obsflow.operators.bodies import (
    WEATHER_CODE_FIELD,
    raw_first_code,
    first_date,
    may_differ_from_raw,
    with_dates,
)
from obsflow.operators.days import has_temperatures
from obsflow.operators.partitioning import join_lookup, repartition_if_small
from obsflow.schemas import HIGH, KEY, MEASURES
from obsflow.scratch import materialize

# Request ids are merged in blocks of 2^21, then 2^42, and finally across the full range.
_BLOCK_BITS = 21


def _select_bodies(responses: DataFrame, *extra_columns: str) -> DataFrame:
    return repartition_if_small(
        responses.select("request_id", *extra_columns, "response_text")
    )


def extract_measures(responses: DataFrame) -> DataFrame:
    """Return each request's date, measures and whether it passes the null-temperature guard."""
    measures = (
        loading.parse_responses(responses)
        .select("request_id", *KEY, *MEASURES)
        .distinct()
    )
    return measures.withColumn("passes_guard", has_temperatures())


def classify_errors(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the first validation error for each request that can't be loaded."""
    flagged = loading.flag_unknown_cities(loading.parse_responses(responses), cities)
    return (
        flagged.filter(~loading.is_loadable())
        .select("request_id", "problem", "field")
        .distinct()
    )


def code_usage(responses: DataFrame, codes: DataFrame) -> DataFrame:
    """Count requests by the raw text of their unquoted or null first code, with its description."""
    codes_path = f"json.daily.{WEATHER_CODE_FIELD}"
    code = F.get(codes_path, 0)
    code_type = F.coalesce(F.schema_of_variant(code), F.lit("VOID"))
    has_decimals = (code_type == "DOUBLE") | code_type.startswith("DECIMAL")
    integer_text = F.when(code_type == "BIGINT", code.cast("string"))
    needs_raw_text = has_decimals | may_differ_from_raw(integer_text)
    code_literal = F.when(needs_raw_text, raw_first_code()).otherwise(integer_text)
    is_eligible = (F.size(codes_path) > 0) & (
        code_type.isin("VOID", "BIGINT") | has_decimals
    )
    code_text = F.col("code_text")
    code_counts = (
        with_parsed_json(
            _select_bodies(responses),
            "response_text",
            f"daily struct<{WEATHER_CODE_FIELD} array<variant>>",
        )
        .select(
            "request_id",
            evaluate_once(code_literal.alias("code_text"), is_eligible.alias("counts")),
        )
        .filter("counts")
        .distinct()
        .groupBy("code_text")
        .agg(F.count("*").alias("request_count"))
        .withColumn(
            "weather_code", parse_bigint(code_text, code_text.try_cast("double"))
        )
    )
    return loading.with_weather_condition(
        code_counts, codes.withColumn("known", F.lit(True))
    ).select(
        F.coalesce(code_text, F.lit("None")).alias("code_text"),
        "weather_code",
        is_true("known").alias("known"),
        "weather_condition",
        "request_count",
    )


def canonicalize_bodies(responses: DataFrame) -> DataFrame:
    """Canonicalize each valid body and add the first request id and count of identical bodies."""
    bodies = (
        _select_bodies(responses)
        .select("request_id", canonical_json("response_text").alias("canonical_json"))
        .dropna()
        .distinct()
        # Group identical bodies by hash to avoid using long strings as grouping keys.
        .withColumn("digest", F.unhex(F.sha2("canonical_json", 256)))
    )
    bodies = materialize(bodies, "bodies")
    digest_stats = bodies.groupBy("digest").agg(
        F.min("request_id").alias("first_request_id"), F.count("*").alias("equal_count")
    )
    return join_lookup(bodies, digest_stats, ["digest"]).drop("digest")


def schema_drift(responses: DataFrame) -> DataFrame:
    """Count requests per JSON path and type, with first-seen and last-seen timestamps.

    Bodies have few distinct schemas, so requests are counted by schema before exploding the paths.
    """
    schema_counts = (
        _select_bodies(responses, "requested_at")
        .select(
            "request_id", "requested_at", body_shape("response_text").alias("shape")
        )
        .dropna()
        .distinct()
        .groupBy("shape")
        .agg(
            F.count("*").alias("requests"),
            F.min("requested_at").alias("first"),
            F.max("requested_at").alias("last"),
        )
    )
    return (
        schema_counts.withColumn(
            "shown", F.explode(F.from_json("shape", "array<array<string>>"))
        )
        .groupBy(F.get("shown", 0).alias("path"), F.get("shown", 1).alias("json_type"))
        .agg(
            F.sum("requests").alias("request_count"),
            F.min("first").alias("first_seen_at"),
            F.max("last").alias("last_seen_at"),
        )
    )


def find_date_mismatches(responses: DataFrame) -> DataFrame:
    """Return requests whose response date differs from the requested date."""
    request_keys = loading.REQUESTED_DAY_KEY
    response_date = first_date().alias("observation_date")
    return (
        with_dates(_select_bodies(responses, *request_keys), "response_text")
        .select("request_id", *request_keys, evaluate_once(response_date))
        .filter(F.col("observation_date") != F.col("requested_date"))
        .distinct()
        .withColumn("day_offset", F.datediff(real_date(), real_date("requested_date")))
    )


def _merge_segments(segments: DataFrame, *group_keys: str) -> DataFrame:
    """Merge consecutive segments of a key's requests, counting changes at segment boundaries."""
    previous = F.lag("last").over(Window.partitionBy(*group_keys).orderBy("stretch"))
    return (
        segments.withColumn("changes_at_seam", F.col("first") != previous)
        .groupBy(*group_keys)
        .agg(
            F.sum("requests").alias("requests"),
            (F.sum("changes") + F.count_if("changes_at_seam")).alias("changes"),
            F.min_by("first", "stretch").alias("first"),
            F.max_by("last", "stretch").alias("last"),
        )
    )


def find_revisions(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return keys whose measures change between consecutive responses.

    The number of requests per key is unbounded, so they aren't put in one window partition. They
    are merged in progressively larger request id blocks, capping windows at about 4 million rows.
    """
    requests = loading.get_loadable_responses(responses, cities).select(
        *KEY, "request_id", F.struct(*MEASURES).alias("measures")
    )
    requests = materialize(requests.distinct(), "requests")
    revision_flags = requests.groupBy(*KEY).agg(
        (F.min("measures") != F.max("measures")).alias("revised")
    )
    segments = join_lookup(
        requests, revision_flags.filter("revised"), KEY, "left_semi"
    ).select(
        *KEY,
        F.col("request_id").alias("stretch"),
        F.lit(1).alias("requests"),
        F.lit(0).alias("changes"),
        F.col("measures").alias("first"),
        F.col("measures").alias("last"),
    )
    for _ in range(2):
        blocks = segments.withColumn("block", F.shiftright("stretch", _BLOCK_BITS))
        segments = _merge_segments(blocks, *KEY, "block").withColumnRenamed(
            "block", "stretch"
        )
    return _merge_segments(segments, *KEY).select(
        *KEY,
        F.col("requests").alias("request_count"),
        F.col("changes").alias("revision_count"),
        F.col(f"first.{HIGH}").alias("first_high_f"),
        F.col(f"last.{HIGH}").alias("last_high_f"),
        (F.col("first") != F.col("last")).alias("last_differs"),
    )
