"""Select the responses to load as observations.

A response is *loadable* if its city is known and its first day passes validation. Only the first
loadable response per city, source and date is loaded, and only if that key isn't already stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import any_of, is_true
from obsflow.functions.dates import year_month
from obsflow.operators.bodies import with_first_day
from obsflow.operators.partitioning import (
    first_per_key,
    is_far_smaller,
    join_lookup,
    union_by_name,
)
from obsflow.schemas import KEY, MEASURES
from obsflow.scratch import materialize

REQUESTED_DAY_KEY = ["city", "source", "requested_date"]

# Limits the size of a filter predicate. Above this limit, adjacent ranges are merged.
_MAX_RANGES = 100


def period() -> Column:
    """Return a row's partition value in the curated table: its month, or 'undated'."""
    return F.coalesce(year_month(), F.lit("undated"))


def is_loadable() -> Column:
    return F.isnull("problem")


def has_problem(name: str) -> Column:
    return F.col("problem").eqNullSafe(name)


def has_candidate_key() -> Column:
    """Check that a response passes the null-temperature check and has a date and a known city."""
    passes_null_check = F.col("has_temperature_arrays") & ~F.col("has_null_temperature")
    return is_true(
        passes_null_check
        & F.isnotnull("observation_date")
        & ~has_problem("unknown_city")
    )


@dataclass(frozen=True)
class DateSpan:
    """The months and date ranges covered by a DataFrame, used to prune table scans.

    Dates are grouped into ranges by prefix, so a malformed date doesn't widen the other ranges.
    """

    periods: list[str]
    ranges: list[tuple[str, str]]

    @classmethod
    def of(cls, df: DataFrame) -> "DateSpan":
        date = F.col("observation_date")
        dates = df.select(date).dropna().distinct()

        def aggregate_ranges(*extra_keys: Column) -> DataFrame:
            groups = dates.groupBy(period().alias("period"), *extra_keys)
            # Without the count, the optimizer drops ``distinct`` and sorts all rows by month.
            return groups.agg(
                F.min(date).alias("low"), F.max(date).alias("high"), F.count("*")
            )

        range_rows = (
            aggregate_ranges(F.substring(date, 1, 7))
            .orderBy("low")
            .take(_MAX_RANGES + 1)
        )
        if len(range_rows) > _MAX_RANGES:
            # Safe to collect: there is only one row per calendar month.
            range_rows = sorted(aggregate_ranges().collect())
        step = len(range_rows) // (_MAX_RANGES + 1) + 1
        chunks = [
            range_rows[start : start + step]
            for start in range(0, len(range_rows), step)
        ]
        ranges = [
            (min(r.low for r in chunk), max(r.high for r in chunk)) for chunk in chunks
        ]
        return cls(sorted({row.period for row in range_rows}), ranges)

    def whole_months(self, observations: DataFrame) -> DataFrame:
        date = F.col("observation_date")
        filtered = observations.filter(period().isin(self.periods))
        # Malformed dates share one partition and may sort anywhere, so no range covers them.
        if "undated" in self.periods or not 0 < len(self.periods) <= _MAX_RANGES:
            return filtered
        return filtered.filter(any_of(date.startswith(month) for month in self.periods))

    def restrict(self, observations: DataFrame) -> DataFrame:
        """Filter to the date ranges, with a predicate the Parquet scan can use to skip files."""
        predicates = [
            F.col("observation_date").between(*bounds) for bounds in self.ranges
        ]
        return observations.filter(any_of([F.lit(False), *predicates]))


def parse_responses(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse landed responses using ``with_first_day``. Duplicate deliveries are retained."""
    columns = ["request_id", "city", "source", *extra_columns, "response_text"]
    return with_first_day(responses.select(*columns), "response_text")


def with_body_checksum(responses: DataFrame) -> DataFrame:
    """Add ``body_checksum``, which identifies a response body when it is read again."""
    return responses.withColumn("body_checksum", F.xxhash64("response_text"))


def filter_known_cities(df: DataFrame, cities: DataFrame) -> DataFrame:
    # Use an inner join: a semi join would be pushed below the parsing and shuffle the bodies.
    return join_lookup(df, cities.select("city"), ["city"], "inner")


def with_known_city_flag(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``is_listed``: whether the row's city is in ``cities``."""
    known_cities = cities.select("city", F.lit(True).alias("is_listed"))
    return join_lookup(df, known_cities, ["city"]).fillna({"is_listed": False})


def flag_unknown_cities(parsed: DataFrame, cities: DataFrame) -> DataFrame:
    """Set ``problem`` to 'unknown_city' for unknown cities, overriding any response body error."""
    is_listed = F.col("is_listed")
    problem_columns = {
        "problem": F.when(is_listed, F.col("problem")).otherwise("unknown_city"),
        "field": F.when(is_listed, F.col("field")),
    }
    return (
        with_known_city_flag(parsed, cities)
        .withColumns(problem_columns)
        .drop("is_listed")
    )


def get_loadable_responses(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the key and values of each loadable response, without deduplicating requests."""
    loadable = parse_responses(responses).filter(is_loadable())
    return filter_known_cities(
        loadable.select("request_id", *KEY, *MEASURES, "code_text"), cities
    )


def get_first_loadable_responses(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the first loadable response for each key."""
    return first_per_key(get_loadable_responses(responses, cities), KEY, "request_id")


def get_first_loadable_raw_events(raw_events: DataFrame) -> DataFrame:
    """Return each key's expected values, taken from its first loadable raw event."""
    events = raw_events.select(
        "raw_event_id", "batch_id", "city", "source", "raw_payload"
    )
    loadable = with_first_day(events, "raw_payload", wrapped=True).filter(is_loadable())
    values = loadable.select(*KEY, "raw_event_id", "batch_id", *MEASURES, "code_text")
    return first_per_key(values, KEY, "raw_event_id")


def with_weather_condition(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``weather_condition``. Unknown codes get a fallback label built from ``code_text``."""
    fallback = F.concat(
        F.lit("Unknown weather code: "), F.coalesce("code_text", F.lit("None"))
    )
    return (
        join_lookup(df, codes, ["weather_code"])
        .withColumn("weather_condition", F.coalesce("description", fallback))
        .drop("description")
    )


def refresh_weather_condition(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Recompute ``weather_condition`` from ``weather_code`` for rows without ``code_text``."""
    with_code_text = observations.withColumn(
        "code_text", F.col("weather_code").cast("string")
    )
    return with_weather_condition(with_code_text, codes).drop("code_text")


def _find_existing_keys(df: DataFrame, observations: DataFrame) -> DataFrame:
    """Return stored keys that also occur in ``df``.

    The observations aren't shuffled when ``df`` is small.
    """
    return join_lookup(observations.select(*KEY), df.select(*KEY), KEY, "left_semi")


def with_stored_flag(df: DataFrame, observations: DataFrame) -> DataFrame:
    """Add ``already_stored``. ``df`` must be materialized and have unique keys."""
    stored_keys = (
        _find_existing_keys(df, observations)
        .distinct()
        .withColumn("already_stored", F.lit(True))
    )
    return df.join(stored_keys, KEY, "left").fillna({"already_stored": False})


def exclude_existing_keys(df: DataFrame, observations: DataFrame) -> DataFrame:
    """Drop rows whose key is already stored. ``df`` must be materialized and have unique keys."""
    return df.join(_find_existing_keys(df, observations).distinct(), KEY, "left_anti")


def get_new_observations(
    responses: DataFrame, cities: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the measures that ingesting ``responses`` would add to ``observations``."""
    first_responses = materialize(
        get_first_loadable_responses(responses, cities).drop("code_text"),
        "first-responses",
    )
    return exclude_existing_keys(
        first_responses, DateSpan.of(first_responses).restrict(observations)
    )


def preview_keys(
    responses: DataFrame, cities: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each incoming key's request count, first request id and ``already_stored`` flag."""
    requests = (
        get_loadable_responses(responses, cities).select("request_id", *KEY).distinct()
    )
    keys = requests.groupBy(*KEY).agg(
        F.count("*").alias("request_count"),
        F.min("request_id").alias("first_request_id"),
    )
    keys = materialize(keys, "incoming-keys")
    return with_stored_flag(keys, DateSpan.of(keys).restrict(observations))


def with_key_precedence(
    df: DataFrame, observations: DataFrame, is_eligible: Column, load_order: Column
) -> DataFrame:
    """Add ``already_stored`` and ``first_turn``, each key's lowest eligible ``load_order``.

    ``df`` should be materialized so Spark can use its size to plan the join that prefilters the
    stored keys. That join only pays off for a small ``df``; otherwise all keys are aggregated
    together.
    """
    stored_keys = observations.select(*KEY)
    if is_far_smaller(df.select(*KEY), stored_keys):
        stored_keys = _find_existing_keys(df, observations)
    all_keys = union_by_name(
        df.select(
            *KEY,
            F.when(is_eligible, load_order).alias("turn"),
            F.lit(False).alias("stored")
        ),
        stored_keys.withColumn("stored", F.lit(True)),
    )
    key_summary = all_keys.groupBy(*KEY).agg(
        F.min("turn").alias("first_turn"),
        F.max("stored").alias("already_stored"),
        F.min("stored").alias("only_stored"),
    )
    key_summary = key_summary.filter(~F.col("only_stored")).drop("only_stored")
    return join_lookup(df, key_summary, KEY).fillna({"already_stored": False})


def with_outcomes(
    runs: DataFrame, observations: DataFrame, load_order: Column
) -> DataFrame:
    """Add the ``outcome`` each run would have if the runs executed sequentially in ``load_order``.

    A run is SKIPPED if it has a null temperature, or if its key is stored or was loaded earlier.
    The key is looked up before the remaining arrays are read, so an error in those arrays marks
    a run FAILED only if its key is new. A valid run with a new key is LOADED.
    """
    is_duplicate = F.col("already_stored") | (F.col("first_turn") < load_order)
    outcome = (
        F.when(
            has_problem("null_temperature") | has_candidate_key() & is_duplicate,
            "SKIPPED",
        )
        .when(is_loadable(), "LOADED")
        .otherwise("FAILED")
    )
    with_precedence = with_key_precedence(runs, observations, is_loadable(), load_order)
    return with_precedence.withColumn("outcome", outcome).drop(
        "first_turn", "already_stored"
    )


def parse_for_runs(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply ``parse_responses``, including all the columns required for ingestion."""
    required_columns = ["requested_date", "fetch_error", "body_checksum"]
    return parse_responses(
        with_body_checksum(responses), *required_columns, *extra_columns
    )


def build_response_runs(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Build one parsed run per request, deduplicating repeated deliveries."""
    return flag_unknown_cities(parse_for_runs(responses, "run_type").distinct(), cities)


def get_earliest_responses(responses: DataFrame) -> DataFrame:
    """Parse and return the earliest response for each city, source and requested date."""
    return first_per_key(parse_for_runs(responses), REQUESTED_DAY_KEY, "request_id")


def get_earliest_valid_responses(responses: DataFrame) -> DataFrame:
    """Like ``get_earliest_responses``, but limited to loadable responses for the requested date."""
    is_valid = is_loadable() & (F.col("observation_date") == F.col("requested_date"))
    return first_per_key(
        parse_for_runs(responses).filter(is_valid), REQUESTED_DAY_KEY, "request_id"
    )


def join_responses(
    planned_runs: DataFrame, responses: DataFrame, cities: DataFrame
) -> DataFrame:
    """Join each planned run to its day's response, flagging unmatched runs as 'no_response'."""
    problem = F.when(F.isnull("request_id"), "no_response").otherwise(F.col("problem"))
    joined = join_lookup(planned_runs, responses, REQUESTED_DAY_KEY).withColumn(
        "problem", problem
    )
    return flag_unknown_cities(joined, cities)
