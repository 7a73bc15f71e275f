"""Compute the progress of backfills that process a date range daily and stop at the first error.

Backfills are not simulated individually. For each city, source and day, window functions precompute
where a backfill starting on that day would stop, so a command only looks up its first day. The
windows have one row per day, so partition size is bounded by the date range regardless of the
number of responses or commands.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from obsflow.operators import loading
from obsflow.operators.backfills import (
    SERIES_KEY,
    day_number,
    explode_date_ranges,
    get_valid_ranges,
    filter_by_series_bounds,
)
from obsflow.operators.partitioning import join_lookup, union_by_name
from obsflow.schemas import KEY
from obsflow.scratch import materialize

_DAY_KEY = [*SERIES_KEY, "day"]


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy(F.desc("day"))


def _current_and_later_days_window() -> WindowSpec:
    return _latest_first_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _with_next_stop(days: DataFrame, stop_condition: Column) -> DataFrame:
    """Add columns showing where a backfill starting on each day would stop.

    ``next_stop`` is the first day that meets ``stop_condition`` or has no row. ``last_tried`` is
    the last day up to and including ``next_stop`` that has a row.
    """
    day = F.col("day")
    lookahead_window = _current_and_later_days_window()
    precedes_gap = ~F.lag(day).over(_latest_first_window()).eqNullSafe(day + 1)
    stop_columns = {
        "next_stop": F.min("stop").over(lookahead_window),
        "last_tried": F.min(F.when(F.isnotnull("stop"), day)).over(lookahead_window),
    }
    stop_day = F.when(stop_condition, day).when(precedes_gap, day + 1)
    return days.withColumn("stop", stop_day).withColumns(stop_columns).drop("stop")


def resolve_executed_days(
    commands: DataFrame,
    responses: DataFrame,
    observations: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Return the days executed when the commands run sequentially, each with its response.

    ``responses`` holds the parsed response for each day; see ``loading.get_earliest_responses``.
    """
    # Errors detected only after the key lookup are harmless if the key already exists.
    is_invalid = ~loading.is_loadable() & ~loading.has_problem("null_temperature")
    may_fail = is_invalid & ~(loading.has_candidate_key() & F.col("already_stored"))
    key_may_exist = loading.has_candidate_key() & F.isnotnull("first_turn")
    known_city_responses = loading.filter_known_cities(responses, cities)
    days = loading.with_key_precedence(
        known_city_responses, observations, loading.is_loadable(), F.lit(0)
    ).select(
        *SERIES_KEY,
        day_number("requested_date").alias("day"),
        (may_fail & ~key_may_exist).alias("fails"),
        (may_fail & key_may_exist).alias("is_doubtful"),
    )
    days = materialize(_with_next_stop(days, F.col("fails")), "backfill-days")

    next_stops = days.select(*SERIES_KEY, F.col("day").alias("first_day"), "next_stop")
    ranges = (
        join_lookup(get_valid_ranges(commands), next_stops, [*SERIES_KEY, "first_day"])
        .withColumn(
            "last_day", F.least("last_day", F.coalesce("next_stop", "first_day"))
        )
        .drop("next_stop")
    )
    runs = loading.join_responses(explode_date_ranges(ranges), responses, cities)
    ambiguous_days = days.filter("is_doubtful").select(*_DAY_KEY)
    if not ambiguous_days.isEmpty():
        runs = _resolve_ambiguous_days(
            materialize(runs, "backfill-runs"), ambiguous_days
        )
    return runs.drop("day")


def _resolve_ambiguous_days(runs: DataFrame, ambiguous_days: DataFrame) -> DataFrame:
    """Resolve days with an invalid response whose key another day's response could load.

    Such a day is skipped if the other response ran earlier. Otherwise it stops its backfill, which
    affects the keys that later commands find loaded. Start by assuming all such days fail, then
    repeatedly clear those whose key was loaded earlier until reaching a fixed point. Each run
    depends only on earlier runs, so this converges to the result of sequential execution.
    """
    run_order = F.struct("backfill_id", "day")
    failing = materialize(
        join_lookup(runs, ambiguous_days, _DAY_KEY, "left_semi"), "doubtful-days"
    )
    failing_count = failing.count()
    while True:
        stop_days = failing.groupBy("backfill_id").agg(F.min("day").alias("stop"))
        executed = join_lookup(runs, stop_days, ["backfill_id"])
        executed = executed.filter(
            F.isnull("stop") | (F.col("day") <= F.col("stop"))
        ).drop("stop")
        first_loads = (
            executed.filter(loading.is_loadable())
            .groupBy(*KEY)
            .agg(F.min(run_order).alias("loaded"))
        )
        still_failing = join_lookup(failing, first_loads, KEY)
        still_failing = still_failing.filter(
            F.isnull("loaded") | (F.col("loaded") > run_order)
        ).drop("loaded")
        failing = materialize(still_failing, "doubtful-days")
        previous_count = failing_count
        failing_count = failing.count()
        if failing_count == previous_count:
            return executed


def _count_restarts_per_day(responses: DataFrame) -> DataFrame:
    """Return whether any attempt ``passes`` for each day, and the ``restarts`` used on that day."""
    attempts = loading.parse_responses(responses, "requested_date").select(
        "request_id",
        *SERIES_KEY,
        day_number("requested_date").alias("day"),
        F.col("has_all_arrays").alias("works"),
    )
    attempts = materialize(attempts.distinct(), "attempts")
    first_successes = (
        attempts.filter("works")
        .groupBy(*_DAY_KEY)
        .agg(F.min("request_id").alias("first_working"))
    )
    no_prior_success = F.isnull("first_working") | (
        F.col("request_id") < F.col("first_working")
    )
    failures = join_lookup(
        attempts.filter(~F.col("works")), first_successes, _DAY_KEY
    ).filter(no_prior_success)
    # Every attempt after the first counts as a restart.
    return (
        union_by_name(first_successes, failures.select(*_DAY_KEY))
        .groupBy(*_DAY_KEY)
        .agg(
            (F.count("first_working") > 0).alias("passes"),
            (F.count("*") - 1).alias("restarts"),
        )
    )


def count_retry_rounds(
    commands: DataFrame, responses: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute each backfill's round count and progress when it restarts from each failed day.

    Each restart consumes one failed attempt, so a range's restart count is the difference between
    the running totals at its first day and its last attempted day.
    """
    ranges = loading.filter_known_cities(get_valid_ranges(commands), cities)
    days = _count_restarts_per_day(
        filter_by_series_bounds(responses, "requested_date", commands)
    )
    days = _with_next_stop(days, ~F.col("passes"))
    days = days.withColumn(
        "restarts_from", F.sum("restarts").over(_current_and_later_days_window())
    )
    start_totals = days.withColumnRenamed("day", "first_day").drop("passes", "restarts")
    end_totals = days.select(
        *SERIES_KEY,
        F.col("day").alias("end_day"),
        (F.col("restarts_from") - F.col("restarts")).alias("restarts_after"),
    )
    backfills = join_lookup(ranges, start_totals, [*SERIES_KEY, "first_day"])
    backfills = backfills.withColumn("end_day", F.least("last_day", "last_tried"))
    restarts = F.coalesce(F.col("restarts_from") - F.col("restarts_after"), F.lit(0))
    stop_day = F.coalesce("next_stop", "first_day")
    last_day = F.col("last_day")
    return join_lookup(backfills, end_totals, [*SERIES_KEY, "end_day"]).select(
        "backfill_id",
        (restarts + 1).alias("rounds"),
        (F.least(stop_day, last_day + 1) - F.col("first_day"))
        .cast("bigint")
        .alias("days_done"),
        F.when(stop_day <= last_day, F.date_from_unix_date(stop_day)).alias(
            "stopped_at"
        ),
        (stop_day > last_day).alias("completed"),
    )
