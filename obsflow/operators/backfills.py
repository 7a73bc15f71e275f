"""Plan and validate backfill commands, each a date range for one city and source.

Dates are represented as days since the Unix epoch. Ranges are exploded only when the output needs
one row per day, so a command that spans centuries costs no more than any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.dates import (
    day_count,
    explode_date_range,
    now,
    real_date,
    utc_day,
)
from obsflow.operators import loading
from obsflow.operators.days import (
    day_ordered_window,
    has_temperatures,
    find_streak_boundaries,
)
from obsflow.operators.ordering import with_position
from obsflow.operators.partitioning import join_lookup, union_by_name

# The service returns data for the current day and this many preceding days.
HISTORY_DAYS = 35

SERIES_KEY = ["city", "source"]
# Sort order for processing requested days across multiple commands.
EXECUTION_ORDER = ["backfill_id", "requested_date"]


def day_number(date_column: str) -> Column:
    """Convert a date string column to days since the epoch, or null if the date is invalid."""
    return F.unix_date(real_date(date_column))


def _with_bounds(commands: DataFrame) -> DataFrame:
    bounds = {"first_day": day_number("start_date"), "last_day": day_number("end_date")}
    return commands.withColumns(bounds)


def _has_missing_bound() -> Column:
    return F.isnull("first_day") | F.isnull("last_day")


def get_valid_ranges(commands: DataFrame) -> DataFrame:
    """Return non-empty command ranges, with ``first_day`` and ``last_day`` as epoch days."""
    valid_ranges = _with_bounds(commands).filter(
        F.col("first_day") <= F.col("last_day")
    )
    return valid_ranges.select("backfill_id", *SERIES_KEY, "first_day", "last_day")


def get_malformed_commands(commands: DataFrame) -> DataFrame:
    """Return commands rejected for an invalid start or end date."""
    return _with_bounds(commands).filter(_has_missing_bound()).select(*commands.columns)


def explode_date_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``day``, with its date string in ``requested_date``."""
    return (
        ranges.withColumn("day", explode_date_range("first_day", "last_day"))
        .withColumn("requested_date", F.date_from_unix_date("day").cast("string"))
        .drop("first_day", "last_day")
    )


def get_requested_days(commands: DataFrame) -> DataFrame:
    """Return one row per command and requested date."""
    return explode_date_ranges(get_valid_ranges(commands)).drop("day")


def filter_by_date_bounds(responses: DataFrame, commands: DataFrame) -> DataFrame:
    """Filter responses to the overall date bounds of the commands, using predicate pushdown."""
    bounds = F.date_from_unix_date(F.min("first_day")), F.date_from_unix_date(
        F.max("last_day")
    )
    start, end = (
        get_valid_ranges(commands).agg(*[day.cast("string") for day in bounds]).first()
    )
    return responses.filter(F.col("requested_date").between(start, end))


def filter_by_series_bounds(
    df: DataFrame, date_column: str, commands: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows between the earliest and latest dates requested for their city and source.

    The optimizer pushes a semi join down to the scan of ``df``, but leaves an inner join in place.
    """
    series_bounds = (
        get_valid_ranges(commands)
        .groupBy(*SERIES_KEY)
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )
    in_bounds = day_number(date_column).between(F.col("first_day"), F.col("last_day"))
    return join_lookup(df, series_bounds, SERIES_KEY, how, in_bounds).select(
        *df.columns
    )


def check_availability(
    commands: DataFrame, cities: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Check each command against the service's available date range at submission time."""
    first = F.col("first_day")
    last = F.col("last_day")
    today = F.unix_date(utc_day("submitted_at"))
    rejection_reason = (
        F.when(_has_missing_bound(), "INVALID_DATES")
        .when(~F.col("is_listed"), "UNKNOWN_CITY")
        .when(first > last, "EMPTY")
    )
    first_covered = F.greatest(first, today - history_days)
    last_covered = F.least(last, today)

    def count_days(start: Column, end: Column) -> Column:
        num_days = F.when(F.isnull("refusal") & (start <= end), end - start + 1)
        return num_days.otherwise(0).cast("bigint")

    requested = F.col("days_requested")
    available = F.col("days_available")
    coverage = F.when(available == requested, "AVAILABLE").when(
        available == 0, "UNAVAILABLE"
    )
    return (
        _with_bounds(loading.with_known_city_flag(commands, cities))
        .withColumn("refusal", rejection_reason)
        .withColumn("days_requested", count_days(first, last))
        .withColumn("days_available", count_days(first_covered, last_covered))
        .select(
            "backfill_id",
            F.coalesce("refusal", coverage.otherwise("PARTIAL")).alias("verdict"),
            requested,
            available,
            F.when(available > 0, F.date_from_unix_date(first_covered)).alias(
                "first_available"
            ),
            F.when(available > 0, F.date_from_unix_date(last_covered)).alias(
                "last_available"
            ),
        )
    )


def _range_boundaries(first_day: Column, last_day: Column, delta_column: str) -> Column:
    """Emit two (``day``, ``delta_column``) rows: +1 on the first day and -1 after the last."""
    start_event = F.struct(first_day.alias("day"), F.lit(1).alias(delta_column))
    end_event = F.struct((last_day + 1).alias("day"), F.lit(-1).alias(delta_column))
    return F.inline(F.array(start_event, end_event))


def find_missing_ranges(
    commands: DataFrame, cities: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the minimal set of ranges covering requested days that have no observation.

    Uses a sweep line: commands and stored days are converted to start and end events, and running
    sums over those events identify the days that are requested but not stored.
    """
    ranges = loading.filter_known_cities(get_valid_ranges(commands), cities)
    stored = filter_by_series_bounds(observations, "observation_date", commands)
    stored_day = day_number("observation_date")
    boundary_events = union_by_name(
        ranges.select(
            *SERIES_KEY,
            _range_boundaries(F.col("first_day"), F.col("last_day"), "wanted"),
        ),
        stored.select(*SERIES_KEY, _range_boundaries(stored_day, stored_day, "stored")),
    ).fillna(0, ["wanted", "stored"])
    series_window = day_ordered_window(*SERIES_KEY)
    cumulative = series_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_missing = (F.sum("wanted").over(cumulative) > 0) & (
        F.sum("stored").over(cumulative) == 0
    )
    return (
        boundary_events.groupBy(*SERIES_KEY, "day")
        .agg(F.sum("wanted").alias("wanted"), F.sum("stored").alias("stored"))
        .withColumn("missing", is_missing)
        .withColumn(
            "changes",
            F.col("missing") != F.lag("missing", 1, False).over(series_window),
        )
        .filter("changes")
        .withColumn("last_day", F.lead("day").over(series_window) - 1)
        .filter("missing")
        .select(
            *SERIES_KEY,
            F.date_from_unix_date("day").alias("range_start"),
            F.date_from_unix_date("last_day").alias("range_end"),
        )
        .withColumn("day_count", day_count("range_start", "range_end"))
    )


def find_date_gaps(observations: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between observations for each city and source."""
    next_day = F.lead("day").over(day_ordered_window(*SERIES_KEY))
    return (
        find_streak_boundaries(observations, SERIES_KEY)
        .withColumns(
            {"gap_start": F.date_add("day", 1), "gap_end": F.date_sub(next_day, 1)}
        )
        .filter(F.col("ends") & (F.col("gap_start") <= F.col("gap_end")))
        .select(*SERIES_KEY, "gap_start", "gap_end")
        .withColumn("day_count", day_count("gap_start", "gap_end"))
    )


def find_temperature_gaps(observations: DataFrame) -> DataFrame:
    """Return date gaps per city and source, considering only rows with both temperatures."""
    return find_date_gaps(observations.filter(has_temperatures()))


def build_backfill_commands(observation_keys: DataFrame) -> DataFrame:
    """Build the fewest commands covering the keys, which must be unique and have valid dates."""
    streak_id = F.col("day") - F.row_number().over(day_ordered_window(*SERIES_KEY))
    date_column = "observation_date"
    ranges = (
        observation_keys.withColumn("day", day_number(date_column))
        .withColumn("stretch", streak_id)
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            F.min(date_column).alias("start_date"), F.max(date_column).alias("end_date")
        )
    )
    numbered = with_position(ranges.drop("stretch"), [*SERIES_KEY, "start_date"])
    return numbered.withColumnRenamed("position", "backfill_id").withColumn(
        "submitted_at", now()
    )
