"""Time series on the curated table: rolling means, anomalies, records, dry spells and freshness."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.operators.days import (
    bit_mask,
    day_ordered_window,
    aggregate_by_city_day,
    filter_valid_dates,
    daily_mean_temperature,
    has_temperatures,
    trailing_window,
    with_day_number,
)
from obsflow.operators.loading import refresh_weather_condition
from obsflow.operators.views import CITY_MONTH, with_month
from obsflow.schemas import HIGH, LOW, PRECIPITATION

_RECENT_DAYS = 30


def rolling_temperature(
    observations: DataFrame, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute each city's daily mean temperature and its rolling averages, ignoring missing days."""
    complete = observations.filter(has_temperatures())
    daily = with_day_number(
        aggregate_by_city_day(
            complete, F.avg(daily_mean_temperature()).alias("day_avg_f")
        )
    )
    rolling_cols = []
    for size in window_sizes:
        rolling_cols.append(
            F.avg("day_avg_f").over(trailing_window(size)).alias(f"avg_{size}d_f")
        )
        rolling_cols.append(
            F.count("*").over(trailing_window(size)).alias(f"days_{size}d")
        )
    return daily.select(
        "city", F.col("day").alias("observation_date"), "day_avg_f", *rolling_cols
    )


def monthly_anomalies(observations: DataFrame) -> DataFrame:
    """Compare each city's monthly mean temperature with the same calendar month in other years."""
    monthly_avg = F.col("avg_temperature_f")
    month_window = Window.partitionBy("city", "calendar_month").orderBy("year_month")
    # Use two frames: subtracting a very large value from the overall sum would lose precision.
    preceding = month_window.rowsBetween(Window.unboundedPreceding, -1)
    following = month_window.rowsBetween(1, Window.unboundedFollowing)
    baseline_count = F.count("*").over(preceding) + F.count("*").over(following)
    baseline_sum = F.zeroifnull(F.sum(monthly_avg).over(preceding)) + F.zeroifnull(
        F.sum(monthly_avg).over(following)
    )
    return (
        filter_valid_dates(observations.filter(has_temperatures()))
        .groupBy("city", F.substring("observation_date", 1, 7).alias("year_month"))
        .agg(F.avg(daily_mean_temperature()).alias("avg_temperature_f"))
        .withColumn("calendar_month", F.substring("year_month", 6, 2))
        .withColumns(
            {
                "other_years": baseline_count,
                "normal_f": F.try_divide(baseline_sum, baseline_count),
            }
        )
        .withColumn("anomaly_f", monthly_avg - F.col("normal_f"))
        .drop("calendar_month")
    )


def find_record_breaking_days(observations: DataFrame) -> DataFrame:
    """Return the days on which a city broke its previous record high or low."""
    preceding = day_ordered_window("city").rowsBetween(Window.unboundedPreceding, -1)
    breaks_record = {
        "high": F.col("high") > F.col("old_high"),
        "low": F.col("low") < F.col("old_low"),
    }
    # A city's first value sets a record without breaking one.
    sets_record = {
        kind: F.coalesce(is_broken, F.isnotnull(kind))
        for kind, is_broken in breaks_record.items()
    }

    def build_record(kind: str) -> Column:
        return F.struct(
            breaks_record[kind].alias("broken"),
            F.lit(kind).alias("record_type"),
            F.col(kind).alias("temperature_f"),
            F.col(f"old_{kind}").alias("previous_record_f"),
            F.max(F.when(sets_record[kind], F.col("day")))
            .over(preceding)
            .alias("previous_record_date"),
        )

    previous_records = {
        "old_high": F.max("high").over(preceding),
        "old_low": F.min("low").over(preceding),
    }
    return (
        aggregate_by_city_day(
            observations, F.max(HIGH).alias("high"), F.min(LOW).alias("low")
        )
        .withColumns(previous_records)
        .filter(sets_record["high"] | sets_record["low"])
        .withColumn("records", F.array(build_record("high"), build_record("low")))
        .select("city", F.col("day").alias("observation_date"), F.inline("records"))
        .filter("broken")
        .drop("broken")
    )


def dry_spells(observations: DataFrame, min_days: int = 7) -> DataFrame:
    """Find streaks of consecutive days on which all of a city's valid precipitation values are zero."""
    # Negative values are invalid but need no filter: the maximum is zero only if some value is zero.
    daily = aggregate_by_city_day(
        observations, F.max(PRECIPITATION).alias("wettest"), F.max(HIGH).alias("high")
    )
    return (
        daily.filter(F.col("wettest") == 0)
        .withColumn(
            "spell",
            F.unix_date("day") - F.row_number().over(day_ordered_window("city")),
        )
        .groupBy("city", "spell")
        .agg(
            F.min("day").alias("spell_start"),
            F.max("day").alias("spell_end"),
            F.count("*").alias("day_count"),
            F.max("high").alias("max_high_f"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("spell")
    )


def condition_distribution(observations: DataFrame, codes: DataFrame) -> DataFrame:
    """Compute the weather code distribution per city and month, using current code descriptions."""
    counts = (
        with_month(observations)
        .groupBy(*CITY_MONTH, "weather_code")
        .agg(F.count("*").alias("observation_count"))
    )
    count = F.col("observation_count")
    code = F.col("weather_code")
    rank_window = Window.partitionBy(*CITY_MONTH).orderBy(
        count.desc(), code.asc_nulls_last()
    )
    month_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return refresh_weather_condition(counts, codes).select(
        *CITY_MONTH,
        "weather_code",
        "weather_condition",
        count,
        (count / F.sum(count).over(month_window)).alias("share"),
        (F.row_number().over(rank_window) == 1).alias("prevailing"),
    )


def freshness(observations: DataFrame, cities: DataFrame, as_of: date) -> DataFrame:
    """Report each known city's data lag at ``as_of``, and how many of the last 30 days have data."""
    complete = observations.filter(
        has_temperatures() & (F.col("observation_date") <= str(as_of))
    )
    age_days = F.datediff(F.lit(str(as_of)).cast("date"), "day")
    # Count distinct recent days with a bitmap to avoid a second shuffle.
    recent_day_count = F.bit_count(
        F.bit_or(F.when(age_days < _RECENT_DAYS, bit_mask(age_days)))
    )
    city_stats = (
        filter_valid_dates(complete)
        .groupBy("city")
        .agg(
            F.max("day").alias("last_date"),
            F.min(age_days).alias("days_behind"),
            recent_day_count.cast("bigint").alias("days_present_30"),
        )
    )
    status = F.when(F.isnull("last_date"), "NO_DATA").when(
        F.col("days_behind") == 0, "CURRENT"
    )
    return (
        cities.select("city")
        .join(city_stats, "city", "left")
        .fillna({"days_present_30": 0})
        .withColumn("status", status.otherwise("BEHIND"))
    )


def source_disagreement(observations: DataFrame) -> DataFrame:
    """Compute the temperature spread for each city and date that has multiple sources."""
    warmest = F.min(F.struct(-F.col("top_high"), "source"))
    coldest = F.min(F.struct("least_low", "source"))
    return (
        observations.filter(has_temperatures())
        .groupBy("city", "observation_date", "source")
        .agg(
            F.max(HIGH).alias("top_high"),
            F.min(HIGH).alias("least_high"),
            F.max(LOW).alias("top_low"),
            F.min(LOW).alias("least_low"),
        )
        .groupBy("city", "observation_date")
        .agg(
            F.count("*").alias("source_count"),
            (F.max("top_high") - F.min("least_high")).alias("high_spread_f"),
            (F.max("top_low") - F.min("least_low")).alias("low_spread_f"),
            warmest["source"].alias("warmest_source"),
            coldest["source"].alias("coldest_source"),
        )
        .filter(F.col("source_count") > 1)
    )


def city_records(observations: DataFrame) -> DataFrame:
    """Return each city's row count and record temperatures, with the earliest date of each."""

    def get_date_of_min(value: Column) -> Column:
        sort_key = F.when(value.isNotNull(), F.struct(value, "observation_date"))
        return F.min(sort_key)["observation_date"]

    return observations.groupBy("city").agg(
        F.count("*").alias("total_observations"),
        F.max(HIGH).alias("record_high_f"),
        get_date_of_min(-F.col(HIGH)).alias("record_high_date"),
        F.min(LOW).alias("record_low_f"),
        get_date_of_min(F.col(LOW)).alias("record_low_date"),
    )
