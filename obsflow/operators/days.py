"""Aggregate observations to daily granularity.

All time series build on these helpers. With one row per day, a window partition for a city or
station is bounded by the number of calendar days, even for a city with thousands of stations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from obsflow.functions import evaluate_once
from obsflow.functions.dates import real_date
from obsflow.schemas import HIGH, LOW

# Temperatures outside this range are sentinel values or errors.
PLAUSIBLE_RANGE_F = (-80, 135)

_DAYS_PER_BITMAP = 64


def has_temperatures() -> Column:
    return F.isnotnull(HIGH) & F.isnotnull(LOW)


def is_plausible(temperature_column: str) -> Column:
    return F.col(temperature_column).between(*PLAUSIBLE_RANGE_F)


def daily_mean_temperature() -> Column:
    """Return the unrounded mean of the daily high and low."""
    return (F.col(HIGH) + F.col(LOW)) / 2


def bit_mask(index: Column) -> Column:
    """Return a bigint with only the bit at ``index`` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), index)


def filter_valid_dates(observations: DataFrame) -> DataFrame:
    """Keep rows with a valid date and add the parsed date as ``day``."""
    return observations.select("*", evaluate_once(real_date().alias("day"))).dropna(
        subset="day"
    )


def aggregate_by_city_day(observations: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate observations by ``city`` and ``day`` across all sources."""
    return filter_valid_dates(observations).groupBy("city", "day").agg(*agg_exprs)


def find_streak_boundaries(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``day`` that starts or ``ends`` a streak of consecutive observed days per key.

    Days are packed into 64-bit bitmaps, which greatly reduces shuffle size for dense histories.
    A streak that crosses a bitmap boundary is returned as two adjacent streaks.
    """
    epoch_day = F.unix_date("day")
    bitmap = F.col("present")
    offset = F.pmod(epoch_day, F.lit(_DAYS_PER_BITMAP))
    start_bits = bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1)))
    end_bits = bitmap.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bitmap, 1)))
    return (
        filter_valid_dates(observations)
        .groupBy(*keys, (epoch_day - offset).alias("start"))
        .agg(F.bit_or(bit_mask(offset)).alias("present"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_BITMAP - 1)))
        )
        .filter(F.getbit(start_bits.bitwiseOR(end_bits), "offset") == 1)
        .select(
            *keys,
            F.date_from_unix_date(F.col("start") + F.col("offset")).alias("day"),
            (F.getbit(end_bits, "offset") == 1).alias("ends"),
        )
    )


def day_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``day``."""
    return Window.partitionBy(*keys).orderBy("day")


def trailing_window(num_days: int, ending: int = 0) -> WindowSpec:
    """Return a per-city window of ``num_days`` calendar days, up to ``ending`` days before the row."""
    city_window = Window.partitionBy("city").orderBy("day_number")
    return city_window.rangeBetween(1 - num_days - ending, -ending)


def with_day_number(df: DataFrame) -> DataFrame:
    """Add ``day_number``, the epoch day that ``trailing_window`` uses for its range frame."""
    return df.withColumn("day_number", F.unix_date("day"))
