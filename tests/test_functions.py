"""Test rounding and formatting against Python's decimal arithmetic and standard library."""

import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import quote_plus

from obsflow.functions.dates import ledger_time, real_date, stamp_time, year_month
from obsflow.functions.text import plain_decimal, url_value
from obsflow.operators import views
from tests.support import (
    column,
    collect_dicts,
    make_df,
    group_by_key,
    observation,
    observations,
)


def apply_column_function(spark, data_type, values, function):
    rows = [{"number": index, "value": value} for index, value in enumerate(values)]
    df = make_df(spark, f"number bigint, value {data_type}", rows)
    return column(df.withColumn("result", function("value")), "result", "number")


def round_half_up(value, scale):
    return float(value.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP))


def test_views_round_half_away_from_zero_on_exact_values(spark):
    rng = random.Random(2)

    def random_decimal(limit, scale):
        return Decimal(rng.randint(-limit, limit)).scaleb(-scale)

    rows = [
        (
            f"city {index % 700}",
            random_decimal(999, 1),
            random_decimal(999, rng.choice([1, 2])),
            random_decimal(50, 4),
        )
        for index in range(2_000)
    ]
    df = observations(
        spark,
        *[
            observation("2025-01-01", *map(float, row), city=city)
            for city, *row in rows
        ],
    )
    daily_averages = column(views.daily_summary(df), "avg_temperature_f")
    assert daily_averages == sorted(
        round_half_up((high + low) / 2, 1) for _, high, low, _ in rows
    )
    measures_by_city = group_by_key((city, measures) for city, *measures in rows)
    for summary in collect_dicts(views.monthly_summary(df.repartition(5))):
        highs, lows, precipitation = zip(*measures_by_city[summary["city"]])
        assert summary["avg_temperature_f"] == round_half_up(
            sum(highs + lows) / (2 * len(highs)), 1
        )
        assert summary["min_temperature_f"] == round_half_up(min(lows), 1)
        assert summary["total_precipitation_inches"] == round_half_up(
            sum(precipitation), 3
        )


def test_registered_views_are_queryable_by_name(spark):
    views.register_views(
        observations(spark, observation(high=70.1, low=60.0, rain=None))
    )
    summary = spark.sql("SELECT * FROM monthly_weather_summary").first()
    assert (summary.avg_temperature_f, summary.total_precipitation_inches) == (
        65.1,
        None,
    )
    assert [spark.table(name).count() for name in views.VIEWS] == [1, 1, 1]


def test_plain_decimal_uses_shortest_form_without_exponent(spark):
    rng = random.Random(4)
    values = [
        0.0,
        -0.0,
        77.0,
        0.004,
        0.002,
        -0.0007,
        5e-5,
        1e7,
        123456789.125,
        2e23,
        0.1 + 0.2,
    ]
    values += [
        round(rng.uniform(-9, 9), 3) * 10.0 ** rng.randint(-9, 12) for _ in range(500)
    ]
    expected = [f"{Decimal(repr(value)):f}" for value in values]
    expected = [text if "." in text else f"{text}.0" for text in expected]
    assert apply_column_function(spark, "double", [*values, None], plain_decimal) == [
        *expected,
        None,
    ]


def test_url_values_are_form_encoded(spark):
    texts = ["".join(map(chr, range(1, 128))), "Etc/GMT+6", "é雨\U0001f327", "%7E"]
    assert apply_column_function(spark, "string", texts, url_value) == [
        quote_plus(text) for text in texts
    ]


def test_year_month_is_more_lenient_than_date_parsing(spark):
    texts = ["2024-02-29", "2024-02-30", "2024-02-03T00:00"]
    texts += ["2024-2-3", "2024-13-05", " 2024-02-03"]
    assert (
        apply_column_function(spark, "string", texts, year_month)
        == ["2024-02"] * 3 + [None] * 3
    )
    assert (
        list(map(bool, apply_column_function(spark, "string", texts, real_date)))
        == [True] + [False] * 5
    )


def test_timestamps_are_formatted_in_utc_without_fractional_seconds(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    expected_iso = [ts.isoformat(timespec="seconds") for ts in timestamps]
    expected_sql = [f"{ts:%Y-%m-%d %H:%M:%S}" for ts in timestamps]
    assert apply_column_function(
        spark, "timestamp", [*timestamps, None], ledger_time
    ) == [*expected_iso, None]
    assert (
        apply_column_function(spark, "timestamp", timestamps, stamp_time)
        == expected_sql
    )
