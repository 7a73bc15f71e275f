"""Tests for sketches, outlier clipping and models against exact results and held-out data."""

import math
from collections import Counter
from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from obsflow.operators import estimates, models, outliers
from obsflow.operators.partitioning import union_by_name
from obsflow.plans import audits, climate, quality
from obsflow.schemas import HIGH, LOW, PRECIPITATION
from obsflow.sources.dataset import Dataset
from tests.one_by_one import parse_iso_date
from tests.support import (
    assert_same_rows,
    collect_dicts,
    group_by_key,
    observation,
    observations,
    read_table_rows,
    to_tuples,
)


def read_rows_with_valid_dates(data_dir):
    rows = read_table_rows(data_dir, "weather_observations")
    return [
        {**row, "day": day}
        for row in rows
        if (day := parse_iso_date(row["observation_date"]))
    ]


def has_plausible_temperatures(row, *column_names):
    return all(
        row[name] is not None and -80 <= row[name] <= 135 for name in column_names
    )


def assert_percentiles(values, percentiles, probabilities, relative_error):
    values = sorted(values)
    assert list(percentiles) == sorted(percentiles)
    for percentile, probability in zip(percentiles, probabilities, strict=True):
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == percentile
        ]
        assert (
            min(abs(rank - probability * len(values)) for rank in ranks)
            <= relative_error * len(values) + 1
        )


def test_approx_temperature_percentiles_are_within_tolerance(spark, data_dir):
    rows = read_table_rows(data_dir, "weather_observations")
    highs = group_by_key(
        (row["city"], row[HIGH]) for row in rows if row[HIGH] is not None
    )
    for city, count, *percentiles in to_tuples(
        climate.approx_temperature_percentiles(spark, data_dir)
    ):
        assert count == len(highs[city])
        assert_percentiles(highs.pop(city), percentiles, [0.05, 0.5, 0.95], 0.01)
    assert not highs


def test_approx_run_duration_percentiles_are_within_tolerance(spark, data_dir):
    durations = group_by_key(
        (
            (run["run_type"], run["status"]),
            (run["finished_at"] - run["started_at"]).total_seconds(),
        )
        for run in read_table_rows(data_dir, "ingest_runs")
        if run["finished_at"] and run["finished_at"] >= run["started_at"]
    )
    groups = to_tuples(audits.approx_run_durations(spark, data_dir))
    for run_type, status, count, *percentiles, max_duration in groups:
        seconds = durations.pop((run_type, status))
        assert (count, max_duration) == (len(seconds), max(seconds))
        assert_percentiles(seconds, percentiles, [0.5, 0.95, 0.99], 0.002)
    assert not durations


def test_approx_distinct_request_counts_are_within_tolerance(spark, data_dir):
    keys_by_period = group_by_key(
        (period, (row["city"], row["source"], row["requested_date"]))
        for row in read_table_rows(data_dir, "api_responses")
        for period in (
            f"{row['requested_at']:%Y-%m-%d}",
            f"{row['requested_at']:%Y-%m}",
            "all",
        )
    )
    for period, row_count, *approx_counts in to_tuples(
        audits.approx_request_coverage(spark, data_dir)
    ):
        keys = keys_by_period.pop(period)
        exact_counts = [len({city for city, _, _ in keys}), len(set(keys))]
        assert row_count == len(keys) and approx_counts == pytest.approx(
            exact_counts, rel=0.05, abs=3
        )
    assert not keys_by_period


def assert_heavy_hitters(rows, exact_counts):
    total = exact_counts.total()
    approx_counts = {(city, source): n for city, source, n, _ in rows}
    assert len(approx_counts) == len(rows) and all(row[3] == total for row in rows)
    assert {
        key for key, count in exact_counts.items() if count >= 0.004 * total
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.002 * total >= abs(estimate - exact_counts[key])


def test_approx_busiest_requesters_finds_heavy_hitters(spark, data_dir):
    exact_counts = Counter(
        (row["city"], row["source"])
        for row in read_table_rows(data_dir, "api_responses")
    )
    assert_heavy_hitters(
        to_tuples(audits.approx_busiest_requesters(spark, data_dir)), exact_counts
    )


def test_early_heavy_hitters_are_retained_when_sketch_capacity_is_exceeded(spark):
    city = (
        F.when(F.col("id") < 40_000, F.col("id") % 50)
        .otherwise(F.col("id"))
        .cast("string")
    )
    df = spark.range(200_000, numPartitions=3)
    df = df.select(city.alias("city"), F.lit("s").alias("source"))
    assert_heavy_hitters(
        to_tuples(estimates.top_requesters(df)), Counter(to_tuples(df))
    )


def reference_sigma_clip(rows):
    groups = group_by_key(
        ((row["city"], day.month), Fraction(repr(row[HIGH])))
        for row in rows
        if row[HIGH] is not None and (day := parse_iso_date(row["observation_date"]))
    )
    for group_key, values in groups.items():
        retained, iterations = values, 0
        while True:
            mean = sum(retained) / len(retained)
            squared_threshold = (
                9 * sum((value - mean) ** 2 for value in retained) / len(retained)
            )
            inliers = [
                value for value in retained if (value - mean) ** 2 <= squared_threshold
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        counts = iterations, len(retained), len(values) - len(retained)
        yield *group_key, *counts, *map(float, (mean, min(retained), max(retained)))


def test_outlier_clipping_matches_reference(spark, data_dir):
    expected = reference_sigma_clip(read_table_rows(data_dir, "weather_observations"))
    assert_same_rows(
        to_tuples(quality.temperature_outlier_clipping(spark, data_dir)), expected
    )


@pytest.mark.parametrize("values_per_task", [0, 3, 1_000])
def test_single_task_and_distributed_clipping_match_reference(spark, values_per_task):
    highs = {
        "equal": [70.1] * 30,
        "on the limit": [70.1] * 9 + [999.9],
        "just beyond": [70.1] * 10 + [999.9],
        "peeled": [60 + n / 10 for n in range(40)] + [90.0, -400.0, 9e3, 1e6],
        "huge": [30 + n / 10 for n in range(200)] + [999.9, 1e15],
        "fill value": [30 + n / 10 for n in range(200)] + [999.9, 9.96921e36],
    }
    rows = [
        observation(high=high, city=city)
        for city, values in highs.items()
        for high in values
    ]
    clipped_df = outliers.clip_highs(observations(spark, *rows), values_per_task)
    assert_same_rows(to_tuples(clipped_df), reference_sigma_clip(rows))


def test_clipping_is_consistent_at_default_task_size_boundary(spark):
    def make_highs_df(count, outlier):
        inliers_df = spark.range(count - 2).select(
            (30 + F.col("id") / 1000).alias(HIGH)
        )
        key_columns = {
            "city": F.lit(f"{count} {outlier}"),
            "observation_date": F.lit("2025-11-04"),
        }
        return inliers_df.union(
            spark.range(1).select(F.explode(F.lit([999.9, outlier])))
        ).withColumns(key_columns)

    group_dfs = [
        make_highs_df(count, outlier)
        for count in (50_000, 50_001)
        for outlier in (1e15, 9.96921e36)
    ]
    clipped_df = outliers.clip_highs(union_by_name(*group_dfs)).drop(
        "city", "calendar_month"
    )
    expected = [
        (2, 49_998, 2, 54.9985, 30.0, 79.997),
        (2, 49_999, 2, 54.999, 30.0, 79.998),
    ]
    assert_same_rows(to_tuples(clipped_df), expected * 2)


def test_seasonal_model_matches_least_squares_fit(spark, data_dir):
    valid_rows = [
        row
        for row in read_rows_with_valid_dates(data_dir)
        if has_plausible_temperatures(row, HIGH, LOW)
    ]
    expected = []
    for city, rows in group_by_key((row["city"], row) for row in valid_rows).items():
        if len({row["day"] for row in rows}) >= 365:
            years = (
                np.array([(row["day"] - date(2000, 1, 1)).days for row in rows])
                / 365.25
            )
            design_matrix = np.c_[
                np.ones(len(rows)), np.cos(math.tau * years), np.sin(math.tau * years)
            ]
            coefficients, rss, *_ = np.linalg.lstsq(
                design_matrix, [(row[HIGH] + row[LOW]) / 2 for row in rows]
            )
            expected.append(
                (city, len(rows), *coefficients.tolist(), math.sqrt(rss[0] / len(rows)))
            )
    assert_same_rows(
        to_tuples(climate.seasonal_temperature_model(spark, data_dir)), expected
    )


def test_forecast_covers_held_out_days_and_beats_persistence_baseline(spark, data_dir):
    valid_rows = [
        row
        for row in read_rows_with_valid_dates(data_dir)
        if has_plausible_temperatures(row, HIGH)
    ]
    highs_by_city_day = group_by_key(
        ((row["city"], row["day"].toordinal()), row[HIGH]) for row in valid_rows
    )
    mean_highs = {
        key: sum(values) / len(values) for key, values in highs_by_city_day.items()
    }
    expected = [
        (city, date.fromordinal(day), mean_highs[city, day - 1], high)
        for (city, day), high in mean_highs.items()
        if day >= climate.TRAIN_BEFORE.toordinal() and (city, day - 1) in mean_highs
    ]
    rows = to_tuples(climate.next_day_high_forecast(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(math.isfinite(row[4]) for row in rows)
    if len(rows) >= 2_000:
        previous, actual, predicted = np.array([row[2:] for row in rows]).T
        assert (
            np.abs(predicted - actual).mean() <= 0.98 * np.abs(previous - actual).mean()
        )


def test_forecast_does_not_leak_same_day_or_future_data(spark, sample_dir):
    original_df = Dataset(spark, sample_dir).observations
    on_or_after_cutoff = F.col("observation_date") >= "2025-08-15"
    perturbed_df = original_df.withColumn(
        HIGH, F.col(HIGH) - F.when(on_or_after_cutoff, 1).otherwise(0)
    )
    forecasts = [
        models.forecast_highs(df, climate.TRAIN_BEFORE).filter(
            "observation_date <= '2025-08-15'"
        )
        for df in (original_df, perturbed_df)
    ]
    assert_same_rows(
        *[to_tuples(forecast_df.drop("actual_high_f")) for forecast_df in forecasts]
    )


def test_imputation_covers_non_training_rows_and_beats_majority_baseline(
    spark, data_dir
):
    known_codes = {
        row["weather_code"] for row in read_table_rows(data_dir, "weather_codes")
    }
    training_counts, expected = Counter(), []
    for row in read_rows_with_valid_dates(data_dir):
        code = row["weather_code"]
        if None in (row[HIGH], row[LOW], row[PRECIPITATION]):
            continue
        if code in known_codes and row["day"] < climate.TRAIN_BEFORE:
            training_counts[code] += 1
        else:
            role = "test" if code in known_codes else "impute"
            expected.append(
                (row["city"], row["source"], row["observation_date"], role, code)
            )
    rows = to_tuples(climate.weather_code_imputation(spark, data_dir))
    assert_same_rows([row[:5] for row in rows], expected)
    assert {row[5] for row in rows} <= training_counts.keys()
    held_out = [row[4:] for row in rows if row[3] == "test"]
    if len(held_out) >= 2_000:
        actual, predicted = np.array(held_out).T
        majority_code = max(training_counts, key=training_counts.get)
        assert (actual == predicted).mean() >= (actual == majority_code).mean() + 0.1


@pytest.mark.parametrize(
    ("training_days", "predicted"), [([], None), (["2024-01-01"], 3)]
)
def test_imputation_handles_empty_or_single_class_training_set(
    spark, sample_dir, training_days, predicted
):
    df = observations(
        spark, *map(observation, training_days), observation(weather_code=61)
    )
    imputed_df = models.impute_codes(
        df, Dataset(spark, sample_dir).codes, climate.TRAIN_BEFORE
    )
    assert [row["predicted_code"] for row in collect_dicts(imputed_df)] == [predicted]


def test_climate_clusters_are_compact_and_use_expected_features(spark, data_dir):
    by_city = group_by_key(
        (
            row["city"],
            ((row[HIGH] + row[LOW]) / 2, row[HIGH] - row[LOW], row[PRECIPITATION] > 0),
        )
        for row in read_table_rows(data_dir, "weather_observations")
        if has_plausible_temperatures(row, HIGH, LOW)
        and row[PRECIPITATION] is not None
        and row[PRECIPITATION] >= 0
    )
    expected_features = [
        (city, *np.mean(v, axis=0).tolist())
        for city, v in by_city.items()
        if len(v) >= 30
    ]
    rows = to_tuples(climate.climate_clusters(spark, data_dir))
    assert_same_rows([row[:4] for row in rows], expected_features)
    if rows:
        points, labels = np.array([row[1:4] for row in rows]), np.array(
            [row[4] for row in rows]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(labels) == set(range(6))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(6)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
        assert (
            squared_distances[np.arange(len(rows)), labels].sum()
            <= (points**2).sum() / 2
        )


def test_no_cluster_is_empty_when_most_cities_have_identical_features(spark):
    highs = [70.0] * 300 + [71.0, 72.0, 73.0, 74.0, 130.0]
    rows = [observation(high=high, city=f"c{i}") for i, high in enumerate(highs)]
    clustered_df = models.cluster_cities_by_climate(
        observations(spark, *rows), min_rows=1
    )
    assert {row["cluster"] for row in collect_dicts(clustered_df)} == set(range(6))
