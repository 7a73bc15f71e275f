"""Models on the curated table: seasonal curves, forecasts, code imputation and climate clusters."""

import math
from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import ColumnOrName, sum_of
from obsflow.operators.days import (
    aggregate_by_city_day,
    filter_valid_dates,
    daily_mean_temperature,
    has_temperatures,
    is_plausible,
    trailing_window,
    with_day_number,
)
from obsflow.operators.partitioning import join_lookup
from obsflow.schemas import HIGH, KEY, LOW, PRECIPITATION
from obsflow.scratch import materialize

_DAYS_PER_YEAR = 365.25
# Trailing window sizes, in days, for the mean highs used as forecast features.
_FORECAST_SPANS = (2, 7, 21)
_CLUSTERING_ATTEMPTS = 10


def _vector(*features: ColumnOrName) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def _is_before(cutoff: date) -> Column:
    return F.col("day") < F.lit(cutoff.isoformat()).cast("date")


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def fit_seasonal_curves(observations: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit ``mean_f + cos_f * cos(a) + sin_f * sin(a)`` to each city's daily mean temperatures.

    The angle ``a`` is the time of year. Least squares needs only sums of products, so all cities
    are fitted with one aggregation and a closed-form solution.
    """
    city_days = aggregate_by_city_day(
        observations.filter(is_plausible(HIGH) & is_plausible(LOW)),
        F.count("*").alias("rows"),
        F.avg(daily_mean_temperature()).alias("y"),
        F.var_pop(daily_mean_temperature()).alias("scatter"),
    )
    angle = F.datediff("day", F.lit("2000-01-01").cast("date")) * (
        2 * math.pi / _DAYS_PER_YEAR
    )
    c, s, y, row_count = map(F.col, ("c", "s", "y", "rows"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(row_count * value) / F.sum(row_count)

    def covariance(left: Column, right: Column) -> Column:
        return weighted_mean(left * right) - weighted_mean(left) * weighted_mean(right)

    pairs = {
        "cc": (c, c),
        "cs": (c, s),
        "ss": (s, s),
        "cy": (c, y),
        "sy": (s, y),
        "yy": (y, y),
    }
    moments = (
        city_days.withColumns({"c": F.cos(angle), "s": F.sin(angle)})
        .groupBy("city")
        .agg(
            F.count("*").alias("days"),
            F.sum(row_count).alias("observation_count"),
            *[
                weighted_mean(F.col(name)).alias(name)
                for name in ("c", "s", "y", "scatter")
            ],
            *[covariance(*pair).alias(name) for name, pair in pairs.items()],
        )
        .filter(F.col("days") >= min_days)
    )
    cc, cs, ss, cy, sy, yy = map(F.col, pairs)
    determinant = cc * ss - cs * cs
    cos_f = F.try_divide(cy * ss - sy * cs, determinant)
    sin_f = F.try_divide(sy * cc - cy * cs, determinant)
    residual_variance = F.col("scatter") + yy - cos_f * cy - sin_f * sy
    return moments.select(
        "city",
        "observation_count",
        (y - cos_f * c - sin_f * s).alias("mean_f"),
        cos_f.alias("cos_f"),
        sin_f.alias("sin_f"),
        F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse_f"),
    )


def forecast_highs(observations: DataFrame, train_before: date) -> DataFrame:
    """Predict each city's daily high from the preceding days, starting at ``train_before``.

    A single linear model for all cities learns how the high reverts from the previous day's value
    towards the trailing means. With no training data, the prediction is the previous day's high.
    """
    city_days = aggregate_by_city_day(
        observations.filter(is_plausible(HIGH)), F.avg(HIGH).alias("high")
    )
    previous_high = F.col("previous")
    means = {
        f"mean_{n}": F.avg("high").over(trailing_window(n, ending=1))
        for n in _FORECAST_SPANS
    }
    history = with_day_number(city_days).withColumns(
        {"previous": F.max("high").over(trailing_window(1, ending=1)), **means}
    )
    history = materialize(history.filter(previous_high.isNotNull()), "history")

    features = [F.col(name) - previous_high for name in means]
    train_df = history.filter(_is_before(train_before))
    predicted_change = F.lit(0.0)
    if not train_df.isEmpty():
        examples = train_df.select(
            _vector(*features), (F.col("high") - previous_high).alias("label")
        )
        estimator = LinearRegression(
            solver="normal", regParam=1e-3, standardization=False
        )
        model = estimator.fit(examples)
        terms = [
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ]
        predicted_change = F.nanvl(sum_of(terms) + model.intercept, predicted_change)
    return history.filter(~_is_before(train_before)).select(
        "city",
        F.col("day").alias("observation_date"),
        previous_high.alias("previous_high_f"),
        F.col("high").alias("actual_high_f"),
        (previous_high + predicted_change).alias("predicted_high_f"),
    )


def _bucketize_measures() -> dict[str, Column]:
    """Bucketize daily measures into fixed bins, using a logarithmic scale for precipitation."""
    precipitation = F.col(PRECIPITATION)
    return {
        "rain": F.when(
            precipitation > 0, F.rint(4 * F.ln(_clamp(precipitation, 0, 20) + 1e-3))
        ).otherwise(-40),
        "warmth": F.rint(_clamp(F.col(HIGH), -80, 135) / 2),
        "swing": F.rint(_clamp(F.col(HIGH) - F.col(LOW), 0, 60) / 2),
    }


def impute_codes(
    observations: DataFrame, codes: DataFrame, train_before: date
) -> DataFrame:
    """Predict a weather code from the measures of each complete row outside the training set.

    A decision tree is trained on rows before ``train_before`` that have a known code. The rows are
    aggregated to counts per fixed bucket, so the cost of fitting doesn't grow with the table.
    """
    buckets = _bucketize_measures()
    complete = filter_valid_dates(
        observations.filter(has_temperatures() & F.isnotnull(PRECIPITATION))
    )
    known_codes = codes.select("weather_code", F.lit("test").alias("role"))
    df = join_lookup(complete, known_codes, ["weather_code"]).fillna({"role": "impute"})
    df = df.withColumns(buckets)
    is_training = (F.col("role") == "test") & _is_before(train_before)
    inference_df = df.filter(~is_training).select(
        *KEY, "role", "weather_code", _vector(*buckets)
    )

    bucket_counts = materialize(
        df.filter(is_training).groupBy(*buckets, "weather_code").count(), "cells"
    )
    # Safe to collect: the known codes are a small, fixed set.
    classes = sorted(
        row[0] for row in bucket_counts.select("weather_code").distinct().collect()
    )
    class_array = F.lit(classes).cast("array<bigint>")
    predictions = inference_df.withColumn("prediction", F.lit(0))
    if len(classes) > 1:
        label = (F.array_position(class_array, F.col("weather_code")) - 1).cast(
            "double"
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        tree = DecisionTreeClassifier(
            weightCol="count",
            maxDepth=7,
            maxBins=64,
            minWeightFractionPerNode=0.002,
            seed=1,
        )
        examples = bucket_counts.select(
            _vector(*buckets), "count", label.alias("label", metadata=label_metadata)
        )
        model = tree.fit(examples)
        predictions = (
            model.setProbabilityCol("").setRawPredictionCol("").transform(inference_df)
        )
    predicted_code = F.get(class_array, F.col("prediction").cast("int"))
    return predictions.withColumn("predicted_code", predicted_code).drop(
        "features", "prediction"
    )


def cluster_cities_by_climate(
    observations: DataFrame, num_clusters: int = 6, min_rows: int = 30
) -> DataFrame:
    """Cluster cities by k-means on standardised mean temperature, daily range and wet-day share."""
    precipitation = F.col(PRECIPITATION)
    cities = (
        observations.filter(
            is_plausible(HIGH) & is_plausible(LOW) & (precipitation >= 0)
        )
        .groupBy("city")
        .agg(
            F.avg(daily_mean_temperature()).alias("avg_temperature_f"),
            F.avg(F.col(HIGH) - F.col(LOW)).alias("avg_range_f"),
            (F.count_if(precipitation > 0) / F.count("*")).alias("wet_share"),
            F.count("*").alias("rows"),
        )
    )
    cities = materialize(
        cities.filter(F.col("rows") >= min_rows).drop("rows"), "climates"
    )

    # Round so that features differing only by floating-point error compare equal.
    features = [F.round(name, 9) for name in cities.columns if name != "city"]
    moments = [F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    distinct_count, *moments = cities.agg(F.count_distinct(*features), *moments).first()
    num_clusters = min(num_clusters, distinct_count)
    if num_clusters < 2:
        return cities.withColumn("cluster", F.lit(0))
    standardised = [
        (feature - mean) / stddev if stddev > 1e-10 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    points = cities.select("*", _vector(*standardised))
    # With many duplicate points, random initialization may find fewer than k distinct centroids.
    for attempt in range(1, _CLUSTERING_ATTEMPTS + 1):
        estimator = KMeans(
            k=num_clusters, initSteps=2 * attempt, maxIter=100, tol=1e-2, seed=attempt
        )
        model = estimator.setPredictionCol("cluster").fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points).drop("features")
    raise RuntimeError(f"Could not find {num_clusters} non-empty clusters.")
