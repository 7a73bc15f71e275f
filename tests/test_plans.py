"""Tests for the physical plan properties that let jobs scale to large tables."""

import re
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from obsflow.operators import loading
from obsflow.operators.ordering import SliceTotals, materialize_slices
from obsflow.operators.partitioning import join_lookup
from obsflow.plans.catalog import JOBS
from obsflow.scratch import materialized, get_checkpoint_folder
from obsflow.sources.dataset import Dataset
from obsflow.warehouse.records import build_raw_events
from tests.support import (
    body,
    cities,
    column,
    get_executed_plan,
    observation,
    observations,
    response,
    responses,
    settings,
    to_tuples,
)


@pytest.fixture
def as_if_large(spark, many_partitions):
    """Simulate large tables by disabling auto-broadcast and lowering the skew thresholds."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, conf):
        yield


def test_skew_join_applies_between_aggregations_on_join_key(spark, as_if_large):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, F.md5(F.bin("id")).alias("text")
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("count"), F.max("text"))
    )


def test_response_bodies_are_parsed_once_before_shuffle(
    spark, awkward_dir, as_if_large
):
    data = Dataset(spark, awkward_dir)
    plan = get_executed_plan(
        loading.get_first_loadable_responses(data.responses, data.cities)
    )
    parse_subplan = plan[plan.index("Generate inline") :].partition("FileScan")[0]
    assert "Exchange" not in parse_subplan
    assert (
        len(re.findall(r"from_json\(StructField\(items,ArrayType\(StructType", plan))
        == 1
    )


@pytest.mark.parametrize("name", ["incoming_key_probe", "backfill_missing_ranges"])
def test_curated_table_is_filtered_before_shuffle(spark, sample_dir, name):
    lines = get_executed_plan(JOBS[name](spark, sample_dir)).splitlines()
    (scan_index,) = [
        i for i, line in enumerate(lines) if "weather_observations" in line
    ]
    nodes_above_scan = [
        line for line in lines[:scan_index] if "Exchange" in line or "Join" in line
    ]
    assert "LeftSemi" in nodes_above_scan[-1]


def test_single_city_ingest_does_not_shuffle_unrelated_keys(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    responses_df = responses(
        spark, response(1, body("2024-03-05")), response(2, body("unknown"))
    )
    with materialized(
        loading.build_response_runs(responses_df, cities(spark, "Ash")), "runs"
    ) as runs_df:
        existing_df = loading.DateSpan.of(runs_df).restrict(data.observations)
        lines = get_executed_plan(
            loading.with_outcomes(runs_df, existing_df, F.col("request_id"))
        ).splitlines()
    (scan_index,) = [
        i for i, line in enumerate(lines) if "weather_observations" in line
    ]
    nodes_above_scan = [
        line for line in lines[:scan_index] if "Exchange" in line or "Join" in line
    ]
    assert (
        "BroadcastHashJoin" in nodes_above_scan[-1]
        and "LeftSemi" in nodes_above_scan[-1]
    )
    pushed_filters = lines[scan_index].partition("PushedFilters")[2]
    assert "LessThanOrEqual(observation_date,2024-03-05)" in pushed_filters
    assert "GreaterThanOrEqual(observation_date,unknown)" in pushed_filters


def test_date_span_limits_range_count_without_dropping_rows(spark):
    days = [f"{year}-01-05" for year in range(1700, 2000)] + [
        f"{n}?" for n in range(300)
    ]
    df = observations(spark, *map(observation, days))
    span = loading.DateSpan.of(df)
    assert (
        len(span.ranges) <= 101
        and len(span.periods) == 301
        and span.restrict(df).count() == 600
    )


@pytest.mark.parametrize("one_run_each", [True, False])
def test_response_bodies_are_shuffled_and_sorted_once(
    spark, awkward_dir, as_if_large, one_run_each
):
    data = Dataset(spark, awkward_dir)
    with materialized(
        loading.build_response_runs(data.responses, data.cities), "runs"
    ) as runs_df:
        plan = get_executed_plan(
            build_raw_events(runs_df.filter("is_json"), data.responses, one_run_each)
        )
    udf_subplan = plan[plan.index("ArrowEvalPython") :].partition("FileScan")[0]
    assert udf_subplan.count("Exchange") == udf_subplan.count("Sort [") == 1
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("Exchange") == plan.count("Sort [") == (2 if one_run_each else 4)


def test_monthly_summary_reads_five_columns_and_shuffles_once(
    spark, sample_dir, as_if_large
):
    plan = get_executed_plan(JOBS["monthly_weather_summary"](spark, sample_dir))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 5


def test_latest_raw_events_uses_top_k_and_prunes_payload_column(
    spark, sample_dir, as_if_large
):
    plan = get_executed_plan(JOBS["latest_raw_events"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "raw_payload" not in plan


def test_running_counts_are_distributed_across_slices(spark, many_partitions):
    sliced_df = materialize_slices(spark.range(1_000).repartition(4), ["id"])
    totals = SliceTotals(sliced_df, {"late": F.col("id") % 300 == 299})
    counts_df = totals.with_running_counts(sliced_df).select(
        "id", totals.position(), "late", totals.has_occurred("late")
    )
    assert len(
        set(column(sliced_df, "slice"))
    ) == 8 and "SinglePartition" not in get_executed_plan(counts_df)
    assert get_executed_plan(counts_df).count("Exchange") == 1
    assert sorted(to_tuples(counts_df)) == [
        (n, n + 1, (n + 1) // 300, n >= 299) for n in range(1_000)
    ]


def test_materialized_writes_to_checkpoint_folder_and_cleans_up(spark):
    checkpoint_folder = Path(urlsplit(get_checkpoint_folder(spark)).path)
    with materialized(spark.range(3, numPartitions=1), "numbers") as df:
        data_file = Path(urlsplit(df.inputFiles()[0]).path)
        assert data_file.is_relative_to(checkpoint_folder) and df.count() == 3
    assert checkpoint_folder.is_dir() and not data_file.exists()


def test_large_batch_joins_existing_keys_once(spark, as_if_large):
    bodies = [body("2025-11-01"), body("2025-11-02"), body("2025-11-02"), "<html>"]
    responses_df = responses(
        spark, *[response(i, text) for i, text in enumerate(bodies)]
    )
    existing_df = observations(
        spark, observation("2025-11-01"), observation("2025-11-09")
    )
    with materialized(
        loading.build_response_runs(responses_df, cities(spark, "Ash")), "runs"
    ) as runs_df:
        outcomes_df = loading.with_outcomes(runs_df, existing_df, F.col("request_id"))
        assert get_executed_plan(outcomes_df).count("Join") == 1
        outcomes = column(outcomes_df, "outcome", "request_id")
    assert outcomes == ["SKIPPED", "LOADED", "SKIPPED", "FAILED"]
