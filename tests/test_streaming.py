"""Tests that streaming output is unaffected by arrival order, batching and restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from obsflow import schemas
from obsflow.operators import fetches
from obsflow.streaming import monitors, summaries
from obsflow.streaming.event_log import TimeSpan
from obsflow.streaming.ingest import ingest_landed
from obsflow.streaming.instalments import Landing, process_available
from obsflow.warehouse.table import Table
from tests.support import (
    NOON,
    make_arrow_table,
    body,
    cities,
    column,
    get_executed_plan,
    observation,
    response,
    to_tuples,
)


class FileStreamSource:
    def __init__(self, folder, schema):
        folder.mkdir()
        self._folder = folder
        self._schema = schema
        self.landing = Landing(str(folder))

    def deliver(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(self._schema, rows), self._folder / f"{file_index}.parquet"
        )


def run_with_write_failure(monkeypatch, table_name, job, after_commit=False):
    """Run ``job`` with a failure injected before or after its write to ``table_name`` commits."""
    original_write = Table._write

    def failing_write(table, *args):
        should_fail = table.path.endswith(table_name)
        if after_commit or not should_fail:
            original_write(table, *args)
        if should_fail:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "_write", failing_write)
        job()


def test_streaming_ingest_processes_each_request_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    stream_source = FileStreamSource(tmp_path / "landed", schemas.RESPONSES)

    def run_job():
        return ingest_landed(warehouse, stream_source.landing, cities(spark, "Ash"))

    stream_source.deliver(response(1, body(high=80.0)), response(2, None))
    run_job()
    stream_source.deliver(
        response(2, None), response(3, body(high=90.0)), response(4, body("2019-01-01"))
    )
    run_with_write_failure(monkeypatch, "data_quality_results", run_job)
    assert len(run_job()) == 1 and run_job() == []
    statuses = column(warehouse.runs.read(), "status", "request_id")
    assert statuses == ["SUCCESS", "FAILED", "SKIPPED", "SUCCESS"]
    assert column(warehouse.observations.read(), "high_temperature_f") == [80.0, 93.1]
    assert column(warehouse.raw_events.read(), "request_id", "raw_event_id") == [
        1,
        3,
        4,
    ]
    assert warehouse.quality_results.read().count() == 10


@pytest.mark.parametrize("after_commit", [False, True])
def test_replayed_micro_batch_is_counted_once(
    spark, tmp_path, monkeypatch, after_commit
):
    stream_source = FileStreamSource(tmp_path / "landed", schemas.OBSERVATIONS)

    def run_job():
        return summaries.update_monthly_summary(
            spark, stream_source.landing, str(tmp_path / "summary")
        )

    stream_source.deliver(
        observation("2022-01-01"), observation("2025-11-04"), observation("unknown")
    )
    run_with_write_failure(monkeypatch, "summary", run_job, after_commit)
    stream_source.deliver(observation("2022-01-02", high=70.2), observation("2022-1-3"))
    summary_df = run_job().orderBy("year_month")
    assert to_tuples(
        summary_df.select("year_month", "avg_temperature_f", "observation_count")
    ) == [
        (None, 60.0, 2),
        ("2022-01", 60.1, 2),
        ("2025-11", 60.0, 1),
    ]


def test_city_record_tie_resolves_to_late_row_with_earlier_date(spark, tmp_path):
    stream_source = FileStreamSource(tmp_path / "landed", schemas.OBSERVATIONS)
    for day in ("2025-11-04", "2022-01-01"):
        stream_source.deliver(observation(day, low=None))
        records_df = summaries.update_city_records(
            spark, stream_source.landing, str(tmp_path / "records")
        )
    assert to_tuples(records_df) == [("Ash", 2, 70.0, "2022-01-01", None, None)]


def test_key_repeated_across_micro_batches_counts_as_one_duplicate(
    spark, tmp_path, monkeypatch
):
    stream_source = FileStreamSource(tmp_path / "landed", schemas.OBSERVATIONS)
    counts_per_batch = []

    def run_job():
        return monitors.update_quality_by_source(
            spark, stream_source.landing, str(tmp_path / "checks")
        )

    for rain, failing_table in [(0.0, None), (-1.0, "keys"), (-2.0, "results")]:
        stream_source.deliver(observation(rain=rain))
        if failing_table:
            run_with_write_failure(
                monkeypatch, failing_table, run_job, after_commit=True
            )
        counts = dict(to_tuples(run_job().select("check_name", "failed_count")))
        counts_per_batch.append(
            (counts["precipitation_not_negative"], counts["no_duplicate_observations"])
        )
    assert counts_per_batch == [(0, 0), (1, 1), (2, 1)]


def test_redelivered_request_is_counted_once_in_its_event_time_hour(spark, tmp_path):
    stream_source = FileStreamSource(tmp_path / "landed", schemas.RESPONSES)
    for rows in (
        [response(7200, ""), response(1, None)],
        [response(1, None), response(2, "{}")],
    ):
        stream_source.deliver(*rows)
        hourly_df = monitors.update_fetch_health(
            spark, stream_source.landing, str(tmp_path / "health")
        )
    assert to_tuples(hourly_df.orderBy("hour_start")) == [
        ("vane", NOON, 2, 1, 0, 0),
        ("vane", NOON + timedelta(hours=2), 1, 0, 1, 0),
    ]


def test_row_arriving_a_year_late_recomputes_only_affected_hour(
    spark, tmp_path, monkeypatch
):
    stream_source = FileStreamSource(tmp_path / "landed", schemas.RESPONSES)
    folder = str(tmp_path / "job")
    aggregated_ids = []
    original_hourly_health = fetches.hourly_health

    def spy_hourly_health(requests):
        aggregated_ids.append(column(requests, "request_id"))
        return original_hourly_health(requests)

    def make_response(request_id, days_ago, source="vane"):
        return response(
            request_id, None, source=source, requested_at=NOON - timedelta(days_ago)
        )

    monkeypatch.setattr(fetches, "hourly_health", spy_hourly_health)
    stream_source.deliver(
        make_response(1, 365),
        make_response(2, 365, "other"),
        make_response(3, 364),
        make_response(4, 100),
    )
    files_before = monitors.update_fetch_health(
        spark, stream_source.landing, folder
    ).inputFiles()
    (log,) = monitors.list_monitor_logs(spark, folder)
    log.compact()
    stream_source.deliver(make_response(5, 365), make_response(6, 0))
    hourly_df = monitors.update_fetch_health(spark, stream_source.landing, folder)
    assert aggregated_ids == [[1, 2, 3, 4], [1, 5, 6]]
    assert column(hourly_df, "request_count", "hour_start", "source") == [1, 2, 1, 1, 1]
    assert {
        path.split("/")[-2] for path in set(files_before) & set(hourly_df.inputFiles())
    } == {"period=2025-07"}


def test_updates_match_runs_in_any_order_and_across_midnight(spark, tmp_path):
    runs_source = FileStreamSource(tmp_path / "runs", schemas.RUNS)
    updates_source = FileStreamSource(tmp_path / "reports", schemas.RUN_UPDATES)
    started_at = NOON.replace(day=30, hour=23, minute=55)

    def make_run(batch_id):
        return {
            "batch_id": batch_id,
            "city": "Ash",
            "status": "RUNNING",
            "started_at": started_at,
        }

    def make_update(update_id, batch_id, seconds):
        completion_fields = {
            "status": "SUCCESS",
            "finished_at": started_at + timedelta(seconds=seconds),
        }
        return {"update_id": update_id, "batch_id": batch_id, **completion_fields}

    def run_timeout_monitor():
        folder = str(tmp_path / "timeouts")
        timeouts_df = monitors.update_run_timeouts(
            spark, runs_source.landing, updates_source.landing, folder
        )
        return to_tuples(
            timeouts_df.orderBy("batch_id").select("batch_id", "timed_out", "update_id")
        )

    runs_source.deliver(make_run("a"), make_run("c"))
    updates_source.deliver(
        make_update(1, "b", 0), make_update(2, "c", 601), make_update(3, "c", -1)
    )
    assert run_timeout_monitor() == [("a", True, None), ("c", True, None)]
    updates_source.deliver(make_update(5, "a", 600), make_update(4, "a", 600))
    assert run_timeout_monitor() == [("a", False, 4), ("c", True, None)]
    runs_source.deliver(make_run("b"))
    assert run_timeout_monitor() == [
        ("a", False, 4),
        ("b", False, 1),
        ("c", True, None),
    ]


def test_micro_batches_are_size_limited_and_use_adaptive_execution(spark, tmp_path):
    stream_source = FileStreamSource(tmp_path / "landed", schemas.OBSERVATIONS)
    plans = []
    stream_source.deliver(observation())
    stream_source.deliver(observation())
    stream_df = Landing(stream_source.landing.folder, max_bytes=1).stream(
        spark, schemas.OBSERVATIONS
    )

    def record_plan(batch_df, batch_name):
        plans.append(
            (batch_name, "AdaptiveSparkPlan" in get_executed_plan(batch_df.distinct()))
        )

    process_available(
        stream_df.groupBy("city").count(),
        str(tmp_path / "counts"),
        record_plan,
        "update",
    )
    assert plans == [("instalment-0", True), ("instalment-1", True)]


def test_time_span_lists_all_overlapping_months():
    assert TimeSpan(0, 0).widened(1, 31 * 86_400).months() == [
        "1969-12",
        "1970-01",
        "1970-02",
    ]
    max_timestamp = 253_402_300_799
    assert (
        TimeSpan(max_timestamp, max_timestamp).widened(after=600).months()[0]
        == "9999-12"
    )
