"""Streaming monitors for fetch health, data quality and run timeouts. Rows may arrive out of order.

Each job takes its landing folders and an output folder for its tables and checkpoint. It
processes new files and returns the updated table. All three must match against arbitrarily old
rows, so they log the columns they need from each row. See ``event_log``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators import fetches, loading, quality
from obsflow.operators.ledger import match_reports_within_timeout
from obsflow.operators.partitioning import join_lookup, union_by_name
from obsflow.schemas import KEY
from obsflow.scratch import materialized
from obsflow.streaming.event_log import EventLog
from obsflow.streaming.instalments import Landing, process_available
from obsflow.warehouse.table import Table

RUN_TIMEOUT_SECONDS = 600

_REQUESTS_SCHEMA = """
    request_id bigint, source string, hour_start timestamp, fetch_failed boolean,
    invalid_body boolean, has_null_temperature boolean
"""
_FETCH_HEALTH_SCHEMA = """
    source string, hour_start timestamp, request_count bigint, fetch_failures bigint,
    invalid_bodies bigint, null_temperatures bigint
"""
_SEEN_KEYS_SCHEMA = (
    "city string, source string, observation_date string, instalment string"
)
_SOURCE_RESULTS_SCHEMA = (
    "source string, check_name string, failed_count bigint, status string"
)
_RUN_EVENTS_SCHEMA = """
    batch_id string, city string, started_at timestamp, update_id bigint, status string,
    finished_at timestamp
"""
_RUN_TIMEOUTS_SCHEMA = """
    batch_id string, city string, started_at timestamp, timed_out boolean, update_id bigint,
    final_status string, finished_at timestamp
"""


def _request_log(spark: SparkSession, folder: str) -> EventLog:
    return EventLog(spark, f"{folder}/requests", _REQUESTS_SCHEMA, "hour_start")


def _key_log(spark: SparkSession, folder: str) -> Table:
    flags = [f"{check.name} boolean" for check in quality.ROW_CHECKS]
    return Table(
        spark, f"{folder}/keys", _SEEN_KEYS_SCHEMA, loading.period()
    ).with_columns(*flags)


def _run_log(spark: SparkSession, folder: str) -> EventLog:
    return EventLog(
        spark,
        f"{folder}/events",
        _RUN_EVENTS_SCHEMA,
        F.coalesce("started_at", "finished_at"),
    )


def list_monitor_logs(spark: SparkSession, folder: str) -> list[Table]:
    """Return the log tables in a monitor's folder. Every micro-batch appends a load to them."""
    logs = (
        _request_log(spark, folder).table,
        _key_log(spark, folder),
        _run_log(spark, folder).table,
    )
    return [log for log in logs if log.loads()]


def _filter_affected_keys(
    log_df: DataFrame, batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    return join_lookup(log_df, batch_df.select(*keys).distinct(), keys, "left_semi")


def update_fetch_health(
    spark: SparkSession, landing: Landing, folder: str
) -> DataFrame:
    """Count requests, failed fetches, invalid bodies and null temperatures per source and UTC hour.

    A request may be redelivered at any time, but always with the same hour, so each source and
    hour in a micro-batch is recomputed from the request log.
    """
    request_log = _request_log(spark, folder)
    group_keys = ["source", "hour_start"]
    health = EventLog(spark, f"{folder}/health", _FETCH_HEALTH_SCHEMA, "hour_start")

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        new_rows = request_log.add(batch_df, load_name)
        affected = _filter_affected_keys(
            request_log.read(request_log.spans(new_rows)), new_rows, group_keys
        )
        health.merge(fetches.hourly_health(affected), group_keys, load_name)

    process_available(
        fetches.classify_responses(landing.stream(spark, schemas.RESPONSES)),
        folder,
        write_batch,
    )
    return health.read()


def _count_new_violations(logged_keys: DataFrame, load_name: str) -> DataFrame:
    """Return a micro-batch's increment to ``failed_count`` for each source and check."""
    is_new = F.col("instalment") == load_name
    is_new_duplicate = (F.count("*") > 1) & (F.count_if(~is_new) <= 1)
    check_names = [check.name for check in quality.STANDARD_CHECKS]
    return (
        logged_keys.groupBy(*KEY)
        .agg(
            *[
                F.count_if(is_new & F.col(c.name)).alias(c.name)
                for c in quality.ROW_CHECKS
            ],
            is_new_duplicate.cast("bigint").alias(quality.UNIQUE_KEYS.name),
        )
        .groupBy("source")
        .agg(*[F.sum(name).alias(name) for name in check_names])
        .unpivot("source", check_names, "check_name", "failed_count")
    )


def update_quality_by_source(
    spark: SparkSession, landing: Landing, folder: str
) -> DataFrame:
    """Update each source's results for the five standard checks after every micro-batch.

    A duplicate may arrive at any time, so every row's key and violation flags are logged,
    partitioned by month. A micro-batch is compared only with logged rows that share its keys.
    """
    key_log = _key_log(spark, folder)
    results = Table(spark, f"{folder}/results", _SOURCE_RESULTS_SCHEMA)
    violation_flags = [
        quality.violates(check).alias(check.name) for check in quality.ROW_CHECKS
    ]

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        key_log.append(batch_df.withColumn("instalment", F.lit(load_name)), load_name)
        new_rows = key_log.read_load(load_name)
        span = loading.DateSpan.of(new_rows)
        affected = _filter_affected_keys(
            span.restrict(key_log.read(span.periods)), new_rows, KEY
        )
        new_violations = _count_new_violations(affected, load_name)
        counts = union_by_name(results.read(), new_violations).groupBy(
            "source", "check_name"
        )
        counts = counts.agg(F.sum("failed_count").alias("failed_count"))
        results.replace(
            counts.withColumn("status", quality.status(F.col("failed_count"))),
            load_name,
        )

    stream_df = landing.stream(spark, schemas.OBSERVATIONS).select(
        *KEY, *violation_flags
    )
    process_available(stream_df, folder, write_batch)
    return results.read()


def update_run_timeouts(
    spark: SparkSession,
    runs: Landing,
    reports: Landing,
    folder: str,
    timeout_seconds: int = RUN_TIMEOUT_SECONDS,
) -> DataFrame:
    """Match each RUNNING run to its earliest report within the timeout, or flag it ``timed_out``.

    A run counts as timed out until such a report arrives, which may be arbitrarily late. Runs and
    reports are therefore logged, and only the runs referenced by a micro-batch are rematched.
    """
    events = _run_log(spark, folder)
    results = EventLog(spark, f"{folder}/verdicts", _RUN_TIMEOUTS_SCHEMA, "started_at")
    run_columns = ["batch_id", "city", "started_at"]
    report_columns = ["batch_id", "update_id", "status", "finished_at"]

    def write_batch(batch_df: DataFrame, load_name: str) -> None:
        new_rows = events.add(batch_df, load_name)
        start_spans = [
            span.widened(before=timeout_seconds) for span in events.spans(new_rows)
        ]
        affected = _filter_affected_keys(
            events.read(start_spans).dropna(subset=run_columns), new_rows, ["batch_id"]
        )
        with materialized(affected.distinct(), "open-runs") as affected:
            finish_spans = [
                span.widened(after=timeout_seconds) for span in events.spans(affected)
            ]
            run_reports = events.read(finish_spans).select(*report_columns).dropna()
            matched = match_reports_within_timeout(
                affected.select(*run_columns), run_reports, timeout_seconds
            )
            results.merge(matched, ["batch_id"], load_name)

    stream_df = union_by_name(
        runs.stream(spark, schemas.RUNS)
        .filter(F.col("status") == "RUNNING")
        .select(*run_columns),
        reports.stream(spark, schemas.RUN_UPDATES).select(*report_columns),
    )
    process_available(stream_df, folder, write_batch)
    return results.read().drop("started_at")
