"""Append to the audit tables: raw events, quality results and the run ledger."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import evaluate_once
from obsflow.functions.dates import now
from obsflow.functions.json_documents import sorted_json
from obsflow.functions.json_text import with_parsed_json
from obsflow.operators.loading import (
    REQUESTED_DAY_KEY,
    filter_known_cities,
    with_body_checksum,
)
from obsflow.operators.ordering import SliceTotals, materialize_slices
from obsflow.operators.partitioning import (
    join_lookup,
    disable_broadcast,
    repartition_if_small,
)
from obsflow.operators.quality import STANDARD_CHECKS, Check, run_checks
from obsflow.warehouse.layout import Warehouse
from obsflow.warehouse.table import Table, generate_load_name

_log = logging.getLogger(__name__)


def last_id(table: Table, column: str) -> int:
    """Return the highest id assigned so far. The table is scanned only after an import."""
    last_id = table.note().get("last_id") if table.loads() else 0
    if last_id is not None:
        return last_id
    return table.read().agg(F.zeroifnull(F.max(column))).first()[0]


def _build_raw_payload() -> Column:
    """Combine the body and request URL into a non-null JSON object with sorted keys."""
    is_unchanged = (F.col("checksum") == F.col("body_checksum")) & F.isnotnull("body")
    message = F.format_string(
        "The response to request %d is missing or has changed", "request_id"
    )
    body = F.when(is_unchanged, F.col("body")).otherwise(F.raise_error(message))
    url_json = F.to_json(F.struct("request_url"), {"ignoreNullFields": "false"})
    return F.concat(
        F.lit('{"payload": '), body, F.lit(", "), F.substr(url_json, F.lit(2))
    )


def build_raw_events(
    runs: DataFrame, responses: DataFrame, one_run_each: bool
) -> DataFrame:
    """Join ``runs``, which already have a ``raw_event_id``, to their valid JSON response bodies.

    The bodies are shuffled and sorted once by request id. With ``one_run_each``, that shuffle
    serves both deduplication and the join. Otherwise it serves deduplication and a semi-join for
    the required bodies, which are normalized once and can then be reused by many runs.

    Evaluating the result fails if a body is missing or doesn't match its run's checksum.
    """
    join_key = ["request_id"]
    bodies = responses.select(
        "request_id", "requested_at", "request_url", "response_text"
    )
    body_columns = {
        "checksum": F.xxhash64("response_text"),
        "body": sorted_json("response_text"),
    }
    if one_run_each:
        bodies = bodies.repartition(*join_key).dropDuplicates(join_key)
        events = runs.join(disable_broadcast(bodies), join_key, "left").withColumns(
            body_columns
        )
    else:
        required_bodies = bodies.join(
            runs.select(join_key).distinct(), join_key, "left_semi"
        )
        bodies = required_bodies.dropDuplicates(join_key).withColumns(body_columns)
        events = join_lookup(runs, disable_broadcast(bodies), join_key)
    return events.select(
        *runs.columns,
        F.col("requested_at").alias("ingestion_timestamp"),
        _build_raw_payload().alias("raw_payload"),
        now().alias("created_at"),
    )


def append_responses(
    warehouse: Warehouse, responses: DataFrame, cities: DataFrame, name: str
) -> None:
    """Append the JSON bodies for known cities to the raw layer without loading observations.

    Idempotent for a given ``name``.
    """
    warehouse.require_idle()
    table = warehouse.raw_events
    if table.has(name):
        return
    requests = repartition_if_small(
        responses.select("request_id", *REQUESTED_DAY_KEY, "response_text")
    )
    valid_responses = (
        with_parsed_json(with_body_checksum(requests), "response_text", "_unused int")
        .select(
            "request_id", *REQUESTED_DAY_KEY, "body_checksum", evaluate_once("is_json")
        )
        .filter("is_json")
        .distinct()
    )
    runs = materialize_slices(
        filter_known_cities(valid_responses, cities), ["request_id"]
    )
    totals = SliceTotals(runs)
    id_offset = last_id(table, "raw_event_id")
    runs = runs.withColumn("raw_event_id", totals.position() + id_offset)
    events = build_raw_events(runs, responses, one_run_each=True).withColumn(
        "batch_id", F.uuid()
    )
    table.append(events, name, {"last_id": id_offset + totals.count()})


@dataclass(frozen=True)
class CheckRun:
    """Persisted quality results and the names of the failed checks, in check order."""

    results: DataFrame
    failing: list[str]


def record_checks(
    warehouse: Warehouse,
    batch_id: str,
    checks: Sequence[Check] = STANDARD_CHECKS,
    *,
    observations: DataFrame | None = None,
    affecting: str | None = None,
) -> CheckRun:
    """Run the quality checks and append one result per check. See ``run_checks``.

    Checks run against ``observations`` if given, otherwise against the whole curated table.
    """
    warehouse.require_idle()
    table = warehouse.quality_results.with_columns("check_order int", "affected bigint")
    observations = (
        warehouse.observations.read() if observations is None else observations
    )
    name = generate_load_name("checks")
    id_offset = last_id(table, "check_id")
    rows = run_checks(observations, checks, affecting).withColumns(
        {
            "check_id": F.col("check_order").cast("bigint") + id_offset,
            "batch_id": F.lit(batch_id),
            "checked_at": now(),
        }
    )
    table.append(rows, name, {"last_id": id_offset + len(checks)})
    results = table.read_load(name)
    failures = (
        results.filter(F.col("status") == "FAIL")
        .select("check_order", "check_name")
        .collect()
    )
    failed_checks = [check_name for _, check_name in sorted(failures)]
    _log.info(
        "Failing checks of batch %s: %s", batch_id, ", ".join(failed_checks) or "none"
    )
    return CheckRun(results, failed_checks)
