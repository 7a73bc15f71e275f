"""Ingest responses as they land.

Data can be arbitrarily late and no key is ever loaded twice, so no watermark could bound the
streaming state. The warehouse serves as the state instead: each micro-batch is a regular ingest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators.loading import build_response_runs
from obsflow.operators.partitioning import join_lookup
from obsflow.operators.quality import STANDARD_CHECKS, Check
from obsflow.streaming.instalments import MICRO_BATCH_PREFIX, Landing, process_available
from obsflow.warehouse.ingest import Ingest
from obsflow.warehouse.layout import Warehouse


def _get_new_runs(
    warehouse: Warehouse, responses: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return parsed runs for the requests that no earlier micro-batch has processed.

    Other ingests into the same warehouse are ignored: their ids come from other landing zones.
    """
    runs = build_response_runs(responses, cities)
    if not warehouse.journal.loads():
        return runs
    # The journal is sorted by request id, so only files overlapping the new id range are read.
    min_id, max_id = responses.agg(F.min("request_id"), F.max("request_id")).first()
    streamed_runs = warehouse.journal.read().filter(
        F.col("ingest").startswith(MICRO_BATCH_PREFIX)
    )
    processed_ids = streamed_runs.filter(
        F.col("request_id").between(min_id, max_id)
    ).select("request_id")
    processed_ids = join_lookup(
        processed_ids, responses.select("request_id"), ["request_id"], "left_semi"
    )
    # An anti join would be pushed down below the parsing step and shuffle the response bodies.
    run_counts = processed_ids.groupBy("request_id").agg(
        F.count("*").alias("earlier_runs")
    )
    return runs.join(run_counts, "request_id", "left").filter(F.isnull("earlier_runs"))


def ingest_landed(
    warehouse: Warehouse,
    landing: Landing,
    cities: DataFrame,
    codes: DataFrame | None = None,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> list[Ingest]:
    """Ingest the files landed since the last call and return one ``Ingest`` per micro-batch.

    Requests processed by an earlier micro-batch are skipped.
    """
    completed_ingests = []

    def ingest_batch(responses: DataFrame, load_name: str) -> None:
        ingest = Ingest(warehouse, load_name, checks)
        if not ingest.has_begun:
            ingest.begin(
                _get_new_runs(warehouse, responses, cities), ["request_id"], codes
            )
        completed_ingests.append(ingest.complete(responses))

    responses = landing.stream(warehouse.spark, schemas.RESPONSES)
    process_available(responses, warehouse.journal.path, ingest_batch)
    return completed_ingests
