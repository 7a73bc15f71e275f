"""Tests for lineage from curated rows to their source requests."""

import pytest

from obsflow.warehouse.ingest import ingest_responses
from tests.support import (
    body,
    cities,
    column,
    get_executed_plan,
    observation,
    observations,
    response,
    responses,
)


def import_and_ingest(spark, warehouse, name=None):
    imported_rows = [observation("2025-11-01")] * 2
    warehouse.import_tables(observations=observations(spark, *imported_rows))
    responses_df = responses(
        spark, response(7, body("2025-11-01")), response(8, body("2025-11-02"))
    )
    ingest_responses(warehouse, responses_df, cities(spark, "Ash"), name=name)


def test_rows_imported_before_first_ingest_skip_journal_join(spark, warehouse):
    import_and_ingest(spark, warehouse)
    plan = get_executed_plan(warehouse.traced_observations())
    assert plan.index("Union") < plan.index("Join") < plan.index("ingest_journal")
    assert plan.index("ingest_journal") < plan.index("load-import-")


@pytest.mark.parametrize("name", [None, "import-of-november"])
def test_compaction_preserves_request_lineage(spark, warehouse, name):
    import_and_ingest(spark, warehouse, name)
    pre_compaction_df = warehouse.traced_observations()
    warehouse.observations.compact()
    for traced_df in (pre_compaction_df, warehouse.traced_observations()):
        assert column(traced_df, "request_id", "observation_date") == [None, None, 8]
