"""Derive the expected curated table from the raw layer and the run ledger, for all load modes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.operators.bodies import explode_daily_arrays, with_first_day
from obsflow.operators.loading import is_loadable
from obsflow.operators.partitioning import first_per_key, join_lookup, union_by_name
from obsflow.schemas import KEY, MEASURES
from obsflow.scratch import materialize


def replay_raw_events(raw_events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each key's values with their source ``raw_event_id`` and ``batch_id``.

    Both inputs must have ``load_mode``. Each key uses its latest update, falling back to its first
    loadable event. The ledger identifies which events were quarantined and which days of an
    archive response were loaded.
    """
    mode = F.coalesce("load_mode", F.lit("insert"))
    event_id = F.col("raw_event_id")
    events = raw_events.select(
        event_id, "batch_id", "city", "source", "load_mode", "raw_payload"
    )

    is_quarantined = (
        (mode == "screen") & (F.col("status") == "FAILED") & (F.col("rows_loaded") == 0)
    )
    # Materialize for accurate size stats, so a small result is joined without shuffling the events.
    quarantined = materialize(
        runs.filter(is_quarantined).select("batch_id", F.lit(True).alias("held")),
        "held",
    )
    daily_rows = with_first_day(
        events.filter(mode != "archive"), "raw_payload", wrapped=True
    )
    daily_rows = (
        daily_rows.filter(is_loadable())
        .join(quarantined, "batch_id", "left")
        .filter(F.isnull("held"))
    )

    loaded_positions = runs.select("batch_id", F.explode("positions").alias("position"))
    archive_rows = explode_daily_arrays(
        events.filter(mode == "archive"), "raw_payload", wrapped=True
    )
    archive_rows = join_lookup(
        archive_rows, loaded_positions, ["batch_id", "position"], "inner"
    )

    # Ingestion assigns positive ids, so negating them sorts updates first, latest to earliest.
    sort_key = F.when(mode == "update", -event_id).otherwise(event_id).alias("turn")
    columns = [*KEY, event_id, "batch_id", *MEASURES, "code_text", sort_key]
    return first_per_key(
        union_by_name(daily_rows, archive_rows).select(columns), KEY, "turn"
    ).drop("turn")
