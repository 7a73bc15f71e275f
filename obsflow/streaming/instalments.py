"""Process all available files in micro-batches, then stop.

Jobs run on a schedule, and Spark's checkpoint determines which files are new. An interrupted
micro-batch is retried under the same load name, which makes its table writes idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from obsflow.warehouse.table import Table

# Streaming loads are named with this prefix followed by the micro-batch id.
MICRO_BATCH_PREFIX = "instalment-"


@dataclass(frozen=True)
class Landing:
    """A Parquet landing folder, read recursively. ``max_bytes`` limits the micro-batch size."""

    folder: str
    max_bytes: int | None = None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        # Files that arrive with an old modification time must not be skipped.
        reader = reader.option("maxFileAge", "36500d")
        if self.max_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes)
        return reader.parquet(self.folder)


def process_available(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> None:
    """Call ``write_batch`` with the DataFrame and load name of each unprocessed micro-batch.

    The checkpoint is stored in ``folder`` alongside the output tables, since neither is valid
    without the other.
    """
    # A stateful stream's session disables adaptive query execution, which the writes need for
    # skewed keys. A union uses its left side's session, so this restores the caller's session.
    empty_df = stream_df.sparkSession.read.schema(stream_df.schema).parquet().limit(0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(empty_df.union(batch_df), f"{MICRO_BATCH_PREFIX}{batch_id}")

    (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )


def upsert_stream(
    table: Table, aggregated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into ``table`` and return its contents."""

    def upsert_batch(changes: DataFrame, load_name: str) -> None:
        table.merge(changes, keys, load_name)

    process_available(aggregated, table.path, upsert_batch, "update")
    return table.read()
