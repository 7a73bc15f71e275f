"""Materialize intermediate results in the folder configured by ``spark.checkpoint.dir``.

Unlike a cached table, a materialized table survives executor loss. It also has a known size,
which lets Spark decide whether it is safe to broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from obsflow.sources.files import TemporaryFolder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="obsflow-"))
    return sc.getCheckpointDir()


def _create_temporary_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_folder(spark), f"obsflow-{purpose}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder accessible to all executors. It is removed when the application ends."""
    return _create_temporary_folder(spark, purpose).path


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet and reading it back."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so streaming jobs don't accumulate them."""
    with _create_temporary_folder(rows.sparkSession, purpose) as folder:
        yield _write_and_read(rows, folder)
