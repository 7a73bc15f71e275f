"""Manage temporary tables, stored in the shared checkpoint directory while an operator runs."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from obsflow.scratch import materialize, materialized

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a write finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialise_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table that remains readable after the operator returns."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


class Workspace(ExitStack):
    """Context manager for temporary tables that are deleted on exit."""

    def table(self, df: DataFrame, label: str) -> DataFrame:
        with _eager_shuffle_cleanup(df.sparkSession):
            return self.enter_context(materialized(df, label))
