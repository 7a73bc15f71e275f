"""Permanent streaming state, stored in a table instead of the state store.

With unbounded lateness, no watermark can evict state. A narrow Parquet table holds the same data
far more cheaply, and each micro-batch reads back only the time ranges it affects.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions import ColumnOrName, any_of
from obsflow.functions.dates import utc_month
from obsflow.warehouse.table import Table

# Above this limit the predicate would be too large, so whole monthly partitions are read instead.
_MAX_FILTER_SPANS = 100


@dataclass(frozen=True)
class TimeSpan:
    """An inclusive range of Unix epoch seconds."""

    first: int
    last: int

    def widened(self, before: int = 0, after: int = 0) -> "TimeSpan":
        return TimeSpan(self.first - before, self.last + after)

    def months(self) -> list[str]:
        first, last = np.array([self.first, self.last], "datetime64[s]").astype(
            "datetime64[M]"
        )
        return [str(month) for month in np.arange(first, last + 1)]


class EventLog:
    """A table partitioned by the UTC month of ``event_time``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, event_time: ColumnOrName
    ):
        # Parquet keeps min/max statistics for numbers, but not for the default timestamp type.
        self._second = F.unix_seconds(event_time).alias("second")
        self.table = Table(
            spark, folder, f"{schema}, second bigint", utc_month(event_time)
        )

    def add(self, df: DataFrame, load_name: str) -> DataFrame:
        """Append ``df`` as the load ``load_name`` and return the written rows."""
        self.table.append(df.select("*", self._second), load_name)
        return self.table.read_load(load_name).drop("second")

    def spans(self, df: DataFrame) -> list[TimeSpan]:
        """Return the event-time range of ``df`` in each month. Collects only one row per month."""
        event_times = df.select(self.table.period.alias("month"), self._second).dropna()
        bounds = (
            event_times.groupBy("month").agg(F.min("second"), F.max("second")).collect()
        )
        return [TimeSpan(first, last) for _, first, last in sorted(bounds)]

    def read(self, spans: Sequence[TimeSpan] | None = None) -> DataFrame:
        """Read the log, pruning partitions by ``spans`` if given. May include rows outside them."""
        if spans is None:
            return self.table.read().drop("second")
        df = self.table.read(
            sorted({month for span in spans for month in span.months()})
        )
        if 0 < len(spans) <= _MAX_FILTER_SPANS:
            df = df.filter(
                any_of(F.col("second").between(s.first, s.last) for s in spans)
            )
        return df.drop("second")

    def merge(self, changes: DataFrame, keys: Sequence[str], load_name: str) -> None:
        """Upsert ``changes`` by ``keys``. See ``Table.merge``."""
        self.table.merge(changes.select("*", self._second), keys, load_name)
