"""A Parquet table whose writes only add folders, so they cannot corrupt existing data.

Each write is a named *load*. It writes its rows to a new folder, then commits a small manifest
listing the folders in the new snapshot. Readers follow the latest manifest, so loads are atomic.
Each load name is committed only once, which makes writes idempotent and safe to retry.
Concurrent writers are not supported.
"""

import dataclasses
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.partitioning import join_lookup, union_by_name
from obsflow.schemas import column_names
from obsflow.scratch import materialized
from obsflow.sources import files

COMPACTION = "compact"


def generate_load_name(prefix: str) -> str:
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _make_partition_filter(periods: Sequence[str] | None) -> Callable[[str], bool]:
    """Return a predicate matching the partition folders for ``periods``, or all folders if None."""
    period_set = frozenset(periods or ())
    return (
        lambda folder: periods is None or folder.partition("/period=")[2] in period_set
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table whose loads are partitioned by ``period`` and may omit ``optional`` columns.

    Rows are shuffled by period before writing, unless ``in_time_order`` marks them as presorted.
    """

    spark: SparkSession
    path: str
    schema: str
    period: Column | None = None
    optional: tuple[str, ...] = ()
    in_time_order: bool = False

    def with_columns(self, *columns: str) -> "Table":
        """Return this table with additional optional columns, each given as 'name type'."""
        return dataclasses.replace(self, optional=(*self.optional, *columns))

    def _manifests(self) -> dict[str, str]:
        """Return manifest paths keyed by load name, oldest first."""
        folder = f"{self.path}/_manifests"
        matches = [
            re.fullmatch(r"\d+-(.*)\.json", e)
            for e in files.list_names(self.spark, folder)
        ]
        return {match[1]: f"{folder}/{match[0]}" for match in matches if match}

    def _manifest(self, name: str | None = None) -> dict:
        manifests = self._manifests()
        path = manifests[name] if name else next(reversed(manifests.values()), None)
        return (
            files.read_json(self.spark, path) if path else {"folders": [], "note": {}}
        )

    def loads(self) -> list[str]:
        """Return the names of all committed loads, oldest first."""
        return list(self._manifests())

    def has(self, name: str) -> bool:
        return name in self._manifests()

    def note(self, name: str | None = None) -> dict:
        """Return the metadata stored with the named load, defaulting to the latest load."""
        return self._manifest(name)["note"]

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct periods in ``df``. Calendar periods are few enough to collect."""
        return sorted(row[0] for row in df.select(self.period).distinct().collect())

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(", ".join([self.schema, *self.optional]))
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = reader.parquet(*paths, recursiveFileLookup=True)
        # limit(0) lets the optimizer prune downstream joins and unions on the empty DataFrame.
        return df if folders else df.limit(0)

    def read(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given periods. Later loads are not visible."""
        folders = self._manifest()["folders"]
        return self._read_folders(
            list(filter(_make_partition_filter(periods), folders))
        )

    def read_load(self, name: str) -> DataFrame:
        """Read the rows written by one load, even if they have since been replaced."""
        return self._read_folders(self._manifest(name)["added"])

    def read_split_at(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Split the current rows into those written up to the named load and those after it."""
        current = set(self._manifest()["folders"])
        previous = set(self._manifest(name)["folders"])
        before = sorted(current & previous)
        after = sorted(current - previous)
        return self._read_folders(before), self._read_folders(after)

    def read_as_written(self) -> dict[str, DataFrame]:
        """Return the current rows keyed by load name, inferring each schema from its files."""
        paths_by_load = {}
        for folder in self._manifest()["folders"]:
            name = folder.partition("/")[0].removeprefix("load-").rpartition("-")[0]
            paths_by_load.setdefault(name, []).append(f"{self.path}/{folder}")
        read_parquet = self.spark.read.option("recursiveFileLookup", True).parquet
        return {name: read_parquet(*paths) for name, paths in paths_by_load.items()}

    def append(self, df: DataFrame, name: str, note: dict | None = None) -> None:
        self._write(df, name, lambda folder: False, note)

    def replace(
        self,
        df: DataFrame,
        name: str,
        periods: Sequence[str] | None = None,
        note: dict | None = None,
    ) -> None:
        """Overwrite the partitions in ``periods`` with ``df``, or the whole table if None."""
        self._write(df, name, _make_partition_filter(periods), note)

    def supersede(self, previous_load: str, df: DataFrame, name: str) -> None:
        """Replace the rows written by ``previous_load`` with ``df``."""
        superseded_folders = self._manifest(previous_load)["added"]
        self._write(df, name, lambda folder: folder in superseded_folders)

    def merge(
        self, updates_df: DataFrame, keys: Sequence[str], name: str, *extra_columns: str
    ) -> None:
        """Upsert ``updates_df`` on ``keys``, rewriting only the partitions it has rows in.

        ``extra_columns`` from the updates are also written, and are null in unchanged rows.
        """
        # Always materialize the updates: streaming state advances only when they are computed.
        with materialized(updates_df, "changes") as updates_df:
            periods = None if self.period is None else self.periods_of(updates_df)
            # Wrapping the join key in a struct makes the comparison null-safe.
            join_key = F.struct(*keys).alias("_key")
            existing_df = self.read(periods).select("*", join_key)
            unchanged_df = join_lookup(
                existing_df, updates_df.select(join_key), ["_key"], "left_anti"
            )
            self.with_columns(*extra_columns).replace(
                union_by_name(unchanged_df, updates_df), name, periods
            )

    def compact(self) -> None:
        """Compact accumulated small loads into a single load."""
        self._write(
            self.read(),
            generate_load_name(COMPACTION),
            lambda folder: True,
            self.note(),
        )

    def obsolete_folders(self) -> list[str]:
        """List replaced and uncommitted load folders, safe to delete once no job reads or writes."""
        in_use = {folder.partition("/")[0] for folder in self._manifest()["folders"]}
        unused = [
            name
            for name in files.list_names(self.spark, self.path)
            if name not in in_use
        ]
        return [f"{self.path}/{name}" for name in unused if name.startswith("load-")]

    def _write(
        self,
        df: DataFrame,
        name: str,
        should_drop: Callable[[str], bool],
        note: dict | None = None,
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", name):
            raise ValueError(
                f"A load's name may hold only letters, digits and '_.-': {name!r}"
            )
        loads = self.loads()
        if name in loads:
            return
        retained = [
            folder for folder in self._manifest()["folders"] if not should_drop(folder)
        ]
        added = self._write_files(df, f"load-{name}-{uuid.uuid4().hex[:8]}")
        if self.loads() != loads:
            raise RuntimeError(
                f"Another writer changed {self.path} during load {name}."
            )
        manifest = {"folders": retained + added, "added": added, "note": note or {}}
        path = f"{self.path}/_manifests/{len(loads):09d}-{name}.json"
        files.write_json(self.spark, path, manifest)

    def _write_files(self, df: DataFrame, folder: str) -> list[str]:
        optional = [column.split()[0] for column in self.optional]
        columns = column_names(self.schema) + [
            name for name in optional if name in df.columns
        ]
        path = f"{self.path}/{folder}"
        if self.period is None:
            df.select(*columns).write.parquet(path)
            return [folder]
        output_df = df.select(*columns, self.period.alias("period"))
        if not self.in_time_order:
            # Rebalance to write one file per small partition and split large ones across tasks.
            output_df = output_df.hint("rebalance", "period")
        output_df.write.partitionBy("period").parquet(path)
        entries = files.list_names(self.spark, path)
        return [f"{folder}/{entry}" for entry in entries if entry.startswith("period=")]
