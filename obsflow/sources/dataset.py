"""Read a folder that holds one Parquet dataset per table, each named ``<table>.parquet``.

The folder may also be a warehouse root, in which case the current state of its four tables is read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from obsflow import schemas
from obsflow.sources import files
from obsflow.warehouse.table import Table


@dataclass(frozen=True)
class Dataset:
    """Reader for the lookup tables, unprocessed inputs and warehouse snapshot in a folder."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{table_name}"
        if not files.exists(self.spark, f"{path}.parquet") and files.exists(
            self.spark, path
        ):
            return Table(self.spark, path, schema).read()
        return self.spark.read.schema(schema).parquet(f"{path}.parquet")

    @property
    def cities(self) -> DataFrame:
        return self._read("cities", schemas.CITIES)

    @property
    def codes(self) -> DataFrame:
        return self._read("weather_codes", schemas.WEATHER_CODES)

    @property
    def responses(self) -> DataFrame:
        return self._read("api_responses", schemas.RESPONSES)

    @property
    def archive(self) -> DataFrame:
        return self._read("archive_responses", schemas.ARCHIVE_RESPONSES)

    @property
    def backfills(self) -> DataFrame:
        return self._read("backfill_requests", schemas.BACKFILLS)

    @property
    def run_updates(self) -> DataFrame:
        return self._read("run_updates", schemas.RUN_UPDATES)

    @property
    def raw_events(self) -> DataFrame:
        return self._read("raw_weather_events", schemas.RAW_EVENTS)

    @property
    def observations(self) -> DataFrame:
        return self._read("weather_observations", schemas.OBSERVATIONS)

    @property
    def runs(self) -> DataFrame:
        return self._read("ingest_runs", schemas.RUNS)

    @property
    def quality_results(self) -> DataFrame:
        return self._read("data_quality_results", schemas.QUALITY_RESULTS)

    def warehouse_tables(self) -> dict[str, DataFrame]:
        """Return the four warehouse tables, keyed as ``Warehouse.import_tables`` expects."""
        return {
            "raw_events": self.raw_events,
            "observations": self.observations,
            "runs": self.runs,
            "quality_results": self.quality_results,
        }
