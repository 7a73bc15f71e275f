"""Export tables as CSV in a fixed dialect, and read those exports back.

The dialect is UTF-8 with CRLF line endings, a header in every file, nulls as empty fields and
minimal quoting. Spark's CSV writer rewrites line breaks inside quoted fields and prints small
numbers in scientific notation, so records are formatted with expressions and written as text.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions.dates import stamp_time
from obsflow.functions.text import csv_field, plain_decimal
from obsflow.operators import views
from obsflow.operators.partitioning import repartition_if_small
from obsflow.session import run_concurrently
from obsflow.sources import files

# Multiline CSV files aren't splittable, so limit their size at write time.
TARGET_FILE_BYTES = 256 << 20
LINE_END = "\r\n"

_FORMATTERS = {"string": csv_field, "double": plain_decimal, "timestamp": stamp_time}
# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROWS_PER_TASK = 1 << 33
_RECORDS_PER_CHUNK = 1_024
_RENAMING_THREADS = 16


def _format_field(name: str, dtype: str) -> Column:
    formatted = (
        _FORMATTERS[dtype](name) if dtype in _FORMATTERS else F.col(name).cast("string")
    )
    return F.coalesce(formatted, F.lit("")).alias(name)


def estimate_records_per_file(rows: DataFrame, file_bytes: int) -> int:
    """Estimate how many records fit in ``file_bytes``, based on the largest chunk of ``rows``."""
    record_bytes = F.octet_length(F.concat_ws(",", *rows.columns)) + len(LINE_END)
    chunk_id = F.floor(F.monotonically_increasing_id() / _RECORDS_PER_CHUNK)
    max_chunk_records, max_chunk_bytes = (
        rows.select(record_bytes.alias("size"), chunk_id.alias("stretch"))
        .groupBy("stretch")
        .agg(F.count("*").alias("records"), F.sum("size").alias("bytes"))
        .agg(F.max("records"), F.max("bytes"))
        .first()
    )
    return (
        max(1, file_bytes * max_chunk_records // max_chunk_bytes)
        if max_chunk_records
        else 1
    )


def _rename_to_csv(spark: SparkSession, folder: str) -> None:
    """Rename part files to .csv, since Spark's text writer always uses the .txt extension."""

    def rename_part(part: str) -> None:
        files.rename(
            spark, f"{folder}/{part}", f"{folder}/{part.removesuffix('.txt')}.csv"
        )

    part_files = [
        name for name in files.list_names(spark, folder) if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(rename_part, part_files))


def _write_files(rows: DataFrame, folder: str, records_per_file: int) -> int:
    header = ",".join(rows.columns)
    is_first_in_file = (
        F.monotonically_increasing_id() % _ROWS_PER_TASK % records_per_file == 0
    )
    header_prefix = F.when(is_first_in_file, header + LINE_END).otherwise("")
    write_metrics = Observation()
    (
        rows.select(*[_format_field(name, dtype) for name, dtype in rows.dtypes])
        .select(F.concat(header_prefix, F.concat_ws(",", *rows.columns)).alias("value"))
        .observe(write_metrics, F.count("*").alias("records"))
        .write.option("maxRecordsPerFile", records_per_file)
        .text(folder, lineSep=LINE_END)
    )
    return write_metrics.get["records"]


def write_csv(
    rows: DataFrame, folder: str, name: str, records_per_file: int | None = None
) -> int:
    """Write ``rows`` as CSV to ``<folder>/<name>`` and return the row count.

    Row order is preserved when the files are read in name order. An existing export is replaced
    only after all files are written, and is moved to ``_previous``. If ``records_per_file`` is
    omitted, file size is limited to roughly ``TARGET_FILE_BYTES``.
    """
    spark = rows.sparkSession
    target = f"{folder}/{name}"
    if any(
        not entry.startswith(("part-", "_", "."))
        for entry in files.list_names(spark, target)
    ):
        raise FileExistsError(f"{target} holds something other than an export.")
    attempt_id = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{folder}/_staging/{attempt_id}"
    row_count = _write_files(
        rows,
        staging_path,
        records_per_file or estimate_records_per_file(rows, TARGET_FILE_BYTES),
    )
    if not row_count:
        header = spark.range(1, numPartitions=1).select(F.lit(",".join(rows.columns)))
        header.write.mode("append").text(staging_path, lineSep=LINE_END)
    _rename_to_csv(spark, staging_path)
    if files.exists(spark, target):
        files.make_folder(spark, f"{folder}/_previous")
        files.rename(spark, target, f"{folder}/_previous/{attempt_id}")
    files.rename(spark, staging_path, target)
    return row_count


def _select_curated_columns(observations: DataFrame) -> DataFrame:
    return observations.select(*schemas.column_names(schemas.OBSERVATIONS))


def export_observations(
    observations: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Export the ten columns of the curated table, and return its row count."""
    rows = repartition_if_small(_select_curated_columns(observations))
    return write_csv(
        rows,
        folder,
        "weather_observations",
        estimate_records_per_file(rows, file_bytes),
    )


def export_tables(
    observations: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Export the curated table and both summaries to ``folder`` and return their row counts."""
    rows = _select_curated_columns(observations)
    tables = {
        "weather_observations": repartition_if_small(rows),
        "monthly_weather_summary": views.monthly_summary(rows).orderBy(
            *views.CITY_MONTH
        ),
        "city_weather_dimension": views.city_dimension(rows),
    }
    # Reuse this estimate: summary records are shorter, and sizing them would compute them twice.
    records_per_file = estimate_records_per_file(
        tables["weather_observations"], file_bytes
    )
    export_actions = [
        partial(write_csv, table, folder, name, records_per_file)
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(rows.sparkSession, *export_actions)))


def read_header(spark: SparkSession, export_path: str) -> str:
    """Return the header line of the export at ``export_path``."""
    part_files = (
        name
        for name in files.iter_names(spark, export_path)
        if name.startswith("part-")
    )
    return next(
        filter(
            None,
            (
                files.read_first_line(spark, f"{export_path}/{name}")
                for name in part_files
            ),
        )
    )


def read_csv(spark: SparkSession, export_path: str) -> DataFrame:
    """Parse an export as CSV, reading every column as a string."""
    columns = read_header(spark, export_path).split(",")
    schema = ", ".join(f"`{name}` string" for name in columns)
    # With any separator other than LF, the reader rewrites line breaks inside fields. LF leaves
    # a trailing carriage return on the last field, which is trimmed below.
    rows = spark.read.csv(
        export_path, schema, header=True, multiLine=True, escape='"', lineSep="\n"
    )
    return rows.withColumn(columns[-1], F.rtrim(columns[-1], F.lit("\r"))).fillna("")


def _merge_multiline_records(lines: DataFrame, quote_count: Column) -> DataFrame:
    """Reassemble multiline records. A line starts a record if the preceding quote count is even."""
    file_window = Window.partitionBy("file").orderBy("place")
    is_record_start = (F.sum(quote_count).over(file_window) - quote_count) % 2 == 0
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line")))
    return (
        lines.withColumn("begins", is_record_start)
        .withColumn("record", F.count_if("begins").over(file_window))
        .groupBy("file", "record")
        .agg(F.array_join(sorted_lines["line"], LINE_END).alias("line"))
    )


def read_records(spark: SparkSession, export_path: str) -> DataFrame:
    """Read an export's records as unparsed text into a ``line`` column, excluding headers."""
    line_position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    lines = spark.read.text(export_path, lineSep=LINE_END).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("file"),
        line_position.alias("place"),
    )
    quote_count = F.regexp_count("line", F.lit('"'))
    if not lines.filter(F.col("line").contains('"') & (quote_count % 2 == 1)).isEmpty():
        lines = _merge_multiline_records(lines, quote_count)
    return lines.select("line").filter(F.col("line") != read_header(spark, export_path))
