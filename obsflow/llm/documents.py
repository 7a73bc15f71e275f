"""Conventions shared by all operators for document tables with ``doc_id`` and ``text`` columns.

- Null text is treated as an empty string.
- IDs may be null or duplicated. A document is identified by its ID and text together, and each row
  gets the result for its own document. Where order matters, IDs sort ascending with nulls last,
  and ties are broken by a hash of the text.
- Other columns are dropped or nested in a struct to avoid name collisions.
- Texts are never truncated, and an empty input table produces an empty result.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.batches import CHUNK_BYTES, slice_by_bytes
from obsflow.operators.partitioning import repartition_if_small

KEY = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key bigint, text_key bigint"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = (1 << 63) - 1


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def key_columns() -> list[Column]:
    """Return the ``KEY`` columns, which are never null and define the document sort order."""
    return [
        F.coalesce("doc_id", F.lit(_MAX_DOC_ID)).alias("doc_key"),
        F.xxhash64(F.isnull("doc_id"), text_or_empty()).alias("text_key"),
    ]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, repartitioning small inputs."""
    return repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns, ``doc_id`` and ``text``."""
    return select_texts(docs).select(*key_columns(), "doc_id", "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key columns and the full row as a ``document`` struct."""
    return docs.select(*key_columns(), F.struct("*").alias("document"))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in chunks to bound memory usage."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text_or_empty())


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes (by CRC32) to ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it for every element when it is referenced inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
