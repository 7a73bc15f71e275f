"""Validate the curated table's files against the declared schema that downstream readers use."""

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from obsflow import schemas
from obsflow.operators.partitioning import union_by_name
from obsflow.scratch import materialize
from obsflow.warehouse.layout import Warehouse

# Rebuilds and deduplication each append a metadata column after the declared columns.
_REPAIR_METADATA_COLUMNS = [("raw_event_id", "bigint"), ("rows_removed", "bigint")]


class SchemaViolation(RuntimeError):
    """The stored table does not match its declared schema."""


def _require_declared_columns(load_name: str, df: DataFrame) -> None:
    fields = StructType.fromDDL(schemas.OBSERVATIONS)
    declared = [(field.name, field.dataType.simpleString()) for field in fields]
    for position, (expected, actual) in enumerate(
        zip_longest(declared, df.dtypes), start=1
    ):
        if actual != expected and (expected or actual not in _REPAIR_METADATA_COLUMNS):
            expected, actual = (
                " ".join(column or ["nothing"]) for column in (expected, actual)
            )
            raise SchemaViolation(
                f"Column {position} of load {load_name} is {actual}, not {expected}"
            )


def verify_curated(warehouse: Warehouse, latest_load: str | None = None) -> DataFrame:
    """Profile each stored column. Raises SchemaViolation if one violates the declared schema.

    ``added_null_count`` counts the nulls in the rows of ``latest_load``.
    """
    loads = warehouse.observations.read_as_written() or {
        "empty": warehouse.observations.read()
    }
    for load_name, df in loads.items():
        _require_declared_columns(load_name, df)
    flagged_dfs = [
        df.select(F.lit(load_name == latest_load).alias("added"), "*")
        for load_name, df in loads.items()
    ]
    combined_df = union_by_name(*flagged_dfs)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.lit(name in schemas.REQUIRED_OBSERVATION_COLUMNS).alias("required"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.isnull(name) & F.col("added")).alias("added_null_count"),
        )
        for position, (name, data_type) in enumerate(
            combined_df.drop("added").dtypes, start=1
        )
    ]
    profile_df = combined_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    profile_df = materialize(profile_df, "columns")
    if violation := profile_df.filter(
        F.col("required") & (F.col("null_count") > 0)
    ).first():
        raise SchemaViolation(
            f"{violation.column_name} is required but has {violation.null_count} nulls"
        )
    return profile_df
