"""Prepare a table of documents for training: filter, deduplicate, decontaminate and pack it.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, whatever their names, and return empty
output for empty input. Null text is treated as empty; other nulls are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.decontamination import drop_contaminated
from obsflow.llm.documents import read_table
from obsflow.llm.jobs import MIN_QUALITY, learned_quality_score, build_packing_plan
from obsflow.llm.line_dedup import remove_repeated_lines
from obsflow.llm.simhash import drop_near_duplicates
from obsflow.llm.workspace import Workspace, materialise_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all rows if there are no labels."""
    return docs.filter(
        learned_quality_score(docs, read_table(spark, sf_dir, "labels")) >= MIN_QUALITY
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars`` and drop documents that lose all their words.

    Documents that had no words are left unchanged, and duplicate rows are treated identically.
    """
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
        F.length("document.text")
    )
    return (
        remove_repeated_lines(docs)
        .filter(is_unchanged | (F.col("n_removed") < F.col("n_lines")))
        .select(F.col("document").withField("n_chars", n_chars).alias("document"))
        .select("document.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with text from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences. Empty text is a single EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materialising each stage's output as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with Workspace() as workspace:
        for name, stage in cleaning_stages:
            # Delete the previous intermediate table as soon as the next one is written.
            with workspace.pop_all():
                docs = workspace.table(stage(spark, docs, sf_dir), name)
        return materialise_table(last_stage(spark, docs, sf_dir), last_name)
