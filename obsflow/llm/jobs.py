"""Jobs that run each operator with production settings on a directory of ``<table>.parquet``.

The input tables are ``documents``, ``labels`` and ``benchmark``. Jobs that train a model exclude
one fold of the documents from training and flag it as ``held_out`` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.decontamination import find_contamination
from obsflow.llm.documents import in_fold, read_table, select_texts
from obsflow.llm.language_id import identify_languages, train_language_profiles
from obsflow.llm.line_dedup import remove_repeated_lines
from obsflow.llm.lm_scoring import score_documents
from obsflow.llm.lm_training import train_language_model
from obsflow.llm.packing import pack_pieces
from obsflow.llm.pii import TERM, sanitise
from obsflow.llm.pii_patterns import PII_PATTERNS
from obsflow.llm.quality_classifier import quality_score, train_quality_classifier
from obsflow.llm.quality_rules import apply_quality_rules
from obsflow.llm.simhash import near_duplicate_groups
from obsflow.llm.substring_dedup import remove_repeated_substrings
from obsflow.llm.tokenizing import tokenize_documents

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def learned_quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a quality classifier on four of five label folds and return its score column."""
    return quality_score(train_quality_classifier(docs, labels.filter(~in_fold(0, 5))))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and apply ``MIN_QUALITY``."""
    docs = read_table(spark, data_dir)
    score = learned_quality_score(docs, read_table(spark, data_dir, "labels"))
    scored = select_texts(docs).select(
        "doc_id", in_fold(0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication counts and a hash of the remaining text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching spans."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that differ from an earlier line by at most one word."""
    deduped = remove_repeated_lines(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return deduped.select("document.doc_id", "n_lines", "n_removed", "document.text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a trigram model trained on six of seven folds."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~held_out), order=3)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign tokenized document pieces to sequences, replacing their token IDs with a checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into 1,024-token training sequences."""
    return build_packing_plan(read_table(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts by kind, a hash of the PII spans and all spans to sanitise."""

    def filter_spans(kind_name: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind_name)

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    entities = F.filter("spans", lambda span: span["kind"] != TERM.name)
    return sanitise(read_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind.name)).cast("bigint").alias(f"n_{kind.name}")
            for kind in PII_PATTERNS
        ],
        F.sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as ``rejected``."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 4)
    return identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("similarity").alias("score"),
        (F.col("lang") != F.col("nearest")).alias("rejected"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated rules."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return apply_quality_rules(docs, labels, stratum="lang").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "level",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )
