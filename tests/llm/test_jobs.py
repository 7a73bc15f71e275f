"""Test the jobs on the sample tables against brute-force references or held-out labels."""

import zlib
from hashlib import sha256
from statistics import mean

import pytest

from obsflow.llm import jobs
from tests.llm import (
    test_language_model,
    test_packing,
    test_pii,
    test_quality_rules,
    test_simhash,
    test_substring_dedup,
)
from tests.llm.corpus import words_of
from tests.support import assert_same_rows, collect_dicts, read_table_rows, to_tuples


@pytest.fixture(scope="module")
def rows(sample_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_predicts_quality_for_held_out_documents(spark, sample_dir, rows):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    result = to_tuples(jobs.quality_scores(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in result], [(n, assign_fold(n, 5) == 0) for n, _ in rows]
    )
    assert (
        mean(
            labels[n] == predicted
            for n, held_out, _, predicted in result
            if held_out and n in labels
        )
        > 0.97
    )


def test_repeated_substrings_match_reference(spark, sample_dir, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in test_substring_dedup.reference_substring_dedup(
            rows, 200
        )
    ]
    assert_same_rows(to_tuples(jobs.repeated_substrings(spark, sample_dir)), expected)


def test_near_duplicates_match_reference(spark, sample_dir, rows):
    expected = [
        (n, f"{fingerprint:016x}", min_id)
        for n, fingerprint, min_id in test_simhash.reference_simhash_dedup(rows)
    ]
    assert_same_rows(to_tuples(jobs.near_duplicates(spark, sample_dir)), expected)


def test_detects_all_verbatim_benchmark_items(spark, sample_dir, rows):
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    verbatim_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    flagged_ids = {
        row[0]
        for row in to_tuples(jobs.benchmark_contamination(spark, sample_dir))
        if row[1]
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(verbatim_ids)
    )


def test_removes_duplicate_lines(spark, sample_dir, rows):
    def tokenize_lines(texts):
        return [
            tuple(words)
            for text in texts
            for words in map(words_of, text.split("\n"))
            if words
        ]

    output_lines = tokenize_lines(
        row["text"] for row in collect_dicts(jobs.deduplicated_lines(spark, sample_dir))
    )
    distinct_lines = set(tokenize_lines(text for _, text in rows))
    assert (
        len(output_lines)
        == len(distinct_lines.intersection(output_lines))
        > 0.95 * len(distinct_lines)
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, rows
):
    training = [row for row in rows if assign_fold(row[0], 7) != 2]
    training_token_count = sum(len(words_of(text)) + 1 for _, text in training)
    expected = [
        (
            doc_id,
            assign_fold(doc_id, 7) == 2,
            token_count,
            known_count,
            training_token_count,
            baseline,
            score,
        )
        for doc_id, token_count, known_count, baseline, score in test_language_model.reference_scores(
            training, rows
        )
    ]
    result = jobs.language_model_scores(spark, sample_dir).drop("perplexity")
    assert_same_rows(to_tuples(result), expected)
    assert (
        sum(
            score - baseline
            for _, held_out, *_, baseline, score in expected
            if held_out
        )
        > 0
    )


def test_packing_overhead_is_below_one_percent(spark, sample_dir, rows):
    chunks = test_packing.reference_packing(rows, test_packing.tokenizer_file(), 1024)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    result = collect_dicts(jobs.packed_sequences(spark, sample_dir))
    assert_same_rows([tuple(row.values())[:5] for row in result], expected)
    assert (
        test_packing.assert_contiguous(result, 1024)
        < 1.01 * sum(row[3] for row in expected) / 1024
    )


def test_pii_detection_matches_reference(spark, sample_dir, rows):
    result = {
        row[0]: row[1:] for row in to_tuples(jobs.personal_data(spark, sample_dir))
    }
    for doc_id, text in rows:
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in test_pii.find_entities(text)
        ]
        *counts, digest, actual_spans = result[doc_id]
        assert counts == [
            sum(kind in span for span in spans) for kind in test_pii.REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in actual_spans.split(",") if span and "term" not in span
        ] == spans


def test_predicts_language_for_held_out_documents(spark, sample_dir, rows):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    result = to_tuples(jobs.predicted_languages(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in result], [(n, assign_fold(n, 4) == 2) for n, _ in rows]
    )
    assert (
        mean(labels[n] == lang for n, held_out, lang, *_ in result if held_out) > 0.98
    )


def test_rules_keep_good_documents_and_reject_bad_ones(spark, sample_dir, rows):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    result = to_tuples(jobs.rule_verdicts(spark, sample_dir))
    expected = [
        (doc_id, *test_quality_rules.reference_metrics(text)) for doc_id, text in rows
    ]
    assert_same_rows([row[:7] for row in result], expected)
    outcomes = [(labels.get(row[0]), row[7]) for row in result if not row[6]]
    assert mean(passed for label, passed in outcomes if label == 1) > 0.99
    assert mean(passed for label, passed in outcomes if label == 0) < 0.5
