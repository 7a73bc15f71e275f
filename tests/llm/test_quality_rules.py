import math
import re
from collections import Counter

import pytest

from obsflow.llm.binomial import lower_tail_p_value
from obsflow.llm.quality_rules import apply_quality_rules, calibrate, measure_documents
from tests.llm.corpus import (
    make_documents_df,
    generate_labelled_rows,
    labels,
    edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, collect_dicts, get_executed_plan, to_tuples

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_without_python_udfs(spark):
    rows = [
        (n, generate_text(n, n % 70, ["a", "a", "a", "#", "\n"])) for n in range(300)
    ] + edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    result_df = apply_quality_rules(docs_df, labels(spark, [])).select(
        "doc_id", *METRIC_COLUMNS, "kept"
    )
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_same_rows(to_tuples(result_df), [(*row, not row[-1]) for row in expected])
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(measure_documents(docs_df.limit(1), "lang")),
    )


def test_p_values_are_exact_binomial_tails(spark):
    cases = [
        (0, 1),
        (0, 59),
        (1, 21),
        (3, 200),
        (30, 1000),
        (400, 9000),
        (5, 100),
        (0, 0),
    ]
    df = spark.createDataFrame(cases, "failures bigint, trials bigint")
    for k, n, p_value in to_tuples(
        df.select("*", lower_tail_p_value(df.failures, df.trials, 0.05))
    ):
        exact = sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)) / 20**n
        assert p_value == pytest.approx(exact if 20 * k < n else 1, rel=1e-9)


def test_cutoffs_are_calibrated_per_stratum(spark):
    stratum_sizes = {"plain": 200, None: 200, "markup": 200, "scarce": 40}
    rows = []
    for lang, size in stratum_sizes.items():
        for index, text, label in generate_labelled_rows(size):
            # A tenth of the markup stratum is symbol-heavy but still labelled good.
            is_markup = lang == "markup" and index % 10 == 1
            rows.append(
                (
                    len(rows),
                    text.replace(" ", "#### ") if is_markup else text,
                    lang,
                    label,
                )
            )
    docs_df = make_documents_df(spark, [row[:3] for row in rows])
    labels_df = labels(
        spark, [(row[0], row[3]) for row in rows] * 2 + [(None, 1), (1, None)]
    )
    kept_by_id = dict(
        to_tuples(apply_quality_rules(docs_df, labels_df).select("doc_id", "kept"))
    )
    assert all(kept_by_id[doc_id] for doc_id, _, _, label in rows if label)
    assert {
        lang for doc_id, _, lang, label in rows if kept_by_id[doc_id] and not label
    } == {"markup", "scarce"}
    calibration = {
        row["stratum"]: row
        for row in collect_dicts(
            calibrate(measure_documents(docs_df, "lang"), labels_df)
        )
    }
    assert (
        calibration["scarce"]["level"] == 0
        and calibration["scarce"]["cutoffs"]["symbols"] is None
    )
    assert (
        calibration["markup"]["level"]
        < calibration["plain"]["level"]
        == calibration[None]["level"]
    )
    assert calibration["plain"]["p_value"] == pytest.approx(0.95**150)


def test_rejects_consecutive_duplicate_words_without_repeated_ngrams(spark):
    def repeat_each_word(text):
        return " ".join(f"{word} {word}" for word in text.split())

    rows = [
        (n, generate_text(n, 20) if n % 4 else repeat_each_word(generate_text(n, 20)))
        for n in range(200)
    ]
    rows.append((201, f"it was very very good {generate_text(201, 20)}"))
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(120)])
    result_df = apply_quality_rules(make_documents_df(spark, rows), labels_df)
    assert_same_rows(
        to_tuples(result_df.select("doc_id", "base_failed", "broken_rules", "kept")),
        [(n, False, [] if n % 4 else ["stuttering"], n % 4 > 0) for n, _ in rows],
    )


@pytest.mark.parametrize("strata, certified", [(1, True), (2, False)])
def test_significance_threshold_tightens_with_more_strata(spark, strata, certified):
    # Zero rejections among 60 good documents gives a p-value of 0.046.
    rows = [
        (100 * s + n, text, str(s), label)
        for s in range(strata)
        for n, text, label in generate_labelled_rows(80)
    ]
    metrics_df = measure_documents(
        make_documents_df(spark, [row[:3] for row in rows]), "lang"
    )
    calibration = collect_dicts(
        calibrate(metrics_df, labels(spark, [(row[0], row[3]) for row in rows]))
    )
    assert [row["level"] > 0 for row in calibration] == [certified] * strata


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(
        make_documents_df(spark, []), labels(spark, [(1, 1)])
    ).isEmpty()
