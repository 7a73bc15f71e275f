import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from obsflow.llm import substring_dedup
from obsflow.llm.substring_dedup import remove_repeated_substrings
from obsflow.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    make_documents_df,
    replace_every_nth_word,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, to_tuples


def reference_substring_dedup(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + window_size] for t in texts for i in range(len(t) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if window_counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


# A hash base of 1 makes all anagrams collide.
@pytest.mark.parametrize("options", [{}, {"base": 1}])
def test_suffix_sort_is_exact_despite_hash_collisions(options):
    rng = np.random.default_rng(2)
    data = rng.integers(0, 2, 400, np.uint8)
    starts = rng.integers(0, 360, 300)
    ends = starts + rng.integers(0, 40, 300)
    buckets = np.sort(rng.integers(0, 4, 300))
    suffixes = [
        (bucket, data[start:end].tobytes())
        for bucket, start, end in zip(buckets, starts, ends)
    ]
    result = sort_suffixes(data, starts, ends, buckets, **options)
    sorted_suffixes = [suffixes[index] for index in np.argsort(result.places)]
    assert sorted_suffixes == sorted(suffixes)
    assert result.shared[1:].tolist() == [
        len(commonprefix([a[1], b[1]])) if a[0] == b[0] else -1
        for a, b in zip(sorted_suffixes, sorted_suffixes[1:])
    ]


def test_removes_only_repeats_of_at_least_200_bytes(spark):
    at_threshold = generate_text(1, 90)[:200]
    below_threshold = generate_text(2, 90)[:199]
    split_text = generate_text(3, 90)[:300]
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
        (5, split_text),
        (6, split_text[:150]),
        (7, split_text[150:]),
        (8, "é" * 101),
        (9, "ü" * 100),
        (10, generate_text(4, 500)),
        (11, replace_every_nth_word(generate_text(4, 500), 40)),
        *edge_case_rows(),
    ]
    result = to_tuples(remove_repeated_substrings(make_documents_df(spark, rows)))
    assert_same_rows(result, reference_substring_dedup(rows, 200))
    assert {row[0]: row[3] for row in result if row[2] and row[0] < 10} == {
        1: b"<>",
        2: b"[]",
        8: b"",
    }


@pytest.mark.parametrize("max_bucket_runs", [2, 512])
def test_splitting_skewed_buckets_preserves_results(
    spark, many_partitions, max_bucket_runs
):
    rng = random.Random(5)
    phrases = [generate_text(seed, 2) for seed in range(9)] + ["ab" * 9, "a"]
    rows = [
        (n, "".join(rng.choices(phrases, k=rng.randint(0, 12)))) for n in range(200)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), 40, max_bucket_runs
    )
    assert_same_rows(to_tuples(result_df), reference_substring_dedup(rows, 40))


def test_duplicates_across_partitions_are_merged_without_splitting_runs(
    spark, monkeypatch
):
    original_narrowed = substring_dedup._narrowed
    split_run_counts = []

    def narrowed_spy(runs, window, width):
        split_run_counts.append(runs.count())
        return original_narrowed(runs, window, width)

    monkeypatch.setattr(substring_dedup, "_narrowed", narrowed_spy)
    rows = [(n, generate_text(1, 300)) for n in range(400)] + [
        (400, generate_text(2, 300))
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows).repartition(16), max_bucket_runs=4
    )
    assert_same_rows(to_tuples(result_df), reference_substring_dedup(rows, 200))
    assert split_run_counts == []


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_input_and_text_shorter_than_window(spark, rows):
    result_df = remove_repeated_substrings(make_documents_df(spark, rows))
    assert_same_rows(to_tuples(result_df), reference_substring_dedup(rows, 200))
