import random

import pytest

from obsflow.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import make_documents_df, edge_case_rows, words_of
from tests.support import assert_same_rows, to_tuples


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        row = [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def reference_line_dedup(rows, max_edits, min_words):
    def is_near_duplicate(a, b):
        return (
            a == b
            or min(len(a), len(b)) >= min_words
            and edit_distance(a, b) <= max_edits
        )

    seen_lines = []
    for doc_id, text in sorted(rows):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            words = words_of(line)
            if not words or not any(
                is_near_duplicate(words, other) for other in seen_lines
            ):
                kept_lines.append(line)
            seen_lines.append(words)
        yield doc_id, "\n".join(kept_lines), sum(map(bool, map(words_of, lines))), len(
            lines
        ) - len(kept_lines)


def run_line_dedup(spark, rows, *args):
    result_df = remove_repeated_lines(make_documents_df(spark, rows), *args)
    return to_tuples(
        result_df.select("document.doc_id", "document.text", "n_lines", "n_removed")
    )


@pytest.mark.parametrize("edits, min_words", [(0, 1), (1, 2), (1, 5), (2, 5)])
def test_matches_pairwise_reference_on_similar_random_lines(
    spark, many_partitions, edits, min_words
):
    rng = random.Random(edits)

    def generate_line():
        return " ".join(rng.choices("abcd"[: 2 + edits], k=rng.randint(0, 9)))

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6))) for doc_id in range(70)
    ]
    assert_same_rows(
        run_line_dedup(spark, rows, edits, min_words),
        reference_line_dedup(rows, edits, min_words),
    )


def test_keeps_first_occurrence_and_preserves_edge_case_rows(spark):
    rows = [
        (2, "Posted by Ann on a Monday\n\nHome\nown words"),
        (1, "Home\nPosted by Bob on a Monday\n Home \nAway"),
        (3, "Posted by Bob on a rainy Monday"),
    ]
    assert_same_rows(
        run_line_dedup(spark, rows + edge_case_rows()),
        [
            (1, "Home\nPosted by Bob on a Monday\nAway", 4, 1),
            (2, "\nown words", 3, 2),
            (3, "", 1, 1),
            *(
                (doc_id, text, int(bool(words_of(text))), 0)
                for doc_id, text in edge_case_rows()
            ),
        ],
    )


def test_null_doc_id_sorts_last(spark):
    result = run_line_dedup(spark, [(None, "Home"), (7, "Home")])
    assert_same_rows(result, [(7, "Home", 1, 0), (None, "", 1, 1)])


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
