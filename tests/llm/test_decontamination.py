import random

import pytest

from obsflow.llm.alignment import GAP, MATCH, MISMATCH, local_alignment
from obsflow.llm.decontamination import find_contamination
from tests.llm.corpus import (
    make_benchmark_df,
    make_documents_df,
    replace_every_nth_word,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_dicts, to_tuples


def best_score(query, target):
    best, prev_row = 0, [0] * (len(target) + 1)
    for query_word in query:
        row = [0]
        for index, target_word in enumerate(target):
            pair_score = MATCH if query_word == target_word else MISMATCH
            row.append(
                max(
                    0,
                    prev_row[index] + pair_score,
                    prev_row[index + 1] + GAP,
                    row[-1] + GAP,
                )
            )
        best, prev_row = max(best, *row), row
    return best


def test_local_alignment_scores_match_reference(spark):
    rng = random.Random(1)
    pairs = [
        [rng.choices(range(4), k=rng.randint(0, n)) for n in (12, 30)]
        for _ in range(200)
    ]
    pairs_df = spark.createDataFrame(
        pairs, "query array<bigint>, target array<bigint>"
    ).coalesce(1)
    for query, target, alignment in to_tuples(
        pairs_df.select("*", local_alignment("query", "target"))
    ):
        assert alignment["score"] == best_score(query, target)
        assert alignment["score"] == best_score(
            query, target[alignment["start"] : alignment["end"]]
        )


def test_flags_edited_and_frequent_copies_without_false_positives(spark):
    item = generate_text("item", 40)
    long_item = generate_text("long item", 300)
    frequent_item = generate_text("popular", 20)
    words = item.split()
    passages = {
        1: item,
        2: item.upper().replace(" ", " — "),
        3: replace_every_nth_word(item, 4),
        4: " ".join(words[:10] + ["as", "it", "were"] + words[10:20] + words[23:]),
        5: " ".join(long_item.split()[100:115]),
        6: f"{frequent_item}\n{replace_every_nth_word(item, 10)}",
        7: " ".join(words[:6]),
        8: " ".join(sorted(words)),
        **{doc_id: frequent_item for doc_id in range(100, 400)},
    }
    rows = [
        (n, f"{generate_text(n, 50)} {passage} {generate_text(-n - 0.5, 50)}")
        for n, passage in passages.items()
    ]
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (None, frequent_item),
        (4, None),
        (5, ""),
        (6, "ka lo"),
    ]
    result = collect_dicts(
        find_contamination(
            make_documents_df(spark, rows + edge_case_rows()),
            make_benchmark_df(spark, items),
        )
    )
    flagged = {row["doc_id"]: row for row in result if row["contaminated"]}
    assert len(result) == len(
        rows + edge_case_rows()
    ) and flagged.keys() == passages.keys() - {7, 8}
    exact_matches = [
        {"similarity": 1.0, "item_id": 1, "start_word": 50, "end_word": 90}
    ]
    assert flagged[1]["matches"] == flagged[2]["matches"] == exact_matches
    assert flagged[3]["similarity"] == (30 * MATCH + 9 * MISMATCH) / (40 * MATCH)
    assert [match["item_id"] for match in flagged[6]["matches"]] == [None, 1]
    assert {
        (r["similarity"], len(r["matches"])) for r in result if not r["contaminated"]
    } == {(0, 0)}


def test_shared_passage_matches_every_item_containing_it(spark):
    template = generate_text("template", 20)
    items = [
        (n, f"{template} {generate_text(f'question {n}', 6 if n == 9 else 10)}")
        for n in range(200)
    ]
    passages = {**dict.fromkeys(range(100), template), 100: items[150][1], 101: ""}
    rows = [
        (n, f"{generate_text(n, 400)} {passage}") for n, passage in passages.items()
    ]
    result = collect_dicts(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    )
    item_ids_by_doc = {
        row["doc_id"]: [match["item_id"] for match in row["matches"]] for row in result
    }
    assert all(sorted(item_ids_by_doc[n]) == list(range(200)) for n in range(101))
    assert all(item_ids_by_doc[n][0] == 9 for n in range(100))
    assert item_ids_by_doc[100][0] == 150 and item_ids_by_doc[101] == []


@pytest.mark.parametrize("count", [63, 64, 130])
def test_items_with_common_prefix_match_brute_force(spark, count):
    prefix = " ".join(f"stem{i}" for i in range(7))
    suffixes = [" ".join(f"item{n}word{i}" for i in range(15)) for n in range(count)]
    items = [(n, f"{prefix} {suffix}") for n, suffix in enumerate(suffixes)]
    # The edits break every suffix trigram, so these copies can only be found via the prefix.
    split_items = [items[n][1].split(" ", 5) for n in (0, 7, 7, count - 1)]
    passages = [
        " ".join([*head, replace_every_nth_word(rest, 3)])
        for *head, rest in split_items
    ] + [prefix]
    rows = [
        (
            n,
            f"{generate_text(n, 5 + n)} {generate_text('before', 60)} {passage} {generate_text('after', 60)}",
        )
        for n, passage in enumerate(passages)
    ]
    expected = {
        (doc_id, score / (22 * MATCH), item_id, 65 + doc_id, 87 + doc_id)
        for doc_id, text in rows
        for item_id, item in items
        if (score := best_score(item.split(), text.split())) >= 11 * MATCH
    }
    docs_df = make_documents_df(
        spark, [*rows, (99, generate_text("other words", 5000))]
    )
    result = collect_dicts(find_contamination(docs_df, make_benchmark_df(spark, items)))
    actual = [
        (row["doc_id"], *match.values()) for row in result for match in row["matches"]
    ]
    assert sorted(actual) == sorted(expected)
    assert {row["doc_id"] for row in result if row["contaminated"]} == {0, 1, 2, 3}


def test_detects_excerpts_at_any_offset_in_long_item(spark):
    words = [f"word{n}" for n in range(30_001)]
    starts = [0, *range(240, 270), *range(495, 520), len(words) - 13]
    rows = [
        (n, f"{generate_text(n, 20)} {' '.join(words[n : n + 13])}") for n in starts
    ]
    rows += [(-1, " ".join(words)), (-2, " ".join(words[505:517]))]
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(words))])
    result = collect_dicts(
        find_contamination(make_documents_df(spark, rows), benchmark_df)
    )
    matches_by_doc = {row["doc_id"]: row["matches"] for row in result}
    for n in starts:
        assert [
            (match["start_word"], match["end_word"]) for match in matches_by_doc[n]
        ] == [(20, 33)]
    assert [match["similarity"] for match in matches_by_doc[-1]] == [
        1.0
    ] and matches_by_doc[-2] == []


def test_matches_all_items_with_identical_text(spark):
    item = generate_text("item", 20)
    docs_df = make_documents_df(spark, [(1, f"{generate_text(1, 50)} {item}")])
    (result,) = collect_dicts(
        find_contamination(docs_df, make_benchmark_df(spark, enumerate([item] * 100)))
    )
    assert sorted(match["item_id"] for match in result["matches"]) == list(range(100))


def test_detects_copies_in_scripts_without_spaces(spark):
    # A synthetic benchmark question.
    item = "一列火车每小时行驶八十公里它三个半小时能行驶多远"
    texts = [
        f"请看下题{item}答案如下",
        item.replace("八十", "六百"),
        "这列火车今天晚点了三个小时",
    ]
    result = find_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, [(1, item)]),
    )
    assert sorted(row[:2] for row in to_tuples(result)) == [
        (0, True),
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize(
    "texts, items, expected",
    [
        ([], ["a b c d"], []),
        (["a b c d"], [], [False]),
        (["a b c d"] * 2, ["A b c d."], [True] * 2),
    ],
)
def test_handles_empty_and_minimal_inputs(spark, texts, items, expected):
    docs_df = make_documents_df(spark, [(None, text) for text in texts])
    result = find_contamination(docs_df, make_benchmark_df(spark, enumerate(items)))
    assert [row["contaminated"] for row in collect_dicts(result)] == expected
