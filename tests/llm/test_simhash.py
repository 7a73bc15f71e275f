import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from obsflow.llm.simhash import (
    drop_near_duplicates,
    hamming_groups,
    near_duplicate_groups,
)
from obsflow.llm.workspace import materialise_table
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    group_by_key,
    settings,
    to_tuples,
)


def reference_simhash(text):
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    groups = []
    for fp in set(fingerprints):
        adjacent = [
            g
            for g in groups
            if any((fp ^ other).bit_count() <= max_distance for other in g)
        ]
        groups = [g for g in groups if g not in adjacent] + [
            frozenset({fp}.union(*adjacent))
        ]
    return set(groups)


def reference_simhash_dedup(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    for group in find_connected_components([fp for _, fp in fingerprints], 4):
        members = [(doc_id, fp) for doc_id, fp in fingerprints if fp in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, fp, min_doc_id) for doc_id, fp in members)


def test_fingerprints_and_groups_match_reference(spark):
    text = generate_text(1, 2000)
    rows = [
        (3, text),
        (2, text.upper()),
        (1, f"new {text}"),
        (4, "a b c d e"),
        (5, "A\tb"),
        *edge_case_rows(),
    ]
    result = to_tuples(near_duplicate_groups(make_documents_df(spark, rows)))
    assert_same_rows(
        [(doc_id, fp % 2**64, group) for doc_id, fp, group in result],
        reference_simhash_dedup(rows),
    )
    assert sorted(row[0] for row in result if row[2] == 1) == [1, 2, 3]


@pytest.mark.parametrize("distance, block_size", [(4, 1024), (4, 3), (1, 3), (6, 1024)])
def test_chains_and_dense_clusters_match_pairwise_reference(
    spark, many_partitions, distance, block_size
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(300):
        flipped_bits = rng.sample(
            range(rng.choice([32, 64])), rng.randint(0, distance + 2)
        )
        fingerprints.append(
            rng.choice(rng.choice([fingerprints, [0]]))
            ^ sum(1 << bit for bit in flipped_bits)
        )
    table = pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    result = to_tuples(
        hamming_groups(spark.createDataFrame(table), distance, block_size)
    )
    groups = group_by_key((group, fp % 2**64) for fp, group in result).values()
    assert len(result) == len(fingerprints) and set(
        map(frozenset, groups)
    ) == find_connected_components(fingerprints, distance)


def test_single_edge_connects_fingerprint_to_dense_cluster(spark):
    cluster = [1 << a | 1 << b for a in range(20) for b in range(20)]
    # Each is at Hamming distance 4 from one cluster member and further from all other fingerprints.
    border_points = [3 << 2 * n | 15 << 20 + 4 * n for n in range(3)]
    outlier = 0xFFF << 20
    table = pa.table({"fingerprint": [*cluster, *border_points, outlier]})
    result = to_tuples(hamming_groups(spark.createDataFrame(table), block_size=2))
    groups = group_by_key((group, fp) for fp, group in result).values()
    assert sorted(map(set, groups), key=len) == [{outlier}, {*cluster, *border_points}]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_keeps_one_row_per_group(spark, broadcast_limit):
    a, b, c, d = (generate_text(seed, 50) for seed in "abcd")
    unique_rows = [(1, a), (4, b), (4, c), (None, d)]
    duplicate_rows = [
        (1, a),
        (2, a.upper()),
        (2, a.upper()),
        (None, b),
        *[(None, d)] * 500,
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result = to_tuples(
            drop_near_duplicates(make_documents_df(spark, duplicate_rows + unique_rows))
        )
    assert_same_rows(result, to_tuples(make_documents_df(spark, unique_rows)))


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    docs_df = materialise_table(
        make_documents_df(spark, [(n, generate_text(n % 9, 50)) for n in range(10)]),
        "documents",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        "hashpartitioning" not in get_executed_plan(deduped_df)
        and deduped_df.count() == 9
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
