import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from obsflow.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from obsflow.llm.tokenizing import tokenize_documents
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_dicts, group_by_key, to_tuples


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_packing(rows, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        ends = range(
            len(token_ids) % max_tokens or max_tokens, len(token_ids) + 1, max_tokens
        )
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def assert_contiguous(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = group_by_key(
        (p["sequence_id"], (p["offset"], p["length"])) for p in pieces
    )
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
            and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(3)
    fragments = [
        *" \n\t\x1c\x85\u00a0\u2003àß日😀.1'",
        " ",
        " ",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(800)
    ] + edge_case_rows()
    result_df = tokenize_documents(
        make_documents_df(spark, rows), tokenizer_file(name), end_id=2, max_tokens=16
    )
    assert_same_rows(
        to_tuples(result_df), reference_packing(rows, tokenizer_file(name), 16)
    )


def test_packer_selects_best_fit_bin_and_closes_fullest_bin():
    packer = BestFitPacker(capacity=10, max_open=2)
    placements = [packer.place(length) for length in (6, 8, 1, 10, 7, 1, 4)]
    # Length 7 opens a new bin and closes bin 1, so the second length-1 piece cannot fill it.
    assert placements == [(0, 0), (1, 0), (1, 8), (2, 0), (3, 0), (3, 7), (0, 6)]
    with pytest.raises(ValueError):
        packer.place(11)


def test_packed_sequences_are_nearly_full_and_preserve_pieces(spark, many_partitions):
    rows = [
        (n % 990 or None, generate_text(n % 990, n % 990 % 47)) for n in range(1000)
    ]
    pieces_df = tokenize_documents(
        make_documents_df(spark, rows), tokenizer_file(), end_id=2, max_tokens=64
    )
    pieces_df = pieces_df.selectExpr(
        "*", "'extra' AS lane", "'extra' AS row", "'extra' AS offset"
    )
    packed_df = pack_pieces(pieces_df, 64, lane_pieces=700)
    packed_rows = collect_dicts(packed_df)
    assert_same_rows(
        to_tuples(packed_df.drop("sequence_id", "offset")),
        to_tuples(pieces_df.drop("offset")),
    )
    assert (
        assert_contiguous(packed_rows, 64)
        <= 1.02 * sum(piece["length"] for piece in packed_rows) / 64
    )
    ids_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert all(
        ids_by_sequence[p["sequence_id"]][4 * p["offset"] :].startswith(p["ids"])
        for p in packed_rows
    )
    assert_same_rows(
        to_tuples(pack_pieces(pieces_df.repartition(5), 64, lane_pieces=700)),
        to_tuples(packed_df),
    )


def test_duplicate_rows_are_distributed_across_lanes(spark, many_partitions):
    rows = [(n, n % 60 + 1) for n in range(2000)] + [(None, 7)] * 2003
    pieces_df = spark.createDataFrame(rows, "doc_id bigint, length bigint")
    packed_df = pack_pieces(pieces_df, 64, lane_pieces=500)
    packed_rows = collect_dicts(packed_df)
    assert_same_rows(
        [(piece["doc_id"], piece["length"]) for piece in packed_rows], rows
    )
    assert (
        assert_contiguous(packed_rows, 64)
        <= 1.03 * sum(length for _, length in rows) / 64
    )
    assert (
        max(Counter(piece["sequence_id"] >> 32 for piece in packed_rows).values()) < 600
    )
    repacked_df = pack_pieces(pieces_df.repartition(5), 64, lane_pieces=500)
    assert_same_rows(to_tuples(repacked_df), to_tuples(packed_df))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    packed_df = pack_pieces(
        tokenize_documents(make_documents_df(spark, rows), tokenizer_file(), 2, 8), 8
    )
    assert to_tuples(packed_df) == [(1, 0, 0, 1, b"\2\0\0\0", 0, 0)] * len(rows)
