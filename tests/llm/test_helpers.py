import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.llm.arrays import dense_ranks, mix64, lengths_to_offsets, stable_argsort
from obsflow.llm.batches import slice_by_bytes, rebatch_by_key
from obsflow.llm.bloom import build_bloom_filter
from obsflow.llm.parcels import group_batches_by, payload_offsets, pack, unpack
from obsflow.llm.words import split_words
from obsflow.llm.workspace import Workspace
from obsflow.sources import files
from tests.llm.corpus import words_of


@settings(deadline=None, database=None)
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(2**63 - 9, 2**63 - 1))))
def test_sort_is_stable_when_only_low_bits_differ(values):
    values = np.array(values, np.int64)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()
    assert (
        dense_ranks(values).tolist()
        == np.unique(values, return_inverse=True)[1].tolist()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\x00\u00a0", max_size=30), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    texts = [*texts, "a" * 70, "a" * 69 + "b", "a" * 70]
    words = split_words(pa.array(["unused", *texts])[1:])
    assert np.diff(words.offsets).tolist() == [len(words_of(text)) for text in texts]
    expected = [w for text in texts for w in words_of(text)]
    hashes = words.hashes().tolist()
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


def test_slice_by_bytes_isolates_oversized_text():
    texts = pa.array(["a", "b", "c" * 5000, "", ""])
    assert list(slice_by_bytes(texts, 1000)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_groups_are_never_split_between_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3], [3])]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1], [2, 2, 2], [3, 3]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 300), min_size=2))
def test_pack_unpack_round_trips_sliced_payloads(sizes):
    offsets = lengths_to_offsets(sizes)
    columns = [
        mix64(np.arange(offsets[-1])).astype(dtype)
        for dtype in (np.int64, np.uint8, np.uint32)
    ]
    payloads = pack(columns, offsets)
    assert payload_offsets(payloads).tolist() == offsets.tolist()
    for result, original in zip(unpack(payloads[1:]), columns, strict=True):
        np.testing.assert_array_equal(result, original[offsets[1] :], strict=True)


def test_grouped_batches_have_single_key_and_bounded_row_count():
    payloads = pack([np.zeros(1 << 20, np.uint8)], np.arange(9) << 17)
    batch = pa.record_batch({"key": [1] * 7 + [2], "parcel": payloads})
    groups = group_batches_by([batch[:5], batch[5:]], "key")
    assert [(key, list(map(len, batches))) for key, batches in groups] == [
        (1, [2, 2, 1, 2]),
        (2, [1]),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(100_000))
    bloom_filter = build_bloom_filter(
        spark.createDataFrame(pa.table({"key": hashes[:500]})), "key"
    )
    assert (
        bloom_filter.may_hold(hashes[:500]).all()
        and bloom_filter.may_hold(hashes[500:]).mean() < 0.001
    )


def test_workspace_deletes_tables_on_exit(spark):
    with Workspace() as workspace:
        (path,) = workspace.table(spark.range(3).coalesce(1), "numbers").inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
