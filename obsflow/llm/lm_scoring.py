"""Score documents with a sharded n-gram model, so no task has to load the full model.

Each block of texts sends its distinct n-grams to their shards, so a frequent n-gram is looked up
once per block. Results are shuffled back to the block and interpolated token by token.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.arrays import lengths_to_offsets, ranges
from obsflow.llm.batches import Batches, text_chunks
from obsflow.llm.documents import KEY, select_keyed_texts
from obsflow.llm.lm_training import (
    BLOCK_BYTES,
    LanguageModel,
    repartition_by_destination,
)
from obsflow.llm.ngram_blocks import partition_by_shard, distinct_ngrams, extract_ngrams
from obsflow.llm.ngram_trie import PROBABILITIES, LookupResult, Trie
from obsflow.llm.parcels import (
    PAYLOAD_SCHEMA,
    group_batches_by,
    payload_offsets,
    pack,
    unpack,
)
from obsflow.llm.workspace import materialise_table
from obsflow.operators.partitioning import union_by_name

_PAYLOADS_SCHEMA = f"block bigint, shard bigint, parcel {PAYLOAD_SCHEMA}"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)
# Sentinel shard ids for a block's layout payloads: text metadata and each token's n-gram index.
_LAYOUT_SHARD_IDS = [-2, -1]


def _pack_layout(
    doc_ids: pa.Array, offsets: np.ndarray, ngram_indices: np.ndarray
) -> list[pa.Array]:
    is_null = doc_ids.is_null().cast(pa.uint8()).to_numpy()
    # Group bytes of equal significance to improve compression.
    byte_planes = ngram_indices.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return [
        pack([doc_ids.fill_null(0).to_numpy(), is_null, np.diff(offsets)]),
        pack(byte_planes),
    ]


def _unpack_layout(payloads: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    doc_ids, is_null, lengths = unpack(payloads[:1])
    ngram_indices = np.column_stack(unpack(payloads[1:])).view("<u4").ravel()
    return (
        pa.array(doc_ids, mask=is_null.astype(bool)),
        lengths_to_offsets(lengths),
        ngram_indices,
    )


def _build_lookup_requests(bounds: Broadcast, batches: Batches) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, texts in enumerate(text_chunks(batches, BLOCK_BYTES), first_block_id):
        ngrams, offsets = extract_ngrams(texts["text"], len(bounds.value))
        ngrams, ngram_indices = distinct_ngrams(ngrams)
        shards, shard_offsets = partition_by_shard(ngrams, bounds.value)
        layout = _pack_layout(texts["doc_id"], offsets, ngram_indices)
        yield pa.record_batch(
            {
                "block": np.full(len(layout) + len(shards), block_id),
                "shard": np.append(_LAYOUT_SHARD_IDS, shards),
                "parcel": pa.concat_arrays([*layout, pack(ngrams, shard_offsets)]),
            }
        )


def _look_up_batch(trie: Trie, requests: pa.RecordBatch) -> pa.RecordBatch:
    result = trie.look_up(unpack(requests["parcel"]))
    responses = pack(
        [result.counts, *result.shares, *result.backoffs],
        payload_offsets(requests["parcel"]),
    )
    return requests.drop_columns("parcel").append_column("parcel", responses)


def _look_up_shards(folder: str, shard_files: Broadcast, batches: Batches) -> Batches:
    for shard, shard_batches in group_batches_by(batches, "shard"):
        if shard in _LAYOUT_SHARD_IDS:
            yield from shard_batches
        else:
            trie = Trie(f"{folder}/{shard_files.value[shard]}")
            yield from (_look_up_batch(trie, requests) for requests in shard_batches)


def _compute_text_scores(
    result: LookupResult, ngram_indices: np.ndarray, offsets: np.ndarray, mass: int
) -> dict:
    """Sum token counts and log10 probabilities per text. The n-gram at i predicts token i + 1."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    counts = result.counts[ngram_indices]
    unigram_probs = (counts + 1) / mass
    probabilities = np.roll(unigram_probs, -1)
    probabilities[offsets[1:] - 1] = unigram_probs[starts]
    position = ranges(0, lengths)
    for lag, (prob_codes, backoff_codes) in enumerate(
        zip(result.shares, result.backoffs)
    ):
        lagged_indices = np.roll(ngram_indices, lag)
        interpolated = (
            PROBABILITIES[prob_codes[lagged_indices]]
            + PROBABILITIES[backoff_codes[lagged_indices]] * probabilities
        )
        np.copyto(probabilities, interpolated, where=position >= lag)
    return {
        "n_tokens": lengths,
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "unigram_score": np.add.reduceat(np.log10(unigram_probs), starts),
        "score": np.add.reduceat(np.log10(probabilities), starts),
    }


def _score_blocks(mass: int, batches: Batches) -> Batches:
    for _, block_batches in group_batches_by(batches, "block"):
        payloads = pa.concat_arrays([batch["parcel"] for batch in block_batches])
        doc_ids, offsets, ngram_indices = _unpack_layout(
            payloads[: len(_LAYOUT_SHARD_IDS)]
        )
        counts, *codes = unpack(payloads[len(_LAYOUT_SHARD_IDS) :])
        result = LookupResult(counts, *np.split(np.array(codes), 2))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                **_compute_text_scores(result, ngram_indices, offsets, mass),
            }
        )


def _score_texts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast
    # Sort so that a retried task produces the same blocks regardless of input row order.
    texts = texts.sortWithinPartitions(*KEY).select("doc_id", "text")
    requests = texts.mapInArrow(
        partial(_build_lookup_requests, broadcast(model.bounds)), _PAYLOADS_SCHEMA
    )
    shard = F.col("shard")
    destination = F.when(shard.isin(_LAYOUT_SHARD_IDS), F.xxhash64("block")).otherwise(
        shard
    )
    return (
        repartition_by_destination(requests, destination)
        .mapInArrow(
            partial(_look_up_shards, model.folder, broadcast(model.shard_files)),
            _PAYLOADS_SCHEMA,
        )
        .repartition("block")
        .sortWithinPartitions("block", "shard")
        .mapInArrow(
            partial(_score_blocks, model.tokens + model.vocabulary + 1), _SCORES_SCHEMA
        )
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, num_passes: int = 2
) -> DataFrame:
    """Return the log10 probability of the full text for each input row, regardless of its id.

    ``score`` uses the full model. ``unigram_score`` uses only unigrams, with add-one smoothing and
    one count reserved for out-of-vocabulary words. ``n_tokens`` includes the end token, so it is 1
    for a null or empty text. ``n_known`` counts the tokens seen in training.

    The lookups shuffle about twice the size of the text. Rows are scored in ``num_passes``
    sequential passes, so only a fraction of the shuffle data is on disk at any time.
    """
    texts = select_keyed_texts(docs)
    pass_id = F.pmod(F.xxhash64(*KEY), F.lit(num_passes))
    parts = [
        materialise_table(_score_texts(texts.filter(pass_id == n), model), "scores")
        for n in range(num_passes)
    ]
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return union_by_name(*parts).withColumn("perplexity", perplexity)
