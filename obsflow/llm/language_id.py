"""Identify languages with a nearest-centroid classifier, using several TF-IDF centroids each.

Each text is an L2-normalised vector of hashed byte n-grams. Document frequencies are computed over
all training texts. Centroids are fitted with spherical k-means on a bounded sample per language, so
that each script and register gets its own centroid. Prediction requires no shuffle.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.arrays import lengths_to_offsets, parent_indices
from obsflow.llm.batches import (
    Batches,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    text_chunks,
)
from obsflow.llm.documents import apply_text_udf, select_texts, text_or_empty
from obsflow.operators.partitioning import repartition_if_small

UNDETERMINED = "und"

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 4
_GOLDEN_RATIO = 0x9E3779B1
# ASCII letters and non-ASCII bytes map to themselves; all other bytes map to a space.
_LETTERS = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32
)
# Vectors are dense, so keep chunks small to limit memory use.
_CHUNK_BYTES = 1 << 17
# Limits the size of the model, which is sent to every task.
_MAX_LANGUAGES = 512
_K_MEANS_ITERATIONS = 10
_PREDICTION_SCHEMA = "nearest string, similarity double, is_far boolean"


class LanguageProfiles(NamedTuple):
    """IDF feature weights and centroids, with a language and similarity threshold per centroid."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Return the counts of hashed 2- to 4-byte n-grams, with one row per text."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    padding = _MAX_NGRAM_SIZE - 1
    letters = _LETTERS.take(np.insert(data, np.repeat(offsets, padding), 32))
    # N-grams are indexed by end position, so each text spans its bytes and its trailing padding.
    row_offsets = (
        parent_indices(offsets + padding * np.arange(len(offsets))) * _NUM_FEATURES
    )
    ngrams = letters[padding:]
    is_blank = letters[padding:] == 32
    flat_indices = []
    for lag in range(1, _MAX_NGRAM_SIZE):
        previous = letters[padding - lag : -lag]
        ngrams = ngrams | previous << 8 * lag
        is_blank = is_blank & (previous == 32)
        flat_indices.append(
            (row_offsets + (ngrams * _GOLDEN_RATIO >> 32 - _FEATURE_BITS))[~is_blank]
        )
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_FEATURES
    )
    return counts.reshape(-1, _NUM_FEATURES)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-12)[:, None]


def _tfidf_vectors(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    return _l2_normalise(np.log1p(_count_ngrams(texts).astype(np.float32)) * weights)


def _count_documents(batches: Batches) -> Batches:
    doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        doc_freqs += np.count_nonzero(_count_ngrams(chunk["text"]), axis=0)
    seen_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {"feature": seen_features, "documents": doc_freqs[seen_features]}
    )


def _inverse_document_frequencies(texts: DataFrame, num_docs: int) -> np.ndarray:
    counts = texts.select("text").mapInArrow(
        _count_documents, "feature bigint, documents bigint"
    )
    counts = (
        counts.groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[counts["feature"].to_numpy()] = counts["documents"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sparse_tfidf_vectors(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    vectors = _tfidf_vectors(weights, texts)
    rows, features = np.nonzero(vectors)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    columns = [
        to_list_array(features.astype(np.int16), offsets),
        to_list_array(vectors[rows, features], offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["features", "values"])


def _k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit unit-length centroids, initialised from the first vectors. Empty clusters are dropped."""
    centroids = vectors[:num_clusters]
    for _ in range(_K_MEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _l2_normalise(
            (nearest == np.unique(nearest)[:, None]).astype(np.float32) @ vectors
        )
    return centroids


def _fit_language_profile(
    num_clusters: int, tolerance: float, sample: pa.Table
) -> pa.Table:
    sample = sample.sort_by("rank")
    features, offsets = flatten_lists(sample["features"].combine_chunks())
    vectors = np.zeros((len(sample), _NUM_FEATURES), np.float32)
    vectors[parent_indices(offsets), features] = flatten_lists(
        sample["values"].combine_chunks()
    )[0]
    centroids = _k_means(vectors, num_clusters)
    threshold = (1 - tolerance) * np.quantile((vectors @ centroids.T).max(axis=1), 0.05)
    return pa.table(
        {
            "lang": sample["lang"][: len(centroids)],
            "centroid": to_list_array(
                centroids.ravel(), np.arange(len(centroids) + 1) * _NUM_FEATURES
            ),
            "floor": np.full(len(centroids), threshold, np.float64),
        }
    )


def train_language_profiles(
    docs: DataFrame,
    samples_per_language: int = 1000,
    num_clusters: int = 4,
    tolerance: float = 0.5,
) -> LanguageProfiles:
    """Fit up to ``num_clusters`` centroids for each ``lang`` in ``docs``.

    Each language uses at most ``samples_per_language`` texts, sampled by hash. Its rejection
    threshold is ``1 - tolerance`` times the 5th percentile of similarity within that sample.
    Rows with a null language or no letters are ignored.
    """
    valid_docs = docs.select("doc_id", "lang", "text").filter(
        F.isnotnull("lang") & _has_letter()
    )
    texts = repartition_if_small(valid_docs)
    doc_counts = dict(valid_docs.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"There are more than {_MAX_LANGUAGES} languages.")
    weights = _inverse_document_frequencies(texts, sum(doc_counts.values()))
    if not doc_counts:
        return LanguageProfiles(
            weights, np.zeros((1, _NUM_FEATURES)), [UNDETERMINED], np.ones(1)
        )

    # Pre-sample map-side, with some headroom, to avoid shuffling every row of a language.
    doc_count = F.map_from_arrays(
        F.lit(list(doc_counts)), F.lit(list(doc_counts.values()))
    )[F.col("lang")]
    sample_hash = F.xxhash64("doc_id", "text")
    vector_schema = "features array<smallint>, values array<float>"
    vector = apply_text_udf(
        partial(_sparse_tfidf_vectors, weights), vector_schema, _CHUNK_BYTES
    )
    profiles = (
        texts.filter(F.pmod(sample_hash, doc_count) < 1.25 * samples_per_language)
        .select("lang", sample_hash.alias("draw"), vector.alias("vector"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= samples_per_language)
        .select("lang", "rank", "vector.*")
        .groupBy("lang")
        .applyInArrow(
            lambda sample: _fit_language_profile(num_clusters, tolerance, sample),
            "lang string, centroid array<float>, floor double",
        )
        .toArrow()
        .sort_by("lang")
    )
    centroids = flatten_lists(profiles["centroid"].combine_chunks())[0].reshape(
        -1, _NUM_FEATURES
    )
    languages = profiles["lang"].to_pylist()
    thresholds = profiles["floor"].to_numpy()
    return LanguageProfiles(weights, centroids, languages, thresholds)


def _predict_nearest_language(profiles: LanguageProfiles, texts: pa.Array) -> pa.Array:
    cosines = _tfidf_vectors(profiles.weights, texts) @ profiles.centroids.T
    nearest = cosines.argmax(axis=1)
    similarity = np.clip(cosines.max(axis=1), 0, 1).astype(np.float64)
    is_below_threshold = similarity < profiles.floors[nearest]
    columns = [
        pa.array(profiles.languages).take(nearest),
        similarity,
        is_below_threshold,
    ]
    return pa.StructArray.from_arrays(columns, ["nearest", "similarity", "is_far"])


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, the ``nearest`` language and its cosine ``similarity`` for each input row.

    ``lang`` is the nearest language, or ``und`` if the similarity is below its threshold. Ties are
    broken by language in ascending order. Texts that are null or have no letters get ``und`` in
    both columns and a similarity of 0, as do all texts if the profiles were trained on empty input.
    """
    prediction = apply_text_udf(
        partial(_predict_nearest_language, profiles), _PREDICTION_SCHEMA, _CHUNK_BYTES
    ).alias("verdict")
    predictions = select_texts(docs).select(
        "doc_id", _has_letter().alias("legible"), prediction
    )
    has_letter = F.col("legible")
    nearest = F.col("verdict.nearest")
    return predictions.select(
        "doc_id",
        F.when(has_letter, nearest).otherwise(UNDETERMINED).alias("nearest"),
        F.when(has_letter, F.col("verdict.similarity"))
        .otherwise(0.0)
        .alias("similarity"),
        F.when(has_letter & ~F.col("verdict.is_far"), nearest)
        .otherwise(UNDETERMINED)
        .alias("lang"),
    )
