"""Detect benchmark items in training documents, including edited or paraphrased copies.

Rare word n-grams from each item serve as seeds. They are joined to the corpus passages containing
them, and Smith-Waterman alignment scores each item against the context around its seeds.
An n-gram is rare if its words are unlikely to co-occur by chance, given their corpus frequencies.
The frequency of the n-gram itself is ignored, so an item that has leaked into many documents keeps
its seeds, and an n-gram shared by many items is a seed for all of them.
Case and punctuation are ignored, and each Chinese or Japanese character counts as a word.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.alignment import MATCH, local_alignment
from obsflow.llm.arrays import run_start_mask, lengths_to_offsets, ranges
from obsflow.llm.batches import Batches, take_with_columns, to_list_array, text_chunks
from obsflow.llm.bloom import BloomFilter, build_bloom_filter
from obsflow.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_rows,
    select_keyed_texts,
    apply_text_udf,
)
from obsflow.llm.words import byte_lookup_table, hash_ngrams, split_words
from obsflow.llm.workspace import Workspace, materialise_table
from obsflow.operators.partitioning import join_lookup, repartition_if_small

_SEPARATORS = ~byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_SEPARATORS_BEYOND_ASCII = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_PASSAGES_SCHEMA = (
    f"{KEY_SCHEMA}, first_word bigint, words array<bigint>,"
    " hits array<struct<gram:bigint,position:bigint>>"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for selecting seeds and for accepting an alignment as a match.

    Seeds are n-grams of ``seed_words`` words with at least ``seed_bits`` of information. The rarer
    half of each item's n-grams always qualifies. Seeds are selected independently for each item.

    A match must score at least as high as a verbatim copy of a ``min_similarity`` fraction of the
    item. That word count has a floor of ``min_words`` (or the item's length, if shorter) and is
    capped at ``enough_words``, so that excerpts of long items also match.

    Items longer than ``part_words`` are split into parts of that length with 50% overlap. Each
    part is matched as a separate item, which bounds the alignment size regardless of item length.
    """

    seed_words: int = 3
    seed_bits: float = 22.0
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    part_words: int = 512


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _SEPARATORS_BEYOND_ASCII, " "
    )
    segmented = pc.replace_substring_regex(normalised, _UNSPACED_SCRIPTS, r" \0 ")
    words = split_words(segmented, _SEPARATORS)
    return words.hashes(), words.offsets


def _extract_words_and_ngrams(seed_words: int, texts: pa.Array) -> pa.Array:
    words = _hash_words(texts)
    columns = [to_list_array(*words), to_list_array(*hash_ngrams(*words, seed_words))]
    return pa.StructArray.from_arrays(columns, ["item_words", "grams"])


def _split_benchmark_items(
    benchmark: DataFrame, seed_words: int, part_words: int
) -> DataFrame:
    """Split items into overlapping parts, keyed by ``item`` with the parent key in ``whole``."""
    parsed = apply_text_udf(
        partial(_extract_words_and_ngrams, seed_words),
        "item_words array<bigint>, grams array<bigint>",
    )

    def build_part(start: Column) -> Column:
        return F.struct(
            F.xxhash64("whole", start).alias("item"),
            F.slice("parsed.item_words", start + 1, part_words).alias("item_words"),
            F.slice("parsed.grams", start + 1, part_words - seed_words + 1).alias(
                "grams"
            ),
        )

    last_start = F.greatest(F.size("parsed.item_words") - part_words, F.lit(0))
    starts = F.array_union(
        F.sequence(F.lit(0), last_start, F.lit(part_words // 2)), F.array(last_start)
    )
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            F.xxhash64("item_id", "text").alias("whole"),
            "item_id",
            parsed.alias("parsed"),
        )
        .select("whole", "item_id", F.inline(F.transform(starts, build_part)))
        .withColumn("size", F.size("item_words"))
    )


def _count_words(wanted: BloomFilter, batches: Batches) -> Batches:
    """Yield partial counts of words passing ``wanted``, plus a null-keyed count of all words."""
    for chunk in text_chunks(batches):
        hashes, _ = _hash_words(chunk["text"])
        words, counts = np.unique(hashes[wanted.may_hold(hashes)], return_counts=True)
        words = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
        yield pa.record_batch({"word": words, "count": np.append(counts, len(hashes))})


def _compute_ngram_information(
    workspace: Workspace, texts: DataFrame, items: DataFrame, ngram_size: int
) -> DataFrame:
    """Compute each item n-gram's information in bits by summing its words' corpus surprisal."""
    zipped = F.arrays_zip(
        F.col("item_words").alias("word"), F.col("grams").alias("gram")
    )
    words = items.select("item", "size", F.posexplode(zipped).alias("offset", "at"))
    words = words.select("item", "size", "offset", "at.*")
    word_filter = build_bloom_filter(words, "word")
    partial_counts = texts.mapInArrow(
        partial(_count_words, word_filter), "word bigint, count bigint"
    )
    counts = workspace.table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    total_words = counts.filter(F.isnull("word")).agg(F.sum("count")).first()[0] or 0
    surprisal = F.log2((total_words + 1) / (F.coalesce("count", F.lit(0)) + 1))
    window = Window.partitionBy("item").orderBy("offset").rowsBetween(0, ngram_size - 1)
    ngrams = join_lookup(words, counts, ["word"]).withColumn(
        "bits", F.sum(surprisal).over(window)
    )
    return ngrams.filter(F.isnotnull("gram"))


def _select_seeds(ngrams: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Select each item's distinct rare n-grams, with their first and last offsets."""
    offsets = F.min("offset").alias("first_offset"), F.max("offset").alias(
        "last_offset"
    )
    ngrams = ngrams.groupBy("item", "size", "gram").agg(
        *offsets, F.max("bits").alias("bits")
    )
    rank = F.percent_rank().over(Window.partitionBy("item").orderBy(F.desc("bits")))
    flagged = ngrams.withColumn(
        "is_seed", (F.col("bits") >= criteria.seed_bits) | (rank <= 0.5)
    )
    return flagged.filter("is_seed").select(
        "item", "size", "gram", "first_offset", "last_offset"
    )


def _extract_passages(
    seeds: BloomFilter, seed_words: int, reach: int, batches: Batches
) -> Batches:
    """Extract passages within ``reach`` words of possible seed hits, merging any that overlap."""
    for chunk in text_chunks(batches):
        words, offsets = _hash_words(chunk["text"])
        ngrams, ngram_offsets = hash_ngrams(words, offsets, seed_words)
        hits = np.flatnonzero(seeds.may_hold(ngrams))
        rows = np.searchsorted(ngram_offsets, hits, "right") - 1
        positions = hits - ngram_offsets[rows]
        first_hits = np.flatnonzero(
            run_start_mask(rows) | (np.diff(positions, prepend=0) > 2 * reach)
        )
        hit_offsets = np.append(first_hits, len(hits))
        rows = rows[first_hits]
        starts = np.maximum(positions[first_hits] - reach, 0)
        lengths = (
            np.minimum(positions[hit_offsets[1:] - 1] + reach, np.diff(offsets)[rows])
            - starts
        )
        hit_fields = [ngrams[hits], positions - np.repeat(starts, np.diff(hit_offsets))]
        yield take_with_columns(
            chunk.select(KEY),
            rows,
            first_word=starts,
            words=to_list_array(
                words[ranges(offsets[rows] + starts, lengths)],
                lengths_to_offsets(lengths),
            ),
            hits=to_list_array(
                pa.StructArray.from_arrays(hit_fields, ["gram", "position"]),
                hit_offsets,
            ),
        )


def _find_candidates(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find each item's candidate spans (``stretch``), padded by half its length on each side."""
    position, size = F.col("position"), F.col("size")
    padding = F.ceil(size / 2)
    start = F.greatest(F.min(position - F.col("last_offset") - padding), F.lit(0))
    end = F.max(position - F.col("first_offset") + size + padding)
    diagonal_band = F.floor((position - F.col("first_offset")) / size).alias("band")
    candidate_span = F.slice("words", F.col("begin") + 1, F.col("length")).alias(
        "stretch"
    )
    return (
        join_lookup(
            passages.select("passage", F.inline("hits")), seeds, ["gram"], "inner"
        )
        .groupBy("passage", "item", diagonal_band)
        .agg(start.alias("begin"), (end - start).alias("length"))
        .join(passages, "passage")
        .select("passage", "item", "begin", candidate_span)
    )


def _align_candidates(candidates: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Return the alignments that meet the score threshold, with their offsets in the passage."""
    size = F.col("size")
    span_start = F.col("begin")
    score = F.col("alignment.score")
    required_words = F.least(
        size * criteria.min_similarity, F.lit(criteria.enough_words)
    )
    min_score = MATCH * F.greatest(
        required_words, F.least(size, F.lit(criteria.min_words))
    )
    return (
        candidates.withColumn("alignment", local_alignment("item_words", "stretch"))
        .filter(score >= min_score)
        .select(
            "passage",
            "whole",
            "item_id",
            (score / (MATCH * size)).alias("similarity"),
            (span_start + F.col("alignment.start")).alias("start"),
            (span_start + F.col("alignment.end")).alias("end"),
        )
    )


def _best_alignment_per_item(
    occurrences: DataFrame, alignments: DataFrame
) -> DataFrame:
    """Return the best alignment for each matching pair of document and benchmark item."""
    match = F.struct(
        "similarity",
        "item_id",
        (F.col("first_word") + F.col("start")).alias("start_word"),
        (F.col("first_word") + F.col("end")).alias("end_word"),
    )
    return (
        occurrences.select(*KEY, "first_word", "passage")
        .join(alignments, "passage")
        .groupBy(*KEY, "whole")
        .agg(F.max(match).alias("match"))
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return each contaminated document's key and ``matches``, sorted by descending similarity.

    Passages are deduplicated across documents, so each is joined to items and aligned only once.
    """
    texts = select_keyed_texts(docs).drop("doc_id")
    with Workspace() as workspace:
        items = _split_benchmark_items(
            benchmark, criteria.seed_words, criteria.part_words
        )
        items = workspace.table(items, "benchmark-items")
        ngrams = _compute_ngram_information(
            workspace, texts.select("text"), items, criteria.seed_words
        )
        seeds = workspace.table(_select_seeds(ngrams, criteria), "seeds")
        context_words = 2 * (items.agg(F.max("size")).first()[0] or 0)
        extract = partial(
            _extract_passages,
            build_bloom_filter(seeds, "gram"),
            criteria.seed_words,
            context_words,
        )
        digest = F.struct(
            *(F.xxhash64(F.lit(salt), "words") for salt in range(2))
        ).alias("passage")
        occurrences = workspace.table(
            texts.mapInArrow(extract, _PASSAGES_SCHEMA).select("*", digest),
            "passage-places",
        )
        passages = occurrences.select("passage", "words", "hits").dropDuplicates(
            ["passage"]
        )
        passages = repartition_if_small(workspace.table(passages, "passages"))
        candidates = join_lookup(
            _find_candidates(passages, seeds), items, ["item"], "inner"
        )
        matches = _best_alignment_per_item(
            occurrences, _align_candidates(candidates, criteria)
        )
        sorted_matches = F.sort_array(F.collect_list("match"), asc=False).alias(
            "matches"
        )
        return materialise_table(
            matches.groupBy(*KEY).agg(sorted_matches), "benchmark-matches"
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Check each row of ``docs`` against a ``benchmark`` with ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``contaminated``, the highest ``similarity`` (1 for a verbatim copy, 0 for a
    clean document) and ``matches``. Each match has the similarity, the ``item_id`` and the aligned
    span in the document, from ``start_word`` to ``end_word`` (exclusive). Ties go to the last span.
    A long item is reported by its best-matching part; see ``MatchCriteria``.
    Null and empty documents are clean, as are all documents if the benchmark is empty. Items
    shorter than a seed never match, and duplicate items count once.
    """
    return (
        select_keyed_texts(docs)
        .join(_find_matches(docs, benchmark, criteria), KEY, "left")
        .select(
            "doc_id",
            F.isnotnull("matches").alias("contaminated"),
            F.coalesce(F.col("matches")[0]["similarity"], F.lit(0.0)).alias(
                "similarity"
            ),
            F.coalesce("matches", F.array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    matches = _find_matches(docs, benchmark, criteria)
    return (
        select_keyed_rows(docs)
        .join(matches.select(*KEY), KEY, "anti")
        .select("document.*")
    )
