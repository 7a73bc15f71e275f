"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines within k edits become equal after deleting at most k words from each. These deletion
variants are hashed and used as join keys, and the edit distance of each candidate pair is verified
(Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). Three optimisations
keep the join small without losing matches:

- Exact duplicates are reduced to their first occurrence beforehand.
- k edits leave one of k + 1 segments intact, so a line that shares no segment emits no variants.
- Lines that produce a variant by deleting the same positions are equivalent candidates for any
  other line. Each line is therefore joined only to the earliest member of each equivalence class.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import evaluate_once
from obsflow.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    powers,
    ranges,
    stable_argsort,
)
from obsflow.llm.batches import Batches, take_with_columns, to_list_array, text_chunks
from obsflow.llm.documents import (
    KEY,
    KEY_SCHEMA,
    WORD_PATTERN,
    select_keyed_rows,
    select_keyed_texts,
    let,
)
from obsflow.llm.words import split_words
from obsflow.llm.workspace import Workspace, materialise_table
from obsflow.operators.partitioning import (
    join_lookup,
    repartition_if_small,
    union_by_name,
)

# Document key plus line number. Line keys sort in corpus order.
_LINE_KEY = [*KEY, "number"]
_LINE_KEY_SCHEMA = f"{KEY_SCHEMA}, number int"
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_HASH_BASE_INVERSE_INT64 = np.uint64(_HASH_BASE_INVERSE).astype(np.int64)


def _segment_keys(
    word_hashes: np.ndarray, offsets: np.ndarray, edits: int, min_words: int
) -> pa.Array:
    """Return each line's segment hashes. Lines within ``edits`` of each other share at least one.

    The shorter line of a pair is split into segments. The longer contains one of them, shifted by
    no more than the edits on either side allow (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    prefix_hashes = lengths_to_offsets(
        word_hashes * powers(_HASH_BASE, len(word_hashes))
    )
    inverse_powers = powers(_HASH_BASE_INVERSE, len(word_hashes) + 1)
    length_diff, segment, shift = np.array(
        [
            (length_diff, segment, shift)
            for length_diff in range(edits + 1)
            for segment in range(edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= edits - segment
        ]
    ).T
    shorter_length = np.diff(offsets)[:, None] - length_diff
    is_eligible = shorter_length >= min_words
    origin = offsets[:-1, None] + shift
    start = (origin + shorter_length * segment // (edits + 1))[is_eligible]
    end = (origin + shorter_length * (segment + 1) // (edits + 1))[is_eligible]
    salt = mix64((shorter_length * (edits + 1) + segment)[is_eligible])
    keys = (prefix_hashes[end] - prefix_hashes[start]) * inverse_powers[start] + salt
    return to_list_array(keys, lengths_to_offsets(is_eligible.sum(axis=1)))


def _fingerprint_lines(edits: int, min_words: int, batches: Batches) -> Batches:
    """Yield the line key, 128-bit digest and segment keys of every non-blank line."""
    for chunk in text_chunks(batches):
        lines = pc.split_pattern(chunk["text"], "\n")
        words = split_words(lines.flatten())
        hashes = words.hashes()
        non_blank = np.flatnonzero(np.diff(words.offsets))
        offsets = np.append(words.offsets[non_blank], len(hashes))
        data, byte_offsets = hashes.tobytes(), (8 * offsets).tolist()
        digests = [
            xxhash.xxh3_128_digest(data[start:end])
            for start, end in pairwise(byte_offsets)
        ]
        line_counts = lines.value_lengths().to_numpy()
        yield take_with_columns(
            chunk.select(KEY),
            np.repeat(np.arange(len(chunk)), line_counts)[non_blank],
            number=ranges(0, line_counts)[non_blank].astype(np.int32),
            digest=pa.array(digests, pa.binary()),
            segments=_segment_keys(hashes, offsets, edits, min_words),
        )


def _deletion_hashes(terms: np.ndarray, edits: int, start: int = 0) -> Iterator[tuple]:
    """Yield the hashes of a line's deletion variants, with codes for the deleted positions.

    Variants delete 1 to ``edits`` words at or after ``start``. The full line's hash is the sum of
    ``terms``.
    """
    prefix_sums = np.cumsum(terms)
    variants = (
        prefix_sums - terms + (prefix_sums[-1] - prefix_sums) * _HASH_BASE_INVERSE_INT64
    )
    yield variants[start:], np.arange(start + 1, len(terms) + 1)
    for position in range(start, len(terms)) if edits > 1 else ():
        remaining_terms = np.concatenate(
            [terms[:position], terms[position + 1 :] * _HASH_BASE_INVERSE_INT64]
        )
        for variants, position_codes in _deletion_hashes(
            remaining_terms, edits - 1, position
        ):
            yield variants, mix64(position_codes) + position


def _generate_deletion_variants(edits: int, batches: Batches) -> Batches:
    """Yield each line's distinct variants, each with a hash of all deletions that produce it."""
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        word_counts = np.diff(words.offsets)
        terms = (
            words.hashes()
            * powers(_HASH_BASE, word_counts.max())[ranges(0, word_counts)]
        )
        line_hashes = np.add.reduceat(terms, words.offsets[:-1])
        parts = [(np.arange(len(chunk)), line_hashes, np.zeros_like(line_hashes))]
        for line_id, line_terms in enumerate(np.split(terms, words.offsets[1:-1])):
            parts += [
                (np.full(len(part[0]), line_id), *part)
                for part in _deletion_hashes(line_terms, edits)
            ]
        line_ids, variants, position_codes = map(np.concatenate, zip(*parts))
        order = stable_argsort((variants + mix64(line_ids)) & np.iinfo(np.int64).max)
        line_ids = line_ids[order]
        variants = variants[order]
        run_starts = np.flatnonzero(run_start_mask(line_ids) | run_start_mask(variants))
        signatures = np.add.reduceat(mix64(position_codes[order]), run_starts)
        yield take_with_columns(
            chunk.select(_LINE_KEY),
            line_ids[run_starts],
            variant=variants[run_starts],
            ways=signatures,
        )


def within_edit_distance(left: list, right: list, edits: int) -> bool:
    """Return whether the Levenshtein distance between two lists is at most ``edits``."""
    mismatches = (index for index, (a, b) in enumerate(zip(left, right)) if a != b)
    index = next(mismatches, None)
    if index is None:
        return abs(len(left) - len(right)) <= edits
    return edits > 0 and any(
        within_edit_distance(left[index + a :], right[index + b :], edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _verify_edit_distance(left_col: str, right_col: str, edits: int) -> Column:
    def verify(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(left_texts.to_pylist(), right_texts.to_pylist())
        return pa.array(
            [within_edit_distance(a.split(), b.split(), edits) for a, b in pairs],
            pa.bool_(),
        )

    return F.arrow_udf(verify, "boolean")(
        F.col(left_col).cast("binary"), F.col(right_col).cast("binary")
    )


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    return join_lookup(df, duplicate_keys, [key], "semi")


def _first_occurrences(texts: DataFrame, edits: int, min_words: int) -> DataFrame:
    schema = f"{_LINE_KEY_SCHEMA}, digest binary, segments array<bigint>"
    lines = texts.mapInArrow(partial(_fingerprint_lines, edits, min_words), schema)
    first = F.min(F.struct(*_LINE_KEY, "segments")).alias("first")
    return lines.groupBy("digest").agg(first).select("first.*")


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the line key and ``text`` of lines that share a segment."""
    shared_segments = _filter_shared_keys(
        distinct_lines.select(*_LINE_KEY, F.explode("segments").alias("segment")),
        "segment",
    )
    candidates_by_doc = shared_segments.groupBy(*KEY).agg(
        F.collect_set("number").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "numbers", lambda n: F.struct(n.alias("number"), lines[n].alias("text"))
        )

    return texts.join(candidates_by_doc, KEY).select(
        *KEY, F.inline(let(F.split("text", "\n"), select_lines))
    )


def _find_near_duplicate_lines(
    workspace: Workspace, candidates: DataFrame, edits: int
) -> DataFrame:
    """Return the keys of lines that are within ``edits`` of an earlier line."""
    schema = f"{_LINE_KEY_SCHEMA}, variant bigint, ways bigint"
    line_key = F.struct(*_LINE_KEY).alias("place")
    variants = repartition_if_small(candidates).mapInArrow(
        partial(_generate_deletion_variants, edits), schema
    )
    shared_variants = _filter_shared_keys(variants, "variant").select(
        line_key, "variant", "ways"
    )
    shared_variants = workspace.table(shared_variants, "shared-variants")
    representatives = (
        shared_variants.groupBy("variant", "ways")
        .agg(F.min("place").alias("earlier"))
        .drop("ways")
    )
    pairs = join_lookup(
        shared_variants,
        representatives,
        ["variant"],
        "inner",
        F.col("earlier") < F.col("place"),
    )
    lines = candidates.select(line_key, "text").distinct()
    pairs = pairs.select("place", "earlier").distinct().join(lines, "place")
    pairs = join_lookup(
        pairs, lines.toDF("earlier", "earlier_text"), ["earlier"], "inner"
    )
    return pairs.filter(_verify_edit_distance("text", "earlier_text", edits)).select(
        "place.*"
    )


def _find_lines_to_keep(docs: DataFrame, edits: int, min_words: int) -> DataFrame:
    """Return the numbers of the non-blank lines to keep, for each document that keeps any."""
    texts = select_keyed_texts(docs).drop("doc_id")
    with Workspace() as workspace:
        distinct_lines = workspace.table(
            _first_occurrences(texts, edits, min_words), "first-lines"
        )
        near_duplicates = distinct_lines.select(*_LINE_KEY).limit(0)
        if edits:
            near_duplicates = _find_near_duplicate_lines(
                workspace,
                workspace.table(_find_candidate_lines(texts, distinct_lines), "lines"),
                edits,
            )
        combined = union_by_name(
            distinct_lines.select(*_LINE_KEY),
            near_duplicates.withColumnRenamed("number", "repeat"),
        )
        kept = F.array_except(F.collect_list("number"), F.collect_list("repeat")).alias(
            "kept"
        )
        return materialise_table(combined.groupBy(*KEY).agg(kept), "kept-lines")


def _rebuild_text(kept: Column, lines: Column) -> Column:
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, n: F.when(~line.rlike(WORD_PATTERN), n))
    )
    output_lines = F.transform(
        F.sort_array(F.concat(kept, blank_indices)), lambda number: lines[number]
    )
    return F.struct(
        F.array_join(output_lines, "\n").alias("text"),
        F.coalesce(F.array_size(lines) - F.array_size(blank_indices), F.lit(0)).alias(
            "n_lines"
        ),
    )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 5
) -> DataFrame:
    """Remove lines whose words match an earlier line, exactly or within ``max_edits``.

    An edit inserts, deletes or replaces a word. Fuzzy matching only applies between lines of at
    least ``min_words``. An earlier line is one in an earlier document or earlier in the same
    document, even if it is itself removed. Blank lines are preserved, so null and empty texts are
    unchanged. Rows with the same id and text are treated as one document and get the same result.

    Returns one row per input row: ``document`` (the row as a struct with its deduplicated text),
    ``n_lines`` (the original number of non-blank lines) and ``n_removed``.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words.")
    kept = F.coalesce("kept", F.array())
    rebuilt = let(F.split("document.text", "\n"), partial(_rebuild_text, kept)).alias(
        "new"
    )
    n_lines = F.col("new.n_lines").cast("bigint")
    return (
        select_keyed_rows(docs)
        .join(_find_lines_to_keep(docs, max_edits, min_words), KEY, "left")
        .select("document", "kept", evaluate_once(rebuilt))
        .select(
            F.col("document").withField("text", F.col("new.text")).alias("document"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(kept)).alias("n_removed"),
        )
    )
