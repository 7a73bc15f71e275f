"""Score document quality with boosted trees over features computed from the full text.

The model is trained on a bounded sample of labelled documents. Scoring is a column expression,
so it requires no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.arrays import run_start_mask, parent_indices
from obsflow.llm.batches import flatten_bytes, flatten_lists, to_list_array
from obsflow.llm.boosting import Forest, fit_forest
from obsflow.llm.documents import apply_text_udf, select_texts
from obsflow.llm.words import byte_lookup_table, hash_ngrams, split_words
from obsflow.llm.workspace import Workspace

_BYTE_CLASSES = [
    byte_lookup_table(string.ascii_lowercase.encode()),
    byte_lookup_table(string.ascii_uppercase.encode()),
    byte_lookup_table(string.digits.encode()),
    byte_lookup_table(string.whitespace.encode()),
    byte_lookup_table(b".,;:'\"()-"),
    byte_lookup_table(b"!?"),
    byte_lookup_table(bytes(range(128, 256))),
]
# All remaining bytes (symbols and control codes) fall into a final catch-all class.
_CLASS_OF_BYTE = np.select(_BYTE_CLASSES, range(len(_BYTE_CLASSES)), len(_BYTE_CLASSES))
_LINE_FEED = byte_lookup_table(b"\n")
_SENTENCE_END = byte_lookup_table(b'.!?"')


def _mean_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.bincount(parent_indices(offsets), values, len(offsets) - 1)
    return sums / np.maximum(np.diff(offsets), 1)


def _repetition_ratios(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return per-text fractions of all duplicates and of duplicates of the most frequent item."""
    keys = np.sort(parent_indices(offsets) << 44 | hashes & ((1 << 44) - 1))
    is_run_start = run_start_mask(keys)
    run_starts = np.flatnonzero(is_run_start)
    max_repeats = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(
        max_repeats, keys[run_starts] >> 44, np.diff(run_starts, append=len(keys)) - 1
    )
    return [
        _mean_per_text(~is_run_start, offsets),
        max_repeats / np.maximum(np.diff(offsets), 1),
    ]


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    flat_indices = parent_indices(offsets) * num_classes + _CLASS_OF_BYTE.take(data)
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    lengths = words.ends - words.starts
    hashes = words.hashes()
    return [
        np.diff(words.offsets),
        _mean_per_text(lengths, words.offsets),
        _mean_per_text(lengths <= 3, words.offsets),
        _mean_per_text(lengths > 20, words.offsets),
        *_repetition_ratios(hashes, words.offsets),
        *_repetition_ratios(*hash_ngrams(hashes, words.offsets, 3)),
    ]


def _line_statistics(texts: pa.Array) -> list[np.ndarray]:
    lines = split_words(texts, _LINE_FEED)
    return [
        _mean_per_text(lines.ends - lines.starts, lines.offsets),
        _mean_per_text(_SENTENCE_END[lines.data[lines.ends - 1]], lines.offsets),
        *_repetition_ratios(lines.hashes(), lines.offsets),
    ]


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: byte class ratios, and word/line length and repetition."""
    columns = [
        _byte_class_ratios(texts),
        *_word_statistics(texts),
        *_line_statistics(texts),
    ]
    return np.column_stack(columns)


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    matrix = document_statistics(texts)
    return to_list_array(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_samples: int = 40_000,
    num_trees: int = 60,
    depth: int = 4,
    feature_fraction: float = 0.5,
) -> Forest:
    """Train boosted trees to predict ``labels.quality`` (1 good, 0 bad) from the text of ``docs``.

    At most ``max_samples`` labelled documents are sampled by a hash of their ids. Labels that are
    null, invalid or have no matching document are ignored. Duplicate rows count once, and a
    document with both labels counts once per label. If no valid labels remain, every score is 0.5.
    ``feature_fraction`` is the fraction of features available to each tree.
    """

    def sample(df: DataFrame) -> DataFrame:
        return (
            df.distinct().orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_samples)
        )

    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    with Workspace() as workspace:
        sampled_labels = workspace.table(
            sample(valid_labels.join(docs.select("doc_id"), "doc_id", "semi")), "labels"
        )
        labelled_docs = select_texts(docs.select("doc_id", "text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        statistics = apply_text_udf(_statistics_as_lists, "array<double>").alias(
            "statistics"
        )
        examples = sample(
            labelled_docs.select("doc_id", "quality", statistics)
        ).toArrow()
    values, _ = flatten_lists(examples["statistics"].combine_chunks())
    features = values.reshape(max(len(examples), 1), -1)
    return fit_forest(
        features, examples["quality"].to_numpy(), num_trees, depth, feature_fraction
    )


def quality_score(forest: Forest) -> Column:
    """Return the predicted probability that ``text`` is good quality. No other column is used.

    Null and empty texts have all-zero features and are scored normally.
    """
    return apply_text_udf(
        lambda texts: pa.array(forest.probabilities(document_statistics(texts))),
        "double",
    )
