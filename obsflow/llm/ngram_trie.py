"""One shard of an n-gram model: a trie of Elias-Fano encoded levels in a memory-mapped file.

Each level stores the children of the previous level's nodes, grouped by context. Monotone pointers
mark where each context's children start. Labels are offset by the last value of the previous
context, which makes them monotone too (Pibiri and Venturini, "Efficient data structures for
massive n-gram datasets", 2017). Probabilities are quantised to one byte each.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from obsflow.llm.arrays import run_start_mask, lengths_to_offsets
from obsflow.llm.elias_fano import EliasFano, encode

# Quantisation codebook. Resolution is finest near 1, and the last code represents 0.
PROBABILITIES = np.append(10.0 ** -((np.arange(255) / 72) ** 2), 0.0)
_CERTAIN, _IMPOSSIBLE = 0, 255


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the codes of the nearest ``PROBABILITIES`` entries in log space."""
    bin_edges = np.sqrt(PROBABILITIES[:-1] * PROBABILITIES[1:])
    return np.searchsorted(-bin_edges, -probabilities, "right").astype(np.uint8)


def node_starts(ngrams: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the first row index of every node, level by level, given sorted n-gram columns."""
    is_node_start = False
    for labels in ngrams:
        is_node_start = is_node_start | run_start_mask(labels)
        yield np.flatnonzero(is_node_start)


class CountedLevel(NamedTuple):
    """A level's sorted nodes. ``passed_on`` sums the discounted counts of each node's children."""

    parents: np.ndarray
    labels: np.ndarray
    counts: np.ndarray
    passed_on: np.ndarray


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path. Local files are memory-mapped; remote files are fetched."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return LocalFileSystem(use_mmap=True), parts.path
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_level(
    level: CountedLevel, num_contexts: int, probabilities: np.ndarray
) -> dict[str, bytes]:
    pointers = lengths_to_offsets(np.bincount(level.parents, minlength=num_contexts))
    is_last_child = np.diff(level.parents, append=num_contexts) > 0
    backoffs = 1 - level.passed_on / np.maximum(level.counts, 1)
    return {
        "pointers": encode(pointers),
        "labels": encode(
            level.labels + lengths_to_offsets(level.labels * is_last_child)[:-1]
        ),
        "shares": quantise(probabilities).tobytes(),
        "backoffs": quantise(backoffs).tobytes(),
    }


def write_trie(
    uri: str, levels: Sequence[CountedLevel], discounted_counts: Sequence[np.ndarray]
) -> None:
    """Write the trie levels using their ``discounted_counts``. Unigrams keep exact counts."""
    unigrams = levels[0]
    rows = [
        {
            **_encode_level(unigrams, 1, np.zeros(0)),
            "counts": encode(lengths_to_offsets(unigrams.counts)),
        }
    ]
    for parent_level, level, discounted in zip(
        levels, levels[1:], discounted_counts[1:]
    ):
        probabilities = discounted / np.maximum(parent_level.counts[level.parents], 1)
        rows.append(_encode_level(level, len(parent_level.counts), probabilities))
    rows[-1]["backoffs"] = b""
    table = pa.Table.from_pylist(rows)
    fs, path = _resolve_filesystem(uri)
    with fs.open_output_stream(path) as file, pa.ipc.new_file(
        file, table.schema
    ) as writer:
        writer.write(table)


class _TrieLevel(NamedTuple):
    pointers: EliasFano
    labels: EliasFano
    shares: np.ndarray
    backoffs: np.ndarray

    def children(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the child index for each label, or -1 if the child or its context is missing."""
        valid_rows = np.flatnonzero(contexts >= 0)
        is_run_start = run_start_mask(contexts[valid_rows])
        distinct_contexts = contexts[valid_rows][is_run_start]
        run_ids = np.cumsum(is_run_start) - 1
        starts = self.pointers[distinct_contexts]
        ends = self.pointers[distinct_contexts + 1]
        bases = np.zeros_like(starts)
        bases[starts > 0] = self.labels[starts[starts > 0] - 1]
        child_indices = np.full(len(contexts), -1)
        child_indices[valid_rows] = self.labels.find(
            bases[run_ids] + labels[valid_rows], starts[run_ids], ends[run_ids]
        )
        return child_indices


class LookupResult(NamedTuple):
    """The count of each n-gram's first word and the quantised probabilities of its prefixes.

    ``shares[k]`` encodes the discounted probability of word k + 1 given the preceding words, and
    ``backoffs[k]`` encodes the backoff weight of that context.
    """

    counts: np.ndarray
    shares: np.ndarray
    backoffs: np.ndarray


class Trie:
    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        table = pa.ipc.open_file(fs.open_input_file(path)).read_all()
        self._counts = EliasFano(table["counts"][0].as_buffer())
        self._levels = [
            _TrieLevel(
                EliasFano(pointers.as_buffer()),
                EliasFano(labels.as_buffer()),
                np.frombuffer(prob_codes.as_buffer(), np.uint8),
                np.frombuffer(backoff_codes.as_buffer(), np.uint8),
            )
            for pointers, labels, prob_codes, backoff_codes in zip(
                *table.select(_TrieLevel._fields).columns
            )
        ]

    def look_up(self, ngrams: Sequence[np.ndarray]) -> LookupResult:
        """Look up n-grams, traversing a prefix only once for adjacent n-grams that share it."""
        num_ngrams = len(ngrams[0])
        max_depth = len(ngrams) - 1
        counts = np.zeros(num_ngrams, np.int64)
        prob_codes = np.full((max_depth, num_ngrams), _IMPOSSIBLE, np.uint8)
        backoff_codes = np.full((max_depth, num_ngrams), _CERTAIN, np.uint8)
        nodes = np.zeros(num_ngrams, np.int64)
        for depth, (level, starts) in enumerate(zip(self._levels, node_starts(ngrams))):
            children = level.children(nodes[starts], ngrams[depth][starts])
            run_lengths = np.diff(starts, append=num_ngrams)
            nodes = np.repeat(children, run_lengths)
            matched_rows = np.flatnonzero(nodes >= 0)
            if depth == 0:
                unigrams = children[children >= 0]
                run_lengths = run_lengths[children >= 0]
                counts[matched_rows] = np.repeat(
                    self._counts[unigrams + 1] - self._counts[unigrams], run_lengths
                )
            else:
                prob_codes[depth - 1, matched_rows] = level.shares[nodes[matched_rows]]
            if depth < max_depth:
                backoff_codes[depth, matched_rows] = level.backoffs[nodes[matched_rows]]
        return LookupResult(counts, prob_codes, backoff_codes)
