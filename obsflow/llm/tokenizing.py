"""Tokenize documents with a given tokenizer and split the token ids to fit a sequence length."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from obsflow.llm.arrays import lengths_to_offsets, ranges
from obsflow.llm.batches import (
    Batches,
    to_binary_array,
    take_with_columns,
    flatten_bytes,
    slice_by_bytes,
    text_chunks,
)
from obsflow.llm.documents import select_texts

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Words are deduplicated per block, so larger blocks mean fewer words to encode overall.
_BLOCK_BYTES = 40 << 20
_WORDS_PER_CALL = 32


def _supports_per_word_encoding(config: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens never extend from a word into whitespace."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= char <= "~" for char in token["content"]) and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _is_safe_split_point(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check each position for a space after a visible ASCII character or a two-byte letter."""
    current_byte, prev_byte, lead_byte = (
        data.take(positions - lag, mode="clip") for lag in range(3)
    )
    is_visible_ascii = (prev_byte > 0x20) & (prev_byte < 0x7F)
    return (current_byte == 0x20) & (
        is_visible_ascii | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )


class _Encoder:
    """Tokenizer wrapper that encodes each distinct word in a block only once, where supported."""

    def __init__(self, tokenizer_json: str, word_by_word: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = word_by_word
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([text.as_py()])[0].ids, "<u4") for text in texts]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches and recover each word's id offsets from token byte lengths."""
        data, offsets = flatten_bytes(words)
        is_boundary = ~_is_safe_split_point(data, offsets)
        is_boundary[::_WORDS_PER_CALL] = is_boundary[-1] = True
        ids, _ = self._encode(
            to_binary_array(data, offsets[is_boundary]).cast(pa.string())
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def __call__(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield slices of ``texts``, each with its concatenated token ids and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        if not (self._word_by_word and len(data)):
            yield from (
                (text_slice, *self._encode(texts[text_slice]))
                for text_slice in slice_by_bytes(texts)
            )
            return
        split_points = [offsets.astype(np.int32)]
        for text_slice in slice_by_bytes(texts):
            start = offsets[text_slice.start]
            end = offsets[text_slice.stop]
            spaces = np.flatnonzero(data[start:end] == 0x20) + start
            split_points.append(
                spaces[_is_safe_split_point(data, spaces)].astype(np.int32)
            )
        split_points = np.sort(np.concatenate(split_points))
        words = to_binary_array(data, split_points).dictionary_encode()
        codes = words.indices.to_numpy()
        word_offsets = np.searchsorted(split_points, offsets.astype(np.int32))
        ids, id_offsets = self._encode_words(words.dictionary)
        for text_slice in slice_by_bytes(texts):
            bounds = word_offsets[text_slice.start : text_slice.stop + 1]
            slice_codes = codes[bounds[0] : bounds[-1]]
            lengths = id_offsets[slice_codes + 1] - id_offsets[slice_codes]
            text_offsets = lengths_to_offsets(lengths)[bounds - bounds[0]]
            yield text_slice, ids[
                ranges(id_offsets[slice_codes], lengths)
            ], text_offsets


def _tokenize_batches(
    tokenizer: Broadcast, end_id: int, max_tokens: int, batches: Batches
) -> Batches:
    encode = _Encoder(*tokenizer.value)
    for block in text_chunks(batches, _BLOCK_BYTES):
        for text_slice, ids, offsets in encode(block["text"]):
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // max_tokens)
            row = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece = ranges(0, piece_counts)
            end = token_counts[row] - (piece_counts[row] - 1 - piece) * max_tokens
            length = np.minimum(end, max_tokens)
            yield take_with_columns(
                block.select(["doc_id"])[text_slice],
                row,
                piece=piece.astype(np.int32),
                start=end - length,
                length=length,
                ids=to_binary_array(
                    np.insert(ids, offsets[1:], end_id), 4 * lengths_to_offsets(length)
                ),
            )


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the ids into pieces of ``max_tokens``.

    The first piece may be shorter. ``tokenizer_file`` is a local JSON file in the ``tokenizers``
    format. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text produces only
    ``end_id``, and duplicate rows produce duplicate pieces.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder_args = tokenizer_json, _supports_per_word_encoding(
        json.loads(tokenizer_json)
    )
    tokenizer = docs.sparkSession.sparkContext.broadcast(encoder_args)
    return select_texts(docs).mapInArrow(
        partial(_tokenize_batches, tokenizer, end_id, max_tokens), _PIECES_SCHEMA
    )
