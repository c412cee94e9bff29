"""Tokenize full texts with a ``tokenizers`` file and split the token ids into pieces that fit a sequence."""

from __future__ import annotations

import functools
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from milepost.llm.arrays import (
    to_binary_array,
    iter_texts,
    flatten_to_bytes,
    counts_to_offsets,
    concat_ranges,
    iter_text_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 4 * 2**20
_UNCACHED_BYTES_PER_BATCH = 2**17
_MAX_CACHE_BYTES = 48 * 2**20

_OTHER, _ALPHANUMERIC, _PUNCTUATION, _SPACE, _LINE_BREAK = range(5)
_BYTE_CLASS = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASS[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASS[list(b" \n")] = _SPACE, _LINE_BREAK


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, tokenizer_path: str | None = None, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` ids (the last may be shorter).

    The output columns are ``doc_id``, ``start`` (the piece's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (binary, see ``ID_TYPE``). The tokenizer file is read on the driver,
    from ``$TOKENIZER_DIR`` by default, and broadcast to the executors.

    A null or empty text yields only ``end_id``. Every row is processed, including duplicates and rows
    with a null id. Empty input gives empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )
    tokenize = functools.partial(
        _tokenize_partition, shared=shared, capacity=capacity, end_id=end_id
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, schema
    )


class CachingWordEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Byte-level tokenizers never merge across word boundaries, so texts can safely be split into words.
    Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        can_split = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._by_words = can_split and self._tokenizer.normalizer is None
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = flatten_to_bytes(texts)
        word_offsets = np.append(
            np.flatnonzero(self._word_starts(texts, data, offsets)), len(data)
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            counts_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(word_offsets, offsets)
            ],
        )

    def _word_starts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of byte positions that start a token regardless of the wider context.

        Some boundaries next to non-ASCII characters are omitted.
        """
        is_start = np.zeros(len(data) + 1, bool)
        if self._by_words and len(data) > 2:
            byte_class = _BYTE_CLASS[data]
            is_visible = (byte_class == _ALPHANUMERIC) | (byte_class == _PUNCTUATION)
            is_start[1:-1] = (byte_class[:-1] == _ALPHANUMERIC) & (
                byte_class[1:] == _PUNCTUATION
            )
            is_start[1:-1] |= is_visible[:-1] & (byte_class[1:] >= _SPACE)
            is_start[:-2] |= (byte_class[:-1] == _SPACE) & is_visible[1:]
            is_start[2:-1] |= (
                is_visible[:-2] & (byte_class[1:-1] == _LINE_BREAK) & is_visible[2:]
            )
            for token in self._tokenizer.get_added_tokens_decoder().values():
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token.content)
                ).to_pylist():
                    is_start[offsets[row] : offsets[row + 1]] = False
        is_start[offsets] = True
        return is_start[:-1]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(positions >= 0)
        cache_misses = np.setdiff1d(
            np.arange(len(words)), positions[cache_hits], assume_unique=True
        )
        new_words = words.take(cache_misses)
        new_ids = [
            self._encode_each(new_words[chunk])
            for chunk in iter_text_slices(new_words, _UNCACHED_BYTES_PER_BATCH)
        ]
        ids = pa.concat_arrays([self._ids.take(cache_hits), *new_ids])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(
            np.argsort(np.concatenate([positions[cache_hits], cache_misses]))
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            list(iter_texts(words)), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


def _tokenize_partition(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark gives each task one core. Workers retain broadcast
    # values between tasks, so storing the encoder there preserves its word cache.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingWordEncoder(shared.value["definition"])
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            ids, offsets = shared.value["encoder"].encode(batch["text"][chunk])
            ids = np.insert(ids.astype(ID_TYPE, copy=False), offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            start = concat_ranges(0, piece_counts) * capacity
            length = np.minimum(token_counts[doc_idx] - start, capacity)
            columns = {
                "doc_id": batch["doc_id"][chunk].take(doc_idx),
                "start": start,
                "length": length,
            }
            yield pa.record_batch(
                columns
                | {
                    "doc_tokens": token_counts[doc_idx],
                    "ids": to_binary_array(ids, counts_to_offsets(length)),
                }
            )
            pa.default_memory_pool().release_unused()
