from __future__ import annotations

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm.differencing import balance, pack_windows
from milepost.llm.packing import assemble_sequences, pack_documents, pack_pieces
from milepost.llm.queries import packed_pieces, read_corpus_table
from milepost.llm.tokens import (
    DEFAULT_TOKENIZER,
    CachingWordEncoder,
    tokenize_into_pieces,
)
from tests.llm.corpus import (
    make_document_table,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZ1.!' \n\t\r\x00\x1c\x85\xa0 é語😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "\n\n",
    "<|endoftext|>",
]


def definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_encoder_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_str(definition(name))
    encoder = CachingWordEncoder(definition(name))
    rng = np.random.default_rng(0)
    for num_texts in (0, 1, 3000, 3000):
        texts = [
            "".join(FRAGMENTS[i] for i in rng.integers(len(FRAGMENTS), size=i % 14))
            for i in range(num_texts)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_differencing_matches_published_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(load for load, _ in balance(sizes, range(5), 2)) == [14, 16]
    assert sorted(load for load, _ in balance(sizes, range(5), 3)) == [8, 11, 11]
    assert len(pack_windows(sizes, 16)) == 2 and len(pack_windows(sizes, 15)) == 3
    with pytest.raises(ValueError, match="does not fit"):
        pack_windows(sizes, 7)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_packs_each_item_once_within_window_capacity(sizes):
    windows = pack_windows(sizes, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 20 for window in windows)


def test_packs_entire_sample_corpus_with_little_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_str(definition())
    docs = read_corpus_table(spark, sample_dir).collect()
    token_ids = {
        doc.doc_id: np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc in docs
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1024 * len(sequence_lengths)


def test_checksums_match_token_ids_stored_with_pieces(spark, tmp_path):
    pq.write_table(
        make_document_table([(1, generate_text(1)), (2, generate_text(2, 2000))]),
        tmp_path / "documents.parquet",
    )
    packed = packed_pieces(spark, str(tmp_path))
    stored = spark.read.parquet(*packed.inputFiles()).select("row.*")
    assert "ids" in stored.columns
    assert sorted(zlib.crc32(row.ids) for row in stored.collect()) == sorted(
        row.ids_crc32 for row in packed.collect()
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(3, 20_000)),
        (4, "語" * 50),
        *[(5, "twice over")] * 2,
    ]
    rows += [(i, generate_text(i, i % 9)) for i in range(10, 200)]
    pieces = with_conflicting_columns(tokenize_into_pieces(documents(spark, rows), 48))
    packed = pack_pieces(pieces, 48, bundle_pieces=100)
    assert packed.columns == [*pieces.columns, "sequence_id"]
    actual = []
    for sequence in assemble_sequences(packed, 48, pad_id=-1).collect():
        num_tokens = sum(piece.length for piece in sequence.pieces)
        assert sequence.input_ids[num_tokens:] == (
            [] if num_tokens in (1, 2, 4, 8, 16, 32) else [-1] * (48 - num_tokens)
        )
        actual += [
            (p.doc_id, p.start, sequence.input_ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    tokenizer = Tokenizer.from_str(definition())
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start, token_ids[start : start + 48])
            for start in range(0, len(token_ids), 48)
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).isEmpty()
