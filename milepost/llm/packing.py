"""Pack document pieces into training sequences with little padding.

A piece that fills the capacity is already a sequence and is never shuffled. Shorter pieces are distributed
into fixed-size bundles, and each bundle is packed by multiway differencing using only the piece lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.differencing import pack_windows
from milepost.llm.frames import with_row_index, unpack_row, pack_row
from milepost.llm.tokens import ID_TYPE, tokenize_into_pieces

CAPACITY = 1024
BUNDLE_PIECES = 2048


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the output of ``tokenize_into_pieces`` into sequences. Only documents over ``capacity`` are split."""
    return pack_pieces(tokenize_into_pieces(docs, capacity, tokenizer_path), capacity)


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, bundle_pieces: int = BUNDLE_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.
    Every row gets its own position, including duplicates; ties in length are broken by row order.
    A piece longer than ``capacity`` raises an error. Empty input yields empty output. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and all others are preserved.
    """
    indexed = with_row_index(
        pieces.select(pack_row(), F.col("length").cast("long")), "piece"
    )
    num_bundles = max(-(-indexed.count() // bundle_pieces), 1)

    def pack_bundle(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("piece")
        piece_ids = bundle["piece"].to_numpy()
        lengths = bundle["length"].to_numpy()
        sequence_ids = np.empty_like(piece_ids)
        offsets = np.empty_like(piece_ids)
        for members in map(sorted, pack_windows(lengths.tolist(), capacity)):
            sequence_ids[members] = piece_ids[members[0]]
            offsets[members] = np.cumsum(lengths[members]) - lengths[members]
        return pa.table(
            {"piece": piece_ids, "sequence_id": sequence_ids, "offset": offsets}
        )

    full_pieces = indexed.where(F.col("length") == capacity).selectExpr(
        "row", "piece AS sequence_id", "0L AS offset"
    )
    short_pieces = indexed.where(F.col("length") != capacity)
    # Assign rows round-robin so each bundle gets a similar length distribution.
    bundled = short_pieces.select(
        "piece", "length", (F.col("piece") % num_bundles).alias("bundle")
    ).groupBy("bundle")
    assigned = short_pieces.join(
        bundled.applyInArrow(pack_bundle, "piece long, sequence_id long, offset long"),
        "piece",
    )
    packed = full_pieces.unionByName(assigned.select(*full_pieces.columns))
    return unpack_row(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``input_ids`` and the ordered ``pieces`` that mark document boundaries.

    Sequences are padded to ``capacity``, except those with a power-of-two length, which can be batched as is.
    """

    @F.arrow_udf("array<int>")
    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        token_ids = (
            np.frombuffer(b"".join(parts.as_py()), ID_TYPE).astype(np.int32)
            for parts in sequences
        )
        return pa.array(
            [_pad_sequence(sequence, capacity, pad_id) for sequence in token_ids],
            pa.list_(pa.int32()),
        )

    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    ).alias("parts")
    pieces = F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", concat_and_pad("parts.ids").alias("input_ids"), pieces
    )


def _pad_sequence(ids: np.ndarray, capacity: int, pad_id: int) -> np.ndarray:
    return (
        ids
        if len(ids).bit_count() == 1
        else np.pad(ids, (0, capacity - len(ids)), constant_values=pad_id)
    )
