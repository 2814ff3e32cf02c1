"""Pack documents into training sequences of near-equal length.

Each task packs its own documents in groups of a few million token ids, so no text or ids are
shuffled and no source or set of duplicates can cause skew. Sequences are numbered in the storage
order of the documents, which preserves a curriculum ordering at the granularity of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_block_start,
    input_file_name,
    spark_partition_id,
)

from tiffin.llm.arrays import split_batches_by_bytes
from tiffin.llm.differencing import fit
from tiffin.llm.frames import materialize_compressed, coalesce_empty
from tiffin.llm.tokens import TEXT_BATCH_BYTES, DocumentEncoder
from tiffin.operators.joins import lookup
from tiffin.operators.ordered import build_ordered_frame
from tiffin.storage.scratch import materialize

_SHORT_PIECE_LENGTH = 32
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PACKED_SCHEMA = (
    "split string, number long, n_tokens long, ids binary, "
    f"pieces array<struct<{', '.join(f'{name} long' for name in _PIECE_FIELDS)}>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Attributes:
        capacity: the maximum number of token ids in a sequence.
        pad_id: the id used to pad a sequence to capacity, unless its length is a power of two.
        max_padding: the padding fraction above which more of a group's documents are split.
        group_ids: the number of token ids packed as one group, which bounds task memory.
    """

    capacity: int = 2048
    pad_id: int = 0
    max_padding: float = 0.01
    group_ids: int = 1 << 22


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ids. ``document`` is its index in the group."""

    document: int
    start: int
    length: int


class _TokenizedDocument(NamedTuple):
    split: str
    doc_id: int | None
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int = 1,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack all token ids into sequences.

    Returns ``sequence_id`` (from 0, without gaps), ``n_tokens`` (before padding), ``ids`` (padded,
    as little-endian unsigned 32-bit integers) and ``pieces``: for each contiguous document slice,
    its ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset``.

    Null or empty text encodes to just the end id, and long text spans several sequences. Every row
    is packed, so documents repeated in a data mix stay repeated, and a null ``doc_id`` stays null.
    Other columns are ignored. Empty input returns no sequences.
    """
    encoder = DocumentEncoder.open(docs.sparkSession, vocabulary, end_id)
    split_key = format_string(
        "%s %020d %010d",
        input_file_name(),
        input_file_block_start(),
        spark_partition_id(),
    )
    texts = docs.select(split_key, col("doc_id").cast("long"), coalesce_empty("text"))
    sequences = materialize_compressed(
        texts.toDF("split", "doc_id", "text").mapInArrow(
            partial(_pack_partition, encoder, packing), _PACKED_SCHEMA
        )
    )
    split_counts = build_ordered_frame(sequences.groupBy("split").count(), by=["split"])
    split_offsets = materialize(split_counts.sum_before(earlier=col("count")).rows())
    return lookup(sequences, split_offsets, "split").selectExpr(
        "earlier + number AS sequence_id", "n_tokens", "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of ``ids`` and their CRC-32."""
    pieces_with_ids_sql = """
        transform(pieces, piece -> struct(
            piece AS piece,
            substring(ids, int(4 * piece.offset + 1), int(4 * piece.length)) AS ids))
    """
    return sequences.selectExpr(
        "sequence_id", f"inline({pieces_with_ids_sql})"
    ).selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(ids) AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "ids",
    )


def plan_sequences(
    lengths: Sequence[int], packing: PackingConfig
) -> list[list[DocumentPiece]]:
    """Return the pieces of each sequence, given the document lengths of one group.

    A long document first fills whole sequences. Each document's remainder is then bin-packed as one
    item. Remainders are split only if that needs too much padding, and progressively until they fit.
    """
    capacity = packing.capacity
    full_sequences = [
        [DocumentPiece(doc_index, start, capacity)]
        for doc_index, length in enumerate(lengths)
        for start in range(0, length - capacity + 1, capacity)
    ]
    remainders = [
        DocumentPiece(doc_index, length - length % capacity, length % capacity)
        for doc_index, length in enumerate(lengths)
        if length % capacity
    ]
    max_bins = ceil(
        sum(remainder.length for remainder in remainders)
        / capacity
        * (1 + packing.max_padding)
    )
    for pieces in _iter_finer_splits(remainders):
        bins = fit([piece.length for piece in pieces], capacity, max_bins)
        if bins is not None:
            break
    return sorted(
        full_sequences + [[pieces[i] for i in piece_indices] for piece_indices in bins]
    )


def _iter_finer_splits(
    remainders: list[DocumentPiece],
) -> Iterator[list[DocumentPiece]]:
    """Yield progressively finer splits of the remainders.

    The differencing algorithm needs items of all sizes to fill the last gaps, and splitting a few
    documents provides them.
    """
    yield remainders
    for stride in (16, 8, 4, 2, 1):
        pieces = [
            piece
            for i, remainder in enumerate(remainders)
            for piece in (
                [remainder] if i % stride else _split_geometrically(remainder)
            )
        ]
        yield pieces
    while True:
        pieces = [
            half for piece in pieces for half in _split_in_half(piece) if half.length
        ]
        yield pieces


def _split_geometrically(piece: DocumentPiece) -> Iterator[DocumentPiece]:
    while piece.length > _SHORT_PIECE_LENGTH:
        head, piece = _split_in_half(piece)
        yield head
    yield piece


def _split_in_half(piece: DocumentPiece) -> tuple[DocumentPiece, DocumentPiece]:
    doc_index, start, length = piece
    head_len = length - length // 2
    return DocumentPiece(doc_index, start, head_len), DocumentPiece(
        doc_index, start + head_len, length - head_len
    )


def _pack_partition(
    encoder: DocumentEncoder, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sequence_counts: dict[str, int] = {}
    for split, documents in groupby(
        _tokenize_documents(encoder, batches), lambda document: document.split
    ):
        for group in _group_documents(documents, packing.group_ids):
            sequences = _build_sequence_batch(
                group, packing, sequence_counts.setdefault(split, 0)
            )
            sequence_counts[split] += len(sequences)
            yield from split_batches_by_bytes([sequences], "ids", TEXT_BATCH_BYTES)


def _tokenize_documents(
    encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[_TokenizedDocument]:
    for batch in split_batches_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        key_columns = (batch[name].to_pylist() for name in ("split", "doc_id"))
        yield from map(_TokenizedDocument, *key_columns, np.split(ids, offsets[1:-1]))


def _group_documents(
    documents: Iterable[_TokenizedDocument], target_size: int
) -> Iterator[list[_TokenizedDocument]]:
    group, group_size = [], 0
    for document in documents:
        group.append(document)
        # Per-document overhead takes about as much memory as this many token ids.
        group_size += max(len(document.ids), 64)
        if group_size >= target_size:
            yield group
            group, group_size = [], 0
    if group:
        yield group


def _build_sequence_batch(
    group: list[_TokenizedDocument], packing: PackingConfig, first_number: int
) -> pa.RecordBatch:
    lengths, id_buffers, piece_lists = [], [], []
    for pieces in plan_sequences([len(document.ids) for document in group], packing):
        sequence = np.full(packing.capacity, packing.pad_id, "<u4")
        piece_records, offset = [], 0
        for doc_index, start, length in pieces:
            _, doc_id, ids = group[doc_index]
            sequence[offset : offset + length] = ids[start : start + length]
            piece_records.append((doc_id, start, length, len(ids), offset))
            offset += length
        lengths.append(offset)
        id_buffers.append(
            (sequence[:offset] if offset.bit_count() == 1 else sequence).tobytes()
        )
        piece_lists.append(piece_records)
    piece_type = pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])
    return pa.record_batch(
        {
            "split": [group[0].split] * len(lengths),
            "number": first_number + np.arange(len(lengths)),
            "n_tokens": lengths,
            "ids": id_buffers,
            "pieces": pa.array(piece_lists, pa.list_(piece_type)),
        }
    )
