"""Canonical, length-limited Huffman coding, vectorized over batches of documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tiffin.llm.arrays import lengths_to_offsets, positions_within_segments

IDS_PER_BLOCK = 256
# A code plus its offset of up to seven bits within its first byte must fit in one 32-bit read.
MAX_CODE_LENGTH = 24
_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most ``max_length`` bits, with 0 for unused ids.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_length} bits"
        )
    weights = merged = counts[used_ids]
    leaf_masks = [np.ones(len(used_ids), bool)]
    for _ in range(max_length - 1):
        candidates = np.concatenate([weights, merged[:-1:2] + merged[1::2]])
        order = np.argsort(candidates, kind="stable")
        merged = candidates[order]
        leaf_masks.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class EncodedDocuments(NamedTuple):
    """Bit-packed documents. Each is byte-aligned and has one checkpoint per block of ids."""

    data: np.ndarray
    byte_bounds: np.ndarray
    checkpoints: np.ndarray


def count_blocks(id_counts: np.ndarray) -> np.ndarray:
    """Return the number of blocks, and therefore checkpoints, for each document length."""
    return -(-id_counts // IDS_PER_BLOCK)


class CanonicalHuffmanCode:
    """A Huffman code defined by its code lengths, with codes assigned by length, then by id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        used_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        entries_per_code = 1 << (self._width - lengths[used_ids].astype(np.int64))
        # Store codes left-aligned in a word so that a single shift positions them.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[used_ids] = lengths_to_offsets(entries_per_code)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        # Decode table: maps the next ``_width`` bits to the id they start with and its code length.
        self._table = np.repeat(
            (used_ids << _LENGTH_BITS | lengths[used_ids]).astype(np.uint32),
            entries_per_code,
        )

    def encode(self, ids: np.ndarray, doc_offsets: np.ndarray) -> EncodedDocuments:
        """Encode documents, most significant bit first. Each must have at least one id."""
        bit_lengths = self._lengths[ids].astype(np.int64)
        bit_lengths[doc_offsets[1:] - 1] += (
            -np.add.reduceat(bit_lengths, doc_offsets[:-1]) % 8
        )
        bit_offsets = lengths_to_offsets(bit_lengths)

        # At least one code starts in every 32-bit word, and it may overflow into the next word.
        shifted_codes = self._codes[ids] >> (bit_offsets[:-1] & 31).astype(np.uint64)
        word_sums = np.add.reduceat(
            shifted_codes, np.flatnonzero(np.diff(bit_offsets[:-1] >> 5, prepend=-1))
        )
        packed = np.zeros(len(word_sums) + 1, np.uint32)
        packed[:-1] = word_sums >> 32
        packed[1:] |= word_sums.astype(np.uint32)

        block_counts = count_blocks(np.diff(doc_offsets))
        doc_starts = np.repeat(doc_offsets[:-1], block_counts)
        checkpoints = (
            bit_offsets[
                doc_starts + IDS_PER_BLOCK * positions_within_segments(block_counts)
            ]
            - bit_offsets[doc_starts]
        )
        return EncodedDocuments(
            packed.astype(">u4").view(np.uint8),
            bit_offsets[doc_offsets] >> 3,
            checkpoints,
        )

    def decode(self, encoded: EncodedDocuments, id_counts: np.ndarray) -> np.ndarray:
        """Decode the ids of all documents. Blocks advance in lockstep, one table lookup per step."""
        block_counts = count_blocks(id_counts)
        bit_offsets = (
            8 * np.repeat(encoded.byte_bounds[:-1], block_counts) + encoded.checkpoints
        )
        padded = np.append(encoded.data, np.zeros(3, np.uint8))
        word_at_byte = np.ndarray(len(encoded.data), ">u4", padded, strides=1).astype(
            np.uint32
        )

        ids = np.empty(
            (min(IDS_PER_BLOCK, id_counts.max()), len(bit_offsets)), np.uint32
        )
        for step_ids in ids:
            bits = word_at_byte.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            entry = self._table.take(bits >> (32 - self._width), mode="clip")
            step_ids[:] = entry >> _LENGTH_BITS
            bit_offsets += entry & ((1 << _LENGTH_BITS) - 1)

        # Partial blocks are decoded past their end, so drop the extra ids.
        remaining = np.repeat(
            id_counts, block_counts
        ) - IDS_PER_BLOCK * positions_within_segments(block_counts)
        return ids.T[np.arange(len(ids)) < remaining[:, None]]
