"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

BPE vocabularies never merge across word boundaries, and natural language repeats words often. Texts
are therefore split into chunks at guaranteed token boundaries, and each distinct chunk is tokenized
once per worker and cached. This gives the same ids as tokenizing the full text, at much lower cost.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tiffin.llm.arrays import (
    lengths_to_offsets,
    binary_to_numpy,
    slice_by_size,
    numpy_to_binary,
)

TEXT_BATCH_BYTES = 1 << 22
_TOKENIZER_CALL_BYTES = 1 << 14
_MAX_CACHE_BYTES = 48 << 20

_VISIBLE_ASCII_BYTES = bytes(range(0x21, 0x7F))
# UTF-8 leading bytes that never start a whitespace character in any script.
_NON_WHITESPACE_BYTES = _VISIBLE_ASCII_BYTES + bytes(
    [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# Covers every kind of split point, next to characters that a tokenizer might handle differently at
# the start or end of a text.
_PROBE_TEXT = (
    "It's  so, isn't it?\n\nYes.\n  Él dijo: ¡sí! é è 12,50 x;y\t \u00a0 z... 文 字 "
)


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


@dataclass(frozen=True)
class DocumentEncoder:
    """Tokenizes documents on executors. Only the driver needs access to the vocabulary file."""

    end_id: int
    id_count: int
    _per_worker: Broadcast

    @classmethod
    def open(
        cls, spark: SparkSession, vocabulary_path: str, end_id: int
    ) -> DocumentEncoder:
        """Load an encoder that appends ``end_id`` to each document and adds no other special ids."""
        tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        return cls(
            end_id,
            max_id + 1,
            spark.sparkContext.broadcast({"definition": tokenizer_json}),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the offsets delimiting each text."""
        # Workers reuse broadcast values across tasks, so the tokenizer's cache persists too.
        worker_state = self._per_worker.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = CachingTokenizer(
                Tokenizer.from_str(worker_state["definition"])
            )
        ids, offsets = worker_state["tokenizer"].encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class CachingTokenizer:
    """A tokenizer with a size-bounded cache of encoded text chunks.

    Splitting is disabled if it would change the ids of the probe text or of an added token.
    """

    def __init__(
        self, tokenizer: Tokenizer, memo_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memo_bytes = memo_bytes
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe_text = _PROBE_TEXT + " x ".join(added_tokens) + " x"
        self.cuts_at_words = True
        chunked_ids = self.encode(pa.array([probe_text]))[0].tolist()
        self.cuts_at_words = (
            chunked_ids == tokenizer.encode(probe_text, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the offsets delimiting each text."""
        data, text_offsets = binary_to_numpy(texts, "u1")
        chunk_offsets = (
            _find_word_boundaries(data, text_offsets)
            if self.cuts_at_words
            else np.unique(text_offsets)
        )
        chunks = numpy_to_binary(data, chunk_offsets).dictionary_encode()
        ids = self._recall(chunks.dictionary).take(chunks.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return ids.flatten().to_numpy(), token_offsets.astype(np.int64)

    def _recall(self, unique_chunks: pa.Array) -> pa.Array:
        chunk_indices = pc.index_in(self._known, unique_chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[chunk_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        uncached_chunks = unique_chunks.take(misses)
        batch_slices = slice_by_size(
            pc.binary_length(uncached_chunks).to_numpy(), _TOKENIZER_CALL_BYTES
        )
        new_ids = [
            self._tokenize(uncached_chunks[batch_slice]) for batch_slice in batch_slices
        ]
        self._known = pa.concat_arrays([self._known, uncached_chunks])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        ids = self._known_ids.take(cache_indices)

        # Evict the newer half of the cache, since frequent words tend to be cached early.
        while (
            len(self._known)
            and self._known.nbytes + self._known_ids.nbytes > self._memo_bytes
        ):
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        return ids

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        texts = chunks.cast(pa.string()).to_pylist()
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(texts)
        )
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(encoded.ids, np.uint32))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: word boundaries and text boundaries."""
    raw_bytes = data.tobytes()

    def is_one_of(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    can_start_word = np.append(is_one_of(_NON_WHITESPACE_BYTES), False)
    can_start_word[text_offsets] = False
    is_boundary = np.append(is_one_of(b" ") & can_start_word[1:], False)
    is_boundary[1:-1] |= is_one_of(_VISIBLE_ASCII_BYTES)[:-1] & is_one_of(b" \n")[1:]
    is_boundary[1:-1] |= (
        is_one_of(ascii_letters.encode())[:-1] & is_one_of(b".,;:!?")[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
