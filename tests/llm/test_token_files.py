"""Tests for tokenization, Huffman coding and lossless token file round trips."""

from __future__ import annotations

from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.llm import settings
from tiffin.llm.arrays import lengths_to_offsets
from tiffin.llm.huffman import IDS_PER_BLOCK, CanonicalHuffmanCode, compute_code_lengths
from tiffin.llm.token_files import read_token_files, write_token_files
from tiffin.llm.tokens import CachingTokenizer, get_vocabulary_path


@pytest.fixture
def vocabulary() -> str:
    return get_vocabulary_path(settings.TOKEN_FILE_VOCABULARY)


def assert_matches_uncached_tokenizer(
    tokenizer: Tokenizer, caching_tokenizer: CachingTokenizer
) -> None:
    rng = Random(1)
    fragments = [
        *" \n\t\r.,!?'sS1é\u0301\u00a0\u2003\x85\x1f文😀Σ",
        "  ",
        "ab",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)
        ]
        ids, offsets = caching_tokenizer.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize(
    "name", [settings.TOKEN_FILE_VOCABULARY, settings.PACKING_VOCABULARY]
)
def test_word_caching_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    caching_tokenizer = CachingTokenizer(tokenizer, memo_bytes=20_000)
    assert caching_tokenizer.cuts_at_words
    assert_matches_uncached_tokenizer(tokenizer, caching_tokenizer)


def test_word_splitting_is_disabled_when_tokenizer_adds_prefix_space(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    caching_tokenizer = CachingTokenizer(tokenizer)
    assert not caching_tokenizer.cuts_at_words
    assert_matches_uncached_tokenizer(tokenizer, caching_tokenizer)


@pytest.mark.parametrize("limit", [3, 4, 6])
def test_code_lengths_are_optimal_within_length_limit(limit):
    counts = np.array([1, 1, 2, 5, 13, 100])
    min_total_bits = min(
        counts @ lengths
        for lengths in product(range(1, limit + 1), repeat=len(counts))
        if sum(2.0**-length for length in lengths) <= 1
    )
    lengths = compute_code_lengths(counts, limit)
    assert (counts @ lengths, (0.5**lengths).sum()) == (min_total_bits, 1)
    assert lengths.max() <= limit


def test_rejects_length_limit_too_small_for_alphabet():
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(np.ones(5, int), 2)


def test_canonical_codes_are_ordered_by_length_then_token_id():
    encoded = CanonicalHuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), np.array([0, 4])
    )
    assert "".join(map(str, np.unpackbits(encoded.data)[:9])) == "0" "10" "110" "111"


@pytest.mark.parametrize("limit", [6, 24])
def test_documents_round_trip_and_block_decodes_independently(limit):
    code = CanonicalHuffmanCode(compute_code_lengths(2 ** np.arange(40), limit))
    id_counts = np.array(
        [1, IDS_PER_BLOCK - 1, IDS_PER_BLOCK, IDS_PER_BLOCK + 1, 1, 3 * IDS_PER_BLOCK]
    )
    ids = np.random.default_rng(1).integers(40, size=id_counts.sum())
    encoded = code.encode(ids, lengths_to_offsets(id_counts))
    assert code.decode(encoded, id_counts).tolist() == ids.tolist()

    last_block = encoded._replace(
        byte_bounds=encoded.byte_bounds[-2:], checkpoints=encoded.checkpoints[-1:]
    )
    assert (
        code.decode(last_block, np.array([IDS_PER_BLOCK])).tolist()
        == ids[-IDS_PER_BLOCK:].tolist()
    )


def test_token_files_are_complete_sorted_and_compressed(
    spark, as_on_a_cluster, vocabulary, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed, 30) for seed in range(40)),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs_df = make_df("doc_id long, text string", Random(1).sample(rows, len(rows)))
    write_token_files(with_conflicting_columns(docs_df), str(tmp_path), vocabulary)

    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    token_offset = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, token_offset, len(ids), np.array(ids, "<u4").tobytes())
        )
        token_offset += len(ids)
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == expected

    tables = [
        pq.read_table(file)
        for file in sorted(Path(tmp_path, "documents").glob("*.parquet"))
    ]
    stored = pa.concat_tables(tables).to_pydict()
    assert len(tables) > 1 and stored["doc_id"] == [doc_id for doc_id, _ in rows]
    assert 8 * sum(map(len, stored["bits"])) < 11 * token_offset


@pytest.mark.parametrize(
    ("texts", "expected"), [([], []), ([None], [(0, 0, 1, bytes(4))])]
)
def test_corpus_without_text_round_trips(spark, vocabulary, tmp_path, texts, expected):
    write_token_files(make_documents_df(texts), str(tmp_path), vocabulary)
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == expected
