"""Test Karmarkar-Karp differencing against a reference, and packing by an exact round trip."""

from __future__ import annotations

from collections import defaultdict
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import (
    make_arrow_table,
    collect_dicts,
    make_df,
    collect_sorted_tuples,
)
from tiffin.llm import settings
from tiffin.llm.differencing import partition_balanced, fit
from tiffin.llm.packing import (
    PackingConfig,
    plan_sequences,
    explode_pieces,
    pack_documents,
)
from tiffin.llm.tokens import get_vocabulary_path

TEXTS_SCHEMA = "doc_id long, text string"


@pytest.fixture
def vocabulary() -> str:
    return get_vocabulary_path(settings.PACKING_VOCABULARY)


def reference_bin_loads(sizes: list[int], num_bins: int) -> list[int]:
    partials = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(partials) > 1:
        *partials, left, right = sorted(
            partials, key=lambda loads: loads[-1] - loads[0]
        )
        partials.append(
            sorted(a + b for a, b in zip(left, reversed(right), strict=True))
        )
    return [load for load in partials[0] if load]


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 50])
def test_partition_balanced_matches_reference_implementation(windows):
    sizes = Random(windows).sample(range(1, 10**9), 40)
    bins = partition_balanced(sizes, windows)
    assert sorted(load for load, _ in bins) == reference_bin_loads(sizes, windows)
    assert sorted(item for _, items in bins for item in items) == list(range(40))
    assert all(load == sum(sizes[item] for item in items) for load, items in bins)


def test_fit_adds_bins_until_none_exceeds_capacity():
    assert sorted(fit([6, 6, 6], capacity=10, most_windows=3)) == [[0], [1], [2]]
    assert fit([6, 6, 6], capacity=10, most_windows=2) is None


@pytest.mark.parametrize(
    "lengths",
    [
        [1025] * 300,
        [700] * 300,
        [1] * 5000,
        [4096, 2049],
        Random(1).choices(range(1, 5000), k=500),
    ],
)
def test_padding_is_bounded_across_length_distributions(lengths):
    sequences = plan_sequences(lengths, PackingConfig())
    assert len(sequences) <= ceil(1.01 * sum(lengths) / 2048)
    assert all(sum(piece.length for piece in pieces) <= 2048 for pieces in sequences)
    next_offsets = [0] * len(lengths)
    for doc_index, start, length in sorted(
        piece for pieces in sequences for piece in pieces
    ):
        assert start == next_offsets[doc_index]
        next_offsets[doc_index] += length
    assert next_offsets == lengths


def test_documents_that_pack_evenly_are_not_split():
    assert plan_sequences([1500, 1000, 548, 1048], PackingConfig()) == [
        [(0, 0, 1500), (2, 0, 548)],
        [(1, 0, 1000), (3, 0, 1048)],
    ]


def test_each_token_appears_in_exactly_one_piece(vocabulary):
    texts = {
        None: "no id",
        **dict(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 20_000)])),
    }
    texts |= {seed: generate_text(seed, seed) for seed in range(20, 90)}
    docs = with_conflicting_columns(make_df(TEXTS_SCHEMA, texts.items())).repartition(3)
    sequences_df = pack_documents(
        docs, vocabulary, packing=PackingConfig(128, pad_id=7, group_ids=2000)
    )

    pieces_by_doc = defaultdict(dict)
    expected_pieces = set()
    for sequence_id, row in enumerate(
        collect_dicts(sequences_df.orderBy("sequence_id"))
    ):
        offset = 0
        for doc_id, start, length, doc_tokens, piece_offset in (
            piece.values() for piece in row["pieces"]
        ):
            pieces_by_doc[doc_id][start] = ids = row["ids"][
                4 * piece_offset : 4 * (piece_offset + length)
            ]
            expected_pieces.add(
                (
                    doc_id,
                    start,
                    length,
                    crc32(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids,
                )
            )
            offset += length
        padding = [] if offset.bit_count() == 1 else [7] * (128 - offset)
        assert row["n_tokens"] == offset
        assert np.frombuffer(row["ids"], "<u4")[offset:].tolist() == padding
    assert set(collect_sorted_tuples(explode_pieces(sequences_df))) == expected_pieces

    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in texts.items():
        ids = np.frombuffer(
            b"".join(ids for _, ids in sorted(pieces_by_doc[doc_id].items())), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_keeps_duplicate_rows_and_skips_padding_for_power_of_two_length(vocabulary):
    sequences_df = pack_documents(
        make_df(TEXTS_SCHEMA, [(5, None)] * 4).coalesce(1), vocabulary
    )
    assert collect_sorted_tuples(sequences_df, "pieces.doc_id", "length(ids)") == [
        ([5] * 4, 16)
    ]


def test_sequences_preserve_input_file_order(spark, vocabulary, tmp_path):
    for index, num_words in enumerate((10, 3000, 500)):
        table = make_arrow_table(
            TEXTS_SCHEMA, [(index, generate_text(index, num_words))]
        )
        pq.write_table(table, tmp_path / f"part-{index}.parquet")
    pieces_df = explode_pieces(
        pack_documents(spark.read.parquet(str(tmp_path)), vocabulary)
    )
    doc_ids = [
        doc_id
        for _, doc_id in collect_sorted_tuples(pieces_df, "sequence_id", "doc_id")
    ]
    assert doc_ids == sorted(doc_ids)


def test_empty_input_returns_no_sequences(vocabulary):
    assert (
        collect_sorted_tuples(
            explode_pieces(pack_documents(make_documents_df([]), vocabulary))
        )
        == []
    )
