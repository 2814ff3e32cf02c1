"""Stage-by-stage tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import make_arrow_table, make_df, collect_sorted_tuples
from tiffin.storage.scratch import materialize


def test_each_stage_consumes_previous_stage_output(spark):
    sources = ["big"] * 25 + ["a small one"] * 3 + [None] * 2
    clean = [
        (n, generate_text(n, 2000 if n == 0 else 150), "en", source)
        for n, source in enumerate(sources)
    ]
    duplicates = [
        clean[1],
        (40, clean[1][1], None, "big"),
        (41, f"{clean[0][1]} More.", "en", "big"),
    ]
    low_quality = [
        (n, text, "en", "big")
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(99).upper()], 50)
    ]
    docs = with_conflicting_columns(
        make_df(DOCUMENTS_SCHEMA, clean + duplicates + low_quality)
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    _, filtered_df, deduplicated_df, mixed_df, pieces_df = results

    assert (
        filtered_df.columns
        == deduplicated_df.columns
        == mixed_df.columns
        == docs.columns
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == sorted(
        row[:1] for row in clean + duplicates
    )
    assert collect_sorted_tuples(deduplicated_df, *docs.columns[:4]) == clean
    doc_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id")
    )
    assert [doc_counts[doc_id] for doc_id in (25, 26, 27)] == [3, 3, 3] and len(
        doc_counts
    ) < len(clean)
    token_totals_df = pieces_df.groupBy("doc_id", "doc_tokens").sum("length")
    assert {
        doc_id: packed_tokens / doc_tokens
        for doc_id, doc_tokens, packed_tokens in collect_sorted_tuples(token_totals_df)
    } == doc_counts


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
