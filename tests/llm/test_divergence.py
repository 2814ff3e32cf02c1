"""Test the quality rules against reference SQL, hand-computed values and labelled documents."""

from __future__ import annotations

from math import log2, sqrt
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.environment import get_sample_dir
from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.llm import divergence
from tiffin.llm.divergence import (
    QualityRules,
    assess_quality,
    jensen_shannon_distance,
    filter_by_quality,
)
from tiffin.llm.frames import read_table

CLEAN_TEXTS = [generate_text(seed) for seed in range(40)]
# Low-quality texts that pass the base rules and fail only on character or word distribution.
UPPERCASE_TEXT = generate_text(50).upper()
SYMBOL_HEAVY_TEXT = generate_text(51).replace(" ", " $$$ ")
KEYWORD_STUFFED_TEXT = " ".join(
    word for word in generate_text(52, 900).split() if len(word) > 4
)


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    cases = [
        (0, [2, 2], 4, [0.5, 0.5]),
        (1, [4, 0], 4, [0.0, 1.0]),
        (2, [4, 0], 4, [0.5, 0.5]),
    ]
    cases += [(3, [0, 0], 0, [0.5, 0.5]), (4, [2, 2], 4, None)]
    df = make_df("n int, counts array<int>, total int, shares array<double>", cases)
    distance = jensen_shannon_distance(col("counts"), col("total"), col("shares"))
    expected_distance = sqrt((log2(4 / 3) + 0.5 * log2(2 / 3) + 0.5) / 2)
    actual = [
        value
        for _, value in collect_sorted_tuples(
            df.select("n", distance.alias("distance"))
        )
    ]
    assert actual == [0, 1, pytest.approx(expected_distance), None, None]


def test_rejects_low_quality_texts_even_when_duplicates_dominate_corpus():
    assessed_df = assess_quality(
        make_documents_df(
            [
                *CLEAN_TEXTS,
                UPPERCASE_TEXT,
                KEYWORD_STUFFED_TEXT,
                *[SYMBOL_HEAVY_TEXT] * 60,
            ]
        )
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(assessed_df, "doc_id", "base_failed", "kept")
    ]
    assert actual == [(False, True)] * 40 + [(False, False)] * 62


@pytest.mark.parametrize("flood", ["copies", "too short", "repetitive"])
def test_bulk_spam_does_not_skew_word_histogram_bins(flood):
    # Thirty synthetic words that appear in no other text, sampled in a non-repeating order.
    spam_words = [f"zz{first}{second}" for first in "abcdef" for second in "abcde"]
    spam_text = " ".join(Random(0).choices(spam_words, k=1500))
    spam_by_type = {
        "copies": [spam_text] * 22,
        "too short": [" ".join([*spam_words, str(n)]) for n in range(60)],
        "repetitive": [" ".join([*spam_words * 20, str(n)]) for n in range(60)],
    }
    texts = [*CLEAN_TEXTS, KEYWORD_STUFFED_TEXT, spam_text]
    baseline, with_spam = (
        collect_sorted_tuples(
            assess_quality(make_documents_df(corpus)), "doc_id", "kept", "word_distance"
        )[: len(texts)]
        for corpus in (texts, texts + spam_by_type[flood])
    )
    assert with_spam == baseline
    assert [kept for _, kept, _ in with_spam] == [True] * 40 + [False] * 2


def test_shortlist_does_not_change_results(spark, monkeypatch):
    docs = read_table(spark, get_sample_dir("sf0.01"), "documents")
    with_shortlist = collect_sorted_tuples(assess_quality(docs))
    # With no margin in the shortlist, every language falls back to ranking words from all its texts.
    monkeypatch.setattr(divergence, "_SHORTLIST_FACTOR", 1)
    assert collect_sorted_tuples(assess_quality(docs)) == with_shortlist


def test_short_texts_skip_histogram_checks():
    rules = QualityRules(min_chars_to_judge=10_000, min_words_to_judge=1000)
    assessed_df = assess_quality(
        make_documents_df([*CLEAN_TEXTS, UPPERCASE_TEXT, KEYWORD_STUFFED_TEXT]), rules
    )
    assert collect_sorted_tuples(assessed_df, "every(kept)") == [(True,)]


def test_rare_or_unknown_language_uses_only_character_distribution():
    cases = [
        (KEYWORD_STUFFED_TEXT, None),
        (KEYWORD_STUFFED_TEXT, "rare"),
        (UPPERCASE_TEXT, None),
        (UPPERCASE_TEXT, "rare"),
    ]
    rows = [(n, text, lang, None) for n, (text, lang) in enumerate(cases, start=100)]
    assessed_df = assess_quality(
        make_documents_df(CLEAN_TEXTS).union(make_df(DOCUMENTS_SCHEMA, rows))
    ).where("doc_id >= 100")
    actual = [
        row[1:]
        for row in collect_sorted_tuples(assessed_df, "doc_id", "kept", "word_distance")
    ]
    assert actual == [(True, None)] * 2 + [(False, None)] * 2


def test_filter_preserves_columns_and_evaluates_rows_independently():
    edge_cases = [
        (0, UPPERCASE_TEXT, "en", None),
        (1, CLEAN_TEXTS[1], "en", "web"),
        (None, CLEAN_TEXTS[2], "en", None),
    ]
    docs = make_documents_df(CLEAN_TEXTS).union(
        make_df(DOCUMENTS_SCHEMA, [*edge_cases, (None, None, None, None)])
    )
    docs = with_conflicting_columns(docs)
    assert collect_sorted_tuples(filter_by_quality(docs)) == collect_sorted_tuples(
        docs.where(col("text").isin(CLEAN_TEXTS))
    )


def test_empty_input_returns_no_rows():
    assert collect_sorted_tuples(assess_quality(make_documents_df([]))) == []
