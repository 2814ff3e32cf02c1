"""Test license names against reference SQL, and fuzzy notice matching against edit distance."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest

from tests.llm.support import (
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import collect_dicts, make_df, collect_sorted_tuples
from tiffin.llm.licenses import NoticeFinder, normalize_text, scan_licenses


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("allowed", [0, 1, 2, 3])
def test_seed_based_search_matches_brute_force(allowed):
    notice = "licensed under the apache license"
    rng = Random(allowed)
    finder = NoticeFinder({notice: allowed})
    for _ in range(150):
        # Deliberately corrupt the notice with random edits.
        chars = list(notice)
        for _ in range(rng.randrange(5)):
            index = rng.choice([0, len(chars), *range(len(chars))])
            chars[index : index + rng.randrange(2)] = rng.choice(["", "x", " ", "é"])
        text = normalize_text(
            f"{rng.choice(['', 'a '])}{''.join(chars)}{rng.choice(['', ' b'])}"
        )
        space_offsets = [match.start() for match in re.finditer(" ", text)]
        spans = ((start + 1, end) for start, end in combinations(space_offsets, 2))
        candidates = (
            (notice, *span, edit_distance(notice, text[slice(*span)])) for span in spans
        )
        assert sorted(finder.all_matches(text)) == [
            candidate for candidate in candidates if candidate[3] <= allowed
        ]


def test_labels_misspelled_notices_with_spans_in_original_text():
    # The typos are intentional.
    text = "😀 Café.  (Re1eased under the\nMIT Licence!) Licensed under CC BY-NC 4.0. Apache License"
    (result,) = collect_dicts(scan_licenses(make_documents_df([text])))
    assert (result["base_labels"], result["labels"]) == (
        "apache",
        "apache,cc-by-nc,mit",
    )
    assert [
        (text[notice["start"] : notice["end"]], notice["edits"])
        for notice in result["notices"]
    ] == [
        ("Re1eased under the\nMIT Licence", 2),
        ("Licensed under CC BY-NC", 0),
    ]


def test_scores_matches_and_resolves_overlapping_notices():
    texts = [
        "All rihts reserved",
        "Creative Commons Attribution-NonComercial",
        generate_text(1),
        None,
    ]
    assert collect_sorted_tuples(
        scan_licenses(make_documents_df(texts)), "doc_id", "labels", "round(score, 3)"
    ) == [
        (0, "all-rights-reserved", round(18 / 19, 3)),
        (1, "cc-by-nc", round(41 / 42, 3)),
        (2, "", 0),
        (3, "", 0),
    ]


def test_returns_one_row_per_input_row():
    docs = make_df(
        "doc_id long, text string", [(None, "mit license"), (1, ""), (1, "")]
    )
    result_df = scan_licenses(with_conflicting_columns(docs), notices={})
    assert collect_sorted_tuples(result_df, "doc_id", "labels", "score") == [
        (None, "mit", 1),
        (1, "", 0),
        (1, "", 0),
    ]
    assert collect_sorted_tuples(scan_licenses(make_documents_df([]))) == []
