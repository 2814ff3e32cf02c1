"""Test source targets against an iterative reference, and training order against the schedules."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support.frames import collect_dicts, make_df, collect_sorted_tuples
from tiffin.llm.curriculum import (
    MixConfig,
    apply_training_order,
    plan_mix,
    assign_schedules_round_robin,
)
from tiffin.llm.settings import SOURCE_SCHEDULES

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def make_corpus_df(doc_sizes: list[tuple[str | None, int]]):
    rows = [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(doc_sizes)
    ]
    return make_df(DOCUMENTS_SCHEMA, rows)


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        if not (
            over_cap := [
                source
                for source in uncapped
                if scale * weights[source] > 3 * sizes[source]
            ]
        ):
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in over_cap}


def test_sampled_size_is_within_half_a_document_of_source_target(as_on_a_cluster):
    rng = Random(1)
    doc_counts = {"B": 2, "a": 400, "b": 60, "é": 55, "～": 1, "😀": 90, None: 30}
    weights = dict(zip(doc_counts, [5, 2, 1, 5, 2, 1, 5], strict=True))
    rows = [(source, rng.randrange(40)) for source in Counter(doc_counts).elements()]
    docs = make_corpus_df(rows)
    schedules = assign_schedules_round_robin(docs, SOURCE_SCHEDULES)
    plan = plan_mix(with_conflicting_columns(docs), schedules)

    sizes = {
        source: sum(size for doc_source, size in rows if doc_source == source)
        for source in doc_counts
    }
    targets = reference_source_targets(sizes, weights)
    sampled_sizes = Counter()
    for row in (plan_rows := collect_dicts(plan)):
        source, size = rows[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (size, sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] == size * len(row["positions"]) <= 3 * size
        sampled_sizes[source] += row["taken"]
    assert len(plan_rows) == len(rows)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 20 for source in doc_counts
    )
    assert collect_sorted_tuples(
        plan_mix(docs.repartition(3), schedules)
    ) == collect_sorted_tuples(plan)


def test_training_order_follows_schedules(as_on_a_cluster):
    weights = {"early": [2.0, 0.0], "late": [0.0, 0.0, 4.0], "steady": [1.0, 1.0]}
    docs = with_conflicting_columns(
        make_corpus_df([(source, 1) for source in weights for _ in range(200)])
    )
    plan = plan_mix(docs, make_df(SCHEDULES_SCHEMA, weights.items()))
    positions = dict(collect_sorted_tuples(plan, "doc_id", "positions[0]"))
    ordered_rows = collect_dicts(apply_training_order(docs, plan))

    assert list(ordered_rows[0]) == docs.columns
    assert [positions[row["doc_id"]] for row in ordered_rows] == sorted(
        positions.values()
    )
    for cutoff, expected in ((0.5, (150, 0, 100)), (0.8, (192, 72, 160))):
        source_counts = Counter(
            row["source"] for row in ordered_rows if positions[row["doc_id"]] < cutoff
        )
        assert tuple(source_counts[source] for source in weights) == expected


def test_handles_duplicates_blank_texts_and_zero_weight_sources():
    rows = [
        (1, "w " * 100_000, "a"),
        (1, "w " * 100_000, "a"),
        (2, None, "a"),
        (3, " ", "blank"),
    ]
    rows += [(4, "w", "unscheduled"), (5, "w", "muted"), (None, "w", "a")]
    docs = make_df("doc_id long, text string, source string", rows)
    schedules = make_df(
        SCHEDULES_SCHEMA,
        [("a", [1.0, 1.0]), ("blank", [1.0, 1.0]), ("muted", [0.0, 0.0])],
    )
    plan = plan_mix(docs, schedules, MixConfig(budget_share=10))
    assert collect_sorted_tuples(plan, "doc_id", "taken") == [
        (1, 300_000),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
    ]
    assert (
        collect_sorted_tuples(apply_training_order(docs, plan), "doc_id") == [(1,)] * 3
    )


def test_empty_input_returns_no_rows():
    docs = make_documents_df([])
    plan = plan_mix(docs, assign_schedules_round_robin(docs, SOURCE_SCHEDULES))
    assert (
        collect_sorted_tuples(plan)
        == collect_sorted_tuples(apply_training_order(docs, plan))
        == []
    )
