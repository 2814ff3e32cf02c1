"""Tests that staging deduplicates documents and pages without shuffling every payload."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count, monotonically_increasing_id

from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.operators import joins
from tiffin.plans.staging import loads
from tiffin.sources.schemas import COURIER_PAGES
from tiffin.storage.load import Load
from tiffin.storage.table import Table

NOTES = Table(
    "test",
    "notes",
    {"note": "bigint", "seq": "bigint", "text": "string"},
    key=("note",),
    version=("seq",),
    arrival="seq",
)


@pytest.mark.parametrize(("broadcast_rows", "copies"), [(100, 0), (2, 1), (100_000, 1)])
def test_initial_load_writes_latest_valid_versions(
    spark, warehouse, monkeypatch, broadcast_rows, copies
):
    def spy_materialize(load, df, materialize=Load.materialize):
        materialized_dfs.append(df)
        return materialize(load, df)

    materialized_dfs = []
    monkeypatch.setattr(Load, "materialize", spy_materialize)
    monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", broadcast_rows)
    versions_df = spark.range(0, 900, 1, 3).selectExpr(
        "id DIV 3 AS note",
        "id AS seq",
        "string(id) AS text",
        "if(id = 5, 'bad', NULL) AS reason",
    )
    with_duplicates_df = versions_df.union(versions_df.where("seq % 5 = 0"))
    with warehouse.load(NOTES) as load:
        numbered_df = with_duplicates_df.withColumn(
            "serial", monotonically_increasing_id()
        )
        saved_input, metrics = load.keep_input(numbered_df, count=count("*"))
        load.upsert_kept(saved_input, metrics["count"])
        snapshot = load.commit()

    latest_text_by_note = {seq // 3: str(seq) for seq in range(900) if seq != 5}
    assert len(materialized_dfs) == copies
    assert collect_sorted_tuples(snapshot.rows(), "note", "text") == sorted(
        latest_text_by_note.items()
    )
    assert collect_sorted_tuples(snapshot.rows(), "id") == [
        (row_id,) for row_id in range(1, 301)
    ]
    assert snapshot.marker.last_id == 300
    if copies:
        assert collect_sorted_tuples(snapshot.rows(), "note", "id") == [
            (note, note + 1) for note in range(300)
        ]
    assert collect_sorted_tuples(snapshot.rejected()) == [(1, 5, "5", "bad", 1)]


@pytest.mark.parametrize(("broadcast_rows", "shuffled_pages"), [(100, 3), (3, 5)])
def test_only_duplicate_pages_are_shuffled(
    warehouse, monkeypatch, broadcast_rows, shuffled_pages
):
    def spy_deduplicate(pages_df, deduplicate=loads._one_per_body):
        shuffled_counts.append(pages_df.count())
        return deduplicate(pages_df)

    shuffled_counts = []
    monkeypatch.setattr(loads, "_one_per_body", spy_deduplicate)
    monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", broadcast_rows)
    bodies = [
        '[{"a":1,"b":2}]',
        "[1]",
        '[{"b": 2, "a": 1}]',
        '[{"a":1,"b":2}]',
        "[ 2 ]",
    ]
    pages_df = make_df(
        COURIER_PAGES.schema,
        [(n, f"r{n}", None, body) for n, body in enumerate(bodies)],
    )
    snapshot = loads.stage(warehouse, loads.DataFrameExtractor(pages_df), COURIER_PAGES)

    assert shuffled_counts == [shuffled_pages]
    assert collect_sorted_tuples(
        snapshot.rows(), "first_page_id", "last_page_id", "request_id", "response"
    ) == [
        (0, 3, "r3", '[{"a":1,"b":2}]'),
        (1, 1, "r1", "[1]"),
        (4, 4, "r4", "[2]"),
    ]
