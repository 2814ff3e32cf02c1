"""Upserts merge only rows that may have a matching key, and write compact files."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.operators import joins
from tiffin.storage import load
from tiffin.storage.partitioning import IdRangePartitioning
from tiffin.storage.table import Table

STOCK_TABLE = Table(
    "test", "stock", {"item": "bigint", "seq": "int"}, key=("item",), version=("seq",)
)
RANGE_PARTITIONED_STOCK_TABLE = replace(
    STOCK_TABLE, partitioning=IdRangePartitioning("item")
)
STOCK_SCHEMA = "item bigint, seq int"


@pytest.mark.parametrize(
    ("table", "broadcast_rows", "merged_rows"),
    [
        (STOCK_TABLE, 100, (2, 2)),
        (RANGE_PARTITIONED_STOCK_TABLE, 100, (3, 13)),
        (RANGE_PARTITIONED_STOCK_TABLE, 5, (3, 3)),
        (RANGE_PARTITIONED_STOCK_TABLE, 2, (50, 13)),
    ],
)
def test_upsert_merges_only_potentially_matching_rows(
    warehouse, monkeypatch, table, broadcast_rows, merged_rows
):
    def spy_merge(stored_df, batch_df, key, original=load.merge, **options):
        merge_input_counts.append((stored_df.count(), batch_df.count()))
        return original(stored_df, batch_df, key, **options)

    merge_input_counts = []
    initial = dict.fromkeys(range(50), 5)
    monkeypatch.setattr(load, "merge", spy_merge)
    monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", broadcast_rows)
    before = warehouse.upsert(table, make_df(STOCK_SCHEMA, initial.items()))
    changes = {1: 7, 2: 6, **dict.fromkeys(range(50, 60), 1)}
    after = warehouse.upsert(
        table, make_df(STOCK_SCHEMA, [*changes.items(), (1, 6), (3, 4), (50, 0)])
    )

    assert merge_input_counts == [merged_rows]
    assert collect_sorted_tuples(after.rows(), "item", "seq") == sorted(
        (initial | changes).items()
    )
    assert collect_sorted_tuples(after.changed_since(1), "item", "seq") == sorted(
        changes.items()
    )
    assert collect_sorted_tuples(after.rows(), "item", "id")[
        :50
    ] == collect_sorted_tuples(before.rows(), "item", "id")


def test_table_data_and_retained_input_use_zstd_compression(warehouse):
    with warehouse.load(STOCK_TABLE) as active_load:
        input_df, _ = active_load.keep_input(
            make_df(STOCK_SCHEMA, [(1, 1)]), count=count("*")
        )
        active_load.upsert(input_df)
        active_load.commit()
    footers = [
        pq.read_metadata(file) for file in Path(warehouse.root).rglob("*.parquet")
    ]
    assert [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ] == ["ZSTD"] * 2


def test_pending_rows_are_written_without_duplicating_values(warehouse):
    input_rows = [
        (1, 1, None, None),
        *[(2, 1, None, "order")] * 2,
        (2, 2, None, "order"),
    ]
    with warehouse.load(replace(STOCK_TABLE, arrival="seq")) as active_load:
        active_load.upsert(
            make_df(f"{STOCK_SCHEMA}, reason string, waiting_for string", input_rows)
        )
        files = Path(warehouse.root).rglob("*.parquet")
        written_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        snapshot = active_load.commit()
    assert {(row["item"], row["seq"]) for row in written_rows if row["set_aside"]} == {
        (None, None)
    }
    assert collect_sorted_tuples(snapshot.waiting(), "item", "seq") == [(2, 1), (2, 2)]
    assert collect_sorted_tuples(snapshot.rows(), "item", "seq") == [(1, 1)]


@pytest.mark.parametrize(("broadcast_rows", "shuffled_keys"), [(16, 2), (2, 50)])
def test_broadcastable_batch_shuffles_only_matching_stored_keys(
    warehouse, monkeypatch, broadcast_rows, shuffled_keys
):
    def spy_latest_beside(df, stored_df, *args, original=load.latest_beside):
        shuffled_counts.append(stored_df.count())
        return original(df, stored_df, *args)

    shuffled_counts = []
    initial = dict.fromkeys(range(50), 5)
    monkeypatch.setattr(load, "latest_beside", spy_latest_beside)
    monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", broadcast_rows)
    before = warehouse.upsert(STOCK_TABLE, make_df(STOCK_SCHEMA, initial.items()))
    with warehouse.load(STOCK_TABLE) as active_load:
        active_load.upsert(
            make_df(STOCK_SCHEMA, [(1, 7), (3, 4), (50, 1)]), key_count=3
        )
        after = active_load.commit()

    assert shuffled_counts == [shuffled_keys]
    assert collect_sorted_tuples(after.rows(), "item", "seq") == sorted(
        (initial | {1: 7, 50: 1}).items()
    )
    assert collect_sorted_tuples(after.rows(), "item", "id") == [
        *collect_sorted_tuples(before.rows(), "item", "id"),
        (50, 51),
    ]


def test_deduplication_and_range_partitioning_share_one_shuffle(
    spark, warehouse, monkeypatch, narrow_ranges, as_on_a_cluster
):
    def spy_repartition(df, original=load._gathered):
        reshuffled_counts.append(df.count())
        return original(df)

    reshuffled_counts = []
    monkeypatch.setattr(load, "_gathered", spy_repartition)
    versions_df = spark.range(0, 150, 1, 4).selectExpr(
        "id % 50 AS item", "int(id DIV 50) AS seq"
    )
    snapshot = warehouse.upsert(RANGE_PARTITIONED_STOCK_TABLE, versions_df)

    assert sum(reshuffled_counts) == 0
    assert len(snapshot.rows().inputFiles()) == len(snapshot.partitions()) > 1
    assert collect_sorted_tuples(snapshot.rows(), "item", "seq") == [
        (item, 2) for item in range(50)
    ]
    assert collect_sorted_tuples(snapshot.rows(), "id") == [
        (id_,) for id_ in range(1, 51)
    ]


def test_fill_skips_merge_and_updates_audit_columns_only_for_changed_rows(
    warehouse, monkeypatch, narrow_ranges
):
    columns = {**RANGE_PARTITIONED_STOCK_TABLE.columns, "shelf": "int"}
    table = replace(
        RANGE_PARTITIONED_STOCK_TABLE,
        columns=columns,
        key=("item", "seq"),
        version=(),
        nullable=("shelf",),
    )
    initial_rows = [(1, 1, None), (1, 2, None), (5, 1, 50), (9, 1, None), (30, 1, 7)]
    before = warehouse.upsert(
        table, make_df(f"{STOCK_SCHEMA}, shelf int", initial_rows)
    )
    monkeypatch.delattr(load, "merge")
    with warehouse.load(table) as active_load:
        active_load.fill(make_df("item bigint, shelf int", [(1, 10), (5, 50), (99, 1)]))
        after = active_load.commit()

    assert collect_sorted_tuples(
        after.rows(), "item", "seq", "shelf", "load_no", "action"
    ) == [
        (1, 1, 10, 2, "updated"),
        (1, 2, 10, 2, "updated"),
        (5, 1, 50, 1, "inserted"),
        (9, 1, None, 1, "inserted"),
        (30, 1, None, 2, "updated"),
    ]
    assert collect_sorted_tuples(
        after.rows(), "id", *table.key
    ) == collect_sorted_tuples(before.rows(), "id", *table.key)
    assert collect_sorted_tuples(
        after.rows(after.partitions(changed_since=1)), "item"
    ) == [(1,), (1,), (30,)]
