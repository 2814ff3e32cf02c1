"""Test that loads are atomic, preserve ids, and produce the same rows under any partitioning."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col

from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.operators.rules import ConstraintViolation, non_negative_rules
from tiffin.storage.key_map import extend_key_map, define_key_map
from tiffin.storage.partitioning import (
    IdRangePartitioning,
    LoadPartitioning,
    MonthPartitioning,
    PartitionScope,
)
from tiffin.storage.scratch import new_scratch_path
from tiffin.storage.snapshot import WAITING, ConcurrentLoadError
from tiffin.storage.table import Table

PRICES = Table(
    "test",
    "prices",
    {"product": "string", "price": "int", "seq": "int"},
    key=("product",),
    version=("seq",),
    checks=non_negative_rules("price"),
    arrival="seq",
)
SALES = Table(
    "test",
    "sales",
    {"sale": "string", "price_ref": "bigint"},
    key=("sale",),
    nullable=("price_ref",),
    references={"price_ref": PRICES},
)


def make_prices_df(*rows: tuple):
    return make_df("product string, price int, seq int", rows)


def stored(warehouse, *columns: str):
    return collect_sorted_tuples(
        warehouse.read(PRICES).rows(), *columns or PRICES.columns
    )


def test_random_upserts_match_dict_model_and_preserve_ids(warehouse, narrow_ranges):
    rng = Random(1)
    expected = {f"p{n}": (0, 5) for n in range(200)}
    warehouse.upsert(
        PRICES, make_prices_df(*((key, *value) for key, value in expected.items()))
    )
    ids = dict(stored(warehouse, "product", "id"))

    for batch_number in range(1, 8):
        keys = [f"p{n}" for n in rng.sample(range(190, 210), 8)]
        batch = [(key, batch_number, rng.randrange(12)) for key in keys[:6]]
        replace_scope = PartitionScope(
            warehouse.read(PRICES).partitions(), col("product").isin(keys[5:])
        )
        warehouse.upsert(PRICES, make_prices_df(*batch), replace_scope)
        for key, price, seq in batch:
            if key not in expected or seq >= expected[key][1]:
                expected[key] = (price, seq)
        for key in keys[6:]:
            expected.pop(key, None)
            ids.pop(key, None)

        rows = stored(warehouse, "product", "price", "seq", "id")
        assert [row[:3] for row in rows] == sorted(
            (key, *value) for key, value in expected.items()
        )
        assert all(ids.setdefault(row[0], row[3]) == row[3] for row in rows)
        assert len(set(ids.values())) == len(ids)


def test_changed_since_excludes_unchanged_rows(warehouse):
    warehouse.upsert(PRICES, make_prices_df(("a", 1, 1), ("b", 1, 1), ("c", 1, 1)))
    snapshot = warehouse.upsert(
        PRICES, make_prices_df(("a", 1, 1), ("b", 2, 2), ("d", 1, 1))
    )
    assert collect_sorted_tuples(snapshot.changed_since(1), "product") == [
        ("b",),
        ("d",),
    ]


def test_last_id_increases_by_inserted_row_count(spark, warehouse, as_on_a_cluster):
    for count in (64, 100, 100):
        df = spark.range(0, count, 1, 16).selectExpr(
            "string(id) AS product", "1 price", "1 seq"
        )
        assert warehouse.upsert(PRICES, df).marker.last_id == count
    assert stored(warehouse, "id") == [(i,) for i in range(1, 101)]


def test_upsert_moves_row_between_month_partitions(warehouse):
    columns = {"key": "string", "day": "date"}
    table = Table(
        "test", "days", columns, key=("key",), partitioning=MonthPartitioning("day")
    )
    rows = [("a", date(2024, 1, 5)), ("b", date(2024, 2, 5)), ("c", date(2024, 3, 5))]
    first = warehouse.upsert(table, make_df("key string, day date", rows))
    second = warehouse.upsert(
        table, make_df("key string, day date", [("a", date(2024, 2, 6))])
    )
    assert second.partitions(changed_since=1) == {202401, 202402}
    assert collect_sorted_tuples(second.rows([202401, 202402]), "key", "day(day)") == [
        ("a", 6),
        ("b", 5),
    ]
    assert collect_sorted_tuples(second.rows(), "key", "id") == collect_sorted_tuples(
        first.rows(), "key", "id"
    )
    assert second.rows([202403]).inputFiles() == first.rows([202403]).inputFiles()


def test_rejected_and_waiting_rows_do_not_overwrite_stored_rows(warehouse):
    ddl = "product string, price int, seq int, reason string, waiting_for string"
    first = [
        ("a", 1, 1, None, None),
        ("a", -1, 2, "bad", None),
        ("a", 3, 3, None, "menu"),
    ]
    snapshot = warehouse.upsert(PRICES, make_df(ddl, first))
    assert collect_sorted_tuples(snapshot.waiting(), "seq", "waiting_for") == [
        (3, "menu")
    ]

    second = [
        (None, 4, 4, "worse", "menu"),
        (None, 5, 5, "worse", None),
        ("a", 6, 6, "bad", None),
    ]
    for batch in (second, first, second):
        snapshot = warehouse.upsert(PRICES, make_df(ddl, batch))
    assert stored(warehouse) == [("a", 1, 1)]
    assert collect_sorted_tuples(snapshot.rejected(), "load_no", "seq") == [
        (1, 2),
        (2, 4),
        (2, 5),
        (2, 6),
    ]
    assert collect_sorted_tuples(snapshot.waiting(), "seq") == [(3,)]

    with warehouse.load(PRICES) as load:
        load.upsert(load.take(WAITING).drop("waiting_for"))
        waiting_df = load.commit().waiting()
    assert stored(warehouse) == [("a", 3, 3)]
    assert waiting_df is None


def test_upsert_without_version_columns_always_overwrites(warehouse):
    replica = replace(
        PRICES, version=(), has_surrogate=False, partitioning=IdRangePartitioning("seq")
    )
    for batch in ([("a", 1, 5), ("b", 1, 5)], [("b", 2, 0), ("c", 2, 0)]):
        with warehouse.load(replica) as load:
            load.upsert(make_prices_df(*batch))
            snapshot = load.commit()
    assert collect_sorted_tuples(snapshot.rows(), "product", "price") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


def test_load_partitioning_appends_and_rewrites_only_overlapping_partitions(warehouse):
    log_table = replace(
        PRICES,
        key=("seq",),
        version=(),
        has_surrogate=False,
        partitioning=LoadPartitioning("seq"),
    )
    first = warehouse.upsert(log_table, make_prices_df(("a", 1, 1), ("b", 1, 2)))
    second = warehouse.upsert(log_table, make_prices_df(("c", 1, 3), ("d", 1, 4)))
    third = warehouse.upsert(
        log_table, make_prices_df(("c", 2, 3), ("d", 1, 4), ("e", 1, 5))
    )
    assert (
        first.paths("stored") == second.paths("stored")[:1] == third.paths("stored")[:1]
    )
    assert collect_sorted_tuples(third.rows(), "seq", "price") == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 1),
        (5, 1),
    ]
    assert collect_sorted_tuples(third.changed_since(2), "seq") == [(3,), (5,)]


def test_constraint_violation_leaves_rows_cursor_and_files_unchanged(warehouse):
    with warehouse.load(PRICES) as load:
        load.upsert(make_prices_df(("a", 1, 1)))
        load.commit({"position": 1})
    files_before = set(Path(warehouse.root).rglob("*"))

    with pytest.raises(ConstraintViolation, match="price is negative"):
        with warehouse.load(PRICES) as load:
            load.upsert(make_prices_df(("a", 2, 2), ("b", -1, 2)))
            load.commit({"position": 2})
    assert (stored(warehouse), warehouse.read(PRICES).cursor) == (
        [("a", 1, 1)],
        {"position": 1},
    )
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_snapshots_are_isolated_from_uncommitted_and_later_loads(warehouse):
    old_snapshot = warehouse.upsert(PRICES, make_prices_df(("a", 1, 1)))
    with warehouse.load(PRICES) as load:
        load.upsert(make_prices_df(("a", 2, 2)))
        assert stored(warehouse) == [("a", 1, 1)]
        load.commit()
    assert stored(warehouse) == [("a", 2, 2)]
    assert collect_sorted_tuples(old_snapshot.rows(), "price") == [(1,)]


def test_second_commit_of_concurrent_loads_fails(warehouse):
    with warehouse.load(PRICES) as slow_load:
        slow_load.upsert(make_prices_df(("slow", 1, 1)))
        warehouse.upsert(PRICES, make_prices_df(("quick", 1, 1)))
        with pytest.raises(ConcurrentLoadError):
            slow_load.commit()
    assert stored(warehouse, "product") == [("quick",)]


def test_check_keys_rejects_duplicates_and_orphans_but_allows_null_foreign_keys(
    warehouse,
):
    parents = {PRICES: warehouse.upsert(PRICES, make_prices_df(("a", 1, 1)))}
    ((price_id,),) = stored(warehouse, "id")

    def upsert_and_check_keys(*rows: tuple) -> None:
        with warehouse.load(SALES) as load:
            load.upsert(make_df("sale string, price_ref bigint", rows))
            load.check_keys(parents)

    upsert_and_check_keys(("x", price_id), ("y", price_id), ("z", None))
    with pytest.raises(ConstraintViolation, match="leads nowhere"):
        upsert_and_check_keys(("x", price_id + 1))
    with pytest.raises(ConstraintViolation, match="repeated"):
        upsert_and_check_keys(("x", price_id), ("x", None))


def test_only_nullable_columns_can_be_added(warehouse):
    warehouse.upsert(PRICES, make_prices_df(("a", 1, 1)))
    evolved_table = replace(PRICES, columns={**PRICES.columns, "note": "string"})
    with pytest.raises(ValueError, match="migrate it first"):
        warehouse.load(evolved_table)
    with pytest.raises(ValueError, match="only nullable"):
        warehouse.add_columns(evolved_table)
    snapshot = warehouse.add_columns(replace(evolved_table, nullable=("note",)))
    assert collect_sorted_tuples(snapshot.rows(), "product", "note") == [("a", None)]


def test_obsolete_folders_excludes_retained_and_running_loads(warehouse):
    snapshots = [
        warehouse.upsert(PRICES, make_prices_df(("a", seq, seq))) for seq in range(3)
    ]
    folders = [path for snapshot in snapshots for path in snapshot.paths("stored")]
    assert warehouse.obsolete_folders([PRICES, SALES], keep=5) == []
    assert warehouse.obsolete_folders([PRICES, SALES], keep=2) == folders[:1]
    with warehouse.load(PRICES) as running_load:
        running_load.upsert(make_prices_df(("a", 9, 9)))
        assert warehouse.obsolete_folders([PRICES, SALES], keep=1) == folders[:2]


def test_extend_key_map_is_idempotent(warehouse):
    table = define_key_map("products", product="string")
    for batch in (["m", "z"], ["a", "z"], ["a", "z"]):
        snapshot = extend_key_map(
            warehouse, table, make_df("product string", [(key,) for key in batch])
        )
    rows = collect_sorted_tuples(snapshot.rows(), "id", "product", "load_no")
    assert rows == [(1, "m", 1), (2, "z", 1), (3, "a", 2)]


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert new_scratch_path(mock_spark).startswith("hdfs:///shared/")
