"""Tests for loads whose parent tables are too large to broadcast."""

from __future__ import annotations

from tests.support.example import build_ten_order_exports
from tests.support.exports import make_delivery_item, make_payment_line
from tests.support.frames import assert_matches_reference
from tiffin.operators import joins
from tiffin.plans.detail import tables
from tiffin.plans.detail.inputs import SourceInput
from tiffin.plans.detail.loads import load_tables
from tiffin.plans.detail.queries import fct_product_sales
from tiffin.sources.folder import SourceFolder
from tiffin.storage import snapshot
from tiffin.storage.load import Load


def test_small_batch_shuffles_only_referenced_parent_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    def spy_lookup(df, dimension, on, how):
        shuffled_counts.append(dimension.count())
        return joins.lookup(df, dimension, on, how)

    shuffled_counts = []
    exports = build_ten_order_exports()
    monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", 16)
    fct_product_sales(spark, exports.write(tmp_path), warehouse.root)
    exports.order("o11", "u1", "r1", "2023-11-05 12:00:00")
    exports.payment("o11", make_payment_line("p1", 1000))
    exports.deliveries(
        make_delivery_item("o11", "d11", "c1"), make_delivery_item("o1", "d1", "c2")
    )
    source_dir = exports.write(tmp_path)
    source_input = SourceInput(SourceFolder(spark, source_dir))
    load_tables(warehouse, source_input, [tables.DM_TIMESTAMPS])
    with monkeypatch.context() as patch:
        patch.setattr(snapshot, "lookup", spy_lookup)
        load_tables(warehouse, source_input, [tables.DM_ORDERS])

    pending_df = warehouse.read(tables.DM_ORDERS).waiting()
    max_parent_rows = 1 + (pending_df.count() if pending_df else 0)
    (timestamp_count,) = shuffled_counts
    assert (
        1
        <= timestamp_count
        <= max_parent_rows
        < warehouse.read(tables.DM_TIMESTAMPS).rows().count()
    )
    assert_matches_reference(
        fct_product_sales(spark, source_dir, warehouse.root),
        "fct_product_sales",
        source_dir,
    )


def test_initial_load_materializes_each_table_once(spark, tmp_path, monkeypatch):
    def spy_materialize(load, df, original=Load.materialize):
        materialized_names.append(load.table.name)
        return original(load, df)

    materialized_names = []
    source_dir = build_ten_order_exports().write(tmp_path)
    monkeypatch.setattr(Load, "materialize", spy_materialize)
    assert_matches_reference(
        fct_product_sales(spark, source_dir), "fct_product_sales", source_dir
    )
    loaded_tables = (*tables.STAR_TABLES, tables.DELIVERY_LINKS)
    assert sorted(materialized_names) == sorted(table.name for table in loaded_tables)
