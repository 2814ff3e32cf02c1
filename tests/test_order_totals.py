"""Tests for refreshing order totals when the dimensions are too large to broadcast."""

from __future__ import annotations

from tests.support.example import build_ten_order_exports
from tests.support.exports import make_payment_line
from tests.support.frames import collect_sorted_tuples
from tiffin.operators import joins
from tiffin.plans.detail import tables
from tiffin.plans.detail.inputs import SourceInput
from tiffin.plans.detail.loads import load_detail, load_tables
from tiffin.plans.detail.order_totals import refresh_order_totals
from tiffin.plans.detail.views import DerivedDetailView
from tiffin.sources.folder import SourceFolder
from tiffin.storage import snapshot


def test_single_changed_order_shuffles_one_row_per_dimension(
    spark, warehouse, tmp_path, monkeypatch
):
    def spy_lookup(df, dimension, on, how):
        shuffled_counts.append(dimension.count())
        return joins.lookup(df, dimension, on, how)

    shuffled_counts = []
    exports = build_ten_order_exports()
    monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", 16)
    load_detail(warehouse, SourceInput(SourceFolder(spark, exports.write(tmp_path))))
    for order_keys in (["o2"], ["o1", "o2", "o3", "o4", "o5", "o6"]):
        for order_key in order_keys:
            exports.payment(order_key, make_payment_line("p1", 77 * len(order_keys)))
        source_dir = exports.write(tmp_path)
        load_tables(
            warehouse, SourceInput(SourceFolder(spark, source_dir)), tables.STAR_TABLES
        )
        with monkeypatch.context() as patch:
            patch.setattr(snapshot, "lookup", spy_lookup)
            totals = refresh_order_totals(warehouse)
        expected_df = DerivedDetailView.of_folder(spark, source_dir).order_totals
        columns = totals.table.columns
        assert collect_sorted_tuples(totals.rows(), *columns) == collect_sorted_tuples(
            expected_df, *columns
        )
    assert shuffled_counts[:3] == [1, 1, 1]
