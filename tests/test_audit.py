"""Tests for control totals, using synthetic data with deliberately dangling foreign keys."""

from __future__ import annotations

from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.plans.detail.audit import compute_control_totals
from tiffin.storage.table import Table

STOPS = Table("test", "stops", {"stop": "bigint"}, key=("stop",))
TRIPS = Table(
    "test",
    "trips",
    {"trip": "int", "start": "bigint", "finish": "bigint"},
    key=("trip",),
    nullable=("finish",),
    references={"start": STOPS, "finish": STOPS},
)


def test_control_totals_join_only_when_dangling_foreign_keys_exist(
    spark, warehouse, capsys
):
    ddl = "trip int, start bigint, finish bigint"
    count_columns = ("row_count", "distinct_ids")
    warehouse.upsert(STOPS, spark.range(100).toDF("stop"))
    warehouse.upsert(TRIPS, make_df(ddl, [(n, n, None) for n in range(1, 101)]))
    totals_df = compute_control_totals(warehouse, [TRIPS])
    totals_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert collect_sorted_tuples(totals_df, *count_columns, "dangling_rows") == [
        (100, 100, 0)
    ]

    warehouse.upsert(
        TRIPS, make_df(ddl, [(101, 101, 0), (102, 1, 101), (103, 101, 1), (104, 1, 2)])
    )
    assert collect_sorted_tuples(
        compute_control_totals(warehouse, [TRIPS]), *count_columns, "dangling_rows"
    ) == [(104, 104, 3)]
