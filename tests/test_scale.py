"""Test properties that only matter at scale by inspecting plans and injecting task failures."""

from __future__ import annotations

import re

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.support.environment import configured
from tests.support.example import build_ten_order_exports
from tests.support.frames import make_df, collect_sorted_tuples
from tiffin.operators.joins import lookup
from tiffin.operators.merge import latest
from tiffin.plans.detail.queries import fct_product_sales
from tiffin.plans.detail.views import DerivedDetailView
from tiffin.plans.marts.ledger import earnings_by_line
from tiffin.storage.table import Table

NUMBERS = Table("test", "numbers", {"number": "bigint", "seq": "int"}, key=("number",))


def get_executed_plan(df: DataFrame, capsys) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.collect()
        df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_ledger_scans_each_json_source_once_and_stays_parallel(
    spark, messy_dir, as_on_a_cluster, capsys
):
    detail = DerivedDetailView.of_folder(spark, messy_dir)
    plan = get_executed_plan(earnings_by_line(detail.order_totals), capsys)
    scans = re.findall(r"FileScan.*/(\w+)\.parquet", plan)
    assert [scans.count(name) for name in ("bonus_outbox", "delivery_pages")] == [1, 1]
    assert "EqualTo(event_type,bonus_transaction)" in plan
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BroadcastExchange|EvalPython", plan
    )


def test_latest_partially_deduplicates_before_shuffle(capsys):
    versions_df = make_df("key int, seq int", [(1, 1), (1, 2)])
    plan = get_executed_plan(latest(versions_df, ["key"], ["seq"]), capsys)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_skew_join_applies_between_aggregations_on_join_key(
    spark, as_on_a_cluster, capsys
):
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "id"
    )
    totals_df = (
        lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .sum("id", "count")
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, low_skew_thresholds):
        assert "skew=true" in get_executed_plan(totals_df, capsys)


def test_task_retries_do_not_affect_rows_ids_or_counts(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost task made up for the test")

    df = spark.range(0, 60_000, 1, 4).selectExpr("id AS number", "0 AS seq")
    snapshot = warehouse.upsert(
        NUMBERS, df.mapInArrow(fail_on_first_attempt, df.schema)
    )
    assert snapshot.marker.last_id == 60_000
    assert collect_sorted_tuples(snapshot.rows(), "count(*)", "count(DISTINCT id)") == [
        (60_000, 60_000)
    ]


def test_sales_join_small_dimensions_without_shuffle(spark, tmp_path, capsys):
    sales_df = fct_product_sales(spark, build_ten_order_exports().write(tmp_path))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Exchange hashpartitioning" not in get_executed_plan(sales_df, capsys)
