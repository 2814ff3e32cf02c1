"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import shlex

import pytest

from tests.support.example import build_ten_order_exports
from tests.support.frames import collect_sorted_tuples
from tiffin import cli


@pytest.fixture
def tiffin(spark, capsys):
    def run_command(command: str) -> str:
        cli.run(spark, cli.build_parser().parse_args(shlex.split(command)))
        return capsys.readouterr().out

    return run_command


def test_load_inspect_and_pay_workflow(spark, tiffin, tmp_path):
    sources_arg = f"--sources {build_ten_order_exports().write(tmp_path)}"
    warehouse_arg = f"--warehouse {tmp_path}/w"
    tiffin(f"stage {warehouse_arg} {sources_arg} --only bonus_outbox --limit 3")
    assert 'stg_bonus_events: load 1 {"last_loaded_id": 2}' in tiffin(
        f"status {warehouse_arg}"
    )

    tiffin(f"load {warehouse_arg} {sources_arg} --job stage-orders")
    tiffin(f"load {warehouse_arg} {sources_arg} --as-of 2023-08-31")
    assert "unknown delivery" in tiffin(f"status {warehouse_arg}")
    assert "390.08" in tiffin(f"show courier_ledger {warehouse_arg}")
    assert "445.00" in tiffin(
        f"sql {warehouse_arg} 'TABLE cdm.dm_courier_ledger_per_order'"
    )
    tiffin(f"release {warehouse_arg}")
    assert "-54.92" in tiffin(f"report ledger_variance {warehouse_arg}")
    assert "o7" in tiffin(f"show fct_product_sales {warehouse_arg} --rows waiting")
    # The outbox was loaded twice, but both loads were appends, so nothing is obsolete.
    assert tiffin(f"obsolete {warehouse_arg} --keep 1") == ""

    tiffin(f"pay {warehouse_arg} --pay-day 2023-08-10 --output {tmp_path}/paid")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/paid"), "courier_id", "paid_sum"
    ) == [("c1", 445)]

    tiffin(f"reset stg_users {warehouse_arg}")
    assert "stg_users: load 2 {}" in tiffin(f"status {warehouse_arg}")


def test_query_and_stream_commands(tiffin, tmp_path):
    exports = build_ten_order_exports()
    assert "u9" in tiffin(
        f"query check_foreign_keys --sources {exports.write(tmp_path)}"
    )
    exports.land(tmp_path / "landing")
    tiffin(
        f"stream current-orders --warehouse {tmp_path}/w --landing {tmp_path}/landing"
    )
    assert "CANCELLED" in tiffin(f"show current_orders --warehouse {tmp_path}/w")
