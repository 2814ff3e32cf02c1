"""Runs of the whole warehouse, from a folder of source exports to the marts.

Without a ``warehouse_dir`` they work in a new warehouse in scratch space.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tiffin.concurrency import run_concurrently
from tiffin.defaults import CLOSING_DAY, MONTH_START, RUN_DAYS
from tiffin.operators.merge import union_all
from tiffin.plans.detail.inputs import SourceInput
from tiffin.plans.detail.loads import load_detail
from tiffin.plans.detail.release import (
    DEFAULT_CORRECTION,
    Correction,
    release_quarantine,
)
from tiffin.plans.jobs import JOBS_BY_LAYER, load_warehouse, build_warehouse_jobs
from tiffin.plans.marts.loads import restate_ledger, compare_ledger_pay
from tiffin.plans.marts.payouts import amounts_owed
from tiffin.plans.marts.tables import COURIER_LEDGER, COURIER_LEDGER_PER_ORDER
from tiffin.plans.named_tables import NAMED_TABLES, compute_published_totals
from tiffin.sources.folder import SourceFolder
from tiffin.storage.warehouse import Warehouse


def warehouse_full_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = CLOSING_DAY,
) -> DataFrame:
    """Load all sources through staging and the detail layer, and return both stored marts."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    load_warehouse(warehouse, SourceFolder(spark, source_dir), as_of)
    return amounts_owed(warehouse)


def scheduled_warehouse_run(
    spark: SparkSession, source_dir: str, run_days: Sequence[date] = RUN_DAYS
) -> DataFrame:
    """Replay the recurring load on some days, and list all three marts after each ``run_no``.

    Each run sees what had arrived when its day began, and the last one sees everything.
    """
    sources = SourceFolder(spark, source_dir)
    warehouse = Warehouse.open(spark)
    states = []
    for run_no, day in enumerate(run_days, start=1):
        arrived = sources if run_no == len(run_days) else sources.arrived_before(day)
        load_warehouse(warehouse, arrived, as_of=day)
        owed = amounts_owed(warehouse, (COURIER_LEDGER, COURIER_LEDGER_PER_ORDER))
        states.append(owed.selectExpr(f"{run_no} AS run_no", "*"))
    return union_all(states)


def overlapping_layer_runs(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = CLOSING_DAY,
    first_day: date = MONTH_START,
) -> DataFrame:
    """Start all six jobs at once, again and again, while input arrives; return both marts.

    The first turn sees what had arrived by ``first_day``. The rest is staged while the detail job
    loads that, and is in turn loaded while the marts read the first part. Each job sees only what
    the others have committed, and in the end the marts are those of one ordered run.
    """
    sources = SourceFolder(spark, source_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    for arrived in (sources.arrived_before(first_day), *[sources] * len(JOBS_BY_LAYER)):
        run_concurrently(spark, build_warehouse_jobs(warehouse, arrived, as_of))
    return amounts_owed(warehouse)


def sql_named_tables(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = CLOSING_DAY,
    prefix: str | None = None,
) -> DataFrame:
    """Load a warehouse, publish its tables by name, and take control totals through those names.

    Without a ``prefix`` the layers get a random one, so that no names in use are taken over.
    """
    prefix = f"trial_{uuid4().hex[:8]}_" if prefix is None else prefix
    warehouse = Warehouse.open(spark, warehouse_dir)
    load_warehouse(warehouse, SourceFolder(spark, source_dir), as_of)
    warehouse.publish_names(NAMED_TABLES, prefix)
    return compute_published_totals(spark, prefix)


def quarantine_release(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    correction: Correction = DEFAULT_CORRECTION,
) -> DataFrame:
    """Load the detail layer, release what a correction mends, and show how pay is restated."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    load_detail(warehouse, SourceInput(SourceFolder(spark, source_dir)))
    before = restate_ledger(warehouse, COURIER_LEDGER_PER_ORDER)
    release_quarantine(warehouse, correction)
    return compare_ledger_pay(
        before, restate_ledger(warehouse, COURIER_LEDGER_PER_ORDER)
    )
