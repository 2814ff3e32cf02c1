"""The six jobs that keep a warehouse up to date.

Jobs share state only through committed tables, so they can be scheduled independently, at any time
and in any order. Each job loads the input data that was committed when it started.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from tiffin.concurrency import run_concurrently
from tiffin.plans.detail.inputs import StagedInput
from tiffin.plans.detail.loads import load_detail
from tiffin.plans.marts.loads import advance_settlement_report, restate_both_ledgers
from tiffin.plans.staging.loads import Extractor, load_staging
from tiffin.sources.schemas import DOCUMENT_SOURCES, PAGE_SOURCES, RELATIONAL_SOURCES
from tiffin.storage.warehouse import Warehouse

JOBS_BY_LAYER = (
    ("stage-loyalty", "stage-orders", "stage-deliveries"),
    ("detail",),
    ("courier-ledger", "settlement-report"),
)
JOB_NAMES = tuple(name for layer in JOBS_BY_LAYER for name in layer)


def build_warehouse_jobs(
    warehouse: Warehouse, extractor: Extractor, as_of: date
) -> dict[str, Callable[[], object]]:
    """Return a mapping of job names to zero-argument callables."""
    return {
        "stage-loyalty": partial(
            load_staging, warehouse, extractor, RELATIONAL_SOURCES
        ),
        "stage-orders": partial(load_staging, warehouse, extractor, DOCUMENT_SOURCES),
        "stage-deliveries": partial(load_staging, warehouse, extractor, PAGE_SOURCES),
        "detail": partial(
            load_detail, warehouse, StagedInput(warehouse), check_keys=True
        ),
        "courier-ledger": partial(restate_both_ledgers, warehouse),
        "settlement-report": partial(advance_settlement_report, warehouse, as_of),
    }


def load_warehouse(warehouse: Warehouse, extractor: Extractor, as_of: date) -> None:
    """Run all jobs layer by layer, so new source rows reach the marts in a single run."""
    jobs = build_warehouse_jobs(warehouse, extractor, as_of)
    for layer in JOBS_BY_LAYER:
        run_concurrently(warehouse.spark, {name: jobs[name] for name in layer})
