"""Command-line interface. See ``python -m tiffin --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.catalog import QUERIES, REPORTS, STREAMS, TABLES
from tiffin.plans import health, jobs
from tiffin.plans.detail.migration import add_delivery_keys
from tiffin.plans.detail.release import release_quarantine
from tiffin.plans.detail.views import StoredDetailView
from tiffin.plans.marts.loads import restate_both_ledgers
from tiffin.plans.marts.payouts import (
    compute_adjustments,
    compute_earnings_due,
    write_payout_list,
)
from tiffin.plans.named_tables import NAMED_TABLES
from tiffin.plans.staging.loads import Extractor, load_staging
from tiffin.session import build_session
from tiffin.sources.folder import SourceFolder
from tiffin.sources.live import LiveSources
from tiffin.sources.schemas import ALL_SOURCES
from tiffin.storage.scratch import clear_scratch
from tiffin.storage.sql_names import ViewCatalog
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.runner import LandingZone

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_SOURCES = {source.name: source for source in ALL_SOURCES}
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own SparkSession."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args)
    finally:
        clear_scratch(spark)
        spark.stop()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and write or print the resulting DataFrame, if any."""
    result_df = args.command(spark, args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        "tiffin", description="A food-delivery warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse_parser, source_parser, output_parser, table_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sources", help="a folder of source exports")
    source_group.add_argument(
        "--connections", help="a TOML file that describes the live systems"
    )
    output_parser.add_argument(
        "--output", help="write all rows to this new folder, as Parquet"
    )
    table_parser.add_argument(
        "table", choices=TABLES, metavar="TABLE", help="one of: %(choices)s"
    )

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> Callable[..., object]:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_arg = add_command("load", _load, warehouse_parser, source_parser)
    add_arg("--job", choices=jobs.JOB_NAMES, help="run only this job")
    add_arg(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )

    add_arg = add_command("stage", _stage, warehouse_parser, source_parser)
    add_arg(
        "--only", nargs="+", choices=_SOURCES, default=list(_SOURCES), metavar="SOURCE"
    )
    add_arg("--limit", type=int, help="take at most this many new rows of each source")

    add_arg = add_command("stream", _stream, warehouse_parser)
    add_arg("name", choices=STREAMS, metavar="STREAM", help="one of: %(choices)s")
    add_arg("--landing", required=True, help="the folder in which source files arrive")
    add_arg(
        "--every", help='keep running, with a batch every "15 minutes", for example'
    )

    add_arg = add_command("pay", _pay, warehouse_parser, output_parser)
    add_arg(
        "--pay-day",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )

    add_arg = add_command("report", _report, warehouse_parser, output_parser)
    add_arg("name", choices=REPORTS, metavar="REPORT", help="one of: %(choices)s")

    add_arg = add_command("sql", _sql, warehouse_parser, output_parser)
    add_arg(
        "statement", nargs="?", help="for example: SELECT * FROM cdm.dm_courier_ledger"
    )
    add_arg(
        "--prefix",
        help="put before the names of the layers; default: the last one used",
    )

    add_arg = add_command("query", _query, output_parser)
    add_arg("name", choices=QUERIES, metavar="QUERY", help="one of: %(choices)s")
    add_arg("--sources", required=True, help="a folder of source exports")

    add_arg = add_command("show", _show, table_parser, warehouse_parser, output_parser)
    add_arg("--rows", choices=("stored", "rejected", "waiting"), default="stored")

    add_arg = add_command("obsolete", _obsolete, warehouse_parser)
    add_arg("--keep", type=int, default=96, help="loads of each table to keep readable")

    add_command("status", _status, warehouse_parser, output_parser)
    add_command("reset", _reset, table_parser, warehouse_parser)
    add_command("release", _release, warehouse_parser)
    add_command("migrate", _migrate, warehouse_parser)
    return parser


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new source rows into staging, the detail layer and the marts."""
    warehouse = Warehouse.open(spark, args.warehouse)
    extractor = _create_extractor(spark, args)
    if args.job:
        jobs.build_warehouse_jobs(warehouse, extractor, args.as_of)[args.job]()
    else:
        jobs.load_warehouse(warehouse, extractor, args.as_of)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage selected sources, or process a backlog in bounded batches."""
    warehouse = Warehouse.open(spark, args.warehouse)
    extractor = _create_extractor(spark, args)
    load_staging(
        warehouse, extractor, [_SOURCES[name] for name in args.only], args.limit
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query, resuming from its checkpoint."""
    warehouse = Warehouse.open(spark, args.warehouse)
    landing = LandingZone(spark, args.landing)
    STREAMS[args.name](warehouse, landing, args.every).awaitTermination()


def _pay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the previous month's courier payouts idempotently and report later adjustments."""
    warehouse = Warehouse.open(spark, args.warehouse)
    detail = StoredDetailView(warehouse)
    paid_df = write_payout_list(warehouse, detail, args.pay_day)
    return compute_adjustments(paid_df, compute_earnings_due(detail, args.pay_day))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Publish the tables as stg.*, dds.* and cdm.*, and run a SQL statement on them."""
    warehouse = Warehouse.open(spark, args.warehouse)
    prefix = (
        ViewCatalog(spark, warehouse.root).prefix
        if args.prefix is None
        else args.prefix
    )
    warehouse.publish_names(NAMED_TABLES, prefix or "")
    return spark.sql(args.statement) if args.statement else None


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair decimal commas and missing amounts in quarantined rows, and restate both ledgers."""
    warehouse = Warehouse.open(spark, args.warehouse)
    release_quarantine(warehouse)
    restate_both_ledgers(warehouse)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on all data loaded into the warehouse."""
    return REPORTS[args.name](StoredDetailView(Warehouse.open(spark, args.warehouse)))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a load, audit, report or model directly on source exports."""
    return QUERIES[args.name](spark, args.sources)


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Show a table's stored, rejected (quarantined) or waiting rows."""
    snapshot = Warehouse.open(spark, args.warehouse).read(TABLES[args.table])
    readers = {
        "stored": snapshot.rows,
        "rejected": snapshot.rejected,
        "waiting": snapshot.waiting,
    }
    return readers[args.rows]()


def _status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print each table's cursor, and count rejected and waiting rows by reason."""
    warehouse = Warehouse.open(spark, args.warehouse)
    print(*health.format_load_progress(warehouse, TABLES.values()), sep="\n")
    return health.count_unloaded_records(warehouse, TABLES.values()).orderBy(
        "table_name", "state"
    )


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders referenced only by old loads. Nothing is deleted."""
    warehouse = Warehouse.open(spark, args.warehouse)
    for folder in warehouse.obsolete_folders(TABLES.values(), args.keep):
        print(folder)


def _reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reset a table's cursor so that the next load reprocesses all input."""
    Warehouse.open(spark, args.warehouse).reset_cursor(TABLES[args.table])


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill delivery and courier keys in a sales fact table that predates the delivery feed."""
    add_delivery_keys(Warehouse.open(spark, args.warehouse))


def _create_extractor(spark: SparkSession, args: argparse.Namespace) -> Extractor:
    if args.sources:
        return SourceFolder(spark, args.sources)
    return LiveSources.from_file(spark, args.connections)
