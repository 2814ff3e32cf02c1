"""Entry points for data quality checks that run on a directory of source exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.quality import arrivals, constraints, payloads
from tiffin.sources.folder import SourceFolder
from tiffin.sources.schemas import BONUS_OUTBOX, DELIVERY_PAGES, ORDER_DOCS


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """List missing source values that would violate a not-null constraint."""
    return constraints.find_missing_values(SourceFolder(spark, source_dir))


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """List source values that violate a range constraint."""
    return constraints.find_out_of_range_values(SourceFolder(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate natural keys that the warehouse expects to be unique."""
    return constraints.find_duplicate_natural_keys(SourceFolder(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dangling foreign key references between the source systems."""
    return constraints.find_dangling_references(SourceFolder(spark, source_dir))


def conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast the delivery feed's loosely typed fields and report those that fail to cast."""
    return payloads.parse_typed_delivery_items(
        SourceFolder(spark, source_dir).read(DELIVERY_PAGES)
    )


def column_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default missing payment line counts and amounts to 0, preserving explicit nulls."""
    return payloads.parse_lines_with_defaults(
        SourceFolder(spark, source_dir).read(BONUS_OUTBOX)
    )


def payload_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the keys and types of event payloads, with first and last seen timestamps."""
    return payloads.profile_payload_paths(
        SourceFolder(spark, source_dir).read(BONUS_OUTBOX)
    )


def canonicalize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonicalize event payloads and identify duplicates."""
    return payloads.find_duplicate_payloads(
        SourceFolder(spark, source_dir).read(BONUS_OUTBOX)
    )


def cursor_missed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the order versions that a cursor based only on update time would skip."""
    return arrivals.find_versions_behind_cursor(
        SourceFolder(spark, source_dir).read(ORDER_DOCS)
    )


def feed_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure delivery feed lag and count deliveries that arrive too late for their payout date."""
    return arrivals.compute_feed_lag(
        SourceFolder(spark, source_dir).read(DELIVERY_PAGES)
    )


def feed_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count responses, failures and items per feed and request date."""
    return arrivals.count_responses_by_day(SourceFolder(spark, source_dir))
