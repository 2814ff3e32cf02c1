"""Incremental loads from the sources into staging.

Each source has its own table, cursor and commits, so a failing source does not block the others.
In addition to the current state, document and page loads retain every version and page they read,
because the detail layer also needs superseded records.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    greatest,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    zeroifnull,
)

from tiffin.concurrency import run_concurrently
from tiffin.functions.canonical_json import canonical_json, needs_python_fallback
from tiffin.functions.times import parse_http_date, timestamp_literal
from tiffin.operators.joins import broadcast_rows, split_by_keys
from tiffin.operators.json_rows import parse_json
from tiffin.operators.merge import union_all
from tiffin.operators.rules import Rule, with_rejection_reason
from tiffin.plans.staging.envelopes import to_envelopes
from tiffin.plans.staging.tables import STAGING_TABLES
from tiffin.sources.batches import get_first_batch
from tiffin.sources.records import repartition_small_input
from tiffin.sources.schemas import (
    ALL_SOURCES,
    DOCUMENT_SOURCES,
    HISTORY_START,
    RELATIONAL_SOURCES,
    Source,
)
from tiffin.storage.load import Load
from tiffin.storage.snapshot import Cursor, Snapshot
from tiffin.storage.warehouse import Warehouse

_PAGE_RULES = (
    Rule("response IS NOT NULL", "no response body"),
    Rule("body IS NOT NULL", "response is malformed"),
    Rule("item_count IS NOT NULL", "response is not an array"),
)
_PAGE_FIELDS = ("request_id", "request_date", "item_count", "response")


class Extractor(Protocol):
    """Interface for reading source rows, either from a folder of exports or from live systems."""

    def extract(self, source: Source, cursor: Cursor) -> DataFrame:
        """Return rows in the source's schema, including at least all rows after the cursor."""


@dataclass(frozen=True)
class DataFrameExtractor:
    """Extractor that wraps an existing DataFrame for a single source."""

    rows: DataFrame

    def extract(self, source: Source, cursor: Cursor) -> DataFrame:
        """Return the wrapped DataFrame unchanged. The load applies the cursor filter."""
        return self.rows


def load_staging(
    warehouse: Warehouse,
    extractor: Extractor,
    sources: Iterable[Source] = ALL_SOURCES,
    limit: int | None = None,
) -> dict[str, Snapshot]:
    """Stage new records from the given sources (all by default) concurrently."""
    loads = {
        source.name: partial(stage, warehouse, extractor, source, limit)
        for source in sources
    }
    return run_concurrently(warehouse.spark, loads)


def stage(
    warehouse: Warehouse, extractor: Extractor, source: Source, limit: int | None = None
) -> Snapshot:
    """Stage new records from one source, skipping the commit if there are none.

    ``limit`` caps the batch at that many of the earliest new rows, versions or whole pages. The
    next run resumes after them.
    """
    if source in RELATIONAL_SOURCES:
        stage_fn = _stage_rows
    else:
        stage_fn = _stage_documents if source in DOCUMENT_SOURCES else _stage_pages
    with warehouse.load(STAGING_TABLES[source]) as load:
        cursor = get_saved_cursor(load.stored, source)
        new_rows = extractor.extract(source, cursor).where(
            _is_after_cursor(cursor, source)
        )
        if limit is not None:
            new_rows = get_first_batch(new_rows, source.arrival, limit)
        next_cursor = stage_fn(load, new_rows, cursor)
        return load.stored if next_cursor == cursor else load.commit(next_cursor)


def get_saved_cursor(stored: Snapshot, source: Source) -> Cursor:
    """Return a staging table's cursor, using defaults for any values not yet saved."""
    if source in RELATIONAL_SOURCES:
        defaults = {"last_loaded_id": -1}
    elif source in DOCUMENT_SOURCES:
        defaults = {"last_loaded_ts": HISTORY_START, "last_seq": -1}
    else:
        defaults = {"last_loaded_offset": 0, "last_page_id": -1}
    return {**defaults, **stored.cursor}


def replicate(load: Load, rows: DataFrame) -> int | None:
    """Upsert relational rows into their staging table, quarantining those that fail validation.

    Returns the maximum id written, including quarantined rows.
    """
    return load.upsert(
        with_rejection_reason(rows, load.table.rules), last_id=F.max("id")
    )["last_id"]


def deduplicate_pages(pages: DataFrame, needs_fallback: bool = True) -> DataFrame:
    """Deduplicate pages by canonical JSON body, keeping the headers of the latest request."""
    return _one_per_body(
        _canonicalize_pages(repartition_small_input(pages), needs_fallback)
    )


def _deduplicate_pages_by_hash(
    load: Load, pages: DataFrame, needs_fallback: bool
) -> DataFrame:
    """Like :func:`deduplicate_pages`, but hash bodies first so only duplicates are shuffled."""
    repartitioned = repartition_small_input(pages)
    copies_expr = "count(*) OVER (PARTITION BY body_hash) AS copies"
    hashes = _canonicalize_pages(repartitioned, needs_fallback).selectExpr(
        "id", "xxhash64(response) AS body_hash"
    )
    duplicate_ids = hashes.selectExpr("id", copies_expr).where("copies > 1")
    duplicate_ids, metrics = load.measure(duplicate_ids, count=count("*"))
    if metrics["count"] >= broadcast_rows(pages.sparkSession):
        return deduplicate_pages(pages, needs_fallback)
    duplicates, unique = split_by_keys(repartitioned, duplicate_ids, ["id"])
    duplicates = _canonicalize_pages(duplicates, needs_fallback)
    unique = _canonicalize_pages(unique, needs_fallback)
    page_id_exprs = ("id AS first_page_id", "id AS last_page_id")
    return union_all(
        [
            _one_per_body(duplicates),
            unique.selectExpr("body_digest", *page_id_exprs, *_PAGE_FIELDS),
        ]
    )


def _canonicalize_pages(pages: DataFrame, needs_fallback: bool) -> DataFrame:
    parsed = parse_json(pages, "response", "variant", into="body")
    canonical_pages = parsed.withColumns(
        {
            "response": canonical_json("response", "body", needs_fallback),
            "request_date": parse_http_date("request_date"),
        }
    )
    return canonical_pages.withColumn("body_digest", sha2("response", 256))


def _one_per_body(canonical_pages: DataFrame) -> DataFrame:
    return (
        canonical_pages.groupBy("body_digest")
        .agg(
            F.min("id").alias("first_page_id"),
            F.max("id").alias("last_page_id"),
            max_by(struct(*_PAGE_FIELDS), "id").alias("last"),
        )
        .select("body_digest", "first_page_id", "last_page_id", "last.*")
    )


def _is_after_cursor(cursor: Cursor, source: Source) -> Column:
    if source in RELATIONAL_SOURCES:
        return col("id") > cursor["last_loaded_id"]
    if source in DOCUMENT_SOURCES:
        # A timestamp watermark would miss tied or late-arriving versions. Filtering on the arrival
        # sequence number avoids this and lets Spark skip files.
        is_after_history_start = col("update_ts") > timestamp_literal(HISTORY_START)
        return (col("seq") > cursor["last_seq"]) & is_after_history_start
    # The live feed resumes from the offset. In a page log, the page id marks the same position.
    return col("id") > cursor["last_page_id"]


def _stage_rows(load: Load, rows: DataFrame, cursor: Cursor) -> Cursor:
    return _advance_cursor(cursor, last_loaded_id=replicate(load, rows))


def _stage_documents(load: Load, documents: DataFrame, cursor: Cursor) -> Cursor:
    saved_ts = timestamp_literal(cursor["last_loaded_ts"])
    envelopes = with_rejection_reason(
        to_envelopes(repartition_small_input(documents, "seq")), load.table.rules
    )
    versions, metrics = load.keep_input(
        envelopes.withColumn("serial", monotonically_increasing_id()),
        count=count("*"),
        last_ts=greatest(F.max("update_ts"), saved_ts).cast("string"),
        last_seq=F.max("seq"),
        all_tie=every(col("update_ts") == saved_ts),
    )
    if metrics["last_seq"] is None or (
        metrics["all_tie"] and _are_already_staged(versions, load.stored)
    ):
        return cursor
    load.upsert_kept(versions, metrics["count"])
    return {
        **_advance_cursor(cursor, last_seq=metrics["last_seq"]),
        "last_loaded_ts": metrics["last_ts"],
    }


def _are_already_staged(versions: DataFrame, stored: Snapshot) -> bool:
    """Check if all versions are already stored, e.g. after rereading a live source's watermark."""
    compare_columns = ["object_id", "update_ts", "object_value"]
    stored_matches = stored.rows().join(versions, "object_id", "left_semi")
    return versions.join(stored_matches, compare_columns, "left_anti").isEmpty()


def _stage_pages(load: Load, pages: DataFrame, cursor: Cursor) -> Cursor:
    parsed = parse_json(
        repartition_small_input(pages), "response", "variant", into="body"
    ).selectExpr(
        "*", "array_size(try_variant_get(body, '$', 'array<struct<>>')) AS item_count"
    )
    responses, metrics = load.keep_input(
        with_rejection_reason(parsed, _PAGE_RULES).drop("body"),
        last_id=F.max("id"),
        items=zeroifnull(F.sum("item_count")),
        unusual=count_if(needs_python_fallback("response")),
    )
    if metrics["last_id"] is None:
        return cursor
    rejected = responses.where("reason IS NOT NULL").selectExpr(
        "id AS last_page_id", "request_id", "response", "reason"
    )
    accepted = _deduplicate_pages_by_hash(
        load, responses.where("item_count > 0"), metrics["unusual"] > 0
    )
    load.upsert(union_all([accepted, rejected]))
    offset = cursor["last_loaded_offset"] + metrics["items"]
    return _advance_cursor(
        cursor, last_page_id=metrics["last_id"], last_loaded_offset=offset
    )


def _advance_cursor(cursor: Cursor, **watermarks: int | None) -> Cursor:
    """Advance the cursor to a batch's high watermarks, ignoring ``None`` from an empty batch."""
    updates = {
        name: max(value, cursor[name])
        for name, value in watermarks.items()
        if value is not None
    }
    return {**cursor, **updates}
