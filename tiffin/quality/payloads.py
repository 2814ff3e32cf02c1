"""JSON payload quality checks: invalid values, missing keys, schema drift and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, isnull, sha2, unhex, when

from tiffin.functions.canonical_json import canonical_json, needs_python_fallback
from tiffin.functions.json_values import is_missing_or_null, json_type_sql
from tiffin.operators.joins import lookup
from tiffin.operators.json_rows import parse_json
from tiffin.operators.merge import union_all
from tiffin.plans.detail.candidates import LINE_COLUMN_NAMES
from tiffin.sources import records
from tiffin.storage.scratch import materialize, materialize_and_measure


def parse_typed_delivery_items(delivery_pages: DataFrame) -> DataFrame:
    """Cast each delivery item's non-string fields and list failed casts in ``unreadable``."""
    fields = ("delivery_ts", "rate", "sum", "tip_sum")
    failed_casts = (
        when(isnull(field) & ~is_missing_or_null(f"raw.{field}"), field)
        for field in sorted(fields)
    )
    return records.parse_delivery_items(delivery_pages, *fields).select(
        "page_id", "item_no", *fields, concat_ws(",", *failed_casts).alias("unreadable")
    )


def parse_lines_with_defaults(outbox: DataFrame) -> DataFrame:
    """Parse payment lines, defaulting missing counts and amounts to 0. Explicit nulls are kept."""
    fields = [field for field in records.PAYMENT_LINE_FIELDS if field != "product_id"]
    fill_exprs = (
        f"if(raw.{field} IS NULL, 0, {field}) AS {LINE_COLUMN_NAMES.get(field, field)}"
        for field in fields
    )
    defaults_used = " + ".join(f"int(raw.{field} IS NULL)" for field in fields)
    return (
        records.parse_payment_lines(outbox)
        .where("raw IS NOT NULL")
        .selectExpr(
            "event_id",
            "line_no",
            "product_id",
            *fill_exprs,
            f"{defaults_used} AS defaults_used",
        )
    )


def profile_payload_paths(outbox: DataFrame) -> DataFrame:
    """Count events per event type, key path and JSON type, with first and last seen timestamps.

    Covers top-level payload keys and the keys of nested payment lines.
    """

    def typed_paths_sql(json_object: str, prefix: str = "") -> str:
        typed_path = f"concat({json_type_sql('entry.value')}, ':{prefix}', entry.key)"
        return f"coalesce(transform(map_entries({json_object}), entry -> {typed_path}), array())"

    object_schema = "map<string, variant>"
    lines = (
        f"try_variant_get(payload['product_payments'], '$', 'array<{object_schema}>')"
    )
    line_paths = f"flatten(transform({lines}, line -> {typed_paths_sql('line', 'product_payments[].')}))"
    exploded_paths = f"explode(array_union({typed_paths_sql('payload')}, coalesce({line_paths}, array())))"
    return (
        parse_json(
            records.repartition_small_input(outbox),
            "event_value",
            object_schema,
            into="payload",
        )
        .selectExpr("event_type", "event_ts", f"{exploded_paths} AS shown")
        .groupBy("event_type", "shown")
        .agg(
            expr("split(shown, ':', 2)[1] AS path"),
            expr("split(shown, ':', 2)[0] AS json_type"),
            count("*").alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .drop("shown")
    )


def find_duplicate_payloads(outbox: DataFrame) -> DataFrame:
    """Return each event's canonical payload, with that payload's first event id and event count."""
    events = _canonicalize_payloads(outbox)
    # Group by digest rather than the full payload, and join back only the duplicates.
    duplicates = (
        events.groupBy("digest")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return lookup(events, duplicates, "digest", "left").selectExpr(
        "id",
        "digest IS NOT NULL AS is_json",
        "canonical_value",
        "if(digest IS NULL, NULL, coalesce(first_id, id)) AS first_id",
        "if(digest IS NULL, NULL, coalesce(copies, 1)) AS copies",
    )


def _canonicalize_payloads(outbox: DataFrame) -> DataFrame:
    """Compute ``canonical_value`` and ``digest`` per ``id``, using Python only as a fallback."""

    def canonicalize(events: DataFrame, use_python: bool) -> DataFrame:
        parsed = parse_json(events, "event_value", "variant", into="payload")
        is_container = col("event_value").rlike(r"\A\s*[\[{]")
        canonical = when(
            is_container, canonical_json("event_value", "payload", use_python)
        )
        return parsed.withColumn("canonical_value", canonical).select(
            "id",
            "canonical_value",
            unhex(sha2("canonical_value", 256)).alias("digest"),
            when(needs_python_fallback("event_value"), col("event_value")).alias(
                "event_value"
            ),
        )

    events, metrics = materialize_and_measure(
        canonicalize(records.repartition_small_input(outbox), use_python=False),
        unusual=count("event_value"),
    )
    if not metrics["unusual"]:
        return events
    fallback_events = materialize(
        canonicalize(events.where("event_value IS NOT NULL"), use_python=True)
    )
    return union_all([events.where("event_value IS NULL"), fallback_events])
