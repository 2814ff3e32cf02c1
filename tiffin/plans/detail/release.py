"""Repair quarantined deliveries and payment lines, and reprocess them into the warehouse.

The quarantine stores each record's raw values, so the sources are not read again. A released
record keeps its original position, so it never overwrites a newer one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    count_if,
    isnull,
    lit,
    map_concat,
    map_from_arrays,
    map_keys,
    parse_json,
    to_variant_object,
    transform,
    transform_values,
    translate,
    when,
)

from tiffin.functions.json_values import Reader, read_money
from tiffin.operators.json_rows import json_object_schema, extract_typed_fields
from tiffin.operators.merge import union_all
from tiffin.operators.rules import Rule
from tiffin.plans.detail import candidates, tables
from tiffin.plans.detail.inputs import EmptyInput
from tiffin.plans.detail.loads import DETAIL_LOADS, load_detail
from tiffin.sources.records import DELIVERY_FIELDS, PAYMENT_LINE_FIELDS
from tiffin.storage.scratch import materialize_and_measure
from tiffin.storage.snapshot import REJECTED
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

# Takes a record's JSON object as a ``map<string, variant>`` and returns the corrected map.
Repair = Callable[[Column], Column]

_MONEY_KEYS = [
    key
    for key, reader in {**DELIVERY_FIELDS, **PAYMENT_LINE_FIELDS}.items()
    if reader is read_money
]


@dataclass(frozen=True)
class Correction:
    """The repairs to apply, in order, to each type of quarantined record."""

    deliveries: tuple[Repair, ...] = ()
    payment_lines: tuple[Repair, ...] = ()


def decimal_commas(record: Column) -> Column:
    """Replace the decimal comma in amounts like ``"12,50"`` with a decimal point."""

    def normalize_amount(key: Column, value: Column) -> Column:
        text = value.cast("string")
        has_comma = key.isin(_MONEY_KEYS) & text.rlike(r"\A[0-9]+,[0-9]{2}\z")
        return when(has_comma, translate(text, ",", ".").cast("variant")).otherwise(
            value
        )

    return transform_values(record, normalize_amount)


def zero_if_absent(record: Column) -> Column:
    """Default a payment line's missing counts and amounts to 0. Explicit nulls are preserved."""
    measure_keys = lit([key for key in PAYMENT_LINE_FIELDS if key != "product_id"])
    missing_keys = array_except(measure_keys, map_keys(record))
    zeros = transform(missing_keys, lambda _: lit(0).cast("variant"))
    return map_concat(record, map_from_arrays(missing_keys, zeros))


DEFAULT_CORRECTION = Correction((decimal_commas,), (zero_if_absent, decimal_commas))


def release_quarantine(
    warehouse: Warehouse, correction: Correction = DEFAULT_CORRECTION
) -> None:
    """Load the records that the correction makes valid, and any pending rows that depend on them.

    Records that are still invalid stay quarantined, unmodified. A record leaves the quarantine in
    the same commit that stores it or marks it pending, so a release is idempotent and can be
    resumed by rerunning it.
    """
    deliveries = tables.DM_DELIVERIES
    sales = tables.FCT_PRODUCT_SALES
    _release_table(
        warehouse, deliveries, DELIVERY_FIELDS, deliveries.rules, correction.deliveries
    )
    _release_table(
        warehouse,
        sales,
        PAYMENT_LINE_FIELDS,
        candidates.LINE_RULES,
        correction.payment_lines,
    )
    load_detail(warehouse, EmptyInput(), check_keys=True)


def _release_table(
    warehouse: Warehouse,
    table: Table,
    fields: Mapping[str, Reader],
    rules: tuple[Rule, ...],
    repairs: tuple[Repair, ...],
) -> None:
    (detail_load,) = (spec for spec in DETAIL_LOADS if spec.table is table)
    with warehouse.load(table) as load:
        if (quarantined_df := load.take(REJECTED)) is None:
            return
        with_original_df = quarantined_df.selectExpr("*", "struct(*) AS original")
        revalidated_df, metrics = materialize_and_measure(
            candidates.validate_records(
                _apply_repairs(with_original_df, fields, repairs), rules
            ),
            load.temporary_path(),
            valid=count_if(isnull("reason")),
        )
        if not metrics["valid"]:
            return
        parents = warehouse.read_together(detail_load.parents)
        released_df = detail_load.resolved(
            revalidated_df.where("reason IS NULL").drop("original"), parents
        )
        invalid_df = revalidated_df.where("reason IS NOT NULL").select("original.*")
        load.upsert(union_all([invalid_df, released_df]), key_count=metrics["valid"])
        load.check_keys(parents)
        load.commit()


def _apply_repairs(
    records_df: DataFrame, fields: Mapping[str, Reader], repairs: tuple[Repair, ...]
) -> DataFrame:
    record_map = parse_json("raw_json").cast("map<string, variant>")
    for repair in repairs:
        record_map = repair(record_map)
    raw_col = to_variant_object(record_map).cast(json_object_schema(fields))
    derived_columns = (
        "reason",
        "raw_json",
        *fields,
        *candidates.LINE_COLUMN_NAMES.values(),
    )
    typed_df = extract_typed_fields(
        records_df.withColumn("raw", raw_col).drop(*derived_columns), "raw", fields
    )
    return typed_df.withColumnsRenamed(candidates.LINE_COLUMN_NAMES)
