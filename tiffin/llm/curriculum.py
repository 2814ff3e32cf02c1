"""Mix data sources using weights that change over the course of training.

A source's schedule gives its weight at evenly spaced points from the start of training to the end,
with linear interpolation in between. The total integral sets how many words the source supplies,
and the cumulative integral sets when. Each source's documents are queued in a fixed random order,
once per epoch, and each is positioned where the cumulative demand reaches its middle word.

All steps use built-in expressions. Running totals are computed over range partitions, so neither a
single huge source nor a large number of sources has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tiffin.llm.frames import deduplicate_by_key, split_words
from tiffin.operators.joins import lookup
from tiffin.operators.ordered import (
    dense_position_sql,
    build_ordered_frame,
    collect_task_row_counts,
    with_position,
)
from tiffin.storage.scratch import materialize, materialize_and_measure

# Sorts sources by code point, nulls last. Unlike the raw name, it is also a null-safe join key.
_SOURCE_KEY_SQL = (
    "struct(source IS NULL AS is_missing, string(source) AS name) AS source_key"
)


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for the data mix.

    Attributes:
        budget_share: word budget of the mix, as a fraction of the total words in all documents.
        max_epochs: maximum passes over a source. Any shortfall is redistributed to other sources.
        seed: random seed for the document order within each source.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` round-robin, in code point order with nulls last."""
    sources_df = docs.select("source").distinct().selectExpr("source", _SOURCE_KEY_SQL)
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return with_position(sources_df, ["source_key"], "place").select(
        "source",
        schedule_array[(col("place") % len(schedules)).cast("int")].alias("schedule"),
    )


def plan_mix(
    docs: DataFrame, schedules: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how often and when each document is used in training.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. ``schedules`` has
    one row per ``source``, with a ``schedule`` of at least two non-negative weights.

    Returns each ``doc_id`` with its ``size`` in words, its source's ``source_size`` and ``target``,
    the words ``taken`` from it, its ``source``, and ``positions`` with one entry per use, from 0 at
    the start of training to 1 at the end. Documents are never split, so a source misses its target
    by at most half a document.

    A null source is treated as a regular source, and a source without a schedule is not sampled. A
    null or blank text has size 0 and is never sampled. Rows are deduplicated by id, keeping the
    smallest text hash, and rows with a null id are dropped. Empty input returns no rows.
    """
    doc_stats_df = docs.select(
        "doc_id",
        struct(xxhash64("text"), "source", size(split_words("text")).alias("size")),
    ).toDF("doc_id", "row")
    sizes_df = materialize(
        doc_stats_df.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
        .selectExpr("doc_id", "row.source", "bigint(row.size) AS size")
        .selectExpr("*", _SOURCE_KEY_SQL, f"xxhash64(doc_id, {config.seed}) AS lot")
    )
    ordered_docs = build_ordered_frame(
        sizes_df, by=["lot", "doc_id"], within=["source_key"]
    )
    demand_df = lookup(
        ordered_docs.sum_before(queued_before=col("size")).rows(),
        _compute_source_demand(sizes_df, schedules, config),
        "source_key",
    )
    midpoints = expr(f"""
        filter(transform(sequence(0, {config.max_epochs - 1}),
                         epoch -> epoch * source_size + queued_before + size / 2),
               middle -> size > 0 AND middle < target)
    """)
    positions = transform(
        midpoints, lambda midpoint: _inverse_cumulative_demand(midpoint / col("target"))
    )
    return demand_df.withColumn("positions", positions).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "positions",
    )


def apply_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document with all its columns, once per planned use, range-sorted by position.

    When the result is written, file name order matches curriculum order.
    """
    deduplicated_df = deduplicate_by_key(docs).select(
        "doc_id", struct("*").alias("document")
    )
    usage_df = deduplicated_df.join(
        plan.select("doc_id", explode_outer("positions").alias("at")), "doc_id"
    )
    return usage_df.where("at IS NOT NULL").orderBy("at", "doc_id").select("document.*")


def summarize_document_usage(ordered_df: DataFrame) -> DataFrame:
    """Summarize document usage in row order, as produced by :func:`apply_training_order`.

    Returns each ``doc_id`` in the input with the words ``taken`` from it, including repeats, and
    its ``steps``: the zero-based row indices at which it appears.
    """
    usage_df, metrics = materialize_and_measure(
        ordered_df.select(
            "doc_id",
            size(split_words("text")).alias("size"),
            monotonically_increasing_id().alias("serial"),
        ),
        counts=collect_task_row_counts("serial"),
    )
    rows_per_task = {int(task): int(count) for task, count in metrics["counts"] or ()}
    steps = collect_list(expr(dense_position_sql("serial", rows_per_task)))
    return usage_df.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), sort_array(steps).alias("steps")
    )


def _compute_source_demand(
    sizes_df: DataFrame, schedules: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's size, target, schedule and cumulative integral per schedule point."""
    integral_sql = """
        transform(schedule, (weight, moment) ->
            (aggregate(slice(schedule, 1, moment + 1), 0D, (a, b) -> a + b)
             - (schedule[0] + weight) / 2) / (size(schedule) - 1))
    """
    schedules_df = schedules.selectExpr(
        _SOURCE_KEY_SQL, "CAST(schedule AS array<double>) AS schedule"
    )
    sources_df = materialize(
        sizes_df.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(schedules_df, "source_key", "left")
        .selectExpr(
            "*",
            f"{integral_sql} AS integral",
            f"{config.max_epochs} * source_size AS most",
        )
        .selectExpr("*", "coalesce(element_at(integral, -1), 0) AS weight")
    )
    budget = config.budget_share * (
        sources_df.agg(F.sum("source_size")).first()[0] or 0
    )

    # Water-filling: sources are exhausted in order of supply per unit weight. Redistributing their
    # shortfall raises the words per weight until a source has enough supply; after that it falls.
    ordered_by_supply = build_ordered_frame(
        sources_df.where("weight > 0").withColumn(
            "supply", col("most") / col("weight")
        ),
        by=["supply", "source_key"],
    )
    total_weight = sources_df.agg(F.sum(_to_decimal_weight("weight"))).first()[0]
    prefix_sums_df = ordered_by_supply.sum_before(
        given=col("most"), served=_to_decimal_weight("weight")
    ).rows()
    remaining_weight = (lit(total_weight) - col("served")).cast("double")
    words_per_weight = prefix_sums_df.agg(
        F.max(try_divide(budget - col("given"), remaining_weight))
    ).first()[0]
    target = least(
        col("weight") * (words_per_weight or 0.0), col("most").cast("double")
    )
    return sources_df.withColumn("target", target)


def _to_decimal_weight(weight_col: str) -> Column:
    """Cast a weight to decimal so that sums do not depend on task completion order."""
    return col(weight_col).cast("decimal(27, 15)")


def _inverse_cumulative_demand(fraction: Column) -> Column:
    """Return the training position where a source's cumulative demand reaches this fraction."""
    schedule = col("schedule")
    integral = col("integral")
    num_segments = size(schedule) - 1
    demand = fraction * col("weight")
    segment = (
        least(
            size(F.filter(integral, lambda cumulative: cumulative <= demand)),
            num_segments,
        )
        - 1
    )
    intercept = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    remainder = (demand - integral[segment]) * num_segments
    # Solve intercept * t + slope * t^2 / 2 = remainder, in a form that also holds for zero slope.
    sqrt_discriminant = sqrt(
        greatest(intercept * intercept + 2 * slope * remainder, lit(0.0))
    )
    return (
        segment
        + coalesce(try_divide(2 * remainder, intercept + sqrt_discriminant), lit(0.0))
    ) / num_segments
