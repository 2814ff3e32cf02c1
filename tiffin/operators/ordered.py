"""Running totals, row numbers and as-of joins over groups too large for a single task.

A window function processes each group in one task. These operators instead range-partition the
rows into contiguous partitions (``_slice``) of roughly equal size. The window runs within each
partition, and groups that span partitions carry over their aggregate from the preceding ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tiffin.functions.money import coalesce_zero
from tiffin.operators.merge import union_all
from tiffin.operators.rules import bitmap_position_sql
from tiffin.storage.scratch import (
    COMPRESSION_OPTIONS,
    materialize,
    materialize_and_measure,
)

# A row's index within its partition: _serial minus the partition id stored in its upper bits.
_ROW_INDEX_IN_SLICE_SQL = "(_serial - shiftleft(bigint(_slice), 33))"


@dataclass(frozen=True)
class OrderedFrame:
    """A DataFrame with a fixed row order, created by :func:`build_ordered_frame`.

    The ``*_before`` methods add columns aggregated over the *preceding* rows of the same group.
    """

    _rows: DataFrame
    _may_span_slices: Column

    def rows(self) -> DataFrame:
        """Return the DataFrame with any added columns, dropping the internal ones."""
        return self._rows.drop("_slice", "_serial", "_group")

    def where(self, condition: str | Column) -> OrderedFrame:
        """Filter the rows, preserving their order."""
        return replace(self, _rows=self._rows.where(condition))

    def sum_before(self, **values: Column) -> OrderedFrame:
        """Add each value's running sum over the preceding rows; 0 for the first row."""
        return self._accumulate(
            values,
            F.sum,
            lambda local_sum, carry: coalesce_zero(local_sum) + coalesce_zero(carry),
        )

    def max_before(self, **values: Column) -> OrderedFrame:
        """Add each value's running maximum over the preceding rows; null for the first row."""
        return self._accumulate(values, F.max, greatest)

    def min_before(self, **values: Column) -> OrderedFrame:
        """Add each value's running minimum over the preceding rows; null for the first row."""
        return self._accumulate(values, F.min, least)

    def _accumulate(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedFrame:
        preceding_rows = (Window.unboundedPreceding, -1)
        local_window = (
            Window.partitionBy("_slice", "_group")
            .orderBy("_serial")
            .rowsBetween(*preceding_rows)
        )
        carry_window = (
            Window.partitionBy("_group").orderBy("_slice").rowsBetween(*preceding_rows)
        )

        spanning_df = self._rows.where(self._may_span_slices)
        partition_totals = spanning_df.groupBy("_slice", "_group").agg(
            *(aggregate(value).alias(name) for name, value in values.items())
        )
        carry_cols = (
            aggregate(col(name)).over(carry_window).alias(name) for name in values
        )
        carry = struct(*carry_cols)
        # Only groups that start a partition are aggregated, so this has at most two rows per
        # partition and is safe to broadcast.
        carry_df = broadcast(
            partition_totals.select("_slice", "_group", carry.alias("_carry"))
        )
        accumulated_df = self._rows.join(
            carry_df, ["_slice", "_group"], "left"
        ).withColumns(
            {
                name: combine(
                    aggregate(value).over(local_window), col(f"_carry.{name}")
                )
                for name, value in values.items()
            }
        )
        return replace(self, _rows=accumulated_df.drop("_carry"))


def build_ordered_frame(
    df: DataFrame, by: Sequence[str | Column], within: Sequence[str] = ()
) -> OrderedFrame:
    """Sort ``df`` on the ``by`` columns, per ``within`` group or globally if none is given.

    ``by`` should be unique within a group, because tied rows cannot be split across partitions.
    """
    grouped_df = _range_partition(df, [*within, *by]).withColumn(
        "_group", struct(*within or [lit(0)])
    )
    partitioned_df, metrics = materialize_and_measure(
        grouped_df,
        first_groups=expr(
            f"collect_set(if({_ROW_INDEX_IN_SLICE_SQL} = 0, xxhash64(_group), NULL))"
        ),
    )
    return OrderedFrame(
        partitioned_df, xxhash64("_group").isin(metrics["first_groups"])
    )


def with_position(df: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Add a zero-based global row number, ordered on the ``by`` columns.

    Rows are numbered within each partition as they are written, then offset by the row counts of
    the preceding partitions. This needs one offset per partition and avoids a second shuffle.
    """
    partitioned_df = materialize(_range_partition(df, by))
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    return partitioned_df.selectExpr(
        *df.columns, f"{dense_position_sql('_serial', partition_sizes)} AS {output_col}"
    )


def dense_position_sql(
    serial_col: str, partition_sizes: Mapping[int, int], first: int = 0
) -> str:
    """Build SQL that makes a ``monotonically_increasing_id`` gapless, given partition sizes."""
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=first,
    )
    offsets_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    position_sql = f"{offsets_sql}[int(shiftright({serial_col}, 33))] + ({serial_col} & {(1 << 33) - 1}L)"
    return f"if({serial_col} IS NULL, NULL, {position_sql})"


def filter_and_assign_ids(
    df: DataFrame, selected_df: DataFrame, first: int, path: str | None = None
) -> tuple[DataFrame, int]:
    """Return the rows whose ``serial`` is in ``selected_df`` with a dense ``id``, and their count.

    ``serial`` must be a ``monotonically_increasing_id`` that is already on disk. The rows are
    neither shuffled nor copied: a bitmap of the selection, in 64-bit blocks, is written to ``path``
    and broadcast.
    """
    partition_id_sql = "shiftright(block, 33 - 6)"
    running_count_sql = f"sum(bit_count(bits)) OVER (PARTITION BY {partition_id_sql} ORDER BY block) AS so_far"
    bitmap_df = (
        selected_df.selectExpr(*bitmap_position_sql("serial"))
        .groupBy("block")
        .agg(expr("bit_or(bit) bits"))
    )
    bitmap_df = materialize(
        bitmap_df.selectExpr("*", running_count_sql), path, **COMPRESSION_OPTIONS
    )
    partition_sizes = dict(
        bitmap_df.groupBy(expr(partition_id_sql)).max("so_far").collect()
    )

    remaining_bits_sql = "bit_count(shiftrightunsigned(bits, int(serial & 63)))"
    numbered_df = (
        df.selectExpr("*", *bitmap_position_sql("serial"))
        .join(broadcast(bitmap_df), "block")
        .where("bits & bit != 0")
        .selectExpr(
            "*",
            f"shiftleft({partition_id_sql}, 33) + so_far - {remaining_bits_sql} AS _serial",
        )
        .selectExpr(
            *df.columns,
            f"{dense_position_sql('_serial', partition_sizes, first)} AS id",
        )
    )
    return numbered_df, sum(partition_sizes.values())


def collect_task_row_counts(serial_col: str) -> Column:
    """Aggregate (partition id, row count) pairs without a shuffle. Null if no id was generated."""
    # With at least one bin available per partition, bins are never merged, so the counts are exact.
    return expr(f"histogram_numeric(int(shiftright({serial_col}, 33)), {1 << 24})")


def as_of_join(
    df: DataFrame, changes: DataFrame, on: Sequence[str], at: str, since: str
) -> DataFrame:
    """Add the value columns of the latest change with ``since <= at``, or nulls if there is none.

    ``changes`` must be unique on ``on`` and ``since``. Both sides are unioned into one timeline,
    so the cost scales with the sum of their sizes rather than the product.
    """
    value_cols = [name for name in changes.columns if name not in (*on, since)]
    timeline_df = union_all(
        [
            changes.dropna(subset=[*on, since]).select(
                *on, col(since).alias(at), struct(since, *value_cols).alias("_change")
            ),
            # Nulls sort first, so a change precedes rows with the same timestamp. The hash lets
            # those rows be split across partitions.
            df.withColumn("_tie_break", xxhash64(*df.columns)),
        ]
    )
    return (
        build_ordered_frame(timeline_df, by=[at, "_tie_break"], within=on)
        .max_before(_in_force=col("_change"))
        .rows()
        .where("_change IS NULL")
        .select(*df.columns, *(f"_in_force.{name}" for name in value_cols))
    )


def _range_partition(df: DataFrame, sort_cols: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_slice`` and an increasing ``_serial``.

    Partition boundaries are sampled, so the result must be materialized before use. This ensures
    that every downstream stage, including retries, sees the same partitions.
    """
    return (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
