"""Dense, deterministic integer ids for natural keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.operators.ordered import with_position


def assign_dense_ids(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str], last_id: int
) -> DataFrame:
    """Assign ids to the distinct non-null keys of ``df`` that are not in ``existing_df``.

    Ids start at ``last_id + 1``, follow key order and have no gaps, so they do not depend on row
    order or partitioning. This requires a distributed sort, which the warehouse's own surrogate
    keys avoid.
    """
    new_keys = (
        df.select(*key_cols)
        .dropna()
        .distinct()
        .join(existing_df, list(key_cols), "left_anti")
    )
    return with_position(new_keys, key_cols, "id").withColumn(
        "id", col("id") + (last_id + 1)
    )
