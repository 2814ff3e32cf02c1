"""Join helpers for skewed keys and for matching a small key set against a large DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

# A row of a few ids takes about 128 bytes in a hash table, and several tables are built at once.
_HEAP_BYTES_PER_BROADCAST_ROW = 2048
_MOST_BROADCAST_ROWS = 2_000_000


def lookup(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``rows`` to ``dimension``, tolerating a skewed join key in ``rows``.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if the join has its own shuffle on both sides and no later stage
    relies on that shuffle. Neither holds next to an aggregation on the same key. Adding a join key
    that is always 0 gives the join its own partitioning without changing the result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # A literal 0 would be optimised away.
    dummy_key_sql = f"hash({join_keys[0]}) & 0 AS _zero"
    joined_df = rows.selectExpr("*", dummy_key_sql).join(
        dimension.selectExpr("*", dummy_key_sql), [*join_keys, "_zero"], how
    )
    return joined_df.drop("_zero")


def broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for safely broadcasting narrow rows, or 0 if auto-broadcast is disabled.

    Spark's own estimate uses file size, which is a poor proxy for the size of a hash table of ids.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(max_heap_bytes // _HEAP_BYTES_PER_BROADCAST_ROW, _MOST_BROADCAST_ROWS)


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches of ``keys_df`` and non-matches, without a shuffle.

    Only key hashes are broadcast, so the first result may contain false positives and must be
    followed by an exact join. Matching is null-safe.
    """
    cast_keys = (col(name).cast(rows.schema[name].dataType) for name in key)
    key_hashes = broadcast(keys_df.select(xxhash64(*cast_keys).alias("_hash")))
    hash_matches = xxhash64(*key) == col("_hash")
    return rows.join(key_hashes, hash_matches, "left_semi"), rows.join(
        key_hashes, hash_matches, "left_anti"
    )
