"""Exact frequent item pair mining over baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

from tiffin.operators.joins import lookup
from tiffin.storage.scratch import materialize, materialize_and_measure

_PAIR_COLUMNS = ("item_a", "item_b", "support_a", "support_b")


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, large_basket_threshold: int = 256
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that occur in at least ``min_support`` baskets.

    ``support`` is the pair's basket count; ``support_a`` and ``support_b`` are those of each item.
    ``basket_items`` must have distinct (``basket``, ``item``) rows and is read more than once.
    Nothing is capped or sampled. Three exact optimisations limit the self-join on huge baskets:

    * Items in fewer than ``min_support`` baskets cannot be in a frequent pair and are pruned.
    * A frequent pair must also occur outside any ``min_support - 1`` baskets. That many of an
      item's largest baskets are therefore excluded from its candidate generation, if they exceed
      ``large_basket_threshold`` items. They are only probed for candidates from its other baskets.
    * Any remaining large basket is salted into blocks that are processed by different tasks.
    """
    frequent_items = (
        basket_items.groupBy("item").count().where(col("count") >= min_support)
    )
    large_baskets = (
        basket_items.groupBy("basket")
        .count()
        .where(col("count") > large_basket_threshold)
    )
    basket_items = lookup(basket_items, frequent_items, "item")
    with_size_df = lookup(
        basket_items, large_baskets.toDF("basket", "size"), "basket", "left"
    )
    with_size_df, metrics = materialize_and_measure(
        with_size_df, in_large=count("size")
    )
    left_df = with_size_df.selectExpr(
        "basket", "size", "item AS item_a", "count AS support_a"
    )
    right_df = with_size_df.selectExpr(
        "basket", "size", "item AS item_b", "count AS support_b"
    )

    if metrics["in_large"]:
        pairs = _count_pairs_with_large_baskets(
            left_df, right_df, min_support - 1, large_basket_threshold
        )
    else:
        pairs = (
            left_df.join(right_df, "basket")
            .where("item_a < item_b")
            .groupBy(*_PAIR_COLUMNS)
            .count()
        )
    return pairs.toDF(*_PAIR_COLUMNS, "support").where(col("support") >= min_support)


def _count_pairs_with_large_baskets(
    left_df: DataFrame, right_df: DataFrame, max_excluded_baskets: int, block_size: int
) -> DataFrame:
    size_window = Window.partitionBy("item_a").orderBy(desc("size"), "basket")
    excluded_baskets = materialize(
        left_df.where("size IS NOT NULL")
        .withColumn("place", row_number().over(size_window))
        .where(col("place") <= max_excluded_baskets)
        .select("basket", "item_a")
    )
    num_blocks_sql = f"(1 + coalesce(size, 0) DIV {block_size})"
    salted_df = left_df.join(
        excluded_baskets, ["basket", "item_a"], "left_anti"
    ).selectExpr(
        "* EXCEPT (size)", f"pmod(xxhash64(item_a), {num_blocks_sql}) AS block"
    )
    replicated_df = right_df.selectExpr(
        "*", f"explode(sequence(0, {num_blocks_sql} - 1)) AS block"
    )
    candidate_pairs = materialize(
        lookup(salted_df, replicated_df, ["basket", "block"])
        .where("item_a < item_b")
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    probe_df = lookup(candidate_pairs, excluded_baskets, "item_a")
    matched_df = lookup(
        probe_df, right_df, ["basket", "item_b"], "left_semi"
    ).selectExpr(*_PAIR_COLUMNS, "1L")
    return candidate_pairs.union(matched_df).groupBy(*_PAIR_COLUMNS).sum("count")
