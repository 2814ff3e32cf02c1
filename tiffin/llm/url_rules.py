"""Allow or block URLs using hand-written host rules, falling back to mined rules.

FP-growth finds itemsets of URL tokens that are frequent among unwanted pages, and those with high
enough confidence become rules. Each rule is stored in an inverted index under its rarest token, so
a URL is only compared with the few rules indexed under its own tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tiffin.llm.frames import ascii_lower, coalesce_empty
from tiffin.operators.joins import lookup
from tiffin.operators.merge import union_all
from tiffin.storage.scratch import materialize, materialize_and_measure

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_BASKETS_PER_CHUNK = 10_000
_RULE_COLUMNS = {
    "tokens": "array<string>",
    "anchor": "string",
    "support": "long",
    "confidence": "double",
}
_DROP_ONE_SUBSETS_SQL = "transform(tokens, token -> array_remove(tokens, token))"
_PROPER_SUBSETS_SQL = """
    transform(sequence(0, shiftleft(1L, size(tokens)) - 2),
        chosen -> filter(tokens, (token, at) -> bit_get(chosen, at) = 1))
"""


class HostRule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that a token itemset of any length must meet to become a rule.

    Attributes:
        min_support, min_urls: minimum fraction and number of unwanted URLs containing the itemset.
        min_confidence: minimum fraction of labelled URLs containing the itemset that are unwanted.
        tree_tokens: maximum basket size for FP-growth, which has no itemset length limit and
            generates 2^n itemsets from n shared tokens. URLs with a larger number of frequent
            tokens are mined level-wise instead. Does not affect results.
    """

    min_support: float = 0.002
    min_urls: int = 10
    min_confidence: float = 0.8
    tree_tokens: int = 12


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lowercase alphabetic tokens, each prefixed with its URL component."""

    def extract_tokens(group: int, component: str) -> Column:
        text = lower(regexp_extract(coalesce_empty(url), _URL_PATTERN, group))
        tokens = regexp_extract_all(text, lit(r"\p{L}+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{component}:"), token))

    components = enumerate(("host", "path", "query"), start=1)
    return array_distinct(
        concat(*(extract_tokens(group, component) for group, component in components))
    )


def mine_rules(
    labelled_df: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and ``is_unwanted``.

    Returns each rule's sorted ``tokens``, its index key (``anchor``), its ``support`` among unwanted
    URLs and its ``confidence``. A rule is pruned if a proper subset has at least the same confidence.
    URLs are deduplicated, and count as unwanted if any of their rows is. Rows with a null in either
    column are ignored. Returns no rules if there are too few unwanted URLs.
    """
    # Collapse URLs with identical token sets, such as a site's numbered pages, into one weighted row.
    token_sets_df, metrics = materialize_and_measure(
        labelled_df.select("url", "is_unwanted")
        .dropna()
        .groupBy("url")
        .agg(bool_or("is_unwanted").alias("is_unwanted"))
        .groupBy(sort_array(tokenize_url(col("url"))).alias("held"))
        .agg(count("*").alias("urls"), count_if("is_unwanted").alias("support")),
        unwanted=expr("coalesce(sum(support), 0)"),
    )
    min_count = max(config.min_urls, ceil(config.min_support * metrics["unwanted"]), 1)
    if metrics["unwanted"] < min_count:
        null_columns = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in _RULE_COLUMNS.items()
        )
        return token_sets_df.selectExpr(*null_columns).limit(0)

    tokens_df = token_sets_df.withColumn(
        "basket", sha2(array_join("held", " "), 256)
    ).select("basket", "urls", "support", explode("held").alias("token"))
    frequent_tokens_df = materialize(
        _compute_support_and_confidence(tokens_df, ["token"]).where(
            col("support") >= min_count
        )
    )
    # A token with confidence 1 cannot be improved by extending it into a longer rule.
    extendable_df = frequent_tokens_df.where("confidence < 1")
    baskets_df = (
        lookup(tokens_df.where("support > 0"), extendable_df, "token", "left_semi")
        .groupBy("basket", "support")
        .agg(collect_list("token").alias("items"))
    )
    singletons_df = frequent_tokens_df.select(array("token").alias("tokens"))
    score_itemsets = partial(
        _filter_by_support, token_sets_df, frequent_tokens_df, min_count
    )
    scored_df = score_itemsets(
        union_all(
            [
                singletons_df,
                *_mine_candidate_itemsets(
                    baskets_df, min_count, config, score_itemsets
                ),
            ]
        )
    )
    confident_df = scored_df.where(col("confidence") >= config.min_confidence)
    rules_df = materialize(confident_df.select(*_RULE_COLUMNS))
    # Prune against drop-one subsets first. This removes most long rules without enumerating all of
    # their subsets.
    return _prune_redundant_rules(
        _prune_redundant_rules(rules_df, _DROP_ONE_SUBSETS_SQL), _PROPER_SUBSETS_SQL
    )


def classify_urls(
    pages_df: DataFrame, host_rules: Sequence[HostRule], mined_rules_df: DataFrame
) -> DataFrame:
    """Assign a ``verdict`` of allow or block to each row of ``page_id`` and ``url``.

    The longest matching host rule takes precedence and is returned as ``rule``; ties go to the
    earlier rule. If none matches, a URL is blocked when it contains all tokens of a mined rule. The
    highest-confidence match is returned as ``mined_rule``, with its ``confidence``. Also returns the
    URL's ``host`` and ``path``. Both are empty if the URL is null or has no ``://``, in which case
    it is allowed.

    Returns one row per input row, even for null or duplicate ids. Other columns are ignored, and
    empty input returns no rows.
    """
    urls_df = pages_df.select("page_id", coalesce_empty("url").alias("url"))
    distinct_urls_df = (
        urls_df.select("url").distinct().withColumn("held", tokenize_url(col("url")))
    )
    best_match_df = (
        _join_matching_rules(distinct_urls_df, mined_rules_df)
        .groupBy("url")
        .agg(F.max(struct("confidence", "support", "tokens")).alias("mined"))
    )

    host, path = col("host"), col("path")
    host_rule_matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(host_rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return (
        lookup(urls_df, best_match_df, "url", "left")
        .withColumn("host", ascii_lower(regexp_extract("url", _URL_PATTERN, 1)))
        .withColumn("path", regexp_extract("url", _URL_PATTERN, 2))
        .withColumn(
            "written", coalesce(*host_rule_matches, lit(None).cast("array<string>"))
        )
        .selectExpr(
            "page_id",
            "host",
            "path",
            "written[0] AS rule",
            "coalesce(written[1], if(mined IS NULL, 'allow', 'block')) AS verdict",
            "array_join(mined.tokens, ' ') AS mined_rule",
            "mined.confidence",
        )
    )


def _mine_candidate_itemsets(
    baskets_df: DataFrame,
    least: int,
    config: MiningConfig,
    score_itemsets: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield candidate itemsets as sorted ``tokens``.

    The candidates include every itemset that has support of at least ``least`` and higher confidence
    than all of its proper subsets. The support threshold is split between short and long baskets:
    an itemset that misses its share in both cannot reach the threshold overall.
    """
    is_long = size("items") > config.tree_tokens
    baskets_df, metrics = materialize_and_measure(
        baskets_df.select("items", "support"),
        long=F.sum(when(is_long, col("support"))),
        short=F.sum(when(~is_long, col("support"))),
    )
    long_support = metrics["long"] or 0
    short_support = metrics["short"] or 0
    long_share = min(long_support, least // 2)
    if short_support >= least - long_share:
        fp_growth = FPGrowth(
            minSupport=(least - long_share - 0.5) / short_support,
            numPartitions=baskets_df.sparkSession.sparkContext.defaultParallelism,
        )
        itemsets_df = fp_growth.fit(
            _replicate_baskets(baskets_df.where(~is_long))
        ).freqItemsets
        yield itemsets_df.select(sort_array("items").alias("tokens"))
    if long_support > long_share:
        yield from _mine_itemsets_levelwise(
            baskets_df.where(is_long), long_share + 1, score_itemsets
        )


def _replicate_baskets(baskets_df: DataFrame) -> DataFrame:
    """Repeat each basket ``support`` times, since FP-growth does not accept weights.

    High-support baskets are split into chunks to spread the work across tasks.
    """
    chunks_df = baskets_df.withColumn(
        "left", expr(f"explode(sequence(support, 1, -{_BASKETS_PER_CHUNK}))")
    )
    repeated_items = expr(
        f"explode(array_repeat(items, int(least(left, {_BASKETS_PER_CHUNK})))) AS items"
    )
    num_partitions = baskets_df.sparkSession.sparkContext.defaultParallelism
    return chunks_df.repartition(num_partitions, "items", "left").select(repeated_items)


def _mine_itemsets_levelwise(
    baskets_df: DataFrame, least: int, score_itemsets: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield itemsets with support of at least ``least``, one length at a time (Apriori-style).

    Each token must remove a false positive (a wanted URL) that the other tokens match. Otherwise the
    itemset and all its supersets are at least as confident without that token, so none is a rule.
    """
    baskets_df = baskets_df.withColumnRenamed("items", "held")
    extension_tokens = expr(
        "filter(held, item -> forall(tokens, earlier -> earlier < item))"
    )
    matches_df = baskets_df.withColumn("tokens", array().cast("array<string>"))
    previous_level_df = None
    while True:
        extended_df = matches_df.withColumn("added", explode(extension_tokens)).select(
            "support", array_append("tokens", col("added")).alias("tokens")
        )
        support_df = extended_df.groupBy("tokens").agg(
            F.sum("support").alias("support")
        )
        frequent_df = support_df.where(col("support") >= least).select("tokens")
        candidates_df = score_itemsets(frequent_df).selectExpr(
            "tokens", "anchor", "urls - support AS wanted"
        )
        if previous_level_df is not None:
            candidates_df = (
                lookup(
                    candidates_df.selectExpr(
                        "*", f"explode({_DROP_ONE_SUBSETS_SQL}) AS part"
                    ),
                    previous_level_df,
                    "part",
                )
                .groupBy("tokens", "anchor", "wanted")
                .agg(expr("count_if(wanted < part_wanted) AS needed"))
                .where("needed = size(tokens)")
            )
        candidates_df = materialize(candidates_df)
        yield candidates_df.select("tokens")
        if (extendable_df := candidates_df.where("wanted > 0")).isEmpty():
            return
        matches_df = _join_matching_rules(
            baskets_df, extendable_df.select("tokens", "anchor")
        )
        previous_level_df = extendable_df.selectExpr(
            "tokens AS part", "wanted AS part_wanted"
        )


def _filter_by_support(
    token_sets_df: DataFrame,
    frequent_tokens_df: DataFrame,
    least: int,
    itemsets_df: DataFrame,
) -> DataFrame:
    """Score itemsets on all URLs, add their ``anchor``, and keep those with support >= ``least``."""
    candidates_df = materialize(
        lookup(
            itemsets_df.withColumn("token", explode("tokens")),
            frequent_tokens_df,
            "token",
        )
        .groupBy("tokens")
        .agg(F.min(struct("urls", "token"))["token"].alias("anchor"))
    )
    scored_df = _compute_support_and_confidence(
        _join_matching_rules(token_sets_df, candidates_df), ["tokens", "anchor"]
    )
    return scored_df.where(col("support") >= least)


def _prune_redundant_rules(rules_df: DataFrame, subsets_sql: str) -> DataFrame:
    """Keep rules with higher confidence than every rule among the subsets from ``subsets_sql``."""
    subsets_df = rules_df.selectExpr("*", f"explode({subsets_sql}) AS part")
    subset_rules_df = rules_df.selectExpr(
        "tokens AS part", "confidence AS part_confidence"
    )
    redundant_df = lookup(subsets_df, subset_rules_df, "part").where(
        "part_confidence >= confidence"
    )
    return materialize(rules_df.join(redundant_df.select("tokens"), "tokens", "anti"))


def _join_matching_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of the row's ``held`` tokens."""
    postings_df = df.withColumn("anchor", explode_outer("held"))
    return lookup(postings_df, rules_df, "anchor").where(
        "size(array_except(tokens, held)) = 0"
    )


def _compute_support_and_confidence(df: DataFrame, group_keys: list[str]) -> DataFrame:
    url_count = F.sum("urls")
    support = F.sum("support")
    return df.groupBy(*group_keys).agg(
        url_count.alias("urls"),
        support.alias("support"),
        (support / url_count).alias("confidence"),
    )
