"""Quality filters based on how far a document diverges from its language's distributions.

Each document gets two histograms: one over character classes, and one over the most common words of
its language plus a bin for all other words. Each is compared with the language's reference by
Jensen-Shannon distance, which ranges from 0 to 1. Menus, all-caps text and symbol-heavy text are
outliers on one or both, regardless of topic.

All steps are built-in row-level expressions or partial aggregates. The text is scanned twice, once
for candidate common words and once for the histograms, and only counts and digests are shuffled.
If a language's candidates may be missing a common word, it is re-ranked from all distinct texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    length,
    lit,
    log2,
    posexplode,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    zip_with,
)

from tiffin.llm.frames import materialize_compressed, coalesce_empty, split_words
from tiffin.operators.joins import lookup
from tiffin.storage.scratch import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Lowercase letters, caseless letters and whitespace, which make up nearly all prose.
_PLAIN_TEXT_PATTERN = r"[\p{Ll}\s\p{Lo}\p{Lm}\p{M}]+"
# Uppercase letters, digits and sentence punctuation.
_RARE_CHAR_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，।]""",
)

# Candidate words per bin. Affects how often a language is re-ranked, but never the results.
_SHORTLIST_FACTOR = 2

_BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Repeated word trigrams are found with two sorts. The first sorts integers that pack a trigram's
# hash (high bits) and start index (low bits). The second sorts the few with equal hashes by text.
_HASHED_NGRAMS_SQL = """
    sort_array(transform(slice(words, 3, size(words)),
        (word, at) -> shiftleft(xxhash64(words[at], words[at + 1], word), 32) | at))
"""
_CANDIDATE_NGRAMS_SQL = """
    sort_array(transform(
        array_distinct(flatten(transform(
            filter(sequence(0, size(hashed)),
                at -> shiftright(get(hashed, at) ^ get(hashed, at + 1), 32) = 0),
            at -> array(int(hashed[at] & 2147483647), int(hashed[at + 1] & 2147483647))))),
        start -> struct(concat_ws(' ', slice(words, start + 1, 3)) AS text, start AS start)))
"""
_REPEATED_POSITIONS_SQL = """
    array_distinct(flatten(transform(
        filter(windows, (own, at) ->
            own.text = get(windows, at - 1).text OR own.text = get(windows, at + 1).text),
        own -> array(own.start, own.start + 1, own.start + 2))))
"""
_WORD_HISTOGRAM_SQL = """
    array_append(
        transform(split(common, ','), (word, at) -> size(bins) - size(array_remove(bins, at + 1))),
        size(words) - size(bins))
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    Attributes:
        min_words, max_repeat_percent: the base rules, on length and on repeated word trigrams.
        common_words: number of words per language that get their own histogram bin.
        max_char_distance, max_word_distance: distance thresholds for a very long document.
        noise_allowance: extra tolerance for shorter documents, as a multiple of the divergence
            expected from sampling noise at their length.
        min_chars_to_judge, min_words_to_judge: below these sizes, the distance check is skipped.
        min_reference_docs: minimum distinct documents for a language to get its own reference.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 24
    max_char_distance: float = 0.2
    max_word_distance: float = 0.2
    noise_allowance: float = 2.0
    min_chars_to_judge: int = 100
    min_words_to_judge: int = 50
    min_reference_docs: int = 10


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate the quality rules on each row of ``doc_id``, ``text`` and ``lang``.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed``; ``kept``; and ``char_distance`` and ``word_distance``.

    Common words and reference distributions come from all distinct documents that pass the base
    rules, so duplicates cannot skew them. If the language is null or too rare, characters are
    compared with the whole corpus and the word check is skipped. Without text or a reference, the
    distance is null and never rejects a row. A null text is treated as empty, so it is too short.
    Duplicate rows are each evaluated, other columns are ignored, and empty input returns no rows.
    """
    return _apply_quality_rules(docs, col("doc_id"), rules).withColumnRenamed(
        "subject", "doc_id"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns.

    Each row is materialized with its counts, which avoids shuffling the text to join the results.
    """
    return (
        _apply_quality_rules(docs, struct("*"), rules).where("kept").select("subject.*")
    )


def jensen_shannon_distance(
    counts: Column, total: Column, reference_probs: Column
) -> Column:
    """Return the base-2 distance between a histogram of ``total`` samples and a distribution."""

    def bin_divergence(count: Column, reference_prob: Column) -> Column:
        observed_prob = try_divide(count, total)
        mean = (observed_prob + reference_prob) / 2
        return (
            sum(
                when(p == 0, 0.0).otherwise(p * log2(p / mean))
                for p in (observed_prob, reference_prob)
            )
            / 2
        )

    return sqrt(
        F.abs(
            aggregate(zip_with(counts, reference_probs, bin_divergence), lit(0.0), _add)
        )
    )


def _apply_quality_rules(
    docs: DataFrame, payload: Column, rules: QualityRules
) -> DataFrame:
    texts_df = docs.select(
        payload.alias("subject"), "lang", coalesce_empty("text").alias("text")
    )
    profiles_df = _build_common_word_profiles(texts_df, rules)
    references_df, corpus_char_probs = _compute_reference_distributions(
        profiles_df, rules.min_reference_docs
    )

    char_probs = coalesce("char_shares", lit(corpus_char_probs).cast("array<double>"))
    distances_df = lookup(profiles_df, references_df, "lang", "left").withColumns(
        {
            "char_distance": jensen_shannon_distance(
                col("char_counts"), col("n_chars"), char_probs
            ),
            "word_distance": jensen_shannon_distance(
                *map(col, ("word_counts", "n_words", "word_shares"))
            ),
        }
    )

    def is_outlier(unit: str, max_distance: float, min_count: int) -> Column:
        # Expected divergence from sampling noise: one independent draw per word from the reference.
        noise = try_divide(size(f"{unit}_counts") - 1, 8 * log(2) * col("n_words"))
        exceeds_threshold = col(f"{unit}_distance") > sqrt(
            max_distance**2 + rules.noise_allowance * noise
        )
        return (col(f"n_{unit}s") >= min_count) & coalesce(
            exceeds_threshold, lit(False)
        )

    is_rejected = (
        col("base_failed")
        | is_outlier("char", rules.max_char_distance, rules.min_chars_to_judge)
        | is_outlier("word", rules.max_word_distance, rules.min_words_to_judge)
    )
    result_columns = (
        "base_failed",
        (~is_rejected).alias("kept"),
        "char_distance",
        "word_distance",
    )
    return distances_df.select("subject", *_BASE_COLUMNS, *result_columns)


def _build_common_word_profiles(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Build profiles whose bins are each language's top words by document frequency.

    Document frequency counts distinct texts that pass the base rules, so a word's raw row count is
    an upper bound on it. Candidates are selected by row count, and their top words are the true top
    words if each has a document frequency above the last candidate's row count.
    """
    candidates_df = _get_top_words(
        texts_df, split_words("text"), _SHORTLIST_FACTOR * rules.common_words
    )
    profiles_df = _build_text_profiles(texts_df, candidates_df, rules)
    valid_df = (
        profiles_df.where("NOT base_failed")
        .select("lang", "digest", "word_counts")
        .distinct()
    )
    present_words = expr(
        "filter(split(common, ','), (word, at) -> word_counts[at] > 0)"
    )
    top_words_df = _get_top_words(
        lookup(valid_df, candidates_df, "lang"), present_words, rules.common_words
    )
    selected_bins_df = materialize(
        candidates_df.toDF("lang", "shortlist", "bound")
        .join(top_words_df, "lang", "left")
        .selectExpr(
            "lang",
            "transform(split(common, ','), word -> find_in_set(word, shortlist) - 1) AS chosen",
            "bound > 0 AND coalesce(last_weight, 0) <= bound AS in_doubt",
        )
    )
    top_word_counts = expr("transform(chosen, at -> word_counts[at])")
    other_word_count = col("n_words").cast("int") - aggregate(
        top_word_counts, lit(0), _add
    )
    resolved_df = (
        lookup(profiles_df, selected_bins_df, "lang", "left")
        .where("in_doubt IS NOT TRUE")
        .withColumn("word_counts", array_append(top_word_counts, other_word_count))
        .drop("chosen", "in_doubt")
    )
    if (unresolved_langs_df := selected_bins_df.where("in_doubt")).isEmpty():
        return resolved_df

    unresolved_df = lookup(texts_df, unresolved_langs_df, "lang", "left_semi")
    distinct_df = _apply_base_rules(
        unresolved_df.select("lang", "text").distinct(), rules
    )
    # As a filter, the base rules would be pushed down and re-split the text for every trigram.
    valid_words = when(~col("base_failed"), col("words"))
    common_words_df = _get_top_words(distinct_df, valid_words, rules.common_words)
    return resolved_df.unionByName(
        _build_text_profiles(unresolved_df, common_words_df, rules)
    )


def _get_top_words(rows: DataFrame, words: Column, top_k: int) -> DataFrame:
    """Return each language's ``top_k`` words by row count, and the count at rank ``top_k``.

    That count is 0 if there are fewer words. Spark applies the rank limit before shuffling each
    language to a single partition.
    """
    words_df = rows.select("lang", explode(array_distinct(words)).alias("word"))
    rank_window = Window.partitionBy("lang").orderBy(desc("weight"), "word")
    # Count only alphabetic words. Checking here runs the regex once per word, not per occurrence.
    row_count = when(col("word").rlike(r"\A[\p{L}\p{M}]++\z"), F.count("*"))
    # Materialize so the lists have a known size and Spark broadcasts them only if they are small.
    return materialize(
        words_df.groupBy("lang", "word")
        .agg(row_count.alias("weight"))
        .where("lang IS NOT NULL AND weight IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_k)
        .groupBy("lang")
        .agg(
            array_join(sort_array(collect_list("word")), ",").alias("common"),
            expr(f"max(if(place = {top_k}, weight, 0)) AS last_weight"),
        )
    )


def _apply_base_rules(texts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the ``words``, ``n_words``, ``n_repeat_words`` and ``base_failed`` columns."""
    failed_sql = f"""n_words < {rules.min_words}
        OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"""
    return (
        texts_df.withColumn("words", split_words("text"))
        .selectExpr(
            "*", "bigint(size(words)) AS n_words", f"{_HASHED_NGRAMS_SQL} AS hashed"
        )
        .selectExpr("*", f"{_CANDIDATE_NGRAMS_SQL} AS windows")
        .selectExpr("*", f"bigint(size({_REPEATED_POSITIONS_SQL})) AS n_repeat_words")
        .selectExpr("* EXCEPT (hashed, windows)", f"{failed_sql} AS base_failed")
    )


def _build_text_profiles(
    texts_df: DataFrame, common_words_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute and materialize the digest, base counts and both histograms of each text."""
    texts_df = lookup(
        texts_df, common_words_df.select("lang", "common"), "lang", "left"
    )
    non_plain_chars = regexp_replace("text", _PLAIN_TEXT_PATTERN, "")
    tokenized_df = _apply_base_rules(texts_df, rules).withColumn(
        "unusual", non_plain_chars
    )
    binned_df = tokenized_df.selectExpr(
        "*",
        r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines",
        "array_remove(transform(words, word -> find_in_set(word, common)), 0) AS bins",
    )
    rare_counts = (
        _count_matching_chars("unusual", pattern)
        for pattern in (_SYMBOL_PATTERN, *_RARE_CHAR_CLASSES)
    )
    counts_df = binned_df.select(
        "subject",
        "lang",
        unhex(sha2("text", 256)).alias("digest"),
        length("text").alias("n_chars"),
        length("unusual").alias("n_unusual"),
        array(*rare_counts).alias("rare"),
        "n_words",
        expr("bigint(length(concat_ws('', words))) AS word_chars"),
        expr("bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines"),
        "n_repeat_words",
        "base_failed",
        expr(f"{_WORD_HISTOGRAM_SQL} AS word_counts"),
    )
    char_counts_sql = """
        concat(rare, array(n_unusual - aggregate(rare, 0, (a, b) -> a + b),
                           int(word_chars) - n_unusual, n_chars - int(word_chars)))
    """
    profiles_df = counts_df.selectExpr(
        "* EXCEPT (rare, n_unusual)",
        "bigint(rare[0]) AS n_symbols",
        f"{char_counts_sql} AS char_counts",
    )
    return materialize_compressed(profiles_df)


def _compute_reference_distributions(
    profiles_df: DataFrame, min_docs: int
) -> tuple[DataFrame, list[float] | None]:
    """Return per-language character and word distributions, and the corpus character distribution.

    Languages with fewer than ``min_docs`` distinct documents are omitted from the former.
    """
    # Averaging square roots keeps a class near zero if it is frequent only in junk documents.
    # Integer sums do not depend on task completion order.
    sqrt_freqs_sql = (
        "transform(char_counts, count -> bigint(1e6 * sqrt(count / n_chars)))"
    )
    bins_df = materialize(
        profiles_df.where("NOT base_failed")
        .select("lang", "n_chars", "char_counts", "word_counts")
        .distinct()
        .withColumn("roots", expr(sqrt_freqs_sql))
        .select(
            "lang", posexplode(arrays_zip("roots", "word_counts")).alias("bin", "n")
        )
        .groupBy("lang", "bin")
        .agg(
            F.count("*").alias("docs"),
            F.sum("n.roots").alias("roots"),
            F.sum("n.word_counts").alias("words"),
        )
    )

    def collect_distribution(amount: Column) -> Column:
        non_null_bin = when(amount.isNotNull(), struct("bin", amount.alias("amount")))
        amounts = sort_array(collect_list(non_null_bin))["amount"]
        total = aggregate(amounts, lit(0.0), _add)
        return transform(amounts, lambda x: try_divide(x, total))

    char_probs = collect_distribution(F.pow("roots", 2)).alias("char_shares")
    per_language_df = (
        bins_df.where(col("lang").isNotNull() & (col("docs") >= min_docs))
        .groupBy("lang")
        .agg(char_probs, collect_distribution(col("words")).alias("word_shares"))
    )
    corpus_df = (
        bins_df.groupBy("bin").agg(F.sum("roots").alias("roots")).agg(char_probs)
    )
    return materialize(per_language_df), corpus_df.first()[0] or None


def _count_matching_chars(text: str, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _add(left: Column, right: Column) -> Column:
    return left + right
