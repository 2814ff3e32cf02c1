"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    min_by,
    xxhash64,
)

from tiffin.llm.frames import ascii_lower, deduplicate_by_key, split_words
from tiffin.llm.popcount_grid import GridConfig, find_spanning_edges
from tiffin.operators.components import connected_components
from tiffin.operators.joins import lookup
from tiffin.storage.scratch import materialize, materialize_and_measure

# Selects one bit from each 32-bit half of a hash, so a single 64-bit sum holds both bit counts.
_PACKED_COUNTER_MASK = (1 << 32) + 1


def compute_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return one row per ``doc_id`` with the 64-bit SimHash ``fingerprint`` of its full ``text``.

    ASCII letters are lowercased and each shingle of ``shingle_words`` words is hashed with XXH64. A
    fingerprint bit is set if it is set in more than half of the hashes. A shorter text is a single
    shingle, and a null or blank text has fingerprint 0. For duplicate ids, the row with the smallest
    text hash is used. Rows with a null id are dropped.
    """
    shingle_hashes_sql = f"""
        if(size(words) = 0, NULL, transform(
            sequence(1, greatest(size(words) - {shingle_words - 1}, 1)),
            first -> xxhash64(concat_ws(' ', slice(words, first, {shingle_words})))))
    """
    bit_count_exprs = (
        f"sum(shiftright(hash, {bit}) & {_PACKED_COUNTER_MASK}L)" for bit in range(32)
    )
    majority_vote_sql = """
        aggregate(transform(votes, (both, bit) ->
              if(2 * (both & 4294967295L) > shingles, shiftleft(1L, bit), 0L)
            | if(2 * shiftright(both, 32) > shingles, shiftleft(1L, bit + 32), 0L)
        ), 0L, (bits, more) -> bits | more)
    """
    return (
        docs_df.where(col("doc_id").isNotNull())
        .select(
            col("doc_id").cast("long"),
            xxhash64("text"),
            split_words(ascii_lower("text")),
        )
        .toDF("doc_id", "text_hash", "words")
        .select("doc_id", "text_hash", expr(shingle_hashes_sql).alias("hashes"))
        .select("doc_id", "text_hash", explode_outer("hashes").alias("hash"))
        .groupBy("doc_id", "text_hash")
        .agg(
            count("hash").alias("shingles"),
            expr(f"array({', '.join(bit_count_exprs)}) AS votes"),
        )
        .select("doc_id", "text_hash", expr(majority_vote_sql).alias("fingerprint"))
        .groupBy("doc_id")
        .agg(min_by("fingerprint", "text_hash").alias("fingerprint"))
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Return the output of :func:`compute_fingerprints` with each document's ``component_id``.

    Two documents match if their fingerprints differ in at most ``grid.max_distance`` bits. Each
    group is a connected component of matches, identified by its smallest ``doc_id``. Fingerprints
    are deduplicated before the search, so exact copies add no search cost. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """
    fingerprints_df = materialize(compute_fingerprints(docs_df, shingle_words))
    points_df, metrics = materialize_and_measure(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        points=count("*"),
    )
    edges_df = find_spanning_edges(points_df, grid.suited_to(metrics["points"]))
    roots_df = connected_components(materialize(edges_df))
    components_df = points_df.join(roots_df, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return lookup(fingerprints_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each group of :func:`find_near_duplicate_groups`."""
    groups_df = find_near_duplicate_groups(docs_df, shingle_words, grid)
    canonical_ids_df = groups_df.where("doc_id = component_id").select("component_id")
    deduped_df = deduplicate_by_key(docs_df)
    return deduped_df.join(
        canonical_ids_df,
        deduped_df["doc_id"] == canonical_ids_df["component_id"],
        "semi",
    )
