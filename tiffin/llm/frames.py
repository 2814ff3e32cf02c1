"""Column expressions and DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    translate,
    xxhash64,
)

from tiffin.session import with_defaults
from tiffin.storage.scratch import new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def coalesce_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: str | Column) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(coalesce_empty(text), lit(r"\S+"), 0)


def ascii_lower(text: str | Column) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the smallest content hash for each key, preserving all columns."""
    hash_window = Window.partitionBy("key").orderBy("hash")
    # Selecting the partition key directly lets a downstream join on it reuse this shuffle.
    columns = [col("key") if name == key else col("row")[name] for name in df.columns]
    return (
        df.select(key, xxhash64(content_col), struct("*"))
        .toDF("key", "hash", "row")
        .withColumn("place", row_number().over(hash_window))
        .where("place = 1")
        .select(columns)
        .toDF(*df.columns)
    )


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Write token ids or text to shared scratch storage as zstd Parquet and return a scan of it.

    Such data has few long repeats, so only a codec with entropy coding compresses it well.
    Small batches and row groups leave executor memory free for the tokenizers.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with with_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}):
        df.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)
