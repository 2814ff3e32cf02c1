"""Read and write token ids, Huffman-coded using their corpus-wide frequencies.

A token directory contains three Parquet tables, so Spark can commit it safely to any store:

* ``code``: the canonical code ``length`` for each ``token_id``.
* ``documents``: one row per document, sorted by ``doc_id`` across files, with its encoded ``bits``,
  ``n_tokens``, ``shard``, token ``offset`` within the shard, and the bit offset of every 256th
  token (``checkpoints``), which lets each block be decoded independently.
* ``shards``: the number of tokens before each ``shard``. Written last, as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tiffin.llm.arrays import (
    lengths_to_offsets,
    binary_to_numpy,
    split_batches_by_bytes,
    numpy_to_binary,
)
from tiffin.llm.frames import materialize_compressed, coalesce_empty
from tiffin.llm.huffman import (
    CanonicalHuffmanCode,
    EncodedDocuments,
    count_blocks,
    compute_code_lengths,
)
from tiffin.llm.tokens import TEXT_BATCH_BYTES, DocumentEncoder

Batches = Iterator[pa.RecordBatch]

_CODE_LENGTHS_SCHEMA = "token_id long, length long"
_SHARDS_SCHEMA = "shard long, ids_before long"
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_DOCUMENTS_SCHEMA = f"{_LOCATION_SCHEMA}, checkpoints array<long>, bits binary"
_ID_BATCH_BYTES = 1 << 20


def write_token_files(
    docs_df: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int = 0,
    max_code_length: int = 20,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new token directory.

    A null or empty text produces only ``end_id``. Every row is written: null ``doc_id`` values sort
    first, and rows with the same ``doc_id`` are ordered deterministically by a hash of their token
    ids. Other columns are ignored, and empty input produces a directory with no documents. Each task
    needs enough memory for a few megabytes of text, or for its longest text if that is larger.
    """
    spark = docs_df.sparkSession
    encoder = DocumentEncoder.open(spark, vocabulary_path, end_id)
    dtype = "<u2" if encoder.id_count <= 1 << 16 else "<u4"
    tokenized_df = materialize_compressed(
        docs_df.select(col("doc_id").cast("long"), coalesce_empty("text").alias("text"))
        .mapInArrow(partial(_tokenize, encoder, dtype), "doc_id long, ids binary")
        .withColumns({"hash": xxhash64("ids"), "serial": monotonically_increasing_id()})
    )

    lengths = compute_code_lengths(
        _count_token_ids(tokenized_df, dtype, encoder.id_count), max_code_length
    )
    used_ids = np.flatnonzero(lengths)
    _write_single_file(
        spark, [used_ids, lengths[used_ids]], _CODE_LENGTHS_SCHEMA, f"{path}/code"
    )

    sort_keys = ("doc_id", "hash", "serial")
    (
        tokenized_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", spark_partition_id().cast("long").alias("shard"), "ids")
        .mapInArrow(
            partial(_encode_batches, spark.sparkContext.broadcast(lengths), dtype),
            _DOCUMENTS_SCHEMA,
        )
        .write.parquet(f"{path}/documents")
    )

    written_df = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
    shard_sizes = dict(sorted(written_df.groupBy("shard").sum("n_tokens").collect()))
    shard_offsets = list(accumulate(shard_sizes.values(), initial=0))[:-1]
    _write_single_file(
        spark, [list(shard_sizes), shard_offsets], _SHARDS_SCHEMA, f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    code_table = (
        spark.read.schema(_CODE_LENGTHS_SCHEMA).parquet(f"{path}/code").toArrow()
    )
    lengths = np.bincount(
        code_table["token_id"].to_numpy(), code_table["length"].to_numpy()
    ).astype(np.uint8)
    # Small enough to broadcast: one row per written file.
    shards_df = broadcast(spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"))
    decode = partial(_decode_batches, spark.sparkContext.broadcast(lengths))
    return (
        spark.read.schema(_DOCUMENTS_SCHEMA)
        .parquet(f"{path}/documents")
        .mapInArrow(decode, f"{_LOCATION_SCHEMA}, ids binary")
        .join(shards_df, "shard")
        .selectExpr("doc_id", "ids_before + offset AS start", "n_tokens", "ids")
    )


def _count_token_ids(tokenized_df: DataFrame, dtype: str, id_count: int) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates to at most one row per id."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(id_count, np.int64)
        for batch in split_batches_by_bytes(batches, "ids", _ID_BATCH_BYTES):
            counts += np.bincount(
                binary_to_numpy(batch["ids"], dtype)[0], minlength=id_count
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "token_id long, n long"
    )
    totals = partial_counts_df.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(id_count, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _write_single_file(
    spark: SparkSession, columns: list, schema: str, path: str
) -> None:
    column_names = [field.split()[0] for field in schema.split(",")]
    table = pa.table([np.asarray(column, np.int64) for column in columns], column_names)
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def _tokenize(encoder: DocumentEncoder, dtype: str, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", TEXT_BATCH_BYTES):
        ids, doc_offsets = encoder.encode(batch["text"])
        yield batch.select(["doc_id"]).append_column(
            "ids", numpy_to_binary(ids.astype(dtype), doc_offsets)
        )


def _encode_batches(lengths: Broadcast, dtype: str, batches: Batches) -> Batches:
    huffman_code = CanonicalHuffmanCode(lengths.value)
    batch_offset = 0
    for batch in split_batches_by_bytes(batches, "ids", _ID_BATCH_BYTES):
        ids, doc_offsets = binary_to_numpy(batch["ids"], dtype)
        encoded = huffman_code.encode(ids, doc_offsets)
        block_offsets = lengths_to_offsets(count_blocks(np.diff(doc_offsets))).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": batch_offset + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "checkpoints": pa.ListArray.from_arrays(
                    block_offsets, encoded.checkpoints
                ),
                "bits": numpy_to_binary(encoded.data, encoded.byte_bounds),
            }
        )
        batch_offset += len(ids)


def _decode_batches(lengths: Broadcast, batches: Batches) -> Batches:
    huffman_code = CanonicalHuffmanCode(lengths.value)
    for batch in split_batches_by_bytes(batches, "bits", _ID_BATCH_BYTES):
        token_counts = batch["n_tokens"].to_numpy()
        encoded = EncodedDocuments(
            *binary_to_numpy(batch["bits"], "u1"),
            batch["checkpoints"].flatten().to_numpy(),
        )
        ids = numpy_to_binary(
            huffman_code.decode(encoded, token_counts).astype("<u4"),
            lengths_to_offsets(token_counts),
        )
        yield batch.drop_columns(["checkpoints", "bits"]).append_column("ids", ids)
