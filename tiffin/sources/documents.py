"""Read order system documents from the live document store or a file export."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, unix_micros
from pyspark.sql.types import (
    DataType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tiffin.operators.rules import Rule, not_null_rules, with_rejection_reason
from tiffin.sources.schemas import DOCUMENT_KEYS, Source
from tiffin.storage.scratch import materialize

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'",
}


@dataclass(frozen=True)
class DocumentStore:
    """A document database read through its Spark connector, which must be on the classpath.

    Attributes:
        options: connector options: connection string (with credentials and timeouts) and database.
        collection_option: name of the connector option that specifies the collection.
    """

    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    format: str = "mongodb"
    collection_option: str = "collection"

    def versions_since(
        self,
        spark: SparkSession,
        collection: str,
        source: Source,
        last_ts: str,
        last_seq: int,
    ) -> DataFrame:
        """Read documents updated at or after ``last_ts``, with ``seq`` values above ``last_seq``.

        The bound is inclusive because more documents may have been written with that timestamp
        since the previous read. Those already read are simply staged again. The store has no
        sequence numbers, so ``seq`` counts microseconds and is shared by versions with the same
        timestamp.
        """
        columns = [
            column
            for column in StructType.fromDDL(source.schema)
            if column.name != "seq"
        ]
        schema = StructType(
            [
                StructField(
                    _get_document_key(column),
                    TimestampType() if _is_timestamp(column) else column.dataType,
                )
                for column in columns
            ]
        )
        documents_df = spark.read.load(
            format=self.format,
            schema=schema,
            **self.options,
            **{self.collection_option: collection},
        )
        start_ts = lit(f"{last_ts}Z").cast("timestamp_ltz")
        seq = unix_micros("update_ts") - unix_micros(start_ts) + (last_seq + 1)
        incremental_df = documents_df.where(col("update_ts") >= start_ts)
        return incremental_df.select(
            seq.alias("seq"), *map(_convert_connector_column, columns)
        )


def read_export(
    spark: SparkSession, path: str, source: Source, quarantine_dir: str
) -> DataFrame:
    """Read a JSON Lines export using the source's schema.

    Ids are encoded as ``{"$oid": ...}`` and UTC timestamps as ``{"$date": ...}``. Corrupt lines and
    schema mismatches are appended to ``quarantine_dir`` with their raw text and file name.
    """
    source_schema = StructType.fromDDL(source.schema)
    export_schema = StructType(
        [
            StructField(_get_document_key(column), _get_export_type(column))
            for column in source_schema
        ]
    )
    # The parser ignores trailing content. Detect it by requiring the line's hash after the value.
    envelope = F.expr(
        """concat('{"document":', value, ',"hash":', xxhash64(value), '}')"""
    )
    envelope_schema = (
        StructType()
        .add("document", export_schema)
        .add("hash", "long")
        .add("_corrupt", "string")
    )
    parsed_df = spark.read.text(path).select(
        "value",
        "_metadata.file_path",
        from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS).alias("frame"),
    )
    unwrapped_df = parsed_df.select(
        "*", *(_unwrap_column(column).alias(column.name) for column in source_schema)
    )
    integrity_rule = Rule(
        "frame._corrupt IS NULL AND frame.hash <=> xxhash64(value)", "line is corrupt"
    )
    validated_df = with_rejection_reason(
        unwrapped_df, (integrity_rule, *not_null_rules("seq", "object_id"))
    )
    lines_df = materialize(
        validated_df.selectExpr(
            *source_schema.names,
            "file_path AS file_name",
            "nvl2(reason, value, NULL) AS line",
            "reason",
        )
    )
    rejected_df = lines_df.where("reason IS NOT NULL").select(
        "file_name", "line", "reason"
    )
    rejected_df.write.mode("append").parquet(quarantine_dir)
    return lines_df.where("reason IS NULL").select(*source_schema.names)


def _get_document_key(column: StructField) -> str:
    return DOCUMENT_KEYS.get(column.name, column.name)


def _is_timestamp(column: StructField) -> bool:
    return isinstance(column.dataType, TimestampNTZType)


def _convert_connector_column(column: StructField) -> Column:
    """Alias a connector column to its schema name, converting timestamps to UTC TIMESTAMP_NTZ."""
    expr = _get_document_key(column)
    if _is_timestamp(column):
        expr = f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({expr}) * INTERVAL '0.000001' SECOND"
    return F.expr(expr).alias(column.name)


def _get_wrapper_key(column: StructField) -> str | None:
    if column.name == "object_id":
        return "$oid"
    return "$date" if _is_timestamp(column) else None


def _get_export_type(column: StructField) -> DataType:
    wrapper_key = _get_wrapper_key(column)
    return (
        StructType([StructField(wrapper_key, column.dataType)])
        if wrapper_key
        else column.dataType
    )


def _unwrap_column(column: StructField) -> Column:
    value = col("frame.document")[_get_document_key(column)]
    wrapper_key = _get_wrapper_key(column)
    return value[wrapper_key] if wrapper_key else value
