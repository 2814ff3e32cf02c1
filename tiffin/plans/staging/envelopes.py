"""Envelope format for staged documents: id, update time, and the full version as canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json
from pyspark.sql.types import StructField, StructType

from tiffin.sources.schemas import DOCUMENT_KEYS, Source

_JSON_FORMAT = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreNullFields": "false",
}


def to_envelopes(documents: DataFrame) -> DataFrame:
    """Serialize document versions with sorted keys, explicit nulls and whole-second timestamps."""
    columns = {
        DOCUMENT_KEYS.get(name, name): name
        for name in documents.columns
        if name != "seq"
    }
    document = struct(*(col(columns[key]).alias(key) for key in sorted(columns)))
    return documents.select(
        "object_id",
        to_json(document, _JSON_FORMAT).alias("object_value"),
        "update_ts",
        "seq",
    )


def from_envelopes(envelopes: DataFrame, source: Source) -> DataFrame:
    """Deserialize envelopes into the source schema. ``update_ts`` keeps its fractional seconds."""
    source_schema = StructType.fromDDL(source.schema)
    body_fields = [
        field for field in source_schema if field.name not in envelopes.columns
    ]
    json_keys = {
        field.name: DOCUMENT_KEYS.get(field.name, field.name) for field in body_fields
    }
    schema = StructType(
        [StructField(json_keys[field.name], field.dataType) for field in body_fields]
    )
    parsed = envelopes.withColumn(
        "body", from_json("object_value", schema, _JSON_FORMAT)
    )
    return parsed.selectExpr(
        "seq",
        "object_id",
        *(f"body.{key} AS {name}" for name, key in json_keys.items()),
        "update_ts",
    )
