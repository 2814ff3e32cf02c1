"""Strict, single-pass parsing of a JSON string column into a declared schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    try_parse_json,
)

from tiffin.functions.json_values import NUMBER_PATTERN, Reader


def json_object_schema(keys: Iterable[str]) -> str:
    """Return the DDL schema of a JSON object with one variant field per key."""
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


def parse_json(
    df: DataFrame,
    json_col: str,
    schema: str,
    into: str,
    as_written: Collection[str] = (),
) -> DataFrame:
    """Parse the JSON in ``json_col`` as ``schema`` and add it as the column ``into``.

    Malformed JSON yields null. A field that does not match the schema is also null, without
    affecting the other fields. Spark's parser ignores anything after the first value, so the input
    is wrapped in an array with its own hash as a sentinel second element. The sentinel is only
    found at that index if the input was exactly one JSON value.

    The parser normalises numbers such as ``1.50`` or ``1e2``. Numbers under the keys in
    ``as_written`` are quoted first to preserve their original formatting.
    """
    json_text = (
        _quote_json_numbers(json_col, as_written) if as_written else col(json_col)
    )
    sentinel_suffix = expr(f"concat(',', xxhash64({json_col}), ']')")
    wrapped_df = df.withColumn(
        "_framed", try_parse_json(concat(lit("["), json_text, sentinel_suffix))
    )
    parsed_value = expr(f"""
        CASE WHEN try_variant_get(_framed, '$[1]', 'bigint') = xxhash64({json_col})
             THEN try_variant_get(_framed, '$[0]', '{schema}') END
        """)
    return _add_columns_without_inlining(wrapped_df, {into: parsed_value}).drop(
        "_framed"
    )


def extract_typed_fields(
    df: DataFrame, struct_col: str, readers: Mapping[str, Reader]
) -> DataFrame:
    """Add one typed column per key in ``readers``, read from the parsed object ``struct_col``."""
    return _add_columns_without_inlining(
        df, {key: reader(f"{struct_col}.{key}") for key, reader in readers.items()}
    )


def _quote_json_numbers(json_col: str, keys: Iterable[str]) -> Column:
    """Quote the numeric values of ``keys`` in the JSON text, except for short integers.

    Keys may contain Unicode escapes. The pattern cannot match inside a string value, because the
    key's closing quote would be escaped there.
    """
    key_pattern = "|".join(
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in key) for key in keys
    )
    terminator = r"\s*+[,}]"
    short_integer = rf"(?:0|-?[1-9]\d{{0,17}}){terminator}"
    pattern = rf'("(?:{key_pattern})"\s*+:\s*+)(?!{short_integer})({NUMBER_PATTERN})(?={terminator})'
    return regexp_replace(json_col, pattern, '$1"$2"')


def _add_columns_without_inlining(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    With a plain projection, Catalyst would inline their expressions into every downstream filter.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))
