"""Readers that parse a loosely typed JSON value into a typed column.

Each takes the name of a ``variant`` column and returns null if the value is missing, JSON null or
invalid. Spark's built-in casts are too lenient for financial data: they read ``true`` as 1, ``4.5``
as the integer 4 and ``" 5"`` as 5.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tiffin.functions.money import MONEY_TYPE

Reader = Callable[[str], Column]

# Patterns that a string must fully match to be parsed as an integer, a number or a timestamp.
_INTEGER_PATTERN = r"-?(0|[1-9]\d*)"
NUMBER_PATTERN = _INTEGER_PATTERN + r"(\.\d+)?([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"

# Maps Spark type name prefixes to JSON types. Any other prefix is a number.
_JSON_TYPES = {
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "ARRA": "array",
    "OBJE": "object",
}


def read_text(value: str) -> Column:
    """Read a string, number or boolean as a string. Return null for objects and arrays."""
    return expr(
        f"CASE WHEN NOT endswith(schema_of_variant({value}), '>') THEN CAST({value} AS string) END"
    )


def read_integer(value: str) -> Column:
    """Parse a quoted or unquoted 32-bit integer that has no decimal point or exponent."""
    return expr(f"""
        CASE schema_of_variant({value})
            WHEN 'BIGINT' THEN try_cast(to_json({value}) AS int)
            WHEN 'STRING' THEN {_cast_string_sql(value, _INTEGER_PATTERN, "int")}
        END
        """)


def read_money(value: str) -> Column:
    """Parse a quoted or unquoted number, rounded half away from zero to cents. Null on overflow."""
    # Only a number's JSON text casts successfully, and this is faster than casting the variant.
    unquoted = f"try_cast(to_json({value}) AS {MONEY_TYPE})"
    # Check the magnitude as a double first, because exact rounding is slow for extreme exponents.
    magnitude = f"abs({_cast_string_sql(value, NUMBER_PATTERN, 'double')})"
    exact = _cast_string_sql(value, NUMBER_PATTERN, MONEY_TYPE)
    quoted = (
        f"CASE WHEN {magnitude} < 1e-3 THEN 0 WHEN {magnitude} < 1e13 THEN {exact} END"
    )
    return expr(f"coalesce({unquoted}, {quoted})")


def read_time(value: str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss``, allowing ``T`` and up to six fractional digits."""
    return expr(_cast_string_sql(value, _TIMESTAMP_PATTERN, "timestamp_ntz"))


def get_raw_number_keys(readers: Mapping[str, Reader]) -> list[str]:
    """Return the keys whose readers need a number's original literal, not just its value."""
    return [
        key for key, reader in readers.items() if reader in (read_text, read_integer)
    ]


def is_missing_or_null(value: str) -> Column:
    """Return true where the key is missing or its value is JSON null."""
    return expr(f"{value} IS NULL OR is_variant_null({value})")


def json_type_sql(value: str) -> str:
    """Return SQL for the value's JSON type: string, number, boolean, null, object or array."""
    map_entries = ", ".join(
        f"'{prefix}', '{name}'" for prefix, name in _JSON_TYPES.items()
    )
    return (
        f"coalesce(map({map_entries})[left(schema_of_variant({value}), 4)], 'number')"
    )


def _cast_string_sql(value: str, pattern: str, target_type: str) -> str:
    full_match = rf"regexp_extract(CAST({value} AS string), r'\A{pattern}\z', 0)"
    return f"try_cast({full_match} AS {target_type})"
