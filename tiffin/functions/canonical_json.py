"""Canonical JSON serialization, so that equal values can be compared as strings.

Keys are sorted by code point at every depth, non-ASCII text is unescaped, whitespace is removed,
and numbers have no exponent or trailing zeros unless they would be very long.
"""

from __future__ import annotations

import json
import re
import sys
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, to_json, when

# Spark's variant writer produces canonical output except in four cases, which this pattern matches:
# exponents and very long numbers, which it parses as doubles; escaped surrogates, which it loses
# when they are unpaired; and characters from U+E000 up, which it sorts in UTF-16 order.
_VARIANT_UNSAFE_PATTERN = (
    r"[:,\[]\s*+-?(?:[\d.]++[eE]|[\d.]{38})|\\u[d-fD-F]|[\uE000-\uFFFF]"
)

_MAX_PLAIN_EXPONENT = 60
_ESCAPE_PATTERN = re.compile(r'["\\\x00-\x1f\ud800-\udfff]')
_SHORT_ESCAPES = {
    '"': '"',
    "\\": "\\",
    "\b": "b",
    "\t": "t",
    "\n": "n",
    "\f": "f",
    "\r": "r",
}

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def needs_python_fallback(text_col: str) -> Column:
    """Return true for JSON text that the JVM might not serialize in canonical form."""
    return col(text_col).rlike(_VARIANT_UNSAFE_PATTERN)


def canonical_json(
    text_col: str, variant_col: str, use_python_fallback: bool = True
) -> Column:
    """Canonicalize a JSON object or array, given its text column and its ``variant`` column.

    Nearly all documents are serialized in the JVM. The Python UDF receives null for those, and the
    raw text only for documents that need the fallback. If none do, set ``use_python_fallback`` to
    False to skip the UDF entirely.
    """
    if not use_python_fallback:
        return to_json(variant_col)
    fallback_text = when(
        col(variant_col).isNotNull() & needs_python_fallback(text_col), col(text_col)
    )
    return coalesce(
        arrow_udf(_canonicalize_batch, "string")(fallback_text), to_json(variant_col)
    )


def _canonicalize_batch(texts: pa.Array) -> pa.Array:
    if texts.null_count == len(texts):
        return texts
    exact_context = Context(prec=MAX_PREC, Emax=MAX_EMAX, Emin=MIN_EMIN, traps=[])

    def parse_number(literal: str) -> Decimal:
        return exact_context.normalize(exact_context.create_decimal(literal))

    decode = json.JSONDecoder(parse_int=parse_number, parse_float=parse_number).decode
    return pa.array(
        [text and _write(decode(text)) for text in texts.to_pylist()], texts.type
    )


def _write(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_write(key)}:{_write(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_write, value)) + "]"
    if isinstance(value, str):
        return '"' + _ESCAPE_PATTERN.sub(_escape, value) + '"'
    if isinstance(value, Decimal):
        notation = "f" if abs(value.adjusted()) <= _MAX_PLAIN_EXPONENT else "E"
        return format(value, notation) if value else "0"
    return json.dumps(value)


def _escape(match: re.Match[str]) -> str:
    return "\\" + _SHORT_ESCAPES.get(match[0], f"u{ord(match[0]):04X}")
