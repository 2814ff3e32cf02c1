"""Pure-Python reference implementation of JSON equality, used to verify the Spark jobs."""

from __future__ import annotations

import json
from collections.abc import Hashable
from decimal import Decimal


def parse_hashable_json(text: str | None) -> Hashable:
    """Parse JSON into a hashable value that compares equal for equivalent documents.

    Arrays become tuples and objects become frozensets. Malformed input returns None.
    """
    try:
        return _to_hashable(json.loads(text, parse_float=Decimal, parse_constant=int))
    except (TypeError, ValueError):
        return None


def _to_hashable(value: object) -> Hashable:
    if isinstance(value, dict):
        return frozenset((key, _to_hashable(child)) for key, child in value.items())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    # Encode booleans as bytes because True == 1 in Python.
    return str(value).encode() if isinstance(value, bool) else value
