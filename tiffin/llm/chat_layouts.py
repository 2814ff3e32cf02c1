"""Normalize chat records from multiple JSON layouts into a common turn schema.

A record's fingerprint is a hash of its nested field paths. It selects a layout, which declares the
role and text paths. Fields that no layout reads are excluded from the hash, so ids and other
metadata do not affect layout detection. Uses only built-in expressions and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    flatten,
    lit,
    map_entries,
    nullif,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tiffin.llm.frames import coalesce_empty


@dataclass(frozen=True)
class TurnSpec:
    """A single turn with a fixed role, joining the non-empty ``paths`` fields with a blank line."""

    role: str
    paths: tuple[str, ...]
    skip_if_empty: bool = False

    def turns(self, record: Column) -> Column:
        """Return the turn wrapped in an array."""
        parts = (
            nullif(_get_text_at_path(record, path), lit("")) for path in self.paths
        )
        turn_array = array(_make_turn_struct(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turn_array
        )


@dataclass(frozen=True)
class MessageListSpec:
    """One turn per item of the list at ``path``, or for the record itself if ``path`` is None.

    ``role`` and ``texts`` are paths relative to an item. The first non-null of ``texts`` is used.
    """

    path: str | None
    role: str
    texts: tuple[str, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The field paths this spec reads, relative to the record root."""
        prefix = f"{self.path}[]." if self.path else ""
        return tuple(prefix + path for path in (self.role, *self.texts))

    def turns(self, record: Column) -> Column:
        """Return the turns in list order."""

        def parse_turn(item: Column) -> Column:
            role = _get_text_at_path(item, self.role)
            mapped_roles = (
                when(role == old, new) for old, new in self.role_names.items()
            )
            texts = (_get_text_at_path(item, path) for path in self.texts)
            return _make_turn_struct(coalesce(*mapped_roles, role), coalesce(*texts))

        return transform(
            _get_array_at_path(record, self.path) if self.path else array(record),
            parse_turn,
        )


@dataclass(frozen=True)
class ChatLayout:
    """A JSON layout for conversations. A record matches if only ``optional`` paths are missing."""

    name: str
    parts: tuple[TurnSpec | MessageListSpec, ...]
    optional: tuple[str, ...] = ("system",)

    def shapes(self) -> Iterator[list[str]]:
        """Yield each sorted set of field paths that matches this layout."""
        paths = {path for part in self.parts for path in part.paths}
        optional = sorted(paths.intersection(self.optional))
        for count in range(len(optional) + 1):
            for missing in combinations(optional, count):
                yield sorted(paths.difference(missing))


_SYSTEM_TURN = TurnSpec("system", ("system",), skip_if_empty=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}


def _make_exchange_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> ChatLayout:
    parts = (
        _SYSTEM_TURN,
        TurnSpec("user", prompt_paths),
        TurnSpec("assistant", (response_path,)),
    )
    return ChatLayout(name, parts, optional=("system", *prompt_paths[1:]))


CHAT_LAYOUTS = (
    _make_exchange_layout("prompt_completion", ("prompt",), "completion"),
    _make_exchange_layout("prompt_response", ("prompt",), "response"),
    _make_exchange_layout("question_answer", ("question",), "answer"),
    _make_exchange_layout("instruction_output", ("instruction", "input"), "output"),
    _make_exchange_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    ChatLayout(
        "messages", (_SYSTEM_TURN, MessageListSpec("messages", "role", ("content",)))
    ),
    ChatLayout(
        "message_parts",
        (
            _SYSTEM_TURN,
            MessageListSpec("messages", "role", ("content[].text", "content")),
        ),
        optional=("system", "messages[].content"),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageListSpec("conversations", "from", ("value",), _ROLE_ALIASES),
        ),
    ),
    ChatLayout("single_turn", (MessageListSpec(None, "role", ("text",)),)),
)


def parse_chat_records(
    records: DataFrame, layouts: Sequence[ChatLayout] = CHAT_LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record``, which holds a conversation or its fragment at ``position``.

    Returns ``conv_id``, ``position``, ``record``, ``fingerprint``, ``layout`` and ``turns``, an
    array of ``role`` and ``text`` structs. A null role or text becomes an empty string. Records
    that are null, are invalid JSON or match no layout are kept with null layout and turns, so they
    can be quarantined. Duplicate rows are kept, other columns are ignored, and empty input returns
    no rows.
    """
    shapes = [(shape, layout.name) for layout in layouts for shape in layout.shapes()]
    if len({tuple(shape) for shape, _ in shapes}) < len(shapes):
        raise ValueError("two layouts have the same field paths")
    known_paths = sorted({f".{path}" for shape, _ in shapes for path in shape})
    max_depth = max(path.count(".") + path.count("[]") for path in known_paths)
    layout_by_fingerprint = create_map(
        *chain.from_iterable(
            (xxhash64(lit([f".{path}" for path in shape])), lit(name))
            for shape, name in shapes
        )
    )

    parsed = col("parsed")
    matched_paths = array_intersect(lit(known_paths), field_paths(parsed, max_depth))
    turn_exprs = (
        when(
            col("layout") == layout.name,
            concat(*(part.turns(parsed) for part in layout.parts)),
        )
        for layout in layouts
    )
    # Generators block predicate pushdown, so each record is parsed and hashed only once.
    return (
        records.select("conv_id", "position", "record")
        .withColumn("parsed", explode(array(try_parse_json("record"))))
        .withColumn("fingerprint", explode(array(xxhash64(matched_paths))))
        .withColumn("layout", try_element_at(layout_by_fingerprint, col("fingerprint")))
        .withColumn("turns", coalesce(*turn_exprs))
        .drop("parsed")
    )


def field_paths(value: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return a variant's leaf paths up to ``depth`` levels deep, such as ``.messages[].role``."""
    current_path = lit("") if prefix is None else prefix
    if not depth:
        return array(current_path)

    def make_child(segment: Column, child_value: Column) -> Column:
        return struct(
            concat(current_path, segment).alias("path"), child_value.alias("value")
        )

    fields = map_entries(value.try_cast("map<string, variant>"))
    children = coalesce(
        transform(
            fields,
            lambda entry: make_child(concat(lit("."), entry["key"]), entry["value"]),
        ),
        transform(
            value.try_cast("array<variant>"), lambda item: make_child(lit("[]"), item)
        ),
    )
    child_paths = transform(
        children, lambda child: field_paths(child["value"], depth - 1, child["path"])
    )
    return coalesce(flatten(child_paths), array(current_path))


def _make_turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce_empty(role).alias("role"), coalesce_empty(text).alias("text")
    )


def _get_array_at_path(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _get_text_at_path(value: Column, path: str) -> Column:
    """Return the text at ``path``, concatenating the item texts if the path traverses an array."""
    head, array_marker, rest = path.partition("[].")
    if not array_marker:
        return try_variant_get(value, f"$.{path}", "string")
    return array_join(
        transform(
            _get_array_at_path(value, head), lambda item: _get_text_at_path(item, rest)
        ),
        "",
    )
