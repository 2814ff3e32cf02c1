"""Format turns as training text with a loss mask, and parse them back, using built-in SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format: ``<s><|role|>user<|text|>Hello</s><|role|>...``.

    Where a role or text holds one of them, or one of the ``reserved`` strings of other formats, a
    backslash is put after its first character. A string that already has backslashes there gets
    one more, so escaping can always be undone, and all other text stays as it is.
    """

    begin: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings must open with a character that is not inside any"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that must be escaped inside a turn."""
        return (self.begin, self.role, self.text, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, f"({self._opener(0)})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, rf"({self._opener(1)})\\", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs."""

        def parse_turn(segment: Column) -> Column:
            role = substring_index(segment, self.text, 1)
            text = substring_index(substring_index(segment, self.text, -1), self.end, 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = split(formatted, rf"\Q{self.role}\E")
        return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)

    def read_loss_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        texts = transform(
            spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
        )
        return array_join(transform(texts, self.unescape), "")

    def _opener(self, min_backslashes: int) -> str:
        return "|".join(
            rf"\Q{control[0]}\E(?=\\{{{min_backslashes},}}+\Q{control[1:]}\E)"
            for control in self.controls
        )


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    positions_per_part: int = 128,
) -> DataFrame:
    """Format and concatenate the ``turns`` of each ``conv_id``, ordered by record ``position``.

    Returns ``conv_id``, ``part``, the ``formatted`` text and ``loss_spans``, which holds the
    zero-based ``start`` and ``length``, in code points, of each ``trained_role`` text. A new part
    starts every ``positions_per_part`` positions, so very long conversations spread across tasks.

    Records with a null position go in a final, null part. Ties are ordered by their turns, and
    duplicates are kept. Records without turns are dropped. A null ``conv_id`` is treated as a
    regular id. Other columns are ignored, and empty input returns no rows.
    """
    group_keys = ("conv_id", "part")
    position_window = Window.partitionBy(*group_keys).orderBy("position", "turns")
    numbered_df = records.select(
        "conv_id",
        expr(f"position DIV {positions_per_part} AS part"),
        "position",
        "turns",
    ).withColumn("record", row_number().over(position_window))

    role = col("turn.role")
    text = col("turn.text")
    header = concat(lit(template.role), template.escape(role), lit(template.text))
    turns_df = numbered_df.select(
        *group_keys, "record", posexplode("turns").alias("place", "turn")
    ).select(
        *group_keys,
        "record",
        "place",
        (role == trained_role).alias("is_trained"),
        header.alias("head"),
        template.escape(text).alias("body"),
    )

    cumulative_window = Window.partitionBy(*group_keys).orderBy("record", "place")
    turn_text = concat("head", "body", lit(template.end))
    body_end = (
        len(template.begin)
        + F.sum(length(turn_text)).over(cumulative_window)
        - len(template.end)
    )
    offsets_df = turns_df.withColumn("start", (body_end - length("body")).cast("int"))
    sorted_turns = sort_array(collect_list(struct("start", turn_text.alias("written"))))
    loss_span = when(col("is_trained"), struct("start", length("body").alias("length")))
    return offsets_df.groupBy(*group_keys).agg(
        concat(lit(template.begin), array_join(sorted_turns["written"], "")).alias(
            "formatted"
        ),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def compute_conversation_checksums(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`format_conversations` and checksum it, to audit an export.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (over one line per role and per text),
    ``loss_chars`` and ``loss_sha256`` (over the text in the loss spans), and ``formatted_chars``.
    SHA-256 has no partial aggregation, so each conversation must fit in a single task.
    """
    turns = template.read_turns(col("formatted"))
    lines = transform(
        turns, lambda turn: format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    parsed_part = struct(
        col("part").isNull(),
        "part",
        array_join(lines, "").alias("turns"),
        template.read_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
    )
    conversations_df = (
        parts.select("conv_id", parsed_part, size(turns), length("formatted"))
        .toDF("conv_id", "read", "turns", "chars")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("read")), F.sum("turns"), F.sum("chars"))
        .toDF("conv_id", "read", "n_turns", "formatted_chars")
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(read.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(read.loss, ''))) AS loss_chars",
        "sha2(array_join(read.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
