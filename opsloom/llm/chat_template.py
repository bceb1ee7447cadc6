"""Render canonical turns as training text with a loss mask and parse it back, using only DataFrame functions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from opsloom.llm.chat_layouts import LAYOUTS, Layout, normalize_turns

LOSS_MASK_SCHEMA = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Roles and texts are escaped to prevent injection of these markers or other templates' ``reserved`` control strings:
    a backslash is inserted after the first character of each, and existing backslashes are doubled. Concatenating
    the rendered parts of a conversation is equivalent to rendering the whole conversation.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        markers = (self.turn_start, self.role_end, self.turn_end)
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "A control string needs at least two characters and no backslash"
            )
        suffixes = [
            marker[offset:] for marker in markers for offset in range(1, len(marker))
        ]
        if len(set(markers)) < 3 or any(
            a.startswith(b) or b.startswith(a) for a in markers for b in suffixes
        ):
            raise ValueError(
                "The three markers must differ, and none may begin inside another or itself"
            )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(
            map(
                re.escape,
                (self.turn_start, self.role_end, self.turn_end, *self.reserved),
            )
        )
        return regexp_replace(text, rf"(?s)(?=\\|{control_pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Return a struct of the ``formatted`` text and its ``loss_mask``, the text spans of ``trained_roles``.

        Spans use zero-based code point offsets and are end-exclusive.
        """

        def build_segment(turn: Column) -> Column:
            header = concat(
                lit(self.turn_start), self.escape(turn.role), lit(self.role_end)
            )
            is_trained = turn.role.isin(*self.trained_roles)
            return struct(
                header.alias("head"),
                self.escape(turn.text).alias("body"),
                is_trained.alias("trained"),
            )

        def update_mask(acc: Column, segment: Column) -> Column:
            start = acc.length + length(segment.head)
            end = start + length(segment.body)
            extended_mask = concat(
                acc.mask, array(struct(start, end)).cast(LOSS_MASK_SCHEMA)
            )
            mask = when(segment.trained, extended_mask).otherwise(acc.mask)
            return struct(
                (end + len(self.turn_end)).alias("length"), mask.alias("mask")
            )

        def assemble(segments: Column) -> Column:
            texts = transform(
                segments,
                lambda segment: concat(segment.head, segment.body, lit(self.turn_end)),
            )
            initial = struct(
                lit(0).cast("long").alias("length"),
                array().cast(LOSS_MASK_SCHEMA).alias("mask"),
            )
            mask = aggregate(segments, initial, update_mask)["mask"]
            return struct(
                array_join(texts, "").alias("formatted"), mask.alias("loss_mask")
            )

        # Wrap the segments in a single-element array so escaping runs once for both the text and the mask.
        return transform(array(transform(turns, build_segment)), assemble)[0]

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into turns."""

        def parse_turn(chunk: Column) -> Column:
            header, body = (
                substring_index(chunk, self.role_end, side) for side in (1, -1)
            )
            role = substr(header, lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Concatenate and unescape the text spans covered by the loss mask."""
        spans = transform(
            loss_mask,
            lambda span: substr(formatted, span.start + 1, span.end - span.start),
        )
        return self.unescape(array_join(spans, ""))


def format_chats(
    records: DataFrame,
    column: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Replace the JSON string in ``column`` with ``fingerprint``, ``layout``, ``formatted`` and ``loss_mask``.

    Every row is kept and formatted independently and in full, so duplicates are preserved and empty input stays empty.
    Null records and unknown layouts get nulls in the last three columns. An empty assistant text produces an empty
    span. Existing columns with the output names are overwritten, ``turns`` is dropped, and all others are preserved.
    """
    turns_df = normalize_turns(records, column, layouts).drop("formatted", "loss_mask")
    rendered_df = turns_df.select(
        struct("*").alias("row"), template.render(col("turns")).alias("rendered")
    )
    return rendered_df.select("row.*", "rendered.*").drop("turns")


def compute_conversation_digests(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted parts (``conv_id``, ``part``) and compute audit counts and SHA-256 digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256`` hashes the text
    covered by the loss mask. Each conversation is hashed as one value, so unlike in formatting it must fit in memory.
    """
    formatted = col("formatted")
    newline = lit("\n")
    lines = transform(
        template.parse(formatted),
        lambda turn: concat(turn.role, newline, turn.text, newline),
    )
    trained_text = template.trained_text(formatted, col("loss_mask"))
    parsed_part = struct(
        col("part").isNull(),
        "part",
        lines.alias("lines"),
        trained_text.alias("trained"),
    )
    conversations_df = parts_df.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_part)).alias("parts"),
        F.sum(length(formatted)).alias("formatted_chars"),
        F.min("layout").alias("layout"),
    )
    all_lines = flatten("parts.lines")
    all_trained_text = array_join("parts.trained", "")
    return conversations_df.select(
        "conv_id",
        array_size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        length(all_trained_text).cast("long").alias("loss_chars"),
        sha2(all_trained_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )
