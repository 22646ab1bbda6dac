"""Format conversations as training text with a loss mask, using only Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinfold.errors import InvalidCall

TURNS_PER_CHUNK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format, loss masking and role ordering rules for conversations.

    A turn is rendered as `turn_start`, the role, a newline, the text and `turn_end`. Text from
    `loss_roles` is included in the loss, as is the closing delimiter if `learn_turn_end` is set.

    Role order is validated by a finite-state machine whose state is the previous role: a conversation
    must start with one of `first_roles`, and `next_roles` defines the allowed transitions.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    between_turns: str = "\n"
    escape_character: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )

    def __post_init__(self) -> None:
        delimiters = self.turn_start, self.turn_end
        if (
            len(self.escape_character) != 1
            or self.escape_character in "\n".join(delimiters) + self.between_turns
        ):
            raise InvalidCall(
                "the escape must be a single character that the template uses nowhere else"
            )
        if any(
            len(delimiter) < 2
            or "\n" in delimiter
            or delimiter[0] in delimiters[0][1:] + delimiters[1][1:]
            for delimiter in delimiters
        ):
            raise InvalidCall(
                "a turn mark needs several characters on one line, the first used only there"
            )
        if delimiters[0].startswith(delimiters[1]) or delimiters[1].startswith(
            delimiters[0]
        ):
            raise InvalidCall("neither turn mark may begin with the other")

    def escape(self, text: Column) -> Column:
        """Double each escape character, then insert one after the first character of each turn delimiter."""
        escape_char = self.escape_character
        text = F.replace(text, F.lit(escape_char), F.lit(2 * escape_char))
        for delimiter in (self.turn_start, self.turn_end):
            text = F.replace(
                text,
                F.lit(delimiter),
                F.lit(delimiter[0] + escape_char + delimiter[1:]),
            )
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, f"(?s){re.escape(self.escape_character)}(.)", "$1"
        )

    def allows(self, is_first: Column, state: Column, role: Column) -> Column:
        """Return whether the state machine allows a transition to `role`."""
        allowed_transitions = [
            F.struct(F.lit(from_role).alias("state"), F.lit(to_role).alias("role"))
            for from_role, to_roles in self.next_roles.items()
            for to_role in to_roles
        ]
        transition = F.struct(state.alias("state"), role.alias("role"))
        return F.when(is_first, role.isin(*self.first_roles)).otherwise(
            transition.isin(*allowed_transitions)
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of (`text`, `loss`) structs."""
        is_loss_role = role.isin(*self.loss_roles)
        escaped_role = F.replace(
            self.escape(role), F.lit("\n"), F.lit(self.escape_character + "\n")
        )
        parts = (
            (F.concat(F.lit(self.turn_start), escaped_role, F.lit("\n")), F.lit(False)),
            (self.escape(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & F.lit(self.learn_turn_end)),
            (F.lit(self.between_turns), F.lit(False)),
        )
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into the original `role` and `text` of each turn."""
        escape_pattern = re.escape(self.escape_character)
        pattern = f"(?s)^((?:[^{escape_pattern}\\n]++|{escape_pattern}.)*+)\\n(.*){re.escape(self.turn_end)}"

        def parse_turn(turn: Column) -> Column:
            role, text = (
                self.unescape(F.regexp_extract(turn, pattern, group))
                for group in (1, 2)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_start)), ""),
            parse_turn,
        )


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute `position`, `in_order` and `segments` for each (`conv_id`, `turn`, `role`, `text`) row.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. `in_order` is true if
    the template allows the transition from the previous turn; the turn is formatted either way. Null
    roles and texts become empty strings, duplicate rows count as separate turns, and rows with a null
    `conv_id` form one conversation.

    Turns are sorted in chunks of `TURNS_PER_CHUNK` turn numbers. Only each chunk's size and final state
    carry over to the next, so even a very large conversation is distributed across many tasks.
    """
    segments = template.segments(F.col("role"), F.col("text")).alias("segments")
    return _run_state_machine(_fill_nulls(turns_df), template).select(
        "conv_id", "position", "role", "in_order", segments
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per `conv_id` with its `segments` (see `format_turns`), full `text` and `valid` flag.

    `first_fault` is the position of the first out-of-order turn, or null if the conversation is valid.
    The state machine only needs the roles, so the text is shuffled only once. Each conversation must
    fit in a single Spark value; use `format_turns` for any that might not.
    """
    filled_df = _fill_nulls(turns_df)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("conv_id").alias("key")
    out_of_order_df = (
        _run_state_machine(filled_df.drop("text"), template)
        .filter(~F.col("in_order"))
        .select(join_key, "position")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "role", "text"))
    )
    segments = F.flatten(
        F.transform(
            sorted_turns, lambda turn: template.segments(turn["role"], turn["text"])
        )
    )
    return (
        filled_df.select(join_key, "turn", "role", "text")
        .repartition("key")
        .groupBy("key")
        .agg(segments.alias("segments"))
        .join(
            out_of_order_df.groupBy("key").agg(F.min("position").alias("first_fault")),
            "key",
            "left",
        )
        .select("key.conv_id", "segments", "first_fault")
        .withColumns(
            {
                "text": F.array_join("segments.text", ""),
                "valid": F.isnull("first_fault"),
            }
        )
    )


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text of all segments included in the loss, concatenated in order."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _fill_nulls(turns_df: DataFrame) -> DataFrame:
    filled_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    return turns_df.select("conv_id", "turn", *filled_columns)


def _run_state_machine(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add `position` and `in_order`. Ties on `turn` are broken by the columns that follow it."""
    sort_columns = turns_df.drop("conv_id").columns
    chunked_df = turns_df.withColumn("chunk", F.floor(F.col("turn") / TURNS_PER_CHUNK))
    last_role = F.max(F.struct("turn", "role"))["role"]
    chunk_stats_df = chunked_df.groupBy("conv_id", "chunk").agg(
        F.count("*").alias("n_turns"), last_role.alias("last_role")
    )
    conversation_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("chunk")
    )
    join_key = F.struct("conv_id", "chunk").alias("key")
    entry_states_df = chunk_stats_df.select(
        join_key,
        (F.sum("n_turns").over(conversation_window) - F.col("n_turns")).alias(
            "n_before"
        ),
        F.lag("last_role").over(conversation_window).alias("entry_state"),
    )

    chunk_window = Window.partitionBy("key").orderBy(*sort_columns)
    position = F.col("n_before") + F.row_number().over(chunk_window) - 1
    state = F.coalesce(F.lag("role").over(chunk_window), "entry_state")
    in_order = template.allows(position == 0, state, F.col("role"))
    return (
        chunked_df.select(join_key, *sort_columns)
        .join(entry_states_df, "key")
        .select(
            "key.conv_id",
            *sort_columns,
            position.alias("position"),
            in_order.alias("in_order"),
        )
    )
