"""Formatting conversations for training, from a declarative template. Built-in functions only.

A finite-state machine, whose state is the role that spoke last, checks the order of the turns and emits each turn as
text segments that are flagged for the loss. Conversations are worked on in blocks of turns, and only each block's
first and last role pass between blocks, so a conversation with very many numbered turns is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.llm.expressions import let, text_or_empty

# The state before the first turn.
START_STATE = None

# A conversation with more turns than this is rendered in several rows.
TURNS_PER_PART = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``.

    ``may_follow`` lists the roles allowed in each state, and ``final_roles`` the states in which a conversation may
    end. The loss covers the texts of ``trained_roles``, and their ``turn_end`` too if ``train_on_end``. A control
    string inside a text or role is written as ``escape`` and a digit, and so is ``escape`` itself.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str
    may_follow: Mapping[str | None, Collection[str]]
    final_roles: Collection[str]
    trained_roles: Collection[str]
    train_on_end: bool = True
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        controls = self.turn_start, self.turn_end, self.role_end
        if (
            len(self.escape) != 1
            or self.escape.isdigit()
            or any(self.escape in control for control in controls)
        ):
            raise ValueError(
                "The escape must be one character, other than a digit, that is in no control string"
            )
        if not all(controls) or any(control[0].isdigit() for control in controls):
            raise ValueError("A control string can't be empty or start with a digit")

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        """A text in which no control string is left. ``role_end`` is one only in a role."""
        for control, code in self._codes()[: None if in_role else -1]:
            text = F.replace(text, F.lit(control), F.lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        """The exact reverse of ``escaped``."""
        for control, code in reversed(self._codes()):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text

    def _codes(self) -> list[tuple[str, str]]:
        controls = self.escape, self.turn_start, self.turn_end, self.role_end
        return [
            (control, f"{self.escape}{digit}") for digit, control in enumerate(controls)
        ]


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>",
    separator="\n",
    may_follow={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    final_roles=("assistant",),
    trained_roles=("assistant",),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = CHATML, block_turns: int = 1000
) -> DataFrame:
    """For each row of ``conv_id``, ``turn``, ``role`` and ``text``, its place, its segments and what is wrong with it.

    Returns ``conv_id``, ``position`` (from 0), ``segments`` (each a ``text`` and its ``loss`` flag) and ``fault``,
    which is null, ``out_of_order`` or ``unfinished``. Faulty turns are formatted like any other, and the machine goes
    on from their role. ``block`` and ``is_only_block`` tell ``render_conversations`` which turns are together already.

    A null text or role counts as empty, and a null id is a conversation like any other. Turns without a number come
    last, and ties go by role and text. A repeated row is a repeated turn. Texts are kept whole, other columns are
    ignored, and no rows give none.
    """
    block = F.struct(
        "conv_id", F.floor(F.col("turn") / block_turns).alias("number")
    ).alias("block")
    role = text_or_empty("role").alias("role")
    place = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col("role").isNull().alias("unnamed"),
        role,
    )
    rows = turns.select(block, place.alias("place"), text_or_empty().alias("text"))

    summary = (
        F.count("*").alias("n"),
        F.min("place")["role"].alias("first"),
        F.max("place")["role"].alias("last"),
    )
    by_block = Window.partitionBy("block.conv_id").orderBy(
        F.col("block.number").asc_nulls_last()
    )
    handovers = (
        rows.groupBy("block")
        .agg(*summary)
        .select(
            "block",
            (F.sum("n").over(by_block) - F.col("n")).alias("n_before"),
            F.lag("last").over(by_block).alias("entry_state"),
            F.lead("first").over(by_block).isNull().alias("in_last_block"),
        )
    )
    in_block = Window.partitionBy("block").orderBy("place", "text")
    neighbours = {
        "index": F.row_number().over(in_block) - 1,
        "previous": F.lag("place.role").over(in_block),
        "following": F.lead("place.role").over(in_block),
    }
    linked = rows.withColumns(neighbours).join(handovers, "block")

    role = F.col("place.role")
    state = F.coalesce("previous", "entry_state")
    ends_badly = (
        F.col("in_last_block")
        & F.col("following").isNull()
        & ~role.isin(*template.final_roles)
    )
    return linked.select(
        "block.conv_id",
        (F.col("n_before") + F.col("index")).alias("position"),
        _build_segments(template, role, F.col("text")).alias("segments"),
        F.when(~_is_valid_transition(template, state, role), "out_of_order")
        .when(ends_badly, "unfinished")
        .alias("fault"),
        "block",
        (F.col("in_last_block") & (F.col("n_before") == 0)).alias("is_only_block"),
    )


def render_conversations(
    formatted: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Join the turns of ``format_turns`` into one row per ``conv_id`` and ``part`` of up to ``part_turns`` turns.

    Returns the part's ``segments``, their joined ``text``, and ``n_faults``, which is 0 if its turns are in order.
    Only the conversations that span several blocks are shuffled again. A repeated turn is rendered each time, and no
    turns give no rows.
    """

    def joined(rows: DataFrame, *together: str) -> DataFrame:
        turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
        parts = rows.groupBy(
            *together, "conv_id", F.floor(F.col("position") / part_turns).alias("part")
        )
        return parts.agg(
            F.flatten(turns["segments"]).alias("segments"),
            F.count("fault").alias("n_faults"),
        )

    in_place = joined(formatted.where("is_only_block"), "block").drop("block")
    gathered = joined(formatted.where("NOT is_only_block"))
    return in_place.unionByName(gathered).withColumn(
        "text", F.array_join("segments.text", "")
    )


def parse_turns(text: Column | str = "text", template: ChatTemplate = CHATML) -> Column:
    """The ``role`` and ``text`` of each turn in a rendered text, as they were given."""

    def turn(written: Column) -> Column:
        body = F.left(
            written, F.length(written) - len(template.turn_end + template.separator)
        )
        role = F.substring_index(body, template.role_end, 1)
        said = F.substr(body, F.length(role) + len(template.role_end) + 1)
        return F.struct(
            template.unescaped(role).alias("role"),
            template.unescaped(said).alias("text"),
        )

    starts = "".join(f"\\x{{{ord(character):x}}}" for character in template.turn_start)
    return let(
        F.split(column(text), starts),
        lambda parts: F.transform(F.slice(parts, 2, F.size(parts)), turn),
    )


def extract_loss_text(
    segments: Column | str = "segments", template: ChatTemplate = CHATML
) -> Column:
    """All the text that the loss covers, unescaped and in order."""
    return template.unescaped(
        F.array_join(
            F.filter(column(segments), lambda segment: segment["loss"])["text"], ""
        )
    )


def _is_valid_transition(template: ChatTemplate, state: Column, role: Column) -> Column:
    moves = [
        F.when(state.eqNullSafe(before), role.isin(*roles))
        for before, roles in template.may_follow.items()
    ]
    return F.coalesce(*moves, F.lit(False))


def _build_segments(template: ChatTemplate, role: Column, text: Column) -> Column:
    trained = role.isin(*template.trained_roles)
    header = F.concat(
        F.lit(template.turn_start),
        template.escaped(role, in_role=True),
        F.lit(template.role_end),
    )
    segments = [
        (header, False),
        (template.escaped(text), trained),
        (template.turn_end, trained & F.lit(template.train_on_end)),
        (template.separator, False),
    ]
    return F.array(
        *[
            F.struct(F.lit(part).alias("text"), F.lit(loss).alias("loss"))
            for part, loss in segments
        ]
    )
