"""Chat formatting: conversations as one training text with a loss mask.

A template declares the control strings around each turn, the roles whose text
is learnt, and the order of turns as a finite-state machine. Texts may hold the
control strings themselves; there a backslash is put after their first
character, so that no text can open or close a turn, and reading takes it out
again. Everything here is DataFrame functions, so the work stays in the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: After a turn that breaks the order, no later turn mends the conversation.
BROKEN = "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: `begin`, then `before_role` role `before_text` text `after_text` for each.

    `reserved` are further strings that a tokenizer may read as control tokens.
    White space around control strings is written but not reserved. `order`
    maps each state to the roles it takes and the state they lead to; a
    conversation starts in `start` and is complete in one of `complete`.
    """

    begin: str = "<|begin_of_text|>"
    before_role: str = "<|start_header_id|>"
    before_text: str = "<|end_header_id|>\n\n"
    after_text: str = "<|eot_id|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    learnt_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    order: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    complete: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        heads = {c[:1] for c in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or heads & set(control[1:]):
                raise ValueError(f"{control!r}: needs two characters, no backslash, and no first character of a control string later on")
            if any(other != control and other.startswith(control) for other in self.controls):
                raise ValueError(f"{control!r} begins another control string")

    @property
    def controls(self) -> list[str]:
        """The strings that texts must not hold, each once."""
        used = (self.begin, self.before_role, self.before_text, self.after_text, *self.reserved)
        return sorted({c.strip() for c in used} - {""})

    def _pattern(self, extra: str) -> str:
        """A control string with any number of backslashes, `extra` before them, after its first character."""
        heads = "".join(sorted({re.escape(c[0]) for c in self.controls}))
        tails = "|".join(sorted({re.escape(c[1:]) for c in self.controls}))
        return rf"([{heads}]){extra}(\\*(?:{tails}))"

    def escaped(self, text: Column) -> Column:
        """The text with one more backslash in each control string."""
        return F.regexp_replace(text, self._pattern(""), r"$1\\$2")

    def unescaped(self, text: Column) -> Column:
        """The inverse of `escaped`."""
        return F.regexp_replace(text, self._pattern(r"\\"), "$1$2")


def _check_order(roles: Column, template: ChatTemplate) -> Column:
    """Run the state machine over an array of roles: the last state and the first turn that broke the order."""
    steps = {f"{state}\n{role}": to for state, takes in template.order.items() for role, to in takes.items()}
    table = F.create_map(*(F.lit(x) for step in steps.items() for x in step))
    start = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("turns"), F.lit(None).cast("int").alias("broken_at"))

    def step(at: Column, role: Column) -> Column:
        to = F.coalesce(F.try_element_at(table, F.concat(at["state"], F.lit("\n"), role)), F.lit(BROKEN))
        turns = at["turns"] + 1
        return F.struct(
            to.alias("state"), turns.alias("turns"),
            F.coalesce(at["broken_at"], F.when(to == BROKEN, turns)).alias("broken_at"),
        )

    return F.aggregate(roles, start, step)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id, n_turns, valid, broken_at, segments.

    `segments` are the pieces of the training text in order, each with its
    `loss` flag; joined they are the whole text. `valid` says whether the turns
    follow the template's order to a complete end, `broken_at` names the first
    turn, from 1, that does not follow. Other conversations are formatted all
    the same, so that the caller decides.

    Turns are put in the order of their number, NULL first; equal numbers are
    ordered by role and text, and repeated rows are turns of their own. A NULL
    role or text is written as the empty one. Rows with a NULL id form one
    conversation. An empty table gives no rows; other columns are not read.
    A conversation is one training text, so its turns must fit into one string.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(template.before_role), template.escaped(t["role"]), F.lit(template.before_text))
        return F.array(
            piece(head, F.lit(False)),
            piece(template.escaped(t["text"]), t["role"].isin(*template.learnt_roles)),
            piece(F.lit(template.after_text), F.lit(False)),
        )

    return (
        turns.select(F.col(id_col).alias("id"), turn.alias("t"))
        .groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select(
            "id", "turns", _check_order(F.transform("turns", lambda t: t["role"]), template).alias("end"),
        )
        .select(
            F.col("id").alias(id_col), F.size("turns").cast("long").alias("n_turns"),
            F.col("end.state").isin(*template.complete).alias("valid"), "end.broken_at",
            F.concat(
                F.array(piece(F.lit(template.begin), F.lit(False))), F.flatten(F.transform("turns", written))
            ).alias("segments"),
        )
    )


def joined_text(segments: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, as it was before it was formatted."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescaped(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a training text, as an array of (role, text)."""

    def turn(written: Column) -> Column:
        # Texts cannot hold control strings, so the first one after the role ends it.
        role_at = len(template.before_role) + 1
        ends = F.instr(written, template.before_text)
        return F.struct(
            template.unescaped(F.substring(written, F.lit(role_at), ends - role_at)).alias("role"),
            template.unescaped(F.substring(written, ends + len(template.before_text), F.length(written))).alias("text"),
        )

    turns = F.split(F.substr(text, F.lit(len(template.begin) + 1)), re.escape(template.after_text))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: one row each with the digests of its turns and of its learnt text."""
    formatted = format_conversations(turns).withColumn("written", joined_text(F.col("segments")))
    learnt = formatted.withColumn("learnt", learnt_text(F.col("segments")))
    lines = F.transform(read_turns(F.col("written")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return learnt.withColumn("lines", lines).select(
        "conv_id", F.size("lines").cast("long").alias("n_turns"), F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("written").cast("long").alias("formatted_chars"), "valid", "broken_at",
    )
