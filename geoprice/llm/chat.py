"""Chat formatting from a declarative template, with a loss flag per text segment.

The template says how a turn is marked, which roles are learned from and which role
may follow which.  A finite-state machine over the roles checks the order of turns.
Control strings inside a text are escaped, so a formatted conversation can always be
read back turn by turn.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "", "!"


@dataclass(frozen=True)
class Template:
    """How conversations are written.

    A turn is ``open`` + role + ``body`` + text + ``close``.  These strings must not
    have a backslash.  ``follows`` maps each role to those that may come next, with
    the empty string for the start; ``ends`` are the roles a conversation may end on.
    """

    open: str = "<s>"
    body: str = "[INST]"
    close: str = "</s>"
    controls: tuple[str, ...] = ("[/INST]",)
    learned: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    ends: tuple[str, ...] = ("assistant",)

    def _inside(self, before: str) -> str:
        """A pattern for the place after a control string's first character."""
        quote = lambda s: "".join(f"\\x{{{ord(c):x}}}" for c in s)
        return "|".join(
            f"(?<={quote(c[0])}){before}(?=\\\\*{quote(c[1:])})" for c in (self.open, self.body, self.close, *self.controls)
        )

    def escape(self, text: Column) -> Column:
        """Put a backslash, or one more, after the first character of each control string."""
        return F.regexp_replace(text, self._inside(""), "\\\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inside("\\\\"), "")


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``valid``, ``segments``, ``formatted``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are put in the
    order of their number, then role, then text, nulls first; repeated rows stay.  A
    null role or text counts as empty.  ``segments`` holds the pieces of ``formatted``
    in order with their ``loss`` flags: true for the texts of learned roles alone.
    Conversations in a wrong order of turns are formatted too, with ``valid`` false.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    grouped = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), blank("role").alias("role"), blank("text").alias("text")))).alias("_turns")
    )
    moves = F.create_map(*[F.lit(x) for a, nexts in template.follows.items() for b in nexts for x in (f"{a}>{b}", b)])
    state = F.aggregate("_turns", F.lit(START), lambda s, t: F.coalesce(moves[F.concat(s, F.lit(">"), t.role)], F.lit(INVALID)))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        piece(F.concat(F.lit(template.open), template.escape(t.role), F.lit(template.body)), F.lit(False)),
        piece(template.escape(t.text), t.role.isin(*template.learned)),
        piece(F.lit(template.close), F.lit(False)),
    )))
    return grouped.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), state.isin(*template.ends).alias("valid"), segments.alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_turns(formatted: str | Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    parts = F.split(column, re.escape(template.close))
    marker = F.lit(template.body)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.body, 1)
        return F.struct(
            template.unescape(F.substr(role, F.lit(len(template.open) + 1))).alias("role"),
            template.unescape(F.substr(part, F.length(role) + F.length(marker) + 1)).alias("text"),
        )

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format all conversations, read them back, and digest what was read.

    ``turns_sha256`` covers role and text of each turn, each followed by a line break;
    ``loss_chars`` and ``loss_sha256`` the texts under the loss mask, unescaped.
    """
    text = lambda column: F.sha2(column.cast("binary"), 256)
    chats = format_conversations(turns, template).withColumn("_read", read_turns("formatted", template))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: template.unescape(s.text)), "")
    return chats.withColumn("_learned", learned).select(
        "conv_id",
        F.size("_read").cast("long").alias("n_turns"),
        text(F.array_join(F.transform("_read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        text(F.col("_learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
