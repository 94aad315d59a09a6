"""Rebuild conversations from their event logs and write them as training text.

A chat service logs what happens, not what is left of it: a message begins,
streamed pieces follow, a user edits it, an answer is generated anew. Folding a
message's events in their order gives its final text; the messages in their
order give the conversation. Messages are folded each by itself, so of a very
long conversation only the final texts come together.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ChatTemplate(NamedTuple):
    """A turn is ``opening``, its role, ``text``, its text and ``closing``.

    ``control`` are the strings that no text may contain as they are. Inside
    texts a backslash goes behind their first character, and backslashes are
    doubled, so every text can be read back.
    """

    opening: str = "<turn "
    text: str = ">\n"
    closing: str = "</turn>\n"
    control: tuple[str, ...] = ("<turn ", "</turn>")

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for mark in self.control:
            text = F.replace(text, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        for mark in self.control:
            text = F.replace(text, F.lit(mark[0] + "\\" + mark[1:]), F.lit(mark))
        return F.replace(text, F.lit("\\\\"), F.lit("\\"))


TEMPLATE = ChatTemplate()


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)`` of every message in a log.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``seq`` (the order of the log), ``kind``, ``role`` and ``text``:

    * ``start`` and ``regenerate`` begin the text anew, ``edit`` replaces it;
    * ``delta``, or any other kind, adds to it.

    A null text adds nothing. The role is the last one given. An event that was
    delivered twice counts once. Events with the same ``seq`` count in the
    order of kind and text, those without one come first.
    """
    event = ("seq", "kind", "text", "role")
    backwards = Window.partitionBy("conv_id", "message").orderBy(*[F.col(c).desc() for c in event])
    begins = F.coalesce(F.col("kind").isin("start", "regenerate", "edit"), F.lit(False)).cast("int")
    folded = events.select(
        "conv_id",
        "message",
        *event,
        F.lag(F.struct(*event)).over(backwards).eqNullSafe(F.struct(*event)).alias("again"),
        # Texts begun anew at this event or later; the last of them, and what follows it, counts.
        (F.sum(begins).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - begins).alias("begun_later"),
    )
    place = F.struct(*event[:3])
    pieces = F.sort_array(F.collect_list(F.when((F.col("begun_later") == 0) & ~F.col("again"), place)))
    return folded.groupBy("conv_id", "message").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), place)).alias("role"),
        F.array_join(F.transform(pieces, lambda piece: F.coalesce(piece["text"], F.lit(""))), "").alias("text"),
    )


def format_chats(events: DataFrame, learn_role: str = "assistant", template: ChatTemplate = TEMPLATE) -> DataFrame:
    """``(conv_id, segments)``: every conversation of a log as text for training.

    ``segments`` are pieces of text, each with ``learn``: whether a loss is
    taken on its tokens. That is so for the final texts of ``learn_role``, not
    for the marks around them. All segments one after another are the text. A
    null role is an empty one, and a null ``conv_id`` is a conversation of its
    own. ``events`` are those of ``final_messages``.
    """
    messages = final_messages(events)
    role = F.coalesce("role", F.lit(""))
    segments = F.array(
        F.struct(F.concat(F.lit(template.opening), F.url_encode(role), F.lit(template.text)).alias("text"), F.lit(False).alias("learn")),
        F.struct(template.escape(F.col("text")).alias("text"), (role == learn_role).alias("learn")),
        F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("learn")),
    )
    turns = F.sort_array(F.collect_list(F.struct("message", segments.alias("segments"))))
    return messages.groupBy("conv_id").agg(F.flatten(F.transform(turns, lambda turn: turn["segments"])).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda segment: segment["text"]), "")


def learnt_texts(segments: str = "segments", template: ChatTemplate = TEMPLATE) -> Column:
    """The texts under the loss mask, as the log had them."""
    return F.transform(F.filter(segments, lambda segment: segment["learn"]), lambda segment: template.unescape(segment["text"]))


def read_turns(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """``array<struct<role, text>>`` of a formatted text: what ``format_chats`` wrote."""
    turns = F.split(F.substring(formatted, 1, F.length(formatted) - len(template.closing)), "\\Q" + template.closing + "\\E")

    def turn(text: Column) -> Column:
        body = F.instr(text, F.lit(template.text)) + len(template.text)
        role = F.substring(text, F.lit(len(template.opening) + 1), body - len(template.text) - len(template.opening) - 1)
        return F.struct(
            F.url_decode(role).alias("role"),
            template.unescape(F.substring(text, body, F.length(text))).alias("text"),
        )

    return F.transform(turns, turn)
