"""Conversations rebuilt from chat logs and written as training text with a loss mask.

A log holds events: a ``delta`` adds a piece of streamed text to a turn, an ``edit``
replaces the turn's text, and a ``regenerate`` clears it for a new answer.  Both of the
latter also withdraw what was said in later turns before them.  Events of a conversation
meet in one task once, sorted by turn; what is left of every turn is then rendered as

    [INST] role [/INST] text</s>

Control strings inside roles and texts get a backslash after their bracket, and one more
where they have some already, so that reading a text back gives exactly what was said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPENING, CLOSING, END = "[INST] ", " [/INST] ", "</s>"
#: What follows the bracket of a control string: <s>, </s>, [INST] or [/INST].
_REST = r"(/?(?:s>|INST\]))"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """What remains of every turn: ``conv_id``, ``turn``, ``role``, ``text``.

    ``events`` have ``conv_id``, ``seq`` (their order in the conversation), ``turn``,
    ``kind``, ``role`` and ``text``; other columns are left out.  An event delivered twice
    counts once.  Events without a conversation belong to none.  A null ``seq`` or ``turn``
    comes first, a null ``kind`` is a delta, a null role or text is empty.  A turn takes
    its role from its first remaining event that names one.

    A conversation is one value in the end, so its events are handled by one task.
    """
    so_far = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cleared = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(so_far)
    return (
        events.where("conv_id is not null")
        .select("conv_id", "seq", "turn", "role", "text", cleared.alias("cleared"))
        .where("cleared is null or seq >= cleared")
        .groupBy("conv_id", "turn")
        .agg(
            F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("speaker"),
            F.sort_array(F.collect_set(F.struct("seq", "text"))).alias("pieces"),
        )
        .select(
            "conv_id",
            "turn",
            F.coalesce("speaker.role", F.lit("")).alias("role"),
            F.array_join("pieces.text", "").alias("text"),
        )
    )


def formatted_chats(messages: DataFrame) -> DataFrame:
    """One row for every conversation: ``conv_id``, ``formatted`` and ``loss``.

    ``loss`` lists where the assistant's texts stand in ``formatted``: the number of
    characters before each, from 0, and its length.  ``messages`` are as
    :func:`final_messages` gives them; no messages give no rows.
    """
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    header = F.concat(F.lit(OPENING), escaped(F.col("role")), F.lit(CLOSING))
    parts = messages.select("conv_id", "turn", "role", header.alias("header"), escaped(F.col("text")).alias("body"))
    size = F.char_length("header") + F.char_length("body") + F.lit(len(END))
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("header")
    span = F.struct(start.cast("int").alias("start"), F.char_length("body").alias("length"))
    return (
        parts.select(
            "conv_id",
            "turn",
            F.concat("header", "body", F.lit(END)).alias("said"),
            F.when(F.col("role") == LEARNED_ROLE, span).alias("span"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "said"))).alias("turns"), F.sort_array(F.collect_list("span")).alias("loss"))
        .select("conv_id", F.array_join("turns.said", "").alias("formatted"), "loss")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

    def turn(said: Column) -> Column:
        header = F.substring_index(said, CLOSING, 1)
        role = F.substr(header, F.lit(len(OPENING) + 1))
        text = F.substr(said, F.char_length(header) + F.lit(len(CLOSING) + 1))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    said = F.split(formatted, END)
    return F.transform(F.slice(said, 1, F.size(said) - 1), turn)


def read_learned(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(
        F.transform(loss, lambda span: unescaped(F.substr(formatted, span["start"] + F.lit(1), span["length"]))), ""
    )
