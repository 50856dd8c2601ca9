"""Chat conversations as training text, with the assistant's texts marked for the loss.

Each run of turns by one role becomes one block::

    <|im_start|>role
    first text<|im_next|>second text<|im_end|>

Control strings inside roles and texts are escaped: ``<|`` becomes ``<||``,
which no control string contains, so :func:`read_turns` gets every turn back
exactly. Everything is a Spark expression, linear in the conversation's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|im_line|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: its id, ``segments`` and ``formatted``.

    ``segments`` holds the formatted text in pieces, each with ``loss``: true
    for the texts of ``learn_role``, false for all else. Turns are in order of
    turn number, then role and text; repeated rows are turns of their own. A
    null role or text counts as empty, and turns without a number come first.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    told = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(said)).alias("_turns"))
    all_turns = F.col("_turns")
    piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))

    def pieces(t: Column, i: Column) -> Column:
        differs = lambda other: F.coalesce(F.get(all_turns, other)["role"] != t["role"], F.lit(True))
        name = F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE))
        opening = F.when(differs(i - 1), F.concat(F.lit(START), name, F.lit("\n"))).otherwise(F.lit(NEXT))
        closing = F.when(differs(i + 1), F.lit(END)).otherwise(F.lit(""))
        return F.array(piece(opening, F.lit(False)), piece(escape(t["text"]), t["role"] == learn_role), piece(closing, F.lit(False)))

    out = told.select(conversation, F.flatten(F.transform(all_turns, pieces)).alias("segments"))
    return out.withColumn("formatted", F.array_join("segments.text", ""))


def loss_text(segments: Column) -> Column:
    """The text under the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""

    def block(b: Column) -> Column:
        line = F.call_function("locate", F.lit("\n"), b)
        name = F.substr(b, F.lit(len(START) + 1), line - len(START) - 1)
        role = unescape(F.replace(name, F.lit(LINE), F.lit("\n")))
        texts = F.split(F.substr(b, line + 1), r"<\|im_next\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n")
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))
