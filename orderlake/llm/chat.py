"""Conversations as one training string each, with the loss mask of the assistant's text.

A message is `<|im_start|>role`, a line break, the text, `<|im_end|>` and a line break.  Neighbouring
turns of one role become one message, with `<|im_next|>` between their texts.  Backslashes are
doubled and `<|` becomes `<\\|` inside texts and roles, so that no text can forge a marker and every
conversation can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT, BREAK = "<|im_start|>", "<|im_end|>", "<|im_next|>", "<|im_break|>"


def escape(text: Column) -> Column:
    """Make control strings ordinary text."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _messages(turns: Column) -> Column:
    """Runs of neighbouring turns with the same role, as arrays of turns."""
    before = F.transform(turns, lambda t, i: F.when(
        (i == 0) | (t["role"] != F.get(turns, i - 1)["role"]), i))
    heads = F.array_compact(before)
    return F.transform(heads, lambda h, k: F.slice(
        turns, h + 1, F.coalesce(F.get(heads, k + 1), F.size(turns)) - h))


def _segments(message: Column) -> Column:
    """A message as (text, loss) pieces; only the assistant's texts carry loss."""
    role = message[0]["role"]

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    off = F.lit(False)
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    texts = F.flatten(F.transform(message, lambda t, i: F.array(
        piece(F.when(i == 0, head).otherwise(F.lit(NEXT)), off),
        piece(escape(t["text"]), role == "assistant"))))
    return F.concat(texts, F.array(piece(F.lit(END + "\n"), off)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, segments (array of text and loss).

    `turns` has conv_id, turn, role and text.  Turns are ordered by `turn`, null first; equal ones by
    role, then text, and repeated rows all stay.  A null role or text is empty.  `formatted` is the
    joined text of the segments.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = F.flatten(F.transform(_messages(F.col("turns")), _segments))
    return (sorted_turns.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_back(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    messages = F.split(formatted, r"<\|im_start\|>")

    def turns_of(message: Column) -> Column:
        role = unescape(F.replace(F.substring_index(message, "\n", 1), F.lit(BREAK), F.lit("\n")))
        head = F.length(F.substring_index(message, "\n", 1)) + 1
        body = F.substring(message, head + 1, F.length(message) - head - len(END) - 1)
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda t: F.struct(
            role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(messages, 2, F.greatest(F.size(messages) - 1, F.lit(0))),
                                 turns_of))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, taken from what can be read back.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break per turn), loss_chars and
    loss_sha256 (the text under the loss mask, unescaped and joined), formatted_chars.
    """
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = conversations.select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"),
                                loss.alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
