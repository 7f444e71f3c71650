"""Rebuild conversations from an event log and render them for training.

A chat service logs what happens to each message: streamed pieces, edits
and regenerations.  Folding the events of a message in sequence gives its
final text; the messages of a conversation are then rendered with a
template that marks turns and keeps control strings inside texts apart
from its own.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import let

START, END = "<|im_start|>", "<|im_end|>"
# Strings that chat templates and tokenizers treat as control marks.
CONTROL_STRINGS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

# A control string inside a text gets a backslash after its first character;
# one that already has backslashes there gets one more, so nothing is lost.
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)
_TO_ESCAPE = rf"([<\[])(\\*)(?={_TAILS})"
_TO_UNESCAPE = rf"([<\[])\\(\\*)(?={_TAILS})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _TO_ESCAPE, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _TO_UNESCAPE, "$1$2")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final text of every message of an event log.

    ``events`` has ``conv_id, seq, message, role, kind, text``.  Events take
    effect by ``seq``: ``delta`` appends its text to the message, ``edit``
    replaces what the message says so far, and any other kind, such as
    ``regenerate``, discards it.  A null text is empty.  An event delivered
    twice (equal in every column) takes effect once; different events with
    one ``seq`` go by kind and text.  A message's role is that of its first
    event that names one.

    Columns: ``conv_id, message, role, text``, one row per message.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")

    def final_text(log: Column) -> Column:
        last_reset = F.array_max(F.transform(log, lambda e, i: F.when(e["kind"] == "delta", -1).otherwise(i)))
        return let(
            last_reset,
            lambda reset: F.array_join(
                F.transform(
                    F.filter(log, lambda e, i: i >= reset),
                    lambda e: F.when(e["kind"].isin("delta", "edit"), e["text"]).otherwise(""),
                ),
                "",
            ),
        )

    logs = events.groupBy("conv_id", "message").agg(F.collect_list(event).alias("log"))
    logs = logs.select("conv_id", "message", F.array_distinct(F.sort_array("log")).alias("log"))
    return logs.select(
        "conv_id",
        "message",
        F.get(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(0))["role"].alias("role"),
        let(F.col("log"), final_text).alias("text"),
    )


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: its text for training, in segments.

    ``messages`` has ``conv_id, message, role, text``.  ``segments`` holds
    ``text`` and ``loss``; joined in order, the texts are the formatted
    conversation, and those with ``loss`` are the assistant's words, on
    which a model is trained.  A null role or text is empty, and line
    breaks in a role become spaces.  Messages come by ``message``, nulls
    first, then by role and text.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")
    turn = F.struct("message", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(
            segment(F.concat(F.lit(START), escape(t["role"]), F.lit("\n")), F.lit(False)),
            segment(t["text"], t["role"] == "assistant"),
            segment(F.lit(f"{END}\n"), F.lit(False)),
        ))).alias("segments"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What the model is trained to say, as the users of the chat saw it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(
            unescape(F.replace(head, F.lit(START), F.lit(""))).alias("role"),
            unescape(F.substr(piece, F.char_length(head) + 2)).alias("text"),
        )

    pieces = F.split(formatted, re.escape(f"{END}\n"))
    return let(pieces, lambda p: F.transform(F.slice(p, 1, F.size(p) - 1), turn))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log and read them back.

    Columns: ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line
    feed of every turn), ``loss_chars, loss_sha256`` (the text trained on)
    and ``formatted_chars``.
    """
    rendered = render_conversations(fold_messages(events)).select(
        "conv_id", formatted_text(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss")
    )

    def told(turns: Column) -> Column:
        return F.struct(
            F.size(turns).cast("long").alias("n"),
            F.sha2(F.array_join(F.transform(
                turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("sha256"),
        )

    return rendered.withColumn("turns", let(parse_turns(F.col("formatted")), told)).select(
        "conv_id",
        F.col("turns.n").alias("n_turns"),
        F.col("turns.sha256").alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
