r"""Conversations as one training text each, with the parts that count for the loss.

A message reads ``<|im_start|>role<|im_sep|>text<|im_end|>``. Adjacent turns of one role share
a message, their texts set apart by further ``<|im_sep|>``. Inside roles and texts every
``<|`` gets a backslash, as in ``<\|im_end|>``, and one that already has backslashes gets one
more, so texts can't forge control strings and come back exactly as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _part(text: Column, loss: Column | bool) -> Column:
    return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))


def _message_parts(message: Column) -> Column:
    """A message as markup and texts in turn; only texts of the trained role count for the loss."""
    last = F.size(message["texts"]) - 1
    texts = F.transform(message["texts"], lambda text, i: F.array(
        _part(text, message["role"] == escape(F.lit(TRAINED_ROLE))),
        _part(F.when(i == last, F.lit(END)).otherwise(F.lit(SEPARATOR)), False),
    ))
    opening = _part(F.concat(F.lit(START), message["role"], F.lit(SEPARATOR)), False)
    return F.concat(F.array(opening), F.flatten(texts))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """``(conv_id, formatted, parts)``: one row per conversation.

    ``parts`` cuts ``formatted`` into pieces ``(text, loss)``; joined, they are the whole text,
    and the pieces with ``loss`` are the assistant's texts, escaped, without any markup.

    Turns are sorted by number, then role and text, null numbers first. Null roles and texts
    are empty. Repeated rows are turns of their own. A null conversation id is one conversation.
    """
    said = F.struct(
        F.col(turn).alias("turn"), escape(F.coalesce(F.col(role), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text), F.lit(""))).alias("text"),
    )
    sorted_turns = (
        turns.groupBy(F.col(conversation).alias("conv_id"))
        .agg(F.sort_array(F.collect_list(said)).alias("turns"))
        .select("conv_id", "turns", F.col("turns.role").alias("roles"))
    )
    changes = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("roles", i) != F.get("roles", i - 1)),
    )
    messages = F.transform("changes", lambda first, k: F.struct(
        F.get("roles", first).alias("role"),
        F.slice(F.col("turns.text"), first + 1,
                F.coalesce(F.get("changes", k + 1), F.size("turns")) - first).alias("texts"),
    ))
    return (
        sorted_turns.withColumn("changes", changes)
        .select("conv_id", F.flatten(F.transform(messages, _message_parts)).alias("parts"))
        .select("conv_id", F.array_join("parts.text", "").alias("formatted"), "parts")
    )


def parse_conversation(formatted: Column) -> Column:
    """The turns ``array<struct<role, text>>`` that a formatted conversation was made from."""
    bodies = F.filter(F.split(formatted, r"<\|im_end\|>"), lambda m: m != "")
    fields = F.transform(bodies, lambda m: F.split(F.substr(m, F.lit(len(START) + 1)), r"<\|im_sep\|>"))
    return F.flatten(F.transform(fields, lambda f: F.transform(
        F.slice(f, F.lit(2), F.size(f) - 1),
        lambda text: F.struct(unescape(F.get(f, F.lit(0))).alias("role"), unescape(text).alias("text")),
    )))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from the result.

    ``turns_sha256`` covers role, newline, text and newline of every turn, ``loss_sha256`` the
    unescaped text that counts for the loss.
    """
    read = format_conversations(turns).select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
        parse_conversation(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescape(p["text"])), "").alias("loss"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
