"""Training examples from conversations: one per reply, with everything before it as context.

A turn is written as ``<|role|>text</s>``.  Where a text holds one of these control
strings itself, a backslash goes in after its ``<``, so that it can't be mistaken for
one and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*(\||/s>))", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*(\||/s>))", "<")


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.regexp_replace(role, r"([\\|])", r"\\$1"), F.lit("|>"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_end``: one row per assistant turn.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken in order of ``turn``, ties by role and text, and repeated
    rows are turns of their own.  A null role or text counts as empty.  Only the
    code points from ``loss_start`` up to ``loss_end`` (from 0) are trained on: the reply
    itself.  Turns after the last reply form a last example without anything to train
    on, so no turn is lost.  A conversation is one context and is put together in one
    task; its examples grow with the square of its length, as each repeats its context.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"), _header(t["role"]).alias("header"), escape(t["text"]).alias("body")
    )).alias("turns"))
    whole = F.transform("turns", lambda t: F.concat(t["header"], t["body"], F.lit(END)))
    written = written.select("conv_id", "turns", whole.alias("whole"))
    spots = F.filter(F.transform("turns", lambda t, i: F.when(t["reply"] | (i == F.size("whole") - 1), i)), lambda i: i.isNotNull())
    spots = written.select("conv_id", "turns", "whole", F.posexplode(spots).alias("example", "at"))
    last = F.get("turns", F.col("at"))
    text = F.array_join(F.slice("whole", 1, F.col("at") + 1), "")
    made = spots.select("conv_id", "example", text.alias("text"), last["reply"].alias("reply"), F.char_length(last["body"]).alias("length"))
    end = F.char_length("text") - len(END)
    return made.select("conv_id", "example", "text", F.when(F.col("reply"), end - F.col("length")).otherwise(end).alias("loss_start"), end.alias("loss_end"))


def read_turns(text: Column) -> Column:
    """The turns written in an example, as an array of ``role`` and ``text``."""
    pattern = r"(?s)<\|((?:[^|\\]|\\.)*+)\|>(.*?)</s>"
    roles = F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), lambda r: F.regexp_replace(r, r"\\(.)", "$1"))
    texts = F.transform(F.regexp_extract_all(text, F.lit(pattern), 2), unescape)
    return F.zip_with(roles, texts, lambda role, body: F.struct(role.alias("role"), body.alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: turns, trained text and length."""
    trained = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    parts = reply_examples(turns).select("conv_id", "example", "text", F.char_length("text").alias("chars"), unescape(trained).alias("trained"))
    whole = parts.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list(F.struct("example", "trained"))).alias("trained")
    )
    read = whole.select("conv_id", "formatted_chars", F.array_join("trained.trained", "").alias("trained"), read_turns(F.col("text")).alias("turns"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
