"""Conversations as training examples, one for every assistant turn.

An example holds the conversation up to and including one assistant turn; only
that reply is trainable.  Turns are written as

    ### role
    text</turn>

Control strings inside texts are escaped, so that no text can end a turn or
begin another, and reading the examples gives back the exact texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "### ", "</turn>\n"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without control strings; each backslash starts one of four escapes."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    text = F.regexp_replace(text, "#(?=##)", r"\\h")
    return F.replace(text, F.lit("</turn>"), F.lit("\\l/turn>"))


def unescaped(text: Column) -> Column:
    for escape, plain in (("\\n", "\n"), ("\\l", "<"), ("\\h", "#"), ("\\b", "\\")):
        text = F.replace(text, F.lit(escape), F.lit(plain))
    return text


def training_examples(turns: DataFrame) -> DataFrame:
    """Examples from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (from 1 within the conversation), ``text``,
    and the trainable span as ``loss_start`` and ``loss_chars`` (characters).
    If turns follow the last reply, or there is none, a final example holds the
    whole conversation with nothing trainable (a null ``loss_start``), so that no
    turn is lost.

    Null roles and texts are empty.  Repeated turns are kept; turns of equal
    number are ordered by role and text, those without a number come first.
    Other columns are not read.  A conversation is one unit of output and is put
    together in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(BEGIN), F.replace(escaped(role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    written = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("plain"), head.alias("head"),
                                               escaped(text).alias("body")).alias("t"))
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    whole = whole.select("conv_id", "turns", F.size("turns").alias("n"))
    last = whole.select("conv_id", "turns", "n", F.posexplode("turns").alias("at", "t")).where(
        (F.col("t.role") == ASSISTANT) | (F.col("at") == F.col("n") - 1))
    blocks = F.transform(F.slice("turns", 1, F.col("at")), lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    context = F.concat(F.array_join(blocks, ""), F.col("t.head"))
    trainable = F.col("t.role") == ASSISTANT
    return last.select(
        "conv_id", F.size(F.filter(F.slice("turns", 1, F.col("at") + 1), lambda t: t["role"] == ASSISTANT)).alias("replies"),
        trainable.alias("trainable"), context.alias("context"), F.col("t.body").alias("body")).select(
        "conv_id", (F.col("replies") + F.when(F.col("trainable"), 0).otherwise(1)).alias("example"),
        F.concat("context", "body", F.lit(END)).alias("text"), F.when(F.col("trainable"), F.length("context")).alias("loss_start"),
        F.when(F.col("trainable"), F.length("body")).otherwise(0).alias("loss_chars"))


def read_conversations(examples: DataFrame) -> DataFrame:
    """Per conversation of ``training_examples``: its ``turns`` (role and text), the
    ``replies`` under the loss mask in order, and ``formatted_chars`` of all examples."""
    reply = unescaped(F.expr("substring(text, loss_start + 1, loss_chars)"))
    spans = F.when(F.col("loss_start").isNotNull(), F.struct("example", reply.alias("reply")))
    joined = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sort_array(F.collect_list(spans)).alias("spans"),
        F.sum(F.length("text")).alias("formatted_chars"))
    # The last example holds all turns; each ends with the end mark.
    parts = F.split("text", END, -1)
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescaped(F.substring_index(F.substr(part, F.lit(len(BEGIN) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(part, F.locate("\n", part) + 1)).alias("text")))
    return joined.select("conv_id", turns.alias("turns"), F.col("spans.reply").alias("replies"), "formatted_chars")
