"""Training examples from conversations.

Every assistant turn becomes an example of its own: all turns before it are
the context, and only its text is under the loss.  The template is

    <turn>role<says>text</s>      for what anybody else says
    <reply>text</s>               for a reply of the assistant

No ``<`` of a role or text reaches the template, so control strings that
somebody typed stay apart from its marks; reading undoes this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN, SAYS, REPLY, END = "<turn>", "<says>", "<reply>", "</s>"


def escape(text: Column) -> Column:
    r"""Write ``\`` as ``\b`` and ``<`` as ``\l``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def render_turn(role: Column, text: Column) -> Column:
    """One turn in the template."""
    return F.when(role == "assistant", F.concat(F.lit(REPLY), escape(text), F.lit(END))).otherwise(
        F.concat(F.lit(TURN), escape(role), F.lit(SAYS), escape(text), F.lit(END)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, replies`` for each conversation.

    ``turns`` has conv_id, turn, role and text, one row for each turn; rows
    are ordered by turn (nulls first), then role and text.  A null role or
    text counts as empty; repeated rows are turns of their own; other
    columns are ignored.

    ``formatted`` is the whole conversation in the template.  ``replies``
    has an entry for each assistant turn: its example is ``formatted`` up to
    character ``stop``, and the loss covers the characters from ``start``.
    So a long conversation is stored once, not once for each reply;
    :func:`expand_examples` cuts the examples out.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    before = F.sum(F.length("s").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = said.withColumn("s", render_turn(F.col("role"), F.col("text"))).select("conv_id", F.struct(
        F.row_number().over(order).alias("place"), "s", (F.col("role") == "assistant").alias("reply"),
        F.coalesce(before, F.lit(0)).cast("int").alias("at")).alias("t"))
    parts = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("parts"))
    replies = F.transform(F.filter("parts", lambda p: p["reply"]), lambda p: F.struct(
        (p["at"] + len(REPLY)).alias("start"), (p["at"] + F.length(p["s"]) - len(END)).alias("stop")))
    return parts.select("conv_id", F.array_join(F.transform("parts", lambda p: p["s"]), "").alias("formatted"),
                        replies.alias("replies"))


def expand_examples(formatted: DataFrame) -> DataFrame:
    """``conv_id, example, context, reply``: every assistant turn with all
    turns before it, in the template; only ``reply`` is trainable.

    Replies alone are cheap to read; contexts repeat what came before, so
    their size grows with the square of a conversation's turns.
    """
    said = F.filter(F.split("formatted", END), lambda p: p.startswith(REPLY))
    cut = formatted.select("conv_id", "formatted", F.posexplode(F.arrays_zip("replies", said.alias("said"))).alias("example", "r"))
    return cut.select("conv_id", "example", F.expr("substring(formatted, 1, r.replies.start)").alias("context"),
                      F.substring("r.said", len(REPLY) + 1, 2**31 - 1).alias("reply"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as ``array<struct<role, text>>``."""
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.when(
        p.startswith(REPLY), F.struct(F.lit("assistant").alias("role"),
                                      unescape(F.substring(p, len(REPLY) + 1, 2**31 - 1)).alias("text"))).otherwise(
        F.struct(unescape(F.substring(F.substring_index(p, SAYS, 1), len(TURN) + 1, 2**31 - 1)).alias("role"),
                 unescape(F.substring_index(p, SAYS, -1)).alias("text"))))


def read_losses(formatted: Column, replies: Column) -> Column:
    """The unescaped texts under the loss, in order."""
    return F.transform(replies, lambda r: unescape(F.substring(formatted, r["start"] + 1, r["stop"] - r["start"])))
