r"""Chat formatting with Spark expressions only.

A conversation becomes one training text.  Adjacent turns of one role are
merged into a block that keeps the seams between them:

    <|turn|>user<|text|>first<|next|>second<|end|><|turn|>assistant<|text|>answer<|end|>

Inside roles and texts a backslash is written twice and ``<|`` as ``<\|``, so
no text can forge a mark and every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its key, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into pieces (``text``, ``loss``); loss is
    on for the texts of role ``learn_from`` and off for marks and all else.
    Turns are ordered by ``order`` (null first), then role and text; a null
    role or text is empty, repeated rows are repeated turns, and a null key
    groups its rows like any other.  Other columns are ignored."""
    turn = F.struct(F.col(order).alias("order"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    # A block starts where the role differs from the turn before; it ends where the next one starts.
    collected = (turns.groupBy(conversation).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
                 .withColumn("_starts", F.filter(
                     F.sequence(F.lit(0), F.size("_turns") - 1),
                     lambda i: ~F.get("_turns", i)["role"].eqNullSafe(F.get("_turns", i - 1)["role"]))))
    blocks = F.transform("_starts", lambda start, i: F.slice(
        "_turns", start + 1, F.coalesce(F.get("_starts", i + 1), F.size("_turns")) - start))

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def segments(block: Column) -> Column:
        who = block[0]["role"]
        head = F.concat(F.lit(TURN), escape(who), F.lit(TEXT))
        return F.concat(F.flatten(F.transform(block, lambda t, i: F.array(
            piece(F.when(i == 0, head).otherwise(F.lit(NEXT)), F.lit(False)),
            piece(escape(t["text"]), who == learn_from)))), F.array(piece(F.lit(END), F.lit(False))))

    return (collected.withColumn("_blocks", blocks)
            .select(conversation, F.flatten(F.transform("_blocks", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
            .select(conversation, "formatted", "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds."""
    blocks = F.transform(
        F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != ""),
        lambda b: F.split(F.substring(b, F.lit(1), F.length(b) - len(END)), r"<\|text\|>", 2))
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(b[1], r"<\|next\|>"),
        lambda t: F.struct(unescape(b[0]).alias("role"), unescape(t).alias("text")))))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
