"""Chat conversations as single training texts with a loss mask.

A formatted conversation reads

    <|start|>user<|text|>first message<|start|>assistant<|text|>an answer<|next|>and one more

with one header for neighbouring turns of the same role. Every mark begins
with ``<|``. Inside roles and texts ``<|`` becomes ``<\\|`` and ``<\\`` becomes
``<\\\\``, which reading undoes, so no text can pass for a mark.

Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT = "<|start|>", "<|text|>", "<|next|>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("<\\\\"), F.lit("<\\"))


def _split(text: Column, mark: str) -> Column:
    return F.split(text, F.lit("\\Q" + mark + "\\E"), F.lit(-1))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted, loss_spans.

    Turns are put in order of ``turn`` (null first), then role and text, so
    repeated turn numbers have one defined order; repeated rows all stay. Null
    roles and texts count as empty. Rows with a null conv_id form one
    conversation. ``loss_spans`` lists (start, length) in code points of every
    ``trained_role`` text within ``formatted``, marks excluded.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", escaped(F.coalesce("role", F.lit(""))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    # A turn opens with the mark that ties it to the one before: a new header,
    # or a plain separator after the same role.
    opened = F.transform("turns", lambda t, i: F.struct(
        t.role.alias("role"), t.text.alias("text"),
        F.when((i > 0) & (F.get("turns", i - 1).role == t.role), F.lit(NEXT))
        .otherwise(F.concat(F.lit(START), t.role, F.lit(TEXT))).alias("mark")))
    none = F.array().cast("array<struct<start: bigint, length: bigint>>")
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")),
        lambda done, t: F.struct(
            (done.at + F.length(t.mark) + F.length(t.text)).alias("at"),
            F.when(t.role == F.lit(trained_role), F.concat(done.spans, F.array(F.struct(
                (done.at + F.length(t.mark)).alias("start"), F.length(t.text).cast("long").alias("length")))))
            .otherwise(done.spans).alias("spans")),
        lambda done: done.spans)
    return (ordered.select("conv_id", opened.alias("turns"))
            .select("conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t.mark, t.text)), "").alias("formatted"),
                    spans.alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, as they were before merging."""
    def turns(part: Column) -> Column:
        role = unescaped(F.substring_index(part, TEXT, 1))
        texts = _split(F.substring(part, F.length(F.substring_index(part, TEXT, 1)) + len(TEXT) + 1, F.length(part)), NEXT)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    parts = _split(formatted, START)
    return F.flatten(F.transform(F.slice(parts, 2, F.size(parts)), turns))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between its parts."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and digest what is read back from the formatted texts.

    Per conversation: its number of turns, digests of all turns and of the
    text under the loss mask, and lengths in code points.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
