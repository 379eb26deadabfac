"""Formats conversations for training, with typed content parts, a loss mask and a way back.

A turn is written as ``<|turn|>role<|says|>content<|end|>``. Inside roles and
texts, ``<|`` becomes ``<~|`` and every ``<~...|`` gets one more ``~``, so no text
can hold a mark of the template, and ``unescaped`` gives the text back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# Tokens that a model reads for one unit of an attachment: a picture's tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def text_part(text: Column | str) -> Column:
    """The parts of a turn that is only text."""
    text = F.col(text) if isinstance(text, str) else text
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), none.cast("string").alias("ref"), none.cast("long").alias("units")))


def content(parts: Column) -> Column:
    """Parts visited in order and written as one string: texts escaped, attachments as placeholders such as ``<|image|>``."""
    return F.array_join(F.transform(parts, lambda p: F.when(p["type"] == "text", escaped(F.coalesce(p["text"], F.lit("")))).otherwise(F.concat(F.lit("<|"), _kind(p), F.lit("|>")))), "")


def _kind(part: Column) -> Column:
    return F.when(part["type"].isin(*TOKENS_PER_UNIT), part["type"]).otherwise(F.lit("attachment"))


def attachments(parts: Column) -> Column:
    """The parts that aren't text, in the order of their placeholders: type, ref and the tokens they take the place of."""
    tokens = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    return F.transform(
        F.filter(parts, lambda p: ~p["type"].eqNullSafe("text")),
        lambda p: F.struct(_kind(p).alias("type"), p["ref"].alias("ref"), (F.coalesce(p["units"], F.lit(1)) * F.coalesce(tokens[_kind(p)], F.lit(0))).alias("tokens")),
    )


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: Sequence[str] = ("turn",), role: str = "role", parts: str = "parts", learned: str = "assistant") -> DataFrame:
    """One row for each conversation: (``conversation``, n_turns, formatted, loss_spans, attachments).

    ``parts`` is an array of (type, text, ref, units), as ``text_part`` makes
    it; types are text, image, audio and document, others become plain
    attachments of 0 tokens. loss_spans has, for each turn of the role
    ``learned``, where its content begins and ends in ``formatted``, counted in
    characters. attachments lists all placeholders' references and token counts.

    Turns come in ``order``, ties by role and content. NULL roles, texts and
    part lists are empty. Rows with a NULL conversation form one of their own.
    Columns not named don't matter; no rows give no conversations.
    """
    listed = F.coalesce(F.col(parts), F.array().cast("array<struct<type:string,text:string,ref:string,units:bigint>>"))
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(*(F.col(c).alias(f"by{i}") for i, c in enumerate(order)), F.coalesce(role, F.lit("")).alias("role"), content(listed).alias("said")).alias("turn"),
        attachments(listed).alias("attached"),
    )
    head = F.concat(F.lit(TURN), escaped(F.col("turn.role")), F.lit(SAYS))
    rows = rows.withColumns({"head": head, "piece": F.concat(head, F.col("turn.said"), F.lit(END))})
    through = Window.partitionBy("conversation").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"nth": F.row_number().over(Window.partitionBy("conversation").orderBy("turn")), "stop": F.sum(F.length("piece")).over(through) - len(END)})
    span = F.when(F.col("turn.role") == learned, F.struct((F.col("stop") - F.length("turn.said")).alias("begin"), F.col("stop").alias("end")))
    grouped = rows.groupBy("conversation").agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("nth", "piece", span.alias("span"), "attached"))).alias("all"))
    return grouped.select(
        F.col("conversation").alias(conversation),
        "n_turns",
        F.array_join("all.piece", "").alias("formatted"),
        F.filter("all.span", lambda s: s.isNotNull()).alias("loss_spans"),
        F.flatten("all.attached").alias("attachments"),
    )


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation: an array of (role, content), unescaped."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.substring_index(t, SAYS, 1)).alias("role"),
            unescaped(F.substring_index(F.substring_index(t, SAYS, -1), END, 1)).alias("content"),
        ),
    )


def masked_text(formatted: Column | str, spans: Column | str) -> Column:
    """All text that the loss covers, unescaped, in order and with nothing between."""
    formatted, spans = (F.col(c) if isinstance(c, str) else c for c in (formatted, spans))
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(formatted, (s["begin"] + 1).cast("int"), (s["end"] - s["begin"]).cast("int")))), "")
