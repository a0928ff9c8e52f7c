"""Renders conversations with turn marks, proving each rendering by reading it back.

A turn is ``<|im_start|>role``, a line feed, the text and ``<|im_end|>`` with a line
feed.  A deterministic parser recovers the turns from the rendered text.  A turn that
does not come back as it went in holds text that looks like a mark; it gets one more
backslash between ``<`` and ``|`` wherever they stand so, which the parser takes off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
MARKS = r"<\|im_(?:start|end)\|>"
LINE_FEED = "<|lf|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    """One turn; a line feed inside the (escaped) role becomes a mark of its own."""
    return F.concat(F.lit(START), F.replace(role, F.lit("\n"), F.lit(LINE_FEED)), F.lit("\n"), text, F.lit(END + "\n"))


def parse(rendered: Column) -> Column:
    """The turns of a rendered text as (role, text), or null where its grammar is broken."""
    parts = F.split(rendered, MARKS, -1)
    turns = F.filter(parts, lambda p, i: i % 2 == 1)
    between = F.filter(parts, lambda p, i: i % 2 == 0)

    def turn(part: Column) -> Column:
        role = F.replace(F.substring_index(part, "\n", 1), F.lit(LINE_FEED), F.lit("\n"))
        text = F.substr(part, F.instr(part, "\n") + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    sound = (F.element_at(between, 1) == "") & F.forall(F.slice(between, F.lit(2), F.size(between)), lambda p: p == "\n")
    return F.when(sound & F.forall(turns, lambda p: F.instr(p, "\n") > 0), F.transform(turns, turn))


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans`` over it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Rows are taken by turn, ties by role and text, nulls first; repeated rows
    stay repeated.  A null role or text counts as empty, and rows with a null
    ``conv_id`` form one conversation.  ``loss_spans`` holds start and end (code points,
    end exclusive) of each text said by ``trained_role``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    same = parse(render(role, text)).eqNullSafe(F.array(F.struct(role.alias("role"), text.alias("text"))))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), same.alias("same"))
    turns = turns.select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            "text",
            F.when(F.col("same"), render(F.col("role"), F.col("text")))
            .otherwise(render(escape(F.col("role")), escape(F.col("text"))))
            .alias("rendered"),
        ).alias("said"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(acc: Column, said: Column) -> Column:
        end = acc["at"] + F.char_length(said["rendered"])
        start = acc["at"] + F.instr(said["rendered"], "\n")
        span = F.struct(start.alias("start"), (end - len(END) - 1).alias("end"))
        spans = F.when(said["role"] == trained_role, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return whole.select(
        "conv_id",
        F.array_join(F.transform("said", lambda s: s["rendered"]), "").alias("formatted"),
        F.aggregate("said", none, add, lambda acc: acc["spans"]).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Adds ``turns`` (role, text), parsed from ``formatted``, and ``loss_text``, read under ``loss_spans``."""
    under = F.transform(
        "loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))
    )
    return formatted.withColumns({"turns": parse(F.col("formatted")), "loss_text": F.array_join(under, "")})
