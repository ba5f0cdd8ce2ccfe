"""Chat formatting that is proven reversible by parsing its own output.

A user, system or any other prompting turn is written ``[INST]role`` newline
``text[/INST]``, an assistant turn ``<s>role`` newline ``text</s>``. Each
conversation is first written as it is and parsed again. Where the parsed turns
differ from the source, because a text itself holds control strings, the texts
are escaped and parsed once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"</?s>|\[/?INST\]"

# A control string is defused by a backslash behind its first character. One
# that holds backslashes there already gets one more, so that taking one away
# restores any text.
_ESCAPE = r"([<\[])(\\*)(/?s>|/?INST\])"
_UNESCAPE = r"([<\[])\\(\\*)(/?s>|/?INST\])"

TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2$3")


def render(turns: Column) -> Column:
    """The formatted conversation; roles are percent-encoded, texts are written as given."""

    def turn(t: Column) -> Column:
        body = F.concat(F.url_encode(t["role"]), F.lit("\n"), t["text"])
        return F.when(t["role"] == "assistant", F.concat(F.lit("<s>"), body, F.lit("</s>"))).otherwise(
            F.concat(F.lit("[INST]"), body, F.lit("[/INST]"))
        )

    return F.array_join(F.transform(turns, turn), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation.

    Control strings alternately open and close a turn, so every second piece
    between them is a turn's body.
    """
    bodies = F.filter(F.split(formatted, CONTROL, -1), lambda _, i: i % 2 == 1)
    return F.transform(
        bodies,
        lambda b: F.struct(
            F.try_url_decode(F.substring_index(b, "\n", 1)).alias("role"),
            unescape(F.substring(b, F.locate("\n", b) + 1, F.length(b))).alias("text"),
        ),
    ).cast(TURNS)


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``escaped`` and the ``turns`` read back from it.

    Turns are ordered by ``turn``, then role and text, and repeated rows stay.
    Null texts and roles count as empty; null conversation ids form one
    conversation. Other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(role, F.lit("")).alias("role"),
            F.coalesce(text, F.lit("")).alias("text"),
        ).alias("t"),
    )
    source = (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select(
            "conv_id",
            F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
            .cast(TURNS)
            .alias("source"),
        )
    )
    plain = source.withColumn("plain", render(F.col("source")))
    checked = plain.withColumn("escaped", ~parse(F.col("plain")).eqNullSafe(F.col("source")))
    defused = F.transform("source", lambda t: F.struct(t["role"].alias("role"), escape(t["text"]).alias("text")))
    written = checked.withColumn("formatted", F.when(F.col("escaped"), render(defused)).otherwise(F.col("plain")))
    proven = written.withColumn("turns", parse(F.col("formatted")))
    same = F.col("turns").eqNullSafe(F.col("source"))
    return proven.select(
        "conv_id",
        F.when(same, F.col("formatted"))
        .otherwise(F.raise_error(F.lit("a conversation does not survive formatting and parsing")).cast("string"))
        .alias("formatted"),
        "escaped",
        "turns",
    )


def loss_text(turns: Column) -> Column:
    """All text under the loss mask: what the assistant says, turn after turn."""
    spoken = F.filter(turns, lambda t: t["role"] == "assistant")
    return F.array_join(F.transform(spoken, lambda t: t["text"]), "")


def transcript(turns: Column) -> Column:
    """Role, newline, text, newline of every turn."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
