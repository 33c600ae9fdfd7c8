"""Render conversations for training, so that they can be read back exactly.

A turn is ``[INST] role [/INST]text</s>``. The parser is strict: outside these places no
control string may occur. Each turn is rendered as it is, parsed again and compared with its
source; only where the two differ are the control strings inside it escaped, by one backslash
after their first character. The finished conversation is parsed once more and must give all
turns back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST] ", " [/INST]", "</s>"
#: Control strings, with any number of backslashes after their first character.
CONTROL = r"([\[<])(\\*)(/?INST\]|/s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/s>)"
BARE = r"\[/?INST\]|</s>"


def escape(text: Column) -> Column:
    """One more backslash inside each control string."""
    return F.regexp_replace(text, F.lit(CONTROL), F.lit(r"$1$2\\$3"))


def unescape(text: Column) -> Column:
    """One backslash less inside each escaped control string."""
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit("$1$2$3"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation; null if it breaks the grammar."""
    pieces = F.split(formatted, END, -1)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), CLOSE, 1)
        text = F.substr(piece, F.length(role) + len(OPEN) + len(CLOSE) + 1)
        strict = (piece.startswith(OPEN) & F.substr(piece, F.length(role) + len(OPEN) + 1).startswith(CLOSE)
                  & ~role.rlike(BARE) & ~text.rlike(BARE))
        return F.when(strict, F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    parsed = F.transform(turns, turn)
    return F.when((F.element_at(pieces, -1) == "") & ~F.exists(parsed, lambda t: t.isNull()), parsed)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) for each conversation of ``turns`` (conv_id, turn, role, text).

    ``loss_spans`` lists where the texts of role ``learn_from`` lie in ``formatted``: (start, end)
    in code points, end exclusive, in order.

    Turns are ordered by number, then role and text, missing numbers first; repeated rows are
    turns of their own. A null role or text counts as empty. Rows with a null conv_id form one
    conversation. Other columns are ignored; an empty table gives an empty result.
    """
    source = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", "turn", source.alias("source"))
    role, text = F.col("source.role"), F.col("source.text")
    plain = _render(role, text)
    same = F.coalesce(parse(plain) == F.array("source"), F.lit(False))
    body = F.when(same, text).otherwise(escape(text))
    head = F.when(same, role).otherwise(escape(role))
    one = F.struct("turn", "source", _render(head, body).alias("formatted"),
                   (F.length(head) + len(OPEN) + len(CLOSE)).alias("before"), F.length(body).alias("length"))
    whole = (rows.select("conv_id", one.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
             .withColumn("formatted", F.array_join("t.formatted", "")))
    exact = F.coalesce(parse(F.col("formatted")) == F.col("t.source"), F.lit(False))

    def span(done: Column, t: Column) -> Column:
        start = done["at"] + t["before"]
        found = F.array(F.struct(start.alias("start"), (start + t["length"]).alias("end")))
        return F.struct((done["at"] + F.length(t["formatted"])).alias("at"),
                        F.when(t["source"]["role"] == learn_from, F.concat(done["spans"], found)).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate("t", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")), span)
    return whole.select(
        "conv_id", F.when(exact, F.col("formatted")).otherwise(F.raise_error(F.lit("a conversation cannot be read back"))).alias("formatted"),
        spans["spans"].alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What rendered conversations hold: (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` the unescaped text under the loss spans.
    """
    turns = parse(F.col("formatted"))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
