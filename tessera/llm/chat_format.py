"""Conversations as single training texts that can be read back turn by turn.

A turn is written as::

    <turn ROLE>
    text
    </turn>

The role is percent-encoded.  Each turn is parsed again as soon as it is
written; if that gives another text, as when the text holds the template's own
control strings, these get a backslash in front, which the parser takes away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

END = "\n</turn>\n"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*</?turn)", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*</?turn)", "$1")


def _write(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``; a role that was not written here is null."""
    parts = F.split(formatted, END, -1)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, ">\n", 1)
        return F.struct(
            F.try_url_decode(F.substr(head, F.lit(7))).alias("role"),
            _unescape(F.substr(part, F.length(head) + 3)).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its training text and the spans a model learns from.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are ordered by ``turn``, then role and text where they
    tie.  A null role or text counts as empty; rows without a ``conv_id`` form
    one conversation without an id.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (start and end, in code
    points of ``formatted``, of each assistant text) and ``round_trip``, true
    when parsing ``formatted`` gives the source turns.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = _write(F.col("role"), F.col("text"))
    source = F.array(F.struct("role", "text"))
    rows = rows.withColumn("piece", F.when(parse_turns(plain) == source, plain).otherwise(_write(F.col("role"), _escape(F.col("text")))))
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.coalesce(F.sum(F.length("piece").cast("long")).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("end", before + F.length("piece") - len(END)).withColumn(
        "start", before + F.length(F.url_encode("role")) + 8)
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text", "piece", "start", "end"))).alias("turns"))
    chats = chats.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.role == "assistant"), lambda t: F.struct(t.start.alias("start"), t.end.alias("end"))).alias("loss_spans"),
        F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("source"))
    return chats.select("conv_id", "formatted", "loss_spans", (parse_turns(F.col("formatted")) == F.col("source")).alias("round_trip"))


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of what the formatted texts hold, read from them alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed,
    text and line feed of each turn), ``loss_chars`` and ``loss_sha256`` (of
    the texts within the loss spans, one after another), ``formatted_chars``
    and ``round_trip``.
    """
    learnt = F.array_join(F.transform("loss_spans", lambda s: _unescape(
        F.substr("formatted", (s.start + 1).cast("int"), (s.end - s.start).cast("int")))), "")
    read = chats.select("conv_id", "formatted", "round_trip", parse_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "round_trip")
