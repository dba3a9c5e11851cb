"""Conversations rebuilt from the text that replies quote.

A reply repeats earlier messages behind ``>`` marks, one more for each level. Every quoted
line is normalised and hashed, and found among the lines that messages of the conversation
wrote themselves. A message answers the one that its first quote level comes from, or if that
one is missing, follows the nearest message that its deeper levels come from.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import shared_folder

# The marks at the start of a line, and what follows them.
MARKS = r"^((?:[ \t]*>)*)[ \t]?(.*)$"


def quoted_lines(messages: DataFrame) -> DataFrame:
    """``lines(level, text, hash)`` for each message; the hash ignores case and spacing and is
    null for a line without letters or digits."""
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.split(text, r"\r?\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, MARKS, 1), r"[^>]", "")).alias("level"),
        F.when(x.rlike(r"^[ \t]*>"), F.regexp_extract(x, MARKS, 2)).otherwise(x).alias("text"),
    ))
    plain = lambda x: F.trim(F.regexp_replace(F.lower(x.text), r"[^\p{L}\p{N}]+", " "))
    hashed = lambda x: F.struct(x.level, x.text, F.when(plain(x) != "", F.xxhash64(plain(x))).alias("hash"))
    return messages.withColumn("lines", F.transform(lines, hashed))


def link_replies(messages: DataFrame) -> DataFrame:
    """Unquote the rows of ``messages(conv_id, turn, role, text)`` and order them by reply.

    A quoted line belongs to the earliest message of its conversation that wrote it; the parent
    of a message is the earlier one that most of its first-level quoted lines belong to, the
    latest on a tie. Where no message has any of these lines, the next deeper level that has
    one gives the nearest known ancestor as parent. Returns ``conv_id``, ``turn``, ``role``,
    ``text`` without quotes, ``quote_levels``, ``parent_turn`` (null if nothing quoted is
    found) and ``depth``, the number of known messages above. Sorted by ``conv_id, depth,
    parent_turn, turn`` every message follows what it answers. Null texts are empty; rows with
    a null ``conv_id`` or ``turn`` are kept without links; rows that repeat a turn are linked
    alike; other columns are ignored.
    """
    shared_folder(messages.sparkSession)
    rows = quoted_lines(messages.select("conv_id", "turn", "role", "text"))
    lines = rows.select("conv_id", "turn", F.inline("lines")).where("hash is not null").select("conv_id", "turn", "level", "hash")
    written = lines.where("level = 0").groupBy("conv_id", "hash").agg(F.min("turn").alias("origin"))
    quoted = lines.where("level > 0").groupBy("conv_id", "turn", "level", "hash").count()
    votes = quoted.join(written, ["conv_id", "hash"]).where("origin < turn").groupBy("conv_id", "turn", "level", "origin").agg(F.sum("count").alias("n"))
    parents = votes.groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "n", "origin")).getField("origin").alias("parent_turn")).checkpoint()
    # Each round doubles how far up every message has counted.
    above = parents.select("conv_id", "turn", F.col("parent_turn").alias("top"), F.lit(1).alias("depth"))
    while True:
        next_up = above.select("conv_id", F.col("turn").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        joined = above.join(next_up, ["conv_id", "top"], "left").checkpoint()
        above = joined.select("conv_id", "turn", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if not joined.where("next is not null").take(1):
            break
    linked = parents.join(above.select("conv_id", "turn", "depth"), ["conv_id", "turn"])
    own = F.array_join(F.transform(F.filter("lines", lambda x: x.level == 0), lambda x: x.text), "\n")
    return rows.join(linked, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", F.trim(own).alias("text"), F.array_max("lines.level").alias("quote_levels"),
        "parent_turn", F.coalesce("depth", F.lit(0)).alias("depth"),
    )
