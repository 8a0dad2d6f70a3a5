"""Linking messages to the ones that they quote.

A line that starts with ``>`` quotes another message, and further marks quote what that one quoted.
Quoted lines are hashed and looked up among the lines that other messages wrote themselves. The replies
so found order each conversation, and the quotes are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewatch.session import written

MARKS = r"^(?:\s*>)+"
INTRODUCTION = r"(?im)^(?:on|am|le|el) [^\n]{1,200}(?:wrote|schrieb|écrit|escribió)\s?:[ \t]*\n(?=\s*>)"


def quote_level(line: Column) -> Column:
    """How many marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def passage_key(line: Column) -> Column:
    """A hash of a line without its marks, with case and spacing evened out."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " "))))


def linked_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                         scope_col: str = "list_id") -> DataFrame:
    """Order messages by reply and remove what they quote.

    Returns one row per message: the id, the scope, ``parent_id`` (the message that it quotes), ``root_id`` (the first message of its conversation), ``depth`` (replies between the two) and
    ``text`` without quotes and their introductions. Sorted by ``root_id``, ``depth`` and id, each message comes after
    the one that it replies to.

    Ids grow with time, and only earlier messages of the same scope (a mailing list or channel) can be
    parents. Lines that a single message wrote decide before shared ones, such as signatures, which count for the first
    that wrote them. Of these, the lines with the fewest marks decide, so a reply to a missing message follows
    what that one quoted. Of several messages, the one with most of these lines is the parent, then the latest.
    Messages that quote nothing known start a
    conversation. Null texts stay null. Identical rows are merged. Different texts with one id are versions of a message:
    each has its row, and the quotes of all of them decide their common place. Rows with a null id or scope link with nothing.
    """
    rows = messages.select(F.col(scope_col).alias("scope"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).distinct()
    rows = written(rows.withColumn("text", F.regexp_replace("text", INTRODUCTION, "")), "messages")
    lines = rows.select("scope", "id", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.where(F.regexp_replace("line", r"[\s>]", "") != "").withColumn("level", quote_level(F.col("line")))
    lines = lines.select("scope", "id", "level", passage_key(F.col("line")).alias("passage"))

    wrote = lines.where("level = 0").groupBy("scope", "passage").agg(
        F.min("id").alias("parent"), (F.min("id") == F.max("id")).alias("single"),
    )
    quoted = lines.where("level > 0").join(wrote, ["scope", "passage"]).where("parent < id")
    votes = quoted.groupBy("scope", "id", "single", "level", "parent").agg(F.count("*").alias("n"))
    best = F.max(F.struct("single", -F.col("level"), "n", "parent"))
    replies = written(votes.groupBy("scope", "id").agg(best.parent.alias("parent")), "replies")

    # Each turn doubles how far a message sees towards the root. Those that see it take no further part.
    far = replies.select("scope", "id", "parent", F.col("parent").alias("end"), F.lit(1).alias("depth"), F.lit(False).alias("at_root"))
    ends = far.where("at_root")
    while not far.isEmpty():
        further = ends.unionByName(far).select("scope", F.col("id").alias("end"), F.col("end").alias("next"), F.col("depth").alias("more"), F.col("at_root").alias("last"))
        jumped = written(far.join(further, ["scope", "end"], "left").select(
            "scope", "id", "parent", F.coalesce("next", "end").alias("end"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("last", F.lit(True)).alias("at_root"),
        ), "ends")
        ends, far = ends.unionByName(jumped.where("at_root")), jumped.where("not at_root")
    own_lines = F.filter(F.split("text", "\n"), lambda line: ~line.rlike(MARKS))
    return rows.join(ends, ["scope", "id"], "left").select(
        F.col("id").alias(id_col), F.col("scope").alias(scope_col), F.col("parent").alias("parent_id"),
        F.coalesce("end", "id").alias("root_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.trim(F.array_join(own_lines, "\n")).alias(text_col),
    )
