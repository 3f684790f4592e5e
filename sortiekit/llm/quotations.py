"""Conversations from messages that quote one another.

Each line's quote level is the number of ``>`` before it.  A passage is a run of
lines of one level without a blank line.  A quoted passage has the hash of the
passage that somebody wrote, so equal hashes link a reply to the message that it
answers, and the links order the conversation.

Many people write "Thanks!".  What tells such messages apart is what they quote
themselves: a reply repeats it one level deeper.  So a text also has a hash together
with the quote below it, and a message that agrees in this one wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortiekit.llm.columns import WHITE_SPACE, let, lower_ascii, text_of
from sortiekit.workspace import Workspace

QUOTE_MARKS = r"^(?:>[ \t]?)++"
INTRODUCTION = r"^On .+ wrote:\s*$"
"""The line that mail programs put before a quote; it belongs to no passage."""


def quoted_lines(body: Column) -> Column:
    """The lines of a message as ``level`` and ``text`` (without quote marks)."""
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, QUOTE_MARKS, 0)
        return let(marks, lambda m: F.struct(F.length(F.regexp_replace(m, "[^>]", "")).alias("level"),
                                             F.substr(line, F.length(m) + 1).alias("text")))

    lines = F.filter(F.split(body, "\r?\n"), lambda line: ~line.rlike(r"^(?:>[ \t]?)*+" + INTRODUCTION[1:]))
    return F.transform(lines, parsed)


def text_at(lines: Column, level: Column | int) -> Column:
    """The text of one quote level; lines of other levels leave a blank line."""
    own = F.array_join(F.transform(lines, lambda line: F.when(line["level"] == level, line["text"]).otherwise("")), "\n")
    return F.btrim(own, F.lit(WHITE_SPACE))


def passage_hashes(text: Column) -> Column:
    """A hash of each passage, whatever its case, white space and line breaks."""
    normal = lambda passage: F.btrim(F.regexp_replace(lower_ascii(passage), r"[\x20\x09-\x0D]+", " "))
    passages = F.filter(F.transform(F.split(text, r"\n[\x20\x09-\x0D]*\n"), normal), lambda passage: passage != "")
    return F.array_distinct(F.transform(passages, lambda passage: F.xxhash64(passage)))


def passage_marks(lines: Column) -> Column:
    """What a message can be linked by: ``level``, ``key`` and ``context``, for each level of its lines.

    A key is the hash of a passage or, with ``context``, of all passages of the
    level and of the next deeper one.
    """
    levels = F.array_sort(F.array_union(F.array(F.lit(0)), F.transform(lines, lambda line: line["level"])))
    parts = F.transform(levels, lambda level: F.struct(level.alias("level"), passage_hashes(text_at(lines, level)).alias("passages")))

    def marks(parts: Column) -> Column:
        mark = lambda part, key, context: F.struct(part["level"].alias("level"), key.alias("key"), F.lit(context).alias("context"))
        below = lambda i: F.coalesce(F.get(parts, i + 1)["passages"], F.array().cast("array<long>"))
        return F.flatten(F.transform(parts, lambda part, i: F.when(F.size(part["passages"]) > 0, F.concat(
            F.transform(part["passages"], lambda passage: mark(part, passage, False)),
            F.array(mark(part, F.xxhash64(part["passages"], below(i)), True)))).otherwise(F.array())))

    return let(parts, marks)


def _latest_writers(marks: DataFrame) -> DataFrame:
    """Each quoting mark with the latest earlier message whose own text has its key: ``original``.

    A key that very many messages have is spread over the slots of time that
    ``marks`` were written in; a slot takes over the last writer of those before it.
    """
    key = ["scope", "key", "context"]
    writer = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    in_slot = Window.partitionBy(*key, "slot").orderBy("sent", F.col("level") == 0, "message_id").rowsBetween(Window.unboundedPreceding, 0)
    slots_before = Window.partitionBy(*key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = marks.groupBy(*key, "slot").agg(F.max(writer).alias("newest")).select(*key, "slot", F.max("newest").over(slots_before).alias("before"))
    asking = marks.withColumn("latest", F.last(writer, ignorenulls=True).over(in_slot)).where("level > 0")
    return asking.join(before, [*key, "slot"]).withColumn("original", F.coalesce("latest", "before")).where("original is not null")


def link_replies(messages: DataFrame, id_column: str = "message_id", order_column: str = "sent",
                 body_column: str = "body", scope_column: str | None = None) -> DataFrame:
    """Link replies to what they quote and order each conversation.

    A reply answers an earlier message whose own text has a passage that the reply
    quotes at its lowest level with a match.  A message that also quotes what the
    reply has one level deeper wins, then most matching passages, then the latest
    message.  Where several earlier messages have a passage, the latest counts.
    ``scope_column`` (a list, a subject) keeps apart what can't belong together; it
    isn't needed to tell conversations apart.  Returns one row for each row:
    ``message_id``, ``conversation_id`` (the message that began it), ``reply_to``,
    ``depth`` (replies before it) and ``text`` without quotes.  A null or empty body,
    a null id or order, or a quote of an unknown text leaves a message without an
    answered one.  Rows with equal ids share their links, to messages older than all of them.
    """
    spark = messages.sparkSession
    work = Workspace(spark, "quotations")
    scope = F.coalesce(F.col(scope_column).cast("string"), F.lit("")) if scope_column else F.lit("")
    parsed = work.save(messages.select(
        F.col(id_column).alias("message_id"), F.col(order_column).alias("sent"), scope.alias("scope"),
        quoted_lines(text_of(body_column)).alias("lines")).select(
            "message_id", "sent", "scope", text_at(F.col("lines"), 0).alias("text"), passage_marks(F.col("lines")).alias("marks")))

    marks = parsed.where("sent is not null and message_id is not null").select("scope", "sent", "message_id", F.inline("marks"))
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = work.save(marks.repartitionByRange(slots, "sent").withColumn("slot", F.spark_partition_id()))
    oldest = marks.groupBy("message_id").agg(F.min("sent").alias("first_sent"))
    answers = work.save(
        _latest_writers(marks).join(oldest, "message_id").where(F.col("original.sent") < F.col("first_sent"))
        .groupBy("message_id", "level", "original").agg(F.max("context").alias("context"), F.count("*").alias("passages"))
        .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "context", "passages", "original")).alias("best"))
        .select("message_id", F.col("best.original.message_id").alias("reply_to")))

    # each round doubles the distance to the message that a link leads to; paths that ended are not followed again
    paths = work.save(answers.select("message_id", F.col("reply_to").alias("top"), F.lit(1).cast("long").alias("depth"),
                                     F.lit(True).alias("moved")))
    while True:
        further = paths.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        longer = work.save(paths.where("moved").join(further, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved")).unionByName(paths.where("not moved")))
        moved = longer.where("moved").limit(1).count()
        work.drop(paths)
        paths = longer
        if not moved:
            break
    return (parsed.select("message_id", "text").join(answers, "message_id", "left").join(paths, "message_id", "left")
            .select("message_id", F.coalesce("top", "message_id").alias("conversation_id"), "reply_to",
                    F.coalesce("depth", F.lit(0).cast("long")).alias("depth"), "text"))
