"""Conversations rebuilt from messages that quote each other.

A message is cut into passages of one quote level (the number of leading
``>``). A quote leads to an earlier message that wrote it, as a whole or as one
of several paragraphs or lines, which is what the message replies to. Quotes
within the quote tell apart messages that wrote the same words, and lead to an
earlier part of the thread if the direct quote is of no known message.
Following the replies gives each conversation, in order and without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import materialize

#: The columns that linking adds.
ADDED = ("parent_id", "conversation_id", "depth")
_MARKS = r"^([ \t]*>)+[ \t]?"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def passages(text: Column) -> Column:
    """Array of (``level``, ``text``): neighbouring lines of one quote level,
    without their marks. Blank lines belong to the passage before them."""
    kind = "array<struct<level:int,text:string>>"

    def add(found: Column, line: Column) -> Column:
        level, own = _level(line), F.regexp_replace(line, _MARKS, "")
        last = F.element_at(found, -1)
        same = (F.size(found) > 0) & ((last["level"] == level) | (F.trim(line) == ""))
        longer = F.struct(last["level"].alias("level"), F.concat(last["text"], F.lit("\n"), own).alias("text"))
        new = F.array(F.struct(level.alias("level"), own.alias("text")))
        return F.when(same, F.concat(F.slice(found, 1, F.size(found) - 1), F.array(longer))).otherwise(F.concat(found, new)).cast(kind)

    return F.aggregate(F.split(F.coalesce(text, F.lit("")), "\r?\n"), F.array().cast(kind), add)


def _words(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _units(passage: Column, context: Column) -> Column:
    """What can be quoted of a passage: all of it, a paragraph or a line, each
    also together with the ``context`` that its writer quoted. An array of
    (``kind``, ``hash``, ``weight``, ``share`` of the passage)."""
    hashed = lambda text: F.xxhash64(text, F.length(text))

    def parts(kind: int, texts: Column) -> Column:
        own = F.array_distinct(F.filter(F.transform(texts, _words), lambda t: t != ""))
        unit = lambda t, total: F.struct(F.lit(kind).alias("kind"), hashed(t).alias("hash"), F.length(t).alias("weight"), (F.length(t) / total).alias("share"))
        length = lambda texts: F.aggregate(texts, F.lit(0), lambda n, t: n + F.length(t))
        units = _once(own, lambda texts: _once(length(texts), lambda total: F.transform(texts, lambda t: unit(t, total))))
        return units if kind == 0 else F.when(F.size(texts) > 1, units).otherwise(F.slice(units, 1, 0))

    units = F.concat(parts(0, F.array(passage)), parts(1, F.split(passage, r"\n[ \t]*\n")), parts(2, F.split(passage, "\n")))
    within = lambda u, inner: F.struct(F.lit(3).alias("kind"), F.xxhash64(u["hash"], inner).alias("hash"), u["weight"].alias("weight"), F.lit(0.0).alias("share"))
    both = lambda own, inner: F.when(inner.isNull(), own).otherwise(F.concat(own, F.transform(own, lambda u: within(u, inner))))
    inner = _once(context, lambda text: F.when(text != "", hashed(text)))
    return _once(units, lambda own: _once(inner, lambda i: both(own, i)))


def _parents(cut: DataFrame) -> DataFrame:
    """(``id``, ``parent``) of every message with a quote that leads anywhere.
    A parent's first row is earlier than its reply's, so no links close a circle."""
    inner = lambda p: F.transform(F.filter("passages", lambda q: q["level"] == p["level"] + 1), lambda q: q["text"])
    known = F.transform("passages", lambda p: F.struct(p["level"].alias("level"), p["text"].alias("text"), _words(F.array_join(inner(p), "\n")).alias("context")))
    each = cut.select("id", "sent", F.posexplode(known).alias("at", "passage"))
    each = each.select("id", "sent", "at", "passage.level", F.explode(_units(F.col("passage.text"), F.col("passage.context"))).alias("unit"))
    each = materialize(each.select("id", "sent", "at", "level", "unit.*"), "quotable")
    quotes, written = each.where("level > 0"), each.where("level = 0")
    # only what someone quotes is put in order of time
    of_text = Window.partitionBy("hash").orderBy("sent", F.desc("level"), "id").rowsBetween(Window.unboundedPreceding, -1)
    origin = F.last(F.when(F.col("level") == 0, F.struct("sent", "id")), ignorenulls=True).over(of_text)
    found = each.join(quotes.select("hash").distinct(), "hash", "left_semi").withColumn("origin", origin).where("level > 0 AND origin.id != id AND origin.sent < sent")
    # the latest writer of any part is a candidate; all that it has in common with the quotes counts
    repeated = cut.groupBy("id").agg(F.min("sent").alias("first"), F.count("*").alias("rows")).where("rows > 1").select("id", "first")
    for message, sent, first in (("id", "sent", "own_first"), ("origin.id", "origin.sent", "origin_first")):
        known = repeated.select(F.col("id").alias("again"), F.col("first").alias(first))
        found = found.join(known, F.col(message) == F.col("again"), "left").withColumn(first, F.coalesce(first, sent)).drop("again")
    candidates = found.where("origin_first < own_first").select("id", "level", "origin").distinct()
    written = written.select(F.col("id").alias("writer"), "hash").distinct()
    common = candidates.withColumn("writer", F.col("origin.id")).join(quotes.drop("sent").distinct(), ["id", "level"]).join(written, ["writer", "hash"])
    shares = [F.sum(F.when(F.col("kind") == kind, F.col("share")).otherwise(0.0)) for kind in range(3)]
    common = common.groupBy("id", "level", "origin", "at").agg(F.sum("weight").alias("weight"), F.greatest(*shares).alias("share"))
    # a greeting in common does not make a message the source of a long quote
    common = common.where(F.col("share") >= 0.5 - 1e-9).groupBy("id", "level", "origin").agg(F.max("at").alias("at"), F.sum("weight").alias("weight"))
    return common.groupBy("id").agg(F.max_by("origin.id", F.struct(-F.col("level"), "at", "weight", "origin")).alias("parent"))


def link_replies(messages: DataFrame, id_column: str = "message_id", order_column: str = "sent", text_column: str = "text") -> DataFrame:
    """``messages`` with their text free of quotes and ``parent_id`` (the
    message replied to; null for an opener), ``conversation_id`` (its opener)
    and ``depth`` (replies from the opener), which orders each conversation
    together with the time.

    Texts match by a hash of their words in lower case. The last direct quote
    that leads anywhere decides, and of the earlier messages that wrote half of
    it or more, the one that has most in common with all quotes, then the
    latest. If no direct quote leads anywhere, the nearest level that does is
    used. Quotes of unknown text are dropped without a link. Null text counts
    as empty and links with nothing. Rows that repeat an id are one message,
    as old as the first of them. A row without an id or a time links with
    nothing. An empty table gives no rows. Other columns are passed on, but
    for those named like an added one, which it replaces.
    """
    others = [c for c in messages.columns if c.lower() not in ADDED]
    column = lambda name: F.col(f"`{name}`")
    passed = F.struct(*[column(c) for c in others if c != text_column])
    cut = messages.select(passed.alias("passed"), column(id_column).alias("id"), column(order_column).alias("sent"), passages(column(text_column)).alias("passages"))
    cut = materialize(cut, "passages")
    parents = _parents(cut)
    nodes = cut.select("id").where("id IS NOT NULL").distinct()
    tree = nodes.join(parents, "id", "left").select("id", F.coalesce("parent", "id").alias("up"), F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("depth"))
    tree = first = materialize(tree, "replies")
    while True:  # each round doubles the distance, so long threads take few
        above = tree.select(F.col("id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"))
        further = materialize(tree.join(above, "up").select("id", F.col("top").alias("up"), (F.col("depth") + F.col("more")).alias("depth")), "replies")
        moved = further.agg(F.sum("depth")).first()[0] != tree.agg(F.sum("depth")).first()[0]
        tree = further
        if not moved:
            break
    placed = tree.join(first.select("id", F.when(F.col("up") != F.col("id"), F.col("up")).alias("parent_id")), "id")
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: F.trim(p["text"])), "\n")
    rows = cut.join(placed.withColumnRenamed("up", "conversation_id"), "id", "left")
    return rows.select(*[(own if c == text_column else F.col("passed").getField(c)).alias(c) for c in others], *ADDED)
