"""Mixing sources to target weights by pivotal sampling.

Each source gets a target in words; its documents then need the same number of
copies, mostly a fraction. Pivotal sampling rounds the fractions: two documents
meet, words move from one to the other at random until one fraction becomes 0
or 1, and the other goes on to the next. Every document keeps its expected
number of copies and the words of the source stay as they were, but for the
last document left over. Blocks of documents are rounded apart and their
leftovers meet in the next, smaller round, so no source passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import materialize

BLOCK = 512
MOST_COPIES = 3
_WORD = r"[^\x20\x09-\x0D]+"
_SETTLED = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Column, most: int = MOST_COPIES) -> DataFrame:
    """Words to take per source: (``source``, ``source_size``, ``target``).

    ``weights`` may use ``rank``, the source's place by code point, null last.
    All words are shared by weight; no target exceeds ``most`` times its
    source, and what is cut off goes to the others by weight. A source is cut
    when its limit per weight lies below the common level; the level is the
    highest that the sources above any cut can reach. One row per source, so
    the windows without partitions stay small.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    limit = F.col("source_size") * most
    ranked = sources.withColumn("rank", rank).withColumn("weight", weights.cast("double"))
    by_limit = Window.orderBy(limit / F.col("weight"), "rank")
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    above = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - below) / above)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def _meet(state: Column, other: Column) -> Column:
    """One step of pivotal rounding: the document in ``state`` meets the next."""
    p, q = state["p"], other["p"]
    ratio = other["size"] / state["size"]
    up, down = F.least(1 - p, q * ratio), F.least(p, (1 - q) * ratio)
    chance = F.pmod(F.xxhash64(state["key"], other["key"]), F.lit(1 << 40)) / float(1 << 40)
    rise = chance * (up + down) < down
    done = (p < _SETTLED) | (p > 1 - _SETTLED)  # met its end exactly in an earlier step
    moved = F.when(done, F.lit(0.0)).when(rise, up).otherwise(-down)
    first = done | F.when(rise, 1 - p <= q * ratio).otherwise(p <= (1 - q) * ratio)
    mine, yours = p + moved, q - moved / ratio

    def row(of: Column, share: Column) -> list[Column]:
        return [of["size"].alias("size"), of["key"].alias("key"), of["id"].alias("id"), share.alias("p")]

    def either(a: list[Column], b: list[Column]) -> list[Column]:
        return [F.when(first, x).otherwise(y).alias(n) for x, y, n in zip(a, b, ("size", "key", "id", "p"))]

    settled = F.struct(*either(row(state, mine), row(other, yours)))
    return F.struct(*either(row(other, yours), row(state, mine)), F.array_append(state["settled"], settled).alias("settled"))


def draw_copies(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``sizes`` (``id``, ``source``,
    ``size``) with ``source_size``, ``target`` and ``copies``. Reruns agree."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    fraction = F.col("rate") - F.floor("rate")
    rated = (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("rate", F.when(F.abs(rate - F.round(rate)) < _SETTLED, F.round(rate)).otherwise(rate)))
    open_, closed = (F.col("size") > 0) & (fraction > 0), (F.col("size") <= 0) | (fraction <= 0)
    item = F.struct((-F.col("size")).cast("double").alias("order"), F.xxhash64(F.lit(seed), "id").alias("key"), "id", F.col("size").cast("double").alias("size"), fraction.alias("p"))
    rows = rated.where(open_).select("source", item.alias("item"))
    most = (rated.where(open_).groupBy("source").count().agg(F.max("count")).first()[0]) or 0
    parts, blocks = [], -(-most // BLOCK)
    while most:
        block = F.pmod(F.xxhash64(F.lit(len(parts)), "item.key"), F.lit(blocks))
        groups = rows.groupBy("source", block.alias("block")).agg(F.sort_array(F.collect_list("item")).alias("items"))
        head = F.col("items")[0]
        nothing = F.expr("CAST(array() AS array<struct<size:double,key:bigint,id:%s,p:double>>)" % sizes.schema["id"].dataType.simpleString())
        start = F.struct(head["size"].alias("size"), head["key"].alias("key"), head["id"].alias("id"), head["p"].alias("p"), nothing.alias("settled"))
        folded = groups.select("source", F.aggregate(F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))), start, _meet).alias("state"))
        folded = materialize(folded, "mix-round")
        parts.append(folded.select("source", F.explode("state.settled").alias("item")))
        rest = F.struct((-F.col("state.size")).alias("order"), "state.key", "state.id", "state.size", "state.p")
        rows = folded.select("source", rest.alias("item"))
        if blocks == 1:
            last = F.col("item.p") >= 0.5  # nobody is left to meet: the nearer end keeps closest to the target
            parts.append(rows.select("source", F.struct("item.size", "item.key", "item.id", last.cast("double").alias("p")).alias("item")))
            break
        blocks = -(-blocks // BLOCK)
    whole = rated.where(closed).select("source", "id", "size", "source_size", "target", F.floor("rate").alias("copies"))
    if not parts:
        return whole
    drawn = parts[0]
    for p in parts[1:]:
        drawn = drawn.unionByName(p)
    drawn = drawn.select("source", F.col("item.id").alias("id"), F.col("item.size").cast("long").alias("size"), F.round("item.p").cast("long").alias("extra"))
    back = drawn.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    base = F.floor(rate + _SETTLED)
    return whole.unionByName(back.select("source", "id", "size", "source_size", "target", (base + F.col("extra")).alias("copies")))


def mix(documents: DataFrame, weights: Column | None = None, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: ``id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` and ``copies`` (0 to 3) that the mix takes of it.

    Weights are 1, 2, 3, repeating over the sources, unless given. Null source
    is a source of its own, the last. Null, empty and blank texts have size 0
    and add no words. Repeated rows are drawn one by one. An empty table gives
    no rows; other columns are not read.
    """
    weights = (F.col("rank") - 1) % 3 + 1 if weights is None else weights
    sizes = materialize(documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")), "mix-sizes")
    return draw_copies(sizes, materialize(source_targets(sizes, weights), "mix-targets"))
