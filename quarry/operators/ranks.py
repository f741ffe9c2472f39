"""Rank statistics of many groups at once, none of which has to fit in one task."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.tables import materialize


def totals_before(df: DataFrame, group: str, order: str, columns: list[str]) -> DataFrame:
    """``df`` with ``before_<column>``: the column's sum over the rows of the
    group that come earlier in ``order``, which must not repeat in a group.

    The rows are sorted into ranges, each range is summed up on its own, and
    the totals of earlier ranges are added."""
    ranges = df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges, "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def sums(prefix: str, source: str, window: Window) -> list[Column]:
        return [F.coalesce(F.sum(f"{source}{c}").over(window), F.lit(0)).alias(f"{prefix}{c}") for c in columns]

    totals = ranges.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    totals = totals.select(group, "_range", *sums("_earlier_", "_", earlier))
    placed = ranges.select("*", *sums("_own_", "", within)).join(totals, [group, "_range"])
    return placed.select(*df.columns, *[(F.col(f"_own_{c}") + F.col(f"_earlier_{c}")).alias(f"before_{c}") for c in columns])


def pairwise_auc(rows: DataFrame, group: str, value: str, label: str, classes: int) -> DataFrame:
    """(``group``, ``a``, ``b``, ``n_a``, ``n_b``, ``auc``) for every two classes
    a < b: the share of pairs, one row of each class, in which the row of b has
    the higher value; equal values count half. NULL without such pairs.

    ``label`` counts from 0. Rows without a value do not count. Equal values are
    added up first, and one sort serves all groups and pairs of classes."""
    names = [f"n{k}" for k in range(classes)]
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_value")).agg(*[F.count_if(F.col(label) == k).alias(n) for k, n in enumerate(names)])
    placed = totals_before(counts, group, "_value", names)
    pairs = list(combinations(range(classes), 2))
    higher = [F.sum(F.col(f"n{b}") * (F.col(f"before_n{a}") + F.col(f"n{a}") / 2)).alias(f"higher_{a}_{b}") for a, b in pairs]
    sums = placed.groupBy(group).agg(*[F.sum(n).alias(n) for n in names], *higher)
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{a}").alias("n_a"), F.col(f"n{b}").alias("n_b"),
                                         F.col(f"higher_{a}_{b}").alias("higher")) for a, b in pairs]))
    return sums.select(group, cells.alias("_pair")).select(
        group, "_pair.a", "_pair.b", "_pair.n_a", "_pair.n_b", F.try_divide("_pair.higher", F.col("_pair.n_a").cast("double") * F.col("_pair.n_b")).alias("auc"))
