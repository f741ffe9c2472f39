"""Profiling operators: counts, value frequencies, summaries and moments.

Each is one or two aggregation passes with partial (map-side) aggregation, so
the shuffle carries at most one row per group per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """Row count and, per column, SQL type, non-NULL count and missing flag.

    One aggregation pass over the table; the result has one row per column.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(names)]
    counts = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                 F.col(f"__nn{i}").alias("non_null"))
        for i, c in enumerate(names)]))
    return (counts.select(F.col("__rows").alias("rows"), stack.alias("s"))
            .select(F.lit(table).alias("table"), "s.column", "s.type", "rows",
                    F.col("s.non_null").alias("non_null"))
            .withColumn("missing", F.col("non_null") < F.col("rows"))
            .select("table", "column", "type", "rows", "non_null", "missing"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: each distinct value (NULL included) with its count, share
    of all rows and the number of distinct non-NULL values of the column.

    The columns are stacked into (column, value) pairs so that one
    aggregation handles them all.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("s")).select("s.column", "s.value")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # one row per listed column, so the broadcast is bounded by len(columns)
    per_column = counts.groupBy("column").agg(F.count("value").alias("distinct"),
                                              F.sum("n").alias("total"))
    return (counts.join(F.broadcast(per_column), "column")
            .select("column", "value", "n", (F.col("n") / F.col("total")).alias("share"),
                    "distinct"))


def moments(value: Column, prefix: str = "") -> list[Column]:
    """Aggregates for n, mean, min, max and the central moments m2..m4
    (divisor n), from power sums so they combine across partitions."""
    v = value
    return [F.count(v).alias(f"{prefix}n"), F.avg(v).alias(f"{prefix}mean"),
            F.min(v).alias(f"{prefix}min"), F.max(v).alias(f"{prefix}max"),
            F.var_pop(v).alias(f"{prefix}m2"),
            F.skewness(v).alias(f"{prefix}skew_raw"),
            F.kurtosis(v).alias(f"{prefix}kurt_raw")]


def describe(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max
    for numeric columns; count, unique, top and freq for text columns."""
    stats = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    parts = []
    if numeric:
        aggs = []
        for c in numeric:
            x = F.col(c).cast("double")
            aggs += [F.count(x).cast("double").alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                     F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                     F.percentile(x, F.lit(0.25)).alias(f"{c}__p25"),
                     F.percentile(x, F.lit(0.5)).alias(f"{c}__p50"),
                     F.percentile(x, F.lit(0.75)).alias(f"{c}__p75"),
                     F.max(x).alias(f"{c}__max")]
        row = df.agg(*aggs)
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.lit(s).alias("statistic"),
                     F.col(f"{c}__{s}").alias("value"), F.lit(None).cast("string").alias("text"))
            for c in numeric for s in stats])).alias("r")).select("r.*"))
    for c in text:
        freq = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("f"))
        # top: the most frequent value, ties to the smallest value in binary order
        summary = freq.agg(
            F.sum("f").alias("count"), F.count(F.lit(1)).alias("unique"),
            F.min_by(F.struct(F.col(c).alias("v"), F.col("f")),
                     F.struct((-F.col("f")).alias("nf"), F.col(c).alias("v"))).alias("t"))
        none_d, none_s = F.lit(None).cast("double"), F.lit(None).cast("string")
        parts.append(summary.select(F.explode(F.array(
            F.struct(F.lit("count").alias("statistic"),
                     F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("value"),
                     none_s.alias("text")),
            F.struct(F.lit("unique").alias("statistic"), F.col("unique").cast("double").alias("value"),
                     none_s.alias("text")),
            F.struct(F.lit("top").alias("statistic"), none_d.alias("value"),
                     F.col("t.v").cast("string").alias("text")),
            F.struct(F.lit("freq").alias("statistic"), F.col("t.f").cast("double").alias("value"),
                     none_s.alias("text")),
        )).alias("r")).select(F.lit(c).alias("column"), "r.*"))
    return reduce(DataFrame.unionByName, parts)


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are present.

    One aggregation of pairwise power sums; r is NULL for n < 2 or a
    constant column over the pair's rows.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(F.col(a)) & ~F.isnan(F.col(b))
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [F.count(x).alias(f"n{k}"), F.var_pop(x).alias(f"vx{k}"), F.var_pop(y).alias(f"vy{k}"),
                 F.covar_pop(x, y).alias(f"c{k}")]
    row = df.agg(*aggs)
    items = []
    for k, (a, b) in enumerate(pairs):
        raw = F.col(f"c{k}") / F.sqrt(F.col(f"vx{k}") * F.col(f"vy{k}"))
        r = F.when((F.col(f"n{k}") >= 2) & (F.col(f"vx{k}") > 0) & (F.col(f"vy{k}") > 0),
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
        for x, y in ((a, b), (b, a)):
            items.append(F.struct(F.lit(x).alias("a"), F.lit(y).alias("b"),
                                  F.col(f"n{k}").alias("n"), r.alias("r")))
    return row.select(F.explode(F.array(*items)).alias("p")).select("p.*")


def missing_patterns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per combination of NULL flags (NaN counts as missing)."""
    flags = []
    for c in cols:
        flag = F.col(c).isNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            flag = flag | F.isnan(F.col(c))
        flags.append(flag.alias(f"{c}_null"))
    return df.select(*flags).groupBy(*[f"{c}_null" for c in cols]).agg(F.count(F.lit(1)).alias("n"))
