"""Housing listings: repairs, engineered features, profiling and densities.

Repairs are lookups learned by aggregation and joined back: the lookup
tables hold one row per bedroom count, per (neighbourhood, bathrooms) or
per building, so they are small next to the listings and adaptive
execution broadcasts them after measuring them. Densities are evaluated on
a fixed grid with NumPy inside each task; each task emits partial sums for
the grid and Spark adds them up, so no listing is ever copied per grid
point through a shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import profile
from quarry.operators.linear import (fold_sums, gram_sums, indicator_columns, ordered_positions,
                                     permutation_importance, predict, solve, valid_r2)
from quarry.sources.reports import save_figures
from quarry.sources.tables import materialize, read_table

NUMERIC = ["size", "bedrooms", "bathrooms", "price"]
TEXT = ["neighbourhood", "building"]
SIZE_FLOOR = 10.0
PRICE_CEILING = 8_000_000.0
MAPE_EPS = 2.220446049250313e-16
SQR_FEATURES = ["bedrooms", "bathrooms", "building_count", "building_count_in_region",
                "total_rooms", "average_room_size"]
ROOT_LOG_FEATURES = ["size", "bedrooms", "bathrooms", "median_size_in_building",
                     "median_price_in_building", "building_count", "building_count_in_region",
                     "total_rooms", "average_room_size", "median_meter_price_in_building",
                     "median_meter_price_in_region"]


# ---------------------------------------------------------------- repairs

def impute_bathrooms(listings: DataFrame) -> DataFrame:
    """Median bathrooms per bedroom count; a count without any borrows the
    nearest lower count's value. Result truncated to a whole number."""
    lookup = listings.groupBy("bedrooms").agg(F.median("bathrooms").alias("m"))
    # one row per distinct bedroom count, so this ordering is over a tiny table
    lower = Window.orderBy("bedrooms").rowsBetween(Window.unboundedPreceding, 0)
    lookup = lookup.select("bedrooms", F.last("m", ignorenulls=True).over(lower).alias("fill"))
    out = listings.join(lookup, "bedrooms", "left")
    return (out.withColumn("imputed", F.col("bathrooms").isNull())
            .withColumn("bathrooms", F.coalesce("bathrooms", "fill").cast("int"))
            .drop("fill"))


def impute_buildings(listings: DataFrame) -> DataFrame:
    """Most frequent building per (neighbourhood, bathrooms); ties go to the
    smallest name."""
    counts = (listings.where(F.col("building").isNotNull() & F.col("neighbourhood").isNotNull()
                             & F.col("bathrooms").isNotNull())
              .groupBy("neighbourhood", "bathrooms", "building").agg(F.count(F.lit(1)).alias("c")))
    mode = counts.groupBy("neighbourhood", "bathrooms").agg(
        F.min_by("building", F.struct((-F.col("c")).alias("nc"), F.col("building"))).alias("fill"))
    out = listings.join(mode, ["neighbourhood", "bathrooms"], "left")
    return (out.withColumn("building_imputed", F.col("building").isNull() & F.col("fill").isNotNull())
            .withColumn("building", F.coalesce("building", "fill")).drop("fill"))


def repair_outliers(listings: DataFrame) -> DataFrame:
    """Sizes under 10 and prices over 8e6 become their building's median
    (taken over all the building's listings before any replacement)."""
    med = listings.where(F.col("building").isNotNull()).groupBy("building").agg(
        F.median("size").alias("median_size_in_building"),
        F.median("price").alias("median_price_in_building"))
    out = listings.join(med, "building", "left")
    size_bad = (F.col("size") < SIZE_FLOOR) & F.col("median_size_in_building").isNotNull()
    price_bad = (F.col("price") > PRICE_CEILING) & F.col("median_price_in_building").isNotNull()
    return (out.withColumn("size_replaced", size_bad).withColumn("price_replaced", price_bad)
            .withColumn("size", F.when(size_bad, F.col("median_size_in_building")).otherwise(F.col("size")))
            .withColumn("price", F.when(price_bad, F.col("median_price_in_building")).otherwise(F.col("price"))))


def repaired(listings: DataFrame) -> DataFrame:
    """All three repairs in order."""
    return repair_outliers(impute_buildings(impute_bathrooms(listings)))


def _nonneg_sqrt(c):
    return F.when(c >= 0, F.sqrt(c))


def _shifted_log(c):
    return F.when(c + 0.01 > 0, F.ln(c + 0.01))


def engineer(rep: DataFrame, learn: DataFrame | None = None) -> DataFrame:
    """Frequency, room, per-square-metre and power features. The lookups
    (counts and medians per building and region) are learned from ``learn``
    (all of ``rep`` by default), so a model can learn them from its training
    rows only."""
    src = rep if learn is None else learn
    per_building = src.where(F.col("building").isNotNull()).groupBy("building").agg(
        F.count(F.lit(1)).alias("building_count"),
        F.median(F.try_divide("price", "size")).alias("median_meter_price_in_building"))
    per_pair = src.where(F.col("building").isNotNull()).groupBy("neighbourhood", "building").agg(
        F.count(F.lit(1)).alias("building_count_in_region"))
    per_region = src.groupBy("neighbourhood").agg(
        F.median(F.try_divide("price", "size")).alias("median_meter_price_in_region"))
    x = (rep.join(per_building, "building", "left").join(per_pair, ["neighbourhood", "building"], "left")
         .join(per_region, "neighbourhood", "left"))
    x = (x.withColumn("total_rooms", (F.col("bathrooms") + F.col("bedrooms")).cast("int"))
         .withColumn("average_room_size", F.try_divide(F.col("size"), F.col("total_rooms").cast("double"))))
    base = ["listing_id", "neighbourhood", "building", "price", "size", "bedrooms", "bathrooms",
            "median_size_in_building", "median_price_in_building", "building_count",
            "building_count_in_region", "total_rooms", "average_room_size",
            "median_meter_price_in_building", "median_meter_price_in_region"]
    d = {c: F.col(c).cast("double") for c in set(SQR_FEATURES + ROOT_LOG_FEATURES)}
    return x.select(*base,
                    *[(d[c] * d[c]).alias(f"{c}_sqr") for c in SQR_FEATURES],
                    *[_nonneg_sqrt(d[c]).alias(f"{c}_sqrt") for c in ROOT_LOG_FEATURES],
                    *[_shifted_log(d[c]).alias(f"{c}_log") for c in ROOT_LOG_FEATURES])


# ---------------------------------------------------------------- metrics

def regression_metrics(df: DataFrame, y: str, yhat: str, group: str | None = None,
                       p: int = 1, overall: str = "all") -> DataFrame:
    """n, R^2, MSE, RMSE, MAE, MAPE and adjusted R^2, per group and overall
    (one rollup pass)."""
    e = F.col(y) - F.col(yhat)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("sse"),
            (F.var_pop(y) * F.count(F.lit(1))).alias("sst"), F.avg(F.abs(e)).alias("mae"),
            F.avg(F.abs(e) / F.greatest(F.abs(F.col(y)), F.lit(MAPE_EPS))).alias("mape")]
    if group:
        g = df.rollup(group).agg(*aggs, F.grouping(group).alias("__g"))
        g = g.withColumn(group, F.when(F.col("__g") == 1, F.lit(overall)).otherwise(F.col(group)))
        keys = [group]
    else:
        g = df.agg(*aggs)
        keys = []
    r2 = F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst"))
    n = F.col("n")
    return g.select(*keys, "n", r2.alias("r2"), (F.col("sse") / n).alias("mse"),
                    F.sqrt(F.col("sse") / n).alias("rmse"), "mae", "mape",
                    F.when(n - p - 1 > 0, 1 - (1 - r2) * (n - 1) / (n - p - 1)).alias("r2_adj"))


def price_verdict(df: DataFrame, predicted: str, actual: str, std) -> DataFrame:
    std = F.lit(std) if not hasattr(std, "alias") else std
    return df.withColumn("std", std).withColumn(
        "verdict",
        F.when(F.col(actual) > F.col(predicted) + F.col("std"), F.lit("Overpriced"))
         .when(F.col(actual) < F.col(predicted) - F.col("std"), F.lit("Underpriced"))
         .otherwise(F.lit("Fairly priced")))


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("verdict").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- densities

def _grid(lo: float, hi: float, n: int) -> np.ndarray:
    return np.linspace(lo, hi, n)


def kde_1d(values: DataFrame, group: str, value: str, grid: np.ndarray) -> DataFrame:
    """Gaussian kernel density per group on a shared grid, Scott bandwidth
    s * n^(-1/5). Each task sums kernels of its rows over the grid; Spark
    adds the partial sums per (group, grid point)."""
    stats = values.groupBy(group).agg(F.count(value).alias("n"), F.stddev_samp(value).alias("s"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    rows = values.join(stats.select(group, "n", "h"), group)  # one stats row per group
    g = grid.astype(float)

    def partial(it):
        for pdf in it:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(group, sort=False):
                v = part[value].to_numpy(float)
                h = float(part["h"].iloc[0])
                n = float(part["n"].iloc[0])
                tot = np.zeros(len(g))
                for s in range(0, len(v), 4096):
                    z = (g[None, :] - v[s:s + 4096, None]) / h
                    tot += np.exp(-0.5 * z * z).sum(axis=0)
                yield pd.DataFrame({group: key, "grid": np.arange(len(g), dtype="int32"),
                                    "part": tot / (n * h * math.sqrt(2 * math.pi))})

    parts = rows.select(group, value, "n", "h").mapInPandas(
        partial, f"{group} string, grid int, part double")
    return parts.groupBy(group, "grid").agg(F.sum("part").alias("density"))


def kde_2d(df: DataFrame, x: str, y: str, gx: np.ndarray, gy: np.ndarray, H: np.ndarray, n: int) -> DataFrame:
    """Bivariate Gaussian kernel density with covariance H on a gx x gy grid."""
    Hinv = np.linalg.inv(H)
    norm = 1.0 / (2 * math.pi * math.sqrt(np.linalg.det(H)) * n)
    GX, GY = np.meshgrid(gx, gy, indexing="ij")
    pts = np.column_stack([GX.ravel(), GY.ravel()])
    ii, jj = np.meshgrid(np.arange(len(gx)), np.arange(len(gy)), indexing="ij")

    def partial(it):
        for pdf in it:
            if pdf.empty:
                continue
            P = pdf[[x, y]].to_numpy(float)
            tot = np.zeros(len(pts))
            for s in range(0, len(P), 512):
                d = pts[None, :, :] - P[s:s + 512, None, :]
                q = np.einsum("rgi,ij,rgj->rg", d, Hinv, d)
                tot += np.exp(-0.5 * q).sum(axis=0)
            yield pd.DataFrame({"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
                                "part": tot * norm})

    parts = df.select(x, y).mapInPandas(partial, "i int, j int, part double")
    return parts.groupBy("i", "j").agg(F.sum("part").alias("density"))


# --------------------------------------------------------------------- jobs

def _listings(spark, root):
    return read_table(spark, root, "listings")


def listing_bathroom_impute(spark: SparkSession, root: str) -> DataFrame:
    return impute_bathrooms(_listings(spark, root)).select("listing_id", "bedrooms", "bathrooms", "imputed")


def listing_building_impute(spark: SparkSession, root: str) -> DataFrame:
    out = impute_buildings(impute_bathrooms(_listings(spark, root)))
    return out.select("listing_id", "neighbourhood", "bathrooms", "building",
                      F.col("building_imputed").alias("imputed"))


def listing_outlier_repair(spark: SparkSession, root: str) -> DataFrame:
    return repaired(_listings(spark, root)).select(
        "listing_id", "building", "size", "price", "median_size_in_building",
        "median_price_in_building", "size_replaced", "price_replaced")


def listing_features(spark: SparkSession, root: str) -> DataFrame:
    return engineer(repaired(_listings(spark, root)))


def _baseline_rows(spark, root):
    return repaired(_listings(spark, root)).where(F.col("median_price_in_building").isNotNull())


def listing_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return regression_metrics(_baseline_rows(spark, root), "price", "median_price_in_building",
                              group="neighbourhood")


def listing_price_band(spark: SparkSession, root: str) -> DataFrame:
    rows = _baseline_rows(spark, root)
    std = regression_metrics(rows, "price", "median_price_in_building").first()["rmse"]
    v = price_verdict(rows.select("listing_id", F.col("median_price_in_building").alias("predicted"),
                                  F.col("price").alias("actual")), "predicted", "actual", float(std))
    return v.select("listing_id", "predicted", "actual", "std", "verdict")


def listing_describe(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(_listings(spark, root), NUMERIC, TEXT)


def listing_missing_patterns(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_patterns(_listings(spark, root), NUMERIC[:3] + TEXT + ["price"])


def listing_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profile.correlations(_listings(spark, root), NUMERIC)


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max, last bin closed, empty bins kept.
    The two bounds are the only values brought to the driver."""
    v = df.where(F.col(col).isNotNull())
    lo, hi, total = v.agg(F.min(col), F.max(col), F.count(col)).first()
    spark = df.sparkSession
    if total == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint, density double")
    w = (hi - lo) / bins
    b = (F.least(F.floor((F.col(col) - lo) / w) + 1, F.lit(bins)) if w > 0 else F.lit(1)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = spine.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * w).alias("lower"),
        (F.lit(lo) + F.col("bin") * w).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    dens = F.col("n") / (F.lit(float(total)) * w) if w > 0 else F.lit(None).cast("double")
    return out.withColumn("density", dens)


def listing_price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return histogram(_listings(spark, root), "price", 10)


def box_stats(df: DataFrame, group: str, measures: list[str]) -> DataFrame:
    long = (df.select(group, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures]))
        .alias("s")).select(group, "s.measure", "s.v").where(F.col("v").isNotNull()))
    q = long.groupBy(group, "measure").agg(
        F.percentile("v", F.lit(0.25)).alias("q1"), F.median("v").alias("median"),
        F.percentile("v", F.lit(0.75)).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = long.join(q, [group, "measure"])  # one quartile row per group and measure
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy(group, "measure", "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("low_whisker"),
        F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("high_whisker"),
        F.count_if((F.col("v") < lo_f) | (F.col("v") > hi_f)).alias("outliers"))
    return w.select(group, "measure", "n", "q1", "median", "q3", "iqr", "low_whisker",
                    "high_whisker", "outliers")


def listing_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return box_stats(_listings(spark, root), "neighbourhood", ["price", "size"])


def listing_price_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    v = (_listings(spark, root).where(F.col("price") > 0)
         .select("neighbourhood", F.log10("price").alias("v")))
    lo, hi = v.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return spark.createDataFrame([], "neighbourhood string, grid int, log10_price double, density double")
    grid = _grid(lo, hi, points)
    d = kde_1d(v, "neighbourhood", "v", grid)
    return d.select("neighbourhood", "grid",
                    (F.lit(float(lo)) + F.col("grid") * F.lit((hi - lo) / (points - 1))).alias("log10_price"),
                    "density")


def listing_size_price_density(spark: SparkSession, root: str, points: int = 50) -> DataFrame:
    rows = _listings(spark, root).where((F.col("size") > 0) & (F.col("price") > 0)).select("size", "price")
    st = rows.agg(F.count(F.lit(1)).alias("n"), F.min("size"), F.max("size"), F.min("price"),
                  F.max("price"), F.var_samp("size"), F.var_samp("price"),
                  F.covar_samp("size", "price")).first()
    n = st[0]
    empty = spark.createDataFrame([], "i int, j int, size double, price double, density double")
    if n < 3:
        return empty
    C = np.array([[st[5], st[7]], [st[7], st[6]]], dtype=float)
    if abs(np.linalg.det(C)) <= 1e-12 * max(1.0, abs(C[0, 0] * C[1, 1])):
        return empty
    H = C * n ** (-1.0 / 3.0)
    gx, gy = _grid(st[1], st[2], points), _grid(st[3], st[4], points)
    d = kde_2d(rows, "size", "price", gx, gy, H, n)
    sx, sy = (st[2] - st[1]) / (points - 1), (st[4] - st[3]) / (points - 1)
    return d.select("i", "j", (F.lit(float(st[1])) + F.col("i") * sx).alias("size"),
                    (F.lit(float(st[3])) + F.col("j") * sy).alias("price"), "density")


def scaled_matrix(df: DataFrame, numeric: list[str], category: str) -> DataFrame:
    """Standardised numeric columns and indicators (population std; a
    constant feature becomes 0; NULL stays NULL), long format."""
    levels = sorted(r[0] for r in df.where(F.col(category).isNotNull())
                    .select(category).distinct().collect())  # category list only
    feats = {c: F.col(c).cast("double") for c in numeric}
    for lv in levels:
        feats[f"{category}_{lv}"] = F.when(F.col(category) == lv, 1.0).otherwise(0.0)
    # columns go by position: level names may hold dots or differ in case only
    wide = df.select("listing_id", *[e.alias(f"f{i}") for i, e in enumerate(feats.values())])
    stats = wide.agg(*[F.avg(f"f{i}").alias(f"m{i}") for i in range(len(feats))],
                     *[F.stddev_pop(f"f{i}").alias(f"s{i}") for i in range(len(feats))]).first()
    cols = []
    for i, k in enumerate(feats):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        z = F.lit(0.0) if not s else (F.col(f"f{i}") - F.lit(m)) / F.lit(s)
        cols.append(F.struct(F.lit(k).alias("feature"), F.when(F.col(f"f{i}").isNotNull(), z).alias("value")))
    return wide.select("listing_id", F.explode(F.array(*cols)).alias("f")).select(
        "listing_id", "f.feature", "f.value")


def listing_scaled_matrix(spark: SparkSession, root: str) -> DataFrame:
    return scaled_matrix(impute_bathrooms(_listings(spark, root)), ["size", "bedrooms", "bathrooms"],
                         "neighbourhood")


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows, chosen by the md5 of (key, seed): the same
    rows for the same seed whatever the partitioning, each row equally likely.
    Spark plans this as a per-task top-n followed by one merge."""
    h = F.md5(F.concat_ws("|", F.col(key).cast("string"), F.lit(str(seed))))
    return df.orderBy(h, F.col(key)).limit(n)


def listing_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 7) -> DataFrame:
    return sample_rows(_listings(spark, root), "listing_id", n, seed)


# ------------------------------------------------------------ linear models

def contiguous_folds(df: DataFrame, order: str, k: int = 5) -> DataFrame:
    """Fold 1..k as contiguous blocks in ``order``; the first n mod k blocks
    hold one row more."""
    pos = ordered_positions(df, order)
    n = pos.count()
    base, extra = divmod(n, k)
    big = extra * (base + 1)
    p = F.col("pos")
    fold = (F.when(p < big, F.floor(p / (base + 1)) + 1)
            .otherwise(F.lit(extra + 1) + (F.floor((p - big) / base) if base else F.lit(0))))
    return pos.withColumn("fold", fold.cast("int")).drop("pos")


def fold_ols(rows: DataFrame, numeric: list[str], category: str, group: str, y: str, k: int = 5) -> DataFrame:
    """Per fold: OLS with intercept on the training folds (indicators for the
    levels of ``category`` and ``group`` seen in training, but for the first
    in binary order), then train and validation R^2; fold 0 holds the means.

    ``group`` may have any number of levels. Its effects are eliminated by
    sums per level, so only the few other coefficients are solved for, and the
    effects are joined back to the rows. Where the rows leave coefficients
    open, the smallest are taken. Every row counts in its fold; rows
    that lack a number can neither be fitted nor scored."""
    levels, indicators = indicator_columns(rows, category)
    names, folds = ["y", *numeric, *levels], range(1, k + 1)
    numbers = {"y": F.col(y).cast("double"), **{c: F.col(c).cast("double") for c in numeric}, **indicators}
    design = materialize(rows.select("fold", F.col(group).alias("level"), *[numbers[c].alias(c) for c in names]), "fold-design")
    counts = {r["fold"]: r["count"] for r in design.groupBy("fold").count().collect()}
    design = design.dropna(subset=["y", *numeric])

    sums = [F.sum(c).alias(c) for c in names]
    per_level = design.groupBy("fold", "level").agg(F.count("*").alias("n"), *sums)
    training = per_level.withColumn("model", F.explode(F.array(*map(F.lit, folds)))).where("model != fold")
    # the first level has no indicator and shares the intercept with rows of no level
    first = training.groupBy("model").agg(F.min("level").alias("first"))
    training = training.join(F.broadcast(first), "model").withColumn("level", F.when(F.col("level") != F.col("first"), F.col("level")))
    training = materialize(training.groupBy("model", "level").agg(F.sum("n").alias("n"), *sums), "fold-levels")

    def products(df: DataFrame, by: str, weight: Column) -> dict[int, np.ndarray]:
        pairs = F.array(*[F.coalesce(F.sum(F.col(a) * F.col(b) / weight), F.lit(0.0)) for a in names for b in names])
        return {r[0]: np.reshape(r[1], (len(names), -1)) for r in df.groupBy(by).agg(pairs).collect()}

    within, between = products(design, "fold", F.lit(1.0)), products(training, "model", F.col("n"))
    base = training.where("level IS NULL").select("model", *[(F.col(c) / F.col("n")).alias(f"base_{c}") for c in names])
    apart = training.where("level IS NOT NULL").join(F.broadcast(base), "model")
    spans = products(apart.select("model", *[(F.col(c) / F.col("n") - F.col(f"base_{c}")).alias(c) for c in names]), "model", F.lit(1.0))
    bases = {r[0]: np.array(r[1:]) for r in base.collect()}
    slopes = {}
    for f in between:
        total = sum(m for fold, m in within.items() if fold != f)
        moments, spread = total - between[f], np.diag(total - between[f])
        seen = [i for i in range(1 + len(numeric), len(names)) if total[i, i] > 0]
        keep = [i for i in [*range(1, 1 + len(numeric)), *seen[1:]] if spread[i] > 1e-12 * total[i, i]]
        scale = np.sqrt(spread[keep])
        slopes[f] = np.zeros(len(names) - 1)
        slopes[f][np.array(keep, int) - 1] = np.linalg.lstsq(moments[np.ix_(keep, keep)] / np.outer(scale, scale), moments[keep, 0] / scale, rcond=1e-12)[0] / scale
        if (free := [i for i in seen[1:] if i not in keep]) and f in spans:
            # group levels explain these columns wholly: of all solutions take that of least norm
            span, mean, b = spans[f], bases[f], slopes[f]
            size = np.outer(mean[free], mean[free]) + np.eye(len(free)) + span[np.ix_(free, free)]
            b[np.array(free) - 1] = np.linalg.solve(size, mean[free] * (mean[0] - b @ mean[1:]) + span[free, 0] - span[free, 1:] @ b)

    def explained(f: int) -> Column:
        return sum((F.lit(float(b)) * F.col(c) for b, c in zip(slopes[f], names[1:])), F.lit(0.0))

    effect = F.coalesce(*[F.when(F.col("model") == f, (F.col("y") - explained(f)) / F.col("n")) for f in slopes], F.lit(0.0))
    effects = training.select("model", "level", effect.alias("effect"))
    shared = {r["model"]: r["effect"] for r in effects.where("level IS NULL").collect()}
    means = {r["model"]: r["mean"] for r in training.groupBy("model").agg((F.sum("y") / F.sum("n")).alias("mean")).collect()}
    held_means = {r["fold"]: r["mean"] for r in design.groupBy("fold").agg(F.avg("y").alias("mean")).collect()}
    by_level = effects.where("level IS NOT NULL").groupBy("level").agg(
        *[F.max(F.when(F.col("model") == f, F.col("effect"))).alias(f"effect_{f}") for f in folds])
    placed = design.join(by_level, "level", "left")
    errors = []
    for f in slopes:
        error = F.col("y") - F.coalesce(f"effect_{f}", F.lit(shared[f])) - explained(f)
        for part, rows_in, mean in (("train", F.col("fold") != f, means[f]), ("valid", F.col("fold") == f, held_means.get(f))):
            errors += [F.sum(F.when(rows_in, error * error)).alias(f"sse_{part}_{f}"),
                       F.sum(F.when(rows_in, (F.col("y") - F.lit(mean)) ** 2)).alias(f"sst_{part}_{f}")]
    found = placed.agg(*errors).first().asDict() if errors else {}

    def r2(part: str, f: int) -> float | None:
        sse, sst = found.get(f"sse_{part}_{f}"), found.get(f"sst_{part}_{f}")
        return 1 - sse / sst if sse is not None and sst else None

    n = sum(counts.values())
    out = [(f, n - counts.get(f, 0), counts.get(f, 0), r2("train", f), r2("valid", f)) for f in folds]
    averages = [float(np.mean(known)) if (known := [o[at] for o in out if o[at] is not None]) else None for at in (3, 4)]
    out.append((0, None, None, *averages))
    return rows.sparkSession.createDataFrame(out, "fold int, n_train bigint, n_valid bigint, r2_train double, r2_valid double")


MODEL_FEATURES = (["size", "bedrooms", "bathrooms", "median_size_in_building", "median_price_in_building",
                   "building_count", "building_count_in_region", "total_rooms", "average_room_size",
                   "median_meter_price_in_building", "median_meter_price_in_region"]
                  + [f"{c}_sqr" for c in SQR_FEATURES] + [f"{c}_sqrt" for c in ROOT_LOG_FEATURES]
                  + [f"{c}_log" for c in ROOT_LOG_FEATURES])
HOLDOUT_BUCKETS = 5


def holdout_split(df: DataFrame, key: str = "listing_id", seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """About four fifths for training and one fifth held out, by a hash of
    the key: the same rows whatever the partitioning."""
    held = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(HOLDOUT_BUCKETS)) == 0
    return df.where(~held), df.where(held)


def standardised_design(train: DataFrame, frames: list[DataFrame], features: list[str],
                        categories: list[str]) -> tuple[list[str], list[DataFrame]]:
    """Numeric features mean-imputed and standardised with training-row
    statistics, plus indicators of category levels seen in training (the
    first in binary order left out)."""
    st = train.agg(*[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
                   *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)]).first()
    exprs, names = [], []
    for i, f in enumerate(features):
        m, sd = st[f"m{i}"], st[f"s{i}"]
        if m is None or not sd:
            continue
        exprs.append(((F.coalesce(F.col(f).cast("double"), F.lit(m)) - F.lit(m)) / F.lit(sd)).alias(f))
        names.append(f)
    for c in categories:
        lv, ind = indicator_columns(train, c)
        for n in lv[1:]:
            exprs.append(ind[n].alias(n))
            names.append(n)
    keep = ["listing_id", F.col("price").cast("double").alias("price")]
    return names, [d.select(*keep, *exprs) for d in frames]


def fit_price_model(train: DataFrame, names: list[str]):
    g = gram_sums(train, names, "price")[None]
    return solve(g["G"], g["b"])


def model_features(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Engineered features of the listings to fit on and of those held out.

    Everything that is learned comes from the listings to fit on, the medians
    per building too, and a price that was itself filled in is not fitted on:
    what held-out flats cost changes nothing in a model. The features are
    written to the checkpoint folder, since models read them many times."""
    rep = materialize(repaired(listings).where(F.col("size").isNotNull() & F.col("price").isNotNull()), "repaired-listings")
    train, held = holdout_split(rep)
    train = train.where(~F.coalesce("price_replaced", F.lit(False)))
    medians = train.groupBy("building").agg(F.median("size").alias("median_size_in_building"), F.median("price").alias("median_price_in_building"))
    both = train.unionByName(held).drop("median_size_in_building", "median_price_in_building").join(medians, "building", "left")
    return holdout_split(materialize(engineer(both, learn=train), "listing-features"))


def price_valuation(listings: DataFrame) -> tuple[DataFrame, dict]:
    """Repair, split, learn encodings and scalers on training rows, fit OLS,
    and give each held-out listing a verdict against the training RMSE."""
    train_f, test_f = model_features(listings)
    names, (Xtr, Xte) = standardised_design(train_f, [train_f, test_f], MODEL_FEATURES, ["neighbourhood"])
    beta = fit_price_model(Xtr, names)
    pred = predict(beta, names)
    train_m = regression_metrics(Xtr.withColumn("yhat", pred), "price", "yhat").first()
    std = float(train_m["rmse"])
    scored = Xte.select("listing_id", F.col("price").alias("actual_price"), pred.alias("predicted_price"))
    v = price_verdict(scored, "predicted_price", "actual_price", std).select(
        "listing_id", "actual_price", "predicted_price", "std", "verdict")
    v = materialize(v, "listing-verdicts")
    held_m = regression_metrics(v, "actual_price", "predicted_price").first()
    return v, {"train_rmse": std, "train_r2": train_m["r2"], "cross_validated_r2": cross_validated_r2(Xtr, names),
               "holdout_rmse": held_m["rmse"], "holdout_r2": held_m["r2"],
               **{f"listings {r['verdict']}": r["n"] for r in verdict_counts(v).collect()}}


def cross_validated_r2(design: DataFrame, names: list[str], folds: int = 5, seed: int = 11) -> float:
    """Mean validation R^2 of least squares over shuffled folds. The fit for a
    fold needs the other folds' product sums only."""
    rows = design.withColumn("fold", F.pmod(F.xxhash64("listing_id", F.lit(seed)), F.lit(folds)))
    return float(np.mean([valid_r2(own, solve(rest["G"], rest["b"])) for rest, own in fold_sums(rows, names, "price")]))


def listing_price_valuation(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every held-out listing; scores of the model and listings
    per verdict are saved as a report."""
    verdicts, figures = price_valuation(_listings(spark, root))
    save_figures(spark, "listing-price-valuation", figures)
    return verdicts


def held_out_importance(listings: DataFrame, repeats: int = 5, seed: int = 7) -> DataFrame:
    """Permutation importance of the linear price model (the valuation's
    training-only features, encoders and scaler) on the held-out fifth."""
    train_f, test_f = model_features(listings)
    names, (Xtr, Xte) = standardised_design(train_f, [train_f, test_f], MODEL_FEATURES, ["neighbourhood"])
    beta = fit_price_model(Xtr, names)
    # the held-out design is scanned once per feature and repeat
    Xte = materialize(Xte, "listing-holdout-design")
    return permutation_importance(Xte, "listing_id", "price", names, beta, repeats, seed)


def listing_permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    return held_out_importance(_listings(spark, root))


def listing_ols_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    rows = contiguous_folds(repaired(_listings(spark, root)), "listing_id")
    return fold_ols(rows, ["size", "bedrooms", "bathrooms"], "neighbourhood", "building", "price")


# ------------------------------------------------------ reference SQL (DuckDB)

_BATH_SQL = """
bl AS (SELECT bedrooms, median(bathrooms) AS m FROM listings GROUP BY 1),
bf AS (SELECT bedrooms, last_value(m IGNORE NULLS) OVER (ORDER BY bedrooms
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fill FROM bl),
b AS (SELECT l.listing_id, l.size, l.bedrooms, l.neighbourhood, l.building, l.price,
        CAST(trunc(coalesce(l.bathrooms, bf.fill)) AS INTEGER) AS bathrooms, l.bathrooms IS NULL AS imputed
      FROM listings l LEFT JOIN bf ON l.bedrooms = bf.bedrooms)
"""

LISTING_BATHROOM_IMPUTE_SQL = f"WITH {_BATH_SQL} SELECT listing_id, bedrooms, bathrooms, imputed FROM b"

_BUILD_SQL = _BATH_SQL + """,
bc AS (SELECT neighbourhood, bathrooms, building, count(*) AS c FROM b
       WHERE building IS NOT NULL AND neighbourhood IS NOT NULL AND bathrooms IS NOT NULL GROUP BY 1, 2, 3),
bm AS (SELECT neighbourhood, bathrooms, arg_min(building, (-c, building)) AS fill FROM bc GROUP BY 1, 2),
g AS (SELECT b.listing_id, b.size, b.bedrooms, b.neighbourhood, b.price, b.bathrooms, b.imputed,
        coalesce(b.building, bm.fill) AS building, b.building IS NULL AND bm.fill IS NOT NULL AS building_imputed
      FROM b LEFT JOIN bm ON b.neighbourhood = bm.neighbourhood AND b.bathrooms = bm.bathrooms)
"""

LISTING_BUILDING_IMPUTE_SQL = (f"WITH {_BUILD_SQL} SELECT listing_id, neighbourhood, bathrooms, building, "
                               "building_imputed AS imputed FROM g")

_REPAIR_SQL = _BUILD_SQL + """,
md AS (SELECT building, median(size) AS median_size_in_building, median(price) AS median_price_in_building
       FROM g WHERE building IS NOT NULL GROUP BY 1),
r AS (SELECT g.listing_id, g.neighbourhood, g.building, g.bedrooms, g.bathrooms,
        CASE WHEN g.size < 10 AND md.median_size_in_building IS NOT NULL THEN md.median_size_in_building ELSE g.size END AS size,
        CASE WHEN g.price > 8000000 AND md.median_price_in_building IS NOT NULL THEN md.median_price_in_building ELSE g.price END AS price,
        md.median_size_in_building, md.median_price_in_building,
        g.size < 10 AND md.median_size_in_building IS NOT NULL AS size_replaced,
        g.price > 8000000 AND md.median_price_in_building IS NOT NULL AS price_replaced
      FROM g LEFT JOIN md ON g.building = md.building)
"""

LISTING_OUTLIER_REPAIR_SQL = (f"WITH {_REPAIR_SQL} SELECT listing_id, building, size, price, "
                              "median_size_in_building, median_price_in_building, size_replaced, "
                              "price_replaced FROM r")

_sqr = ", ".join(f"CAST({c} AS DOUBLE) * CAST({c} AS DOUBLE) AS {c}_sqr" for c in SQR_FEATURES)
_sqrt = ", ".join(f"CASE WHEN {c} >= 0 THEN sqrt(CAST({c} AS DOUBLE)) END AS {c}_sqrt" for c in ROOT_LOG_FEATURES)
_log = ", ".join(f"CASE WHEN {c} + 0.01 > 0 THEN ln({c} + 0.01) END AS {c}_log" for c in ROOT_LOG_FEATURES)

LISTING_FEATURES_SQL = f"""
WITH {_REPAIR_SQL},
pb AS (SELECT building, count(*) AS building_count,
         median(CASE WHEN size <> 0 THEN price / size END) AS median_meter_price_in_building
       FROM r WHERE building IS NOT NULL GROUP BY 1),
pp AS (SELECT neighbourhood, building, count(*) AS building_count_in_region FROM r
       WHERE building IS NOT NULL GROUP BY 1, 2),
pr AS (SELECT neighbourhood, median(CASE WHEN size <> 0 THEN price / size END) AS median_meter_price_in_region
       FROM r GROUP BY 1),
x AS (SELECT r.listing_id, r.neighbourhood, r.building, r.price, r.size, r.bedrooms, r.bathrooms,
        r.median_size_in_building, r.median_price_in_building, pb.building_count,
        pp.building_count_in_region, CAST(r.bathrooms + r.bedrooms AS INTEGER) AS total_rooms,
        CASE WHEN r.bathrooms + r.bedrooms <> 0 THEN r.size / (r.bathrooms + r.bedrooms) END AS average_room_size,
        pb.median_meter_price_in_building, pr.median_meter_price_in_region
      FROM r LEFT JOIN pb ON r.building = pb.building
      LEFT JOIN pp ON r.neighbourhood = pp.neighbourhood AND r.building = pp.building
      LEFT JOIN pr ON r.neighbourhood = pr.neighbourhood)
SELECT *, {_sqr}, {_sqrt}, {_log} FROM x
"""

_METRICS_SELECT = """count(*) AS n,
  CASE WHEN sum((price - m) * (price - m)) <> 0 THEN 1 - sum((price - yhat) * (price - yhat)) / sum((price - m) * (price - m)) END AS r2,
  avg((price - yhat) * (price - yhat)) AS mse, sqrt(avg((price - yhat) * (price - yhat))) AS rmse,
  avg(abs(price - yhat)) AS mae, avg(abs(price - yhat) / greatest(abs(price), 2.220446049250313e-16)) AS mape"""

LISTING_BASELINE_METRICS_SQL = f"""
WITH {_REPAIR_SQL},
y AS (SELECT neighbourhood, price, median_price_in_building AS yhat FROM r WHERE median_price_in_building IS NOT NULL),
a AS (SELECT neighbourhood, {_METRICS_SELECT} FROM (SELECT *, avg(price) OVER (PARTITION BY neighbourhood) AS m FROM y) GROUP BY 1
      UNION ALL
      SELECT 'all', {_METRICS_SELECT} FROM (SELECT *, avg(price) OVER () AS m FROM y))
SELECT neighbourhood, n, r2, mse, rmse, mae, mape,
  CASE WHEN n > 2 THEN 1 - (1 - r2) * (n - 1) / (n - 2) END AS r2_adj FROM a
"""

LISTING_PRICE_BAND_SQL = f"""
WITH {_REPAIR_SQL},
y AS (SELECT listing_id, median_price_in_building AS predicted, price AS actual FROM r
      WHERE median_price_in_building IS NOT NULL),
s AS (SELECT sqrt(avg((actual - predicted) * (actual - predicted))) AS std FROM y)
SELECT listing_id, predicted, actual, std,
  CASE WHEN actual > predicted + std THEN 'Overpriced' WHEN actual < predicted - std THEN 'Underpriced'
       ELSE 'Fairly priced' END AS verdict
FROM y, s
"""

LISTING_DESCRIBE_SQL = " UNION ALL ".join(
    [f"""SELECT '{c}' AS "column", stat AS statistic, value, CAST(NULL AS VARCHAR) AS text FROM (
      SELECT unnest(['count','mean','std','min','p25','p50','p75','max']) AS stat,
             unnest([CAST(count({c}) AS DOUBLE), avg({c}), stddev_samp({c}), min({c}),
                     quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), quantile_cont({c}, 0.75), max({c})]) AS value
      FROM listings)""" for c in NUMERIC] +
    [f"""SELECT '{c}', stat, value, text FROM (
      SELECT unnest(['count','unique','top','freq']) AS stat,
             unnest([CAST(sum(f) AS DOUBLE), CAST(count(*) AS DOUBLE), NULL, CAST(arg_min(f, (-f, v)) AS DOUBLE)]) AS value,
             unnest([NULL, NULL, arg_min(v, (-f, v)), NULL]) AS text
      FROM (SELECT {c} AS v, count(*) AS f FROM listings WHERE {c} IS NOT NULL GROUP BY 1))""" for c in TEXT])

LISTING_MISSING_PATTERNS_SQL = """
SELECT size IS NULL AS size_null, bedrooms IS NULL AS bedrooms_null, bathrooms IS NULL AS bathrooms_null,
  neighbourhood IS NULL AS neighbourhood_null, building IS NULL AS building_null, price IS NULL AS price_null,
  count(*) AS n FROM listings GROUP BY ALL
"""

LISTING_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, count(*) AS n,
      CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0
           THEN greatest(-1.0, least(1.0, covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b})))) END AS r
    FROM listings WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in NUMERIC for b in NUMERIC if a != b)

LISTING_PRICE_HISTOGRAM_SQL = """
WITH s AS (SELECT min(price) AS lo, max(price) AS hi, count(price) AS total, (max(price) - min(price)) / 10 AS w
           FROM listings),
b AS (SELECT CAST(least(floor((price - lo) / w) + 1, 10) AS INTEGER) AS bin FROM listings, s WHERE price IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1),
spine AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS bin)
SELECT spine.bin, lo + (spine.bin - 1) * w AS lower, lo + spine.bin * w AS upper, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (total * w) AS density
FROM spine LEFT JOIN c ON spine.bin = c.bin, s
"""

LISTING_BOX_STATS_SQL = """
WITH l AS (SELECT neighbourhood, 'price' AS measure, price AS v FROM listings WHERE price IS NOT NULL
           UNION ALL SELECT neighbourhood, 'size', size FROM listings WHERE size IS NOT NULL),
q AS (SELECT neighbourhood, measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM l GROUP BY 1, 2),
w AS (SELECT l.neighbourhood, l.measure, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, count(*) AS n,
        min(CASE WHEN v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v END) AS low_whisker,
        max(CASE WHEN v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v END) AS high_whisker,
        count(*) FILTER (WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
      FROM l JOIN q ON l.neighbourhood = q.neighbourhood AND l.measure = q.measure GROUP BY 1, 2, 3, 4, 5)
SELECT neighbourhood, measure, n, q1, median, q3, iqr, low_whisker, high_whisker, outliers FROM w
"""

LISTING_PRICE_DENSITY_SQL = """
WITH v AS (SELECT neighbourhood, log10(price) AS v FROM listings WHERE price > 0),
g AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
grid AS (SELECT CAST(i AS INTEGER) AS grid, lo + i * (hi - lo) / 199 AS x FROM g, range(0, 200) t(i)),
st AS (SELECT neighbourhood, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v GROUP BY 1
       HAVING count(*) >= 2 AND stddev_samp(v) > 0)
SELECT st.neighbourhood, grid.grid, grid.x AS log10_price,
  sum(exp(-0.5 * ((grid.x - v.v) / st.h) * ((grid.x - v.v) / st.h))) / (st.n * st.h * sqrt(2 * pi())) AS density
FROM st JOIN v ON st.neighbourhood = v.neighbourhood, grid GROUP BY st.neighbourhood, grid.grid, grid.x, st.n, st.h
"""

LISTING_SIZE_PRICE_DENSITY_SQL = """
WITH p AS (SELECT size, price FROM listings WHERE size > 0 AND price > 0),
s AS (SELECT count(*) AS n, min(size) AS x0, max(size) AS x1, min(price) AS y0, max(price) AS y1,
        var_samp(size) * pow(count(*), -1.0 / 3) AS a, covar_samp(size, price) * pow(count(*), -1.0 / 3) AS b,
        var_samp(price) * pow(count(*), -1.0 / 3) AS c FROM p),
g AS (SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, x0 + i * (x1 - x0) / 49 AS gx, y0 + j * (y1 - y0) / 49 AS gy
      FROM s, range(0, 50) ti(i), range(0, 50) tj(j))
SELECT g.i, g.j, g.gx AS size, g.gy AS price,
  sum(exp(-0.5 * (s.c * (g.gx - p.size) * (g.gx - p.size) - 2 * s.b * (g.gx - p.size) * (g.gy - p.price)
                  + s.a * (g.gy - p.price) * (g.gy - p.price)) / (s.a * s.c - s.b * s.b)))
    / (2 * pi() * sqrt(s.a * s.c - s.b * s.b) * s.n) AS density
FROM g, p, s GROUP BY g.i, g.j, g.gx, g.gy, s.n, s.a, s.b, s.c
"""

LISTING_SAMPLE_SQL = """
SELECT listing_id, size, bedrooms, bathrooms, neighbourhood, building, price FROM listings
ORDER BY md5(CAST(listing_id AS VARCHAR) || '|7'), listing_id LIMIT 1000
"""
