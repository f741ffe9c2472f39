"""Listing jobs against reference SQL, plus laws of the results."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import listings as L
from tests.oracle import assert_matches

CASES = [
    (L.listing_bathroom_impute, L.LISTING_BATHROOM_IMPUTE_SQL, ["listing_id"]),
    (L.listing_building_impute, L.LISTING_BUILDING_IMPUTE_SQL, ["listing_id"]),
    (L.listing_outlier_repair, L.LISTING_OUTLIER_REPAIR_SQL, ["listing_id"]),
    (L.listing_features, L.LISTING_FEATURES_SQL, ["listing_id"]),
    (L.listing_baseline_metrics, L.LISTING_BASELINE_METRICS_SQL, ["neighbourhood"]),
    (L.listing_price_band, L.LISTING_PRICE_BAND_SQL, ["listing_id"]),
    (L.listing_describe, L.LISTING_DESCRIBE_SQL, ["column", "statistic"]),
    (L.listing_missing_patterns, L.LISTING_MISSING_PATTERNS_SQL,
     ["size_null", "bedrooms_null", "bathrooms_null", "neighbourhood_null", "building_null", "price_null"]),
    (L.listing_correlations, L.LISTING_CORRELATIONS_SQL, ["a", "b"]),
    (L.listing_price_histogram, L.LISTING_PRICE_HISTOGRAM_SQL, ["bin"]),
    (L.listing_box_stats, L.LISTING_BOX_STATS_SQL, ["neighbourhood", "measure"]),
    (L.listing_price_density, L.LISTING_PRICE_DENSITY_SQL, ["neighbourhood", "grid"]),
    (L.listing_size_price_density, L.LISTING_SIZE_PRICE_DENSITY_SQL, ["i", "j"]),
    (L.listing_sample, L.LISTING_SAMPLE_SQL, ["listing_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, key, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, root), sql, root, key, rtol=1e-6, atol=1e-12)


def test_scaled_matrix_is_standardised(spark, sf001):
    m = L.listing_scaled_matrix(spark, sf001)
    st = m.groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect()
    assert len(st) == 6
    for r in st:
        assert abs(r["m"]) < 1e-9 and (abs(r["s"] - 1) < 1e-9 or r["s"] == 0)


def test_sample_is_stable_under_repartitioning(spark, sf001):
    a = L.sample_rows(spark.read.parquet(f"{sf001}/listings.parquet"), "listing_id", 50, 3)
    b = L.sample_rows(spark.read.parquet(f"{sf001}/listings.parquet").repartition(7), "listing_id", 50, 3)
    assert sorted(r[0] for r in a.select("listing_id").collect()) == \
        sorted(r[0] for r in b.select("listing_id").collect())
    assert a.select("listing_id").distinct().count() == 50


def test_verdict_counts_add_up(spark, sf001):
    v = L.listing_price_band(spark, sf001)
    assert L.verdict_counts(v).agg(F.sum("n")).first()[0] == v.count()


def _brute_force_cv(pdf, k=5):
    pdf = pdf.sort_values("listing_id").reset_index(drop=True)
    n = len(pdf)
    base, extra = divmod(n, k)
    sizes = [base + 1] * extra + [base] * (k - extra)
    fold = np.repeat(np.arange(1, k + 1), sizes)
    out = []
    for f in range(1, k + 1):
        tr, va = pdf[fold != f], pdf[fold == f]

        def design(d, levels):
            cols = [np.ones(len(d)), d["size"].to_numpy(float), d["bedrooms"].to_numpy(float),
                    d["bathrooms"].to_numpy(float)]
            for c, lv in levels:
                cols.append((d[c] == lv).to_numpy(float))
            return np.column_stack(cols)

        levels = []
        for c in ["neighbourhood", "building"]:
            seen = sorted(tr[c].dropna().unique(), key=lambda v: v.encode("utf-8"))
            levels += [(c, lv) for lv in seen[1:]]
        Xt, Xv = design(tr, levels), design(va, levels)
        yt, yv = tr["price"].to_numpy(float), va["price"].to_numpy(float)
        beta = np.linalg.lstsq(Xt, yt, rcond=None)[0]

        def r2(X, y):
            e = y - X @ beta
            return 1 - (e @ e) / ((y - y.mean()) @ (y - y.mean()))

        out.append((f, len(tr), len(va), r2(Xt, yt), r2(Xv, yv)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fold_ols_matches_brute_force(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.fold: r for r in L.listing_ols_cross_validation(spark, root).collect()}
    exp = _brute_force_cv(L.repaired(spark.read.parquet(f"{root}/listings.parquet")).toPandas())
    for f, ntr, nva, r2t, r2v in exp:
        g = got[f]
        assert (g.n_train, g.n_valid) == (ntr, nva)
        assert g.r2_train == pytest.approx(r2t, abs=1e-6) and g.r2_valid == pytest.approx(r2v, abs=1e-6)
    assert got[0].r2_valid == pytest.approx(np.mean([e[4] for e in exp]), abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_price_valuation_laws(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    v = L.listing_price_valuation(spark, root).toPandas()
    assert v["std"].nunique() == 1
    hi, lo = v.predicted_price + v["std"], v.predicted_price - v["std"]
    exp = np.where(v.actual_price > hi, "Overpriced", np.where(v.actual_price < lo, "Underpriced", "Fairly priced"))
    assert (v.verdict == exp).all()
    e = v.actual_price - v.predicted_price
    r2 = 1 - (e ** 2).sum() / ((v.actual_price - v.actual_price.mean()) ** 2).sum()
    assert r2 >= 0.6, r2
    n = spark.read.parquet(f"{root}/listings.parquet").count()
    assert 0.1 * n < len(v) < 0.3 * n


def test_scaled_matrix_takes_any_level_name(spark):
    names = ["St. John", "Marina", "marina", "Bay `x`"]  # made up: a dot, a backtick, two that differ in case only
    df = spark.createDataFrame([(i, float(i), n) for i, n in enumerate(names)], "listing_id long, size double, neighbourhood string")
    got = {(r.listing_id, r.feature): r.value for r in L.scaled_matrix(df, ["size"], "neighbourhood").collect()}
    assert len(got) == 4 * 5
    assert all((got[i, f"neighbourhood_{n}"] > 0) == (names[i] == n) for i in range(4) for n in names)
