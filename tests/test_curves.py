"""Curve cleaning against reference SQL; the fit is checked on a made-up
curve with known parameters and by the laws of its outputs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import curves as C
from tests.conftest import duck
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaning_matches_reference_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(C.curve_point_cleaning(spark, root), C.CURVE_POINT_CLEANING_SQL, root, ["curve_id"])


def _two_stage_brute_force(x, y):
    """Best final rmse of the two-stage fit over a dense grid of the two
    nonlinear parameters (xl0 for the logarithm, wc near its start for the
    cosine), each stage solved linearly for the rest."""
    best = np.inf
    for gap in np.geomspace(1e-4, 1e3, 300):
        A = np.column_stack([np.log(x - (x.min() - gap)), np.ones_like(x)])
        c, *_ = np.linalg.lstsq(A, y, rcond=None)
        r = y - A @ c
        for w in np.linspace(0.35, 0.65, 301):
            B = np.column_stack([np.cos(np.pi * w * x), np.sin(np.pi * w * x), x, np.ones_like(x)])
            d, *_ = np.linalg.lstsq(B, r, rcond=None)
            e = r - B @ d
            best = min(best, math.sqrt(float(e @ e) / len(x)))
    return best


def test_fit_reaches_the_best_two_stage_error(spark):
    # made-up curve: known parameters plus seeded normal noise
    rng = np.random.default_rng(11)
    true = np.array([1.2, 0.05, 1.5, 0.3, 2.5, 1.1, 0.45, 0.12, -0.2])
    x = np.sort(rng.uniform(0.2, 10, 150))
    y = C.model(true, x) + rng.normal(0, 0.2, len(x))
    df = spark.createDataFrame([(1, float(a), float(b)) for a, b in zip(x, y)], "curve_id bigint, x double, y double")
    p = C.fitted_parameters(df).first()
    assert p["rmse"] <= 1.02 * _two_stage_brute_force(x, y)
    assert p["r2"] > 0.9


def test_many_targets_are_solved_at_once():
    random = np.random.default_rng(3)
    designs, targets = random.normal(size=(7, 30, 4)), random.normal(size=(30, 5))
    coef, errors = C._Profile(designs).solve(targets)
    for i in range(7):
        expected, error, _, _ = np.linalg.lstsq(designs[i], targets, rcond=None)
        assert coef[i] == pytest.approx(expected) and errors[i] == pytest.approx(error)


def test_extrapolation_grid_and_fit_quality(spark, sf001):
    out = C.curve_fit_extrapolation(spark, sf001)
    con = duck(sf001)
    mx = dict(con.execute(
        "SELECT curve_id, max(x) FROM curve_points WHERE isfinite(x) AND isfinite(y) "
        "GROUP BY 1 HAVING count(*) >= 9").fetchall())
    rows = out.collect()
    assert len(rows) == 100 * len(mx)
    for r in rows:
        m = mx[r["curve_id"]]
        assert r["x"] == pytest.approx(m + r["step"] * (15 - m) / 99, abs=1e-12)
        assert math.isfinite(r["y_fit"])
    kept = C.kept_points(spark.read.parquet(f"{sf001}/curve_points.parquet"))
    params = C.fitted_parameters(kept).toPandas()
    pts = kept.toPandas()
    for r in params.itertuples():
        g = pts[pts.curve_id == r.curve_id]
        start = np.array(C.LOG_START + C.COS_START)
        xs, ys = g.x.to_numpy(), g.y.to_numpy()
        with np.errstate(all="ignore"):
            e0 = ys - C.model(start, xs)
        base = math.sqrt(np.mean(e0 ** 2)) if np.all(np.isfinite(e0)) else math.inf
        assert r.rmse <= base


def test_residual_qq_laws(spark, odd):
    qq = C.curve_residual_qq(spark, odd).toPandas()
    kept = C.kept_points(spark.read.parquet(f"{odd}/curve_points.parquet")).groupBy("curve_id").count().toPandas()
    sizes = dict(zip(kept.curve_id, kept["count"]))
    for cid, g in qq.groupby("curve_id"):
        g = g.sort_values("i")
        assert len(g) == sizes[cid] and list(g.i) == list(range(1, len(g) + 1))
        assert np.all(np.diff(g["sample"]) >= 0) and np.all(np.diff(g.theoretical) > 0)
        assert abs(g.theoretical.sum()) < 1e-9
