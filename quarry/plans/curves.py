"""Noisy curves: finite-point cleaning, a two-stage logarithm-plus-cosine
fit, extrapolation and residual quantile plots.

Cleaning is one aggregation by curve. Fitting is one grouped Arrow UDF per
curve: a curve is a bounded set of points (one sample per x) and the fit is
a small variable-projection solve polished by Levenberg-Marquardt. Extrapolation evaluates the fitted
parameters with Spark expressions over a generated grid, so only four plus
five numbers per curve leave the Python worker.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

LOG_START = (0.5, 0.0, 2.0, 0.0)          # al, xl0, wl, yl0
COS_START = (3.0, 1.0, 0.5, 0.1, 0.0)     # ac, xc0, wc, yx, yc0
X_END = 15.0
STEPS = 100
MIN_POINTS = 9
PARAMS = ["al", "xl0", "wl", "yl0", "ac", "xc0", "wc", "yx", "yc0"]


# ----------------------------------------------------------------- cleaning

def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def fault(x: Column, y: Column) -> Column:
    """First fault of a point: x is checked before y, and for each NULL,
    then NaN, then +inf, then -inf. NULL when the point is finite."""
    def kind(c):
        return (F.when(c.isNull(), F.lit("null")).when(F.isnan(c), F.lit("nan"))
                .when(c == float("inf"), F.lit("pos_inf")).when(c == float("-inf"), F.lit("neg_inf")))
    return F.coalesce(kind(x), kind(y))


def kept_points(points: DataFrame) -> DataFrame:
    return points.where(_finite(F.col("x")) & _finite(F.col("y")))


def point_cleaning(points: DataFrame) -> DataFrame:
    f = points.withColumn("fault", fault(F.col("x"), F.col("y")))
    kept_x = F.when(F.col("fault").isNull(), F.col("x"))
    return f.groupBy("curve_id").agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(F.col("fault").isNull()).alias("kept"),
        *[F.count_if(F.col("fault") == k).alias(f"{k}_rows") for k in ("null", "nan", "pos_inf", "neg_inf")],
        F.min(kept_x).alias("kept_min_x"), F.max(kept_x).alias("kept_max_x"))


def write_kept_points(points: DataFrame, path: str) -> str:
    """The finite points, as the input of curve fitting."""
    kept_points(points).write.mode("errorifexists").parquet(path)
    return path


# ------------------------------------------------------------------ fitting

def _f1(p, x):
    al, xl0, wl, yl0 = p
    with np.errstate(invalid="ignore", divide="ignore"):
        return al * np.log((x - xl0) * wl) + yl0


def _j1(p, x):
    al, xl0, wl, _ = p
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.column_stack([np.log((x - xl0) * wl), -al / (x - xl0), np.full_like(x, al / wl),
                                np.ones_like(x)])


def _f2(p, x):
    ac, xc0, wc, yx, yc0 = p
    return ac * np.cos(np.pi * (x - xc0) * wc) + yx * x + yc0


def _j2(p, x):
    ac, xc0, wc, _, _ = p
    t = np.pi * (x - xc0) * wc
    return np.column_stack([np.cos(t), ac * np.sin(t) * np.pi * wc, -ac * np.sin(t) * np.pi * (x - xc0),
                            x, np.ones_like(x)])


def levenberg_marquardt(f, jac, p0, x, y, iters: int = 500, tol: float = 1e-12):
    """Damped Gauss-Newton least squares from ``p0``; steps that leave the
    model's domain or raise the cost are rejected with stronger damping."""
    p = np.asarray(p0, dtype=float)
    r = y - f(p, x)
    cost = float(r @ r) if np.all(np.isfinite(r)) else np.inf
    lam = 1e-3
    for _ in range(iters):
        J = jac(p, x)
        if not np.all(np.isfinite(J)):
            break
        A = J.T @ J
        g = J.T @ r
        improved = False
        while lam < 1e12:
            step = np.linalg.solve(A + lam * np.diag(np.maximum(np.diag(A), 1e-12)), g)
            q = p + step
            rq = y - f(q, x)
            cq = float(rq @ rq) if np.all(np.isfinite(rq)) else np.inf
            if cq < cost:
                improved = True
                done = cost - cq <= tol * max(cost, 1e-300)
                p, r, cost, lam = q, rq, cq, max(lam / 3.0, 1e-12)
                break
            lam *= 4.0
        if not improved or done:
            break
    return p, cost


def _downhill(values: np.ndarray, start: int) -> int:
    """Index of the local minimum reached by walking downhill from ``start``."""
    i = start
    while True:
        left = values[i - 1] if i > 0 else np.inf
        right = values[i + 1] if i + 1 < len(values) else np.inf
        if left < values[i] and left <= right:
            i -= 1
        elif right < values[i]:
            i += 1
        else:
            return i


def _batched_lsq(D: np.ndarray, y: np.ndarray):
    """Least squares for a stack of designs D (F, n, k): coefficients (F, k)
    and residual sums of squares (F,)."""
    Dt = D.transpose(0, 2, 1)
    G = Dt @ D + 1e-12 * np.eye(D.shape[2])
    b = Dt @ y
    c = np.linalg.solve(G, b[..., None])[..., 0]
    r = y[None, :] - (D @ c[..., None])[..., 0]
    return c, (r * r).sum(axis=1)


class _Profile:
    """A stack of F designs of k columns, solved for many targets at once: for
    target r, c = G^-1 D'r and SSE = r'r - c'D'r. All designs lie in one matrix,
    so that D'r of all targets is a single product."""

    def __init__(self, D: np.ndarray):
        Dt = np.ascontiguousarray(D.transpose(0, 2, 1))
        self.Ginv = np.linalg.inv(Dt @ D + 1e-12 * np.eye(D.shape[2]))
        self.rows = Dt.reshape(-1, D.shape[1])

    def solve(self, targets: np.ndarray):
        """Coefficients (F, k, targets) and errors (F, targets); a target is a column."""
        b = (self.rows @ targets).reshape(*self.Ginv.shape[:2], -1)
        c = self.Ginv @ b
        return c, (targets * targets).sum(axis=0) - (c * b).sum(axis=1)


def _log_designs(x: np.ndarray, xl0: np.ndarray) -> np.ndarray:
    logs = np.log(x[None, :] - xl0[:, None])
    return np.stack([logs, np.ones_like(logs)], axis=2)


def _cos_designs(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    t = np.pi * w[:, None] * x[None, :]
    return np.stack([np.cos(t), np.sin(t), np.broadcast_to(x, t.shape), np.ones_like(t)], axis=2)


def _log_candidates(x: np.ndarray, y: np.ndarray, spread: int = 40) -> list[np.ndarray]:
    """Logarithm-stage fits for the second stage to choose from.

    For a given xl0 the model is linear in al and the constant
    al*ln(wl) + yl0, so each candidate is exact given xl0. The profile over
    xl0 can keep falling as xl0 runs off to minus infinity (the logarithm
    flattening into a line that also absorbs the cosine), so the stage-one
    optimum alone is a poor choice; candidates are the points on the descent
    from the start value plus a log-spaced spread over the whole range."""
    _, xl0_start, wl0, _ = LOG_START
    gap = np.geomspace(1e-6, 1e4, 1500)
    xl0 = x.min() - gap
    _, sse = _batched_lsq(_log_designs(x, xl0), y)
    start = int(np.argmin(np.abs(xl0 - xl0_start))) if xl0_start < x.min() else int(np.argmin(sse))
    end = _downhill(sse, start)
    lo, hi = sorted((start, end))
    path = np.linspace(lo, hi, min(12, hi - lo + 1)).round().astype(int)
    wide = np.linspace(0, len(gap) - 1, spread).round().astype(int)
    picks = np.unique(np.concatenate([path, wide]))
    coef, _ = _batched_lsq(_log_designs(x, xl0[picks]), y)
    return [np.array([al, g, wl0, c - al * math.log(wl0)]) for (al, c), g in zip(coef, xl0[picks])]


def _cos_stage(x: np.ndarray, r: np.ndarray, freqs: np.ndarray, coef: np.ndarray, sse: np.ndarray) -> np.ndarray:
    """Cosine-plus-line stage by variable projection: for a given wc the
    model is linear in cos, sin, x and 1; the profile over wc is walked
    downhill from the start value, then polished."""
    _, _, wc0, _, _ = COS_START
    k = _downhill(sse, int(np.argmin(np.abs(freqs - wc0))))
    w = freqs[k]
    a, b, yx, yc0 = coef[k]
    ac = math.hypot(a, b)
    xc0 = math.atan2(b, a) / (math.pi * w)
    p, _ = levenberg_marquardt(_f2, _j2, np.array([ac, xc0, w, yx, yc0]), x, r)
    return p


def fit_curve(x: np.ndarray, y: np.ndarray):
    """Stage one: logarithm on y; stage two: cosine plus line on what is
    left. Of the stage-one candidates, the one giving the smallest final
    error is kept."""
    freqs = np.linspace(1e-3, 4 * COS_START[2], 1200)
    prof = _Profile(_cos_designs(x, freqs))
    best, best_sse = None, np.inf
    candidates = _log_candidates(x, y)
    left = np.stack([y - _f1(p1, x) for p1 in candidates], axis=1)
    coef, errors = prof.solve(left)
    for i, p1 in enumerate(candidates):
        p2 = _cos_stage(x, left[:, i], freqs, coef[:, :, i], errors[:, i])
        p = np.concatenate([p1, p2])
        e = y - model(p, x)
        sse = float(e @ e)
        if np.isfinite(sse) and sse < best_sse:
            best, best_sse = p, sse
    return best


def model(p, x):
    return _f1(p[:4], x) + _f2(p[4:], x)


def fitted_parameters(kept: DataFrame) -> DataFrame:
    """Per curve with at least nine finite points: the nine parameters, n,
    rmse and in-sample R^2."""
    schema = ("curve_id bigint, n int, " + ", ".join(f"{p} double" for p in PARAMS)
              + ", max_x double, rmse double, r2 double")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
        if len(x) < MIN_POINTS:
            return pd.DataFrame(columns=schema_names)
        p = fit_curve(x, y)
        e = y - model(p, x)
        sse = float(e @ e)
        sst = float(((y - y.mean()) ** 2).sum())
        row = {"curve_id": int(pdf["curve_id"].iloc[0]), "n": len(x), **dict(zip(PARAMS, p)),
               "max_x": float(x.max()), "rmse": math.sqrt(sse / len(x)),
               "r2": 1 - sse / sst if sst > 0 else None}
        return pd.DataFrame([row])

    schema_names = [s.split()[0] for s in schema.split(", ")]
    return kept.select("curve_id", "x", "y").groupBy("curve_id").applyInPandas(run, schema)


def model_column(x: Column) -> Column:
    """The fitted model as a Spark expression of x and the parameter columns."""
    c = F.col
    return (c("al") * F.ln((x - c("xl0")) * c("wl")) + c("yl0")
            + c("ac") * F.cos(F.lit(math.pi) * (x - c("xc0")) * c("wc")) + c("yx") * x + c("yc0"))


def extrapolate(params: DataFrame, end: float = X_END, steps: int = STEPS) -> DataFrame:
    """y_fit on ``steps`` even points from the largest finite x to ``end``."""
    grid = params.select("*", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
    x = F.col("max_x") + F.col("step") * (F.lit(end) - F.col("max_x")) / F.lit(steps - 1)
    return grid.withColumn("x", x).select("curve_id", F.col("step").cast("int"), "x", model_column(F.col("x")).alias("y_fit"), "rmse")


def with_noise(fits: DataFrame, seed: int = 7) -> DataFrame:
    """y_fit plus N(0, rmse^2) noise from a Box-Muller transform of two id
    hashes, so the draw does not depend on partitioning."""
    def u(salt):
        h = F.xxhash64(F.col("curve_id"), F.col("step"), F.lit(seed), F.lit(salt))
        return (F.pmod(h, F.lit(2 ** 31 - 1)).cast("double") + 1.0) / float(2 ** 31)
    z = F.sqrt(-2.0 * F.ln(u(1))) * F.cos(2 * math.pi * u(2))
    return fits.withColumn("y_noisy", F.col("y_fit") + F.col("rmse") * z)


def residual_qq(kept: DataFrame, params: DataFrame) -> DataFrame:
    """Sorted residuals against standard normal quantiles at (i - 0.5) / m,
    and the line mean + sample std * z, per curve."""
    res = kept.join(params, "curve_id").select("curve_id", (F.col("y") - model_column(F.col("x"))).alias("e"))
    nd = NormalDist()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        e = np.sort(pdf["e"].to_numpy(float))
        m = len(e)
        i = np.arange(1, m + 1)
        z = np.array([nd.inv_cdf((k - 0.5) / m) for k in i])
        sd = e.std(ddof=1) if m > 1 else float("nan")
        return pd.DataFrame({"curve_id": pdf["curve_id"].iloc[0], "i": i.astype("int32"),
                             "theoretical": z, "sample": e, "line": e.mean() + sd * z})

    return res.groupBy("curve_id").applyInPandas(
        run, "curve_id bigint, i int, theoretical double, sample double, line double")


# --------------------------------------------------------------------- jobs

def _points(spark, root):
    return read_table(spark, root, "curve_points")


def curve_point_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return point_cleaning(_points(spark, root))


def curve_fit_extrapolation(spark: SparkSession, root: str) -> DataFrame:
    return extrapolate(fitted_parameters(kept_points(_points(spark, root))))


def curve_residual_qq(spark: SparkSession, root: str) -> DataFrame:
    kept = kept_points(_points(spark, root))
    return residual_qq(kept, fitted_parameters(kept))


# ------------------------------------------------------ reference SQL (DuckDB)

CURVE_POINT_CLEANING_SQL = """
WITH f AS (SELECT curve_id, x, coalesce(
    CASE WHEN x IS NULL THEN 'null' WHEN isnan(x) THEN 'nan' WHEN x = 'inf'::DOUBLE THEN 'pos_inf'
         WHEN x = '-inf'::DOUBLE THEN 'neg_inf' END,
    CASE WHEN y IS NULL THEN 'null' WHEN isnan(y) THEN 'nan' WHEN y = 'inf'::DOUBLE THEN 'pos_inf'
         WHEN y = '-inf'::DOUBLE THEN 'neg_inf' END) AS fault FROM curve_points)
SELECT curve_id, count(*) AS raw, count(*) FILTER (WHERE fault IS NULL) AS kept,
  count(*) FILTER (WHERE fault = 'null') AS null_rows, count(*) FILTER (WHERE fault = 'nan') AS nan_rows,
  count(*) FILTER (WHERE fault = 'pos_inf') AS pos_inf_rows, count(*) FILTER (WHERE fault = 'neg_inf') AS neg_inf_rows,
  min(x) FILTER (WHERE fault IS NULL) AS kept_min_x, max(x) FILTER (WHERE fault IS NULL) AS kept_max_x
FROM f GROUP BY curve_id
"""
