"""Telemetry windows: label checks, reshaping, moments, features and mode
classification.

A window is one row holding a 128 x 9 array of readings and a one-hot label
over six operating modes. Checks, reshaping and per-window features are
narrow (row-local) transformations: no shuffle, so they scale with the
number of executors. Pooled statistics are partial aggregations over a few
dozen groups. Per-window moments run as vectorised NumPy over Arrow batches
because 54 two-pass moment computations per row are far cheaper as array
arithmetic than as interpreted lambda expressions.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.boosting import class_probabilities, fit_one_vs_rest
from quarry.operators.classification import (metric_report, micro_auc, confusion_matrix, roc_auc_table,
                                             fit_feature_classifier, fit_mlp_classifier)
from quarry.operators.linear import ordered_positions
from quarry.operators.ranks import pairwise_auc
from quarry.sources.reports import save_figures, save_report
from quarry.sources.tables import materialize, read_table

MODES = 6
STEPS = 128
CHANNELS = 9
STATS = ["mean", "std", "min", "max", "skew", "kurtosis"]
FEATURES = [f"X{c}_{s}" for c in range(CHANNELS) for s in STATS]


# ------------------------------------------------------------------ checks

def label_sum(label: Column) -> Column:
    return F.aggregate(label, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))).cast("int")


def label_valid(label: Column) -> Column:
    """Six entries, each 0 or 1, exactly one 1."""
    return F.coalesce((F.size(label) == MODES)
                      & F.forall(label, lambda x: x.isin(0, 1))
                      & (label_sum(label) == 1), F.lit(False))


def decoded_mode(label: Column) -> Column:
    """Position (0..5) of the first largest entry of a valid label, else NULL."""
    return F.when(label_valid(label),
                  (F.array_position(label, F.array_max(label)) - 1).cast("int"))


def shape_ok(signal: Column) -> Column:
    return F.coalesce((F.size(signal) == STEPS)
                      & F.forall(signal, lambda s: F.size(s) == CHANNELS), F.lit(False))


def all_finite(signal: Column) -> Column:
    inf = float("inf")
    return F.coalesce(F.forall(signal, lambda s: F.forall(
        s, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != inf))), F.lit(False))


def checked(windows: DataFrame) -> DataFrame:
    """Each window with its label sum, validity, decoded mode and shape
    flags; one narrow projection."""
    shp = shape_ok(F.col("signal"))
    return windows.select("sample_id", "split", label_sum(F.col("label")).alias("label_sum"),
                          label_valid(F.col("label")).alias("valid"),
                          decoded_mode(F.col("label")).alias("mode"),
                          shp.alias("shape_ok"), (shp & all_finite(F.col("signal"))).alias("finite"))


def quarantine(windows: DataFrame) -> DataFrame:
    """Windows that cannot be used, with the reason (label, shape or both)."""
    c = windows.select("*", label_valid(F.col("label")).alias("_v"),
                       shape_ok(F.col("signal")).alias("_s"))
    reason = F.concat_ws(",", F.when(~F.col("_v"), F.lit("label")),
                         F.when(~F.col("_s"), F.lit("shape")))
    return c.where(~F.col("_v") | ~F.col("_s")).select(
        "sample_id", "split", "label", "signal", reason.alias("reason"))


def write_quarantine(windows: DataFrame, path: str) -> str:
    quarantine(windows).write.mode("errorifexists").parquet(path)
    return path


def label_sum_counts(checks: DataFrame) -> DataFrame:
    return checks.groupBy("label_sum").agg(F.count(F.lit(1)).alias("windows"))


# -------------------------------------------------------------- reshaping

def long_readings(windows: DataFrame) -> DataFrame:
    """One row per window, step and channel present in the signal."""
    steps = windows.select("sample_id", "split", decoded_mode(F.col("label")).alias("mode"),
                           F.posexplode("signal").alias("step", "s"))
    return steps.select("sample_id", "split", F.col("step").cast("int"),
                        F.posexplode("s").alias("channel", "value"), "mode").select(
        "sample_id", "split", "step", F.col("channel").cast("int"), "value", "mode")


def flat_windows(windows: DataFrame) -> DataFrame:
    """Step-major flattening: element 9*s + c is step s, channel c."""
    return windows.select("sample_id", "split",
                          F.when(shape_ok(F.col("signal")), F.flatten("signal")).alias("features"),
                          decoded_mode(F.col("label")).alias("mode"))


def unflatten(features: Column) -> Column:
    """Inverse of the flattening: consecutive groups of nine readings."""
    return F.transform(F.sequence(F.lit(0), F.lit(STEPS - 1)),
                       lambda s: F.slice(features, s * CHANNELS + 1, CHANNELS))


# ------------------------------------------------------------------ moments

def class_moments(windows: DataFrame) -> DataFrame:
    """Pooled per-mode, per-channel moments of valid training windows,
    NaN readings left out. Partial aggregation keeps the shuffle at one
    buffer per (mode, channel) per task."""
    train = windows.where((F.col("split") == "train") & label_valid(F.col("label")))
    r = long_readings(train).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return r.groupBy("mode", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.skewness("value").alias("skew"),
        F.kurtosis("value").alias("kurtosis"))


def _moment_batch(x: np.ndarray) -> dict[str, np.ndarray]:
    """Moments over axis 1 of an (N, 128, 9) array; a channel with a NaN
    gets NaN (turned into NULL), a constant channel std 0 and NaN
    skew/kurtosis."""
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = x.mean(axis=1)
        d = x - mean[:, None, :]
        m2 = (d * d).mean(axis=1)
        m3 = (d * d * d).mean(axis=1)
        m4 = (d * d * d * d).mean(axis=1)
        lo, hi = x.min(axis=1), x.max(axis=1)
        const = lo == hi
        m2 = np.where(const, 0.0, m2)
        skew = np.where(const, np.nan, m3 / m2 ** 1.5)
        kurt = np.where(const, np.nan, m4 / (m2 * m2) - 3.0)
    return {"mean": mean, "std": np.sqrt(m2), "min": lo, "max": hi, "skew": skew, "kurtosis": kurt}


def window_features(windows: DataFrame) -> DataFrame:
    """54 moment features per 128 x 9 window and its mode; other shapes are
    left out. Runs per Arrow batch, no shuffle."""
    src = windows.where(shape_ok(F.col("signal"))).select(
        "sample_id", "split", F.flatten("signal").alias("flat"),
        decoded_mode(F.col("label")).alias("Mode"))
    names = FEATURES
    schema = ("sample_id bigint, split string, " + ", ".join(f"{n} double" for n in names)
              + ", Mode int")

    def compute(batches):
        for b in batches:
            n = b.num_rows
            flat = b.column("flat").flatten().to_numpy(zero_copy_only=False).astype(float)
            x = flat.reshape(n, STEPS, CHANNELS)
            m = _moment_batch(x)
            cols = {"sample_id": b.column("sample_id"), "split": b.column("split")}
            for c in range(CHANNELS):
                for s in STATS:
                    v = m[s][:, c]
                    cols[f"X{c}_{s}"] = pa.array(v, mask=np.isnan(v), type=pa.float64())
            cols["Mode"] = b.column("Mode")
            yield pa.RecordBatch.from_pydict(cols)

    return src.mapInArrow(compute, schema)


def mode_separability(features: DataFrame) -> DataFrame:
    """For every two modes and every window feature how well the feature tells
    them apart: 0.5 not at all, 0 or 1 completely. Modes without windows have
    rows too."""
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES]))
    found = pairwise_auc(features.select("Mode", cells.alias("c")).select("Mode", "c.*"), "feature", "value", "Mode", MODES)
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in combinations(range(MODES), 2)])
    every = features.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias("feature"), pairs.alias("pairs"))
    every = every.select("feature", F.explode("pairs").alias("p")).select("feature", "p.*")
    return every.join(found, ["feature", "a", "b"], "left").select(
        F.col("a").alias("mode_a"), F.col("b").alias("mode_b"), "feature",
        F.coalesce("n_a", F.lit(0)).alias("n_a"), F.coalesce("n_b", F.lit(0)).alias("n_b"), "auc")


# ---------------------------------------------------------- stand-in scores

def stand_in_scores(scored_windows: DataFrame) -> DataFrame:
    """Deterministic scores that favour the true mode: u_k from the id, plus
    0.5 on the true class, normalised to probabilities."""
    sid, m = F.col("sample_id"), F.col("mode")
    s = F.transform(F.sequence(F.lit(0), F.lit(MODES - 1)),
                    lambda k: F.pmod(sid * 31 + k * 17, F.lit(97)).cast("double") / 97.0
                    + F.when(k == m, 0.5).otherwise(0.0))
    total = F.aggregate(s, F.lit(0.0), lambda a, x: a + x)
    p = F.transform(s, lambda x: x / total)
    return scored_windows.select("sample_id", "mode", p.alias("probabilities")).select(
        "sample_id", "mode",
        (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int").alias("predicted"),
        "probabilities")


def valid_test(windows: DataFrame) -> DataFrame:
    return (windows.where((F.col("split") == "test") & label_valid(F.col("label")))
            .select("sample_id", decoded_mode(F.col("label")).alias("mode")))


# --------------------------------------------------------------------- jobs

def _windows(spark, root):
    return read_table(spark, root, "sensor_windows")


def sensor_label_validation(spark: SparkSession, root: str) -> DataFrame:
    return checked(_windows(spark, root))


def sensor_windows_long(spark: SparkSession, root: str) -> DataFrame:
    return long_readings(_windows(spark, root))


def sensor_windows_flat(spark: SparkSession, root: str) -> DataFrame:
    return flat_windows(_windows(spark, root))


def sensor_class_moments(spark: SparkSession, root: str) -> DataFrame:
    return class_moments(_windows(spark, root))


def sensor_window_features(spark: SparkSession, root: str) -> DataFrame:
    return window_features(_windows(spark, root))


def _stand_in(spark, root):
    return stand_in_scores(valid_test(_windows(spark, root)))


def sensor_metric_report(spark: SparkSession, root: str) -> DataFrame:
    return metric_report(_stand_in(spark, root), MODES)


def sensor_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return confusion_matrix(_stand_in(spark, root), MODES)


def sensor_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return roc_auc_table(_stand_in(spark, root), MODES)


def _labelled_features(spark, root):
    return window_features(_windows(spark, root)).where(F.col("Mode").isNotNull())


def sensor_logistic_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial logistic regression with an L2 penalty on the 54 window
    features (mean-imputed, standardised), fitted on training windows."""
    f = _labelled_features(spark, root)
    train, test = f.where(F.col("split") == "train"), f.where(F.col("split") == "test")
    return fit_feature_classifier(train, test, FEATURES, "Mode", reg=0.01)


def sensor_mode_classification(spark: SparkSession, root: str) -> DataFrame:
    """The mode classifier: logistic regression on window features with its
    penalty chosen by three-fold cross-validation on training windows. Precision,
    recall and F1 per mode are saved as a report."""
    f = materialize(_labelled_features(spark, root), "window-features")
    train, test = f.where(F.col("split") == "train"), f.where(F.col("split") == "test")
    scored = materialize(fit_feature_classifier(train, test, FEATURES, "Mode", reg=[0.001, 0.01, 0.1, 1.0]), "scored-windows")
    save_report(metric_report(scored, MODES), "sensor-mode-classification")
    return scored


def sensor_mlp_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Dense network 1152-128-128-6 on flattened windows (NaN read as 0). The
    last fifth of the training windows says how long to train; its losses and
    the micro-averaged AUC on test windows are saved as reports."""
    flat = flat_windows(_windows(spark, root)).where(
        F.col("mode").isNotNull() & F.col("features").isNotNull())
    flat = materialize(flat.withColumn("features", F.transform("features", lambda v: F.nanvl(v, F.lit(0.0)))), "flat-windows")
    train, test = ordered_positions(flat.where(F.col("split") == "train"), "sample_id"), flat.where(F.col("split") == "test")
    first_held = train.count() * 4 // 5
    scored, losses = fit_mlp_classifier(train.where(F.col("pos") < first_held), train.where(F.col("pos") >= first_held), test, "features", "mode", hidden=[128, 128])
    scored = materialize(scored, "scored-windows")
    save_figures(spark, "sensor-mlp-classifier", {"test micro AUC": micro_auc(scored, MODES), **{f"validation log loss, {n} iterations": v for n, v in losses}})
    return scored


def sensor_boosted_classifier_ovr(spark: SparkSession, root: str) -> DataFrame:
    """One boosted-tree model per mode against the rest, each stopped by its
    loss on a fifth of the training windows. The loss of every round and the
    rounds kept are saved as reports."""
    f = materialize(_labelled_features(spark, root), "window-features")
    train, test = f.where(F.col("split") == "train"), f.where(F.col("split") == "test")
    valid = F.pmod(F.xxhash64("sample_id", F.lit(3)), F.lit(5)) == 0
    models = fit_one_vs_rest(train.where(~valid), train.where(valid), FEATURES, "Mode", MODES,
                             patience=5, max_rounds=200, depth=5, step=0.1, least_gain=0.01)
    losses = [(k, *round_) for k, m in models.items() for round_ in m.losses]
    save_report(spark.createDataFrame(losses, "mode int, round int, fit_loss double, valid_loss double").coalesce(1), "sensor-boosting-losses")
    save_figures(spark, "sensor-boosting-rounds", {f"mode {k}": m.rounds for k, m in models.items()})
    test = test.select("sample_id", F.col("Mode").alias("mode"), *FEATURES)
    return class_probabilities(test, models, FEATURES, MODES, ["sample_id", "mode"])


def sensor_mode_separability(spark: SparkSession, root: str) -> DataFrame:
    """Which modes can be told apart by which feature, on training windows. The
    best feature of every two modes is saved as a report."""
    found = materialize(mode_separability(_labelled_features(spark, root).where("split = 'train'")), "separability")
    best = F.max_by("feature", F.struct(F.abs(F.col("auc") - 0.5), "feature"))
    save_report(found.where("auc IS NOT NULL").groupBy("mode_a", "mode_b").agg(best.alias("feature")), "sensor-best-features")
    return found


# ------------------------------------------------------ reference SQL (DuckDB)

_CHECKS_SQL = """
c AS (SELECT sample_id, split, signal, label,
        CAST(list_sum(list_transform(label, lambda x: coalesce(x, 0))) AS INTEGER) AS label_sum,
        coalesce(len(label) = 6 AND list_bool_and(list_transform(label, lambda x: x IN (0, 1)))
                 AND list_sum(list_transform(label, lambda x: coalesce(x, 0))) = 1, false) AS valid,
        coalesce(len(signal) = 128 AND list_bool_and(list_transform(signal, lambda s: len(s) = 9)), false) AS shape_ok
      FROM sensor_windows),
d AS (SELECT *, CASE WHEN valid THEN CAST(list_position(label, list_max(label)) - 1 AS INTEGER) END AS mode FROM c)
"""

SENSOR_LABEL_VALIDATION_SQL = f"""
WITH {_CHECKS_SQL}
SELECT sample_id, split, label_sum, valid, mode, shape_ok,
  shape_ok AND coalesce(list_bool_and(list_transform(signal, lambda s: list_bool_and(list_transform(s,
      lambda v: v IS NOT NULL AND NOT isnan(v) AND abs(v) <> 'inf'::DOUBLE)))), false) AS finite
FROM d
"""

_LONG_SQL = _CHECKS_SQL + """,
st AS (SELECT sample_id, split, mode, CAST(generate_subscripts(signal, 1) - 1 AS INTEGER) AS step,
         unnest(signal) AS s FROM d),
lg AS (SELECT sample_id, split, step, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS channel,
         unnest(s) AS value, mode FROM st)
"""

SENSOR_WINDOWS_LONG_SQL = f"WITH {_LONG_SQL} SELECT sample_id, split, step, channel, value, mode FROM lg"

SENSOR_WINDOWS_FLAT_SQL = f"""
WITH {_CHECKS_SQL}
SELECT sample_id, split, CASE WHEN shape_ok THEN flatten(signal) END AS features, mode FROM d
"""

SENSOR_CLASS_MOMENTS_SQL = f"""
WITH {_LONG_SQL},
r AS (SELECT mode, channel, value FROM lg WHERE split = 'train' AND mode IS NOT NULL
      AND value IS NOT NULL AND NOT isnan(value)),
m AS (SELECT mode, channel, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min, max(value) AS max FROM r GROUP BY 1, 2),
cm AS (SELECT r.mode, r.channel, avg(power(value - m.mean, 2)) AS m2, avg(power(value - m.mean, 3)) AS m3,
        avg(power(value - m.mean, 4)) AS m4 FROM r JOIN m USING (mode, channel) GROUP BY 1, 2)
SELECT mode, channel, n, mean, std, min, max,
  CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skew, CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM m JOIN cm USING (mode, channel)
"""

_FEAT_COLS = ", ".join(
    f"max(CASE WHEN channel = {c} THEN {s} END) AS X{c}_{s}" for c in range(CHANNELS) for s in STATS)

SENSOR_WINDOW_FEATURES_SQL = f"""
WITH {_LONG_SQL},
w AS (SELECT * FROM lg WHERE sample_id IN (SELECT sample_id FROM d WHERE shape_ok)),
m AS (SELECT sample_id, channel, bool_or(value IS NULL OR isnan(value)) AS bad, avg(value) AS mean,
        min(value) AS lo, max(value) AS hi FROM w GROUP BY 1, 2),
cw AS (SELECT w.sample_id, w.channel, avg(power(value - m.mean, 2)) AS m2, avg(power(value - m.mean, 3)) AS m3,
        avg(power(value - m.mean, 4)) AS m4 FROM w JOIN m USING (sample_id, channel) GROUP BY 1, 2),
f AS (SELECT sample_id, channel,
        CASE WHEN NOT bad THEN mean END AS mean,
        CASE WHEN NOT bad THEN (CASE WHEN lo = hi THEN 0 ELSE sqrt(m2) END) END AS std,
        CASE WHEN NOT bad THEN lo END AS min, CASE WHEN NOT bad THEN hi END AS max,
        CASE WHEN NOT bad AND lo <> hi THEN m3 / power(m2, 1.5) END AS skew,
        CASE WHEN NOT bad AND lo <> hi THEN m4 / (m2 * m2) - 3 END AS kurtosis
      FROM m JOIN cw USING (sample_id, channel))
SELECT d.sample_id, d.split, {_FEAT_COLS}, any_value(d.mode) AS Mode
FROM f JOIN d USING (sample_id) GROUP BY d.sample_id, d.split
"""

_SCORES_SQL = _CHECKS_SQL + """,
t AS (SELECT sample_id, mode FROM d WHERE split = 'test' AND valid),
u AS (SELECT sample_id, mode, k, ((sample_id * 31 + k * 17) % 97) / 97.0 + CASE WHEN k = mode THEN 0.5 ELSE 0 END AS s
      FROM t, range(0, 6) r(k)),
p AS (SELECT sample_id, mode, k, s / sum(s) OVER (PARTITION BY sample_id) AS p FROM u),
pr AS (SELECT sample_id, mode, CAST(arg_min(k, (-p, k)) AS INTEGER) AS predicted FROM p GROUP BY 1, 2)
"""

SENSOR_CONFUSION_MATRIX_SQL = f"""
WITH {_SCORES_SQL},
cells AS (SELECT CAST(a AS INTEGER) AS mode, CAST(b AS INTEGER) AS predicted FROM range(0, 6) x(a), range(0, 6) y(b))
SELECT cells.mode, cells.predicted, count(pr.sample_id) AS n
FROM cells LEFT JOIN pr ON cells.mode = pr.mode AND cells.predicted = pr.predicted GROUP BY 1, 2
"""

SENSOR_METRIC_REPORT_SQL = f"""
WITH {_SCORES_SQL},
cls AS (SELECT mode AS c FROM pr UNION SELECT predicted FROM pr),
per AS (SELECT c, (SELECT count(*) FROM pr WHERE mode = c) AS support,
          (SELECT count(*) FROM pr WHERE predicted = c) AS pred,
          (SELECT count(*) FROM pr WHERE mode = c AND predicted = c) AS tp FROM cls),
m AS (SELECT CAST(c AS VARCHAR) AS label, CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS precision,
        CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall, support, tp FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support), sum(support) FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1 * support) / sum(support), sum(support) FROM f
"""

SENSOR_ROC_AUC_SQL = f"""
WITH {_SCORES_SQL},
pp AS (SELECT p.sample_id, p.mode, p.k, p.p FROM p),
a AS (SELECT x.mode AS j, y.mode AS k2,
        avg(CASE WHEN x.p > y.p THEN 1.0 WHEN x.p = y.p THEN 0.5 ELSE 0 END) AS auc
      FROM pp x JOIN pp y ON x.k = x.mode AND y.k = x.mode AND y.mode <> x.mode GROUP BY 1, 2),
ovo AS (SELECT avg((a1.auc + a2.auc) / 2) AS auc FROM a a1 JOIN a a2 ON a1.j = a2.k2 AND a1.k2 = a2.j AND a1.j < a1.k2),
mi AS (SELECT avg(CASE WHEN x.p > y.p THEN 1.0 WHEN x.p = y.p THEN 0.5 ELSE 0 END) AS auc
       FROM pp x JOIN pp y ON x.k = x.mode AND y.k <> y.mode)
SELECT 'ovo_macro' AS kind, (SELECT count(*) FROM t) AS windows, auc FROM ovo
UNION ALL SELECT 'micro', (SELECT count(*) FROM t), auc FROM mi
"""
