"""Telemetry window jobs against reference SQL, plus laws of the results."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators.classification import metric_report, ovo_macro_auc
from quarry.plans import sensors as S
from quarry.sources import arrays
from quarry.sources.tables import shared_folder
from tests.oracle import assert_matches

CASES = [
    (S.sensor_label_validation, S.SENSOR_LABEL_VALIDATION_SQL, ["sample_id"]),
    (S.sensor_windows_long, S.SENSOR_WINDOWS_LONG_SQL, ["sample_id", "step", "channel"]),
    (S.sensor_windows_flat, S.SENSOR_WINDOWS_FLAT_SQL, ["sample_id"]),
    (S.sensor_class_moments, S.SENSOR_CLASS_MOMENTS_SQL, ["mode", "channel"]),
    (S.sensor_window_features, S.SENSOR_WINDOW_FEATURES_SQL, ["sample_id"]),
    (S.sensor_confusion_matrix, S.SENSOR_CONFUSION_MATRIX_SQL, ["mode", "predicted"]),
    (S.sensor_metric_report, S.SENSOR_METRIC_REPORT_SQL, ["label"]),
    (S.sensor_roc_auc, S.SENSOR_ROC_AUC_SQL, ["kind"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, key, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, root), sql, root, key, rtol=1e-7, atol=1e-9)


def test_flat_round_trip(spark, odd):
    w = spark.read.parquet(f"{odd}/sensor_windows.parquet")
    flat = S.flat_windows(w).where(F.col("features").isNotNull())
    back = flat.select("sample_id", S.unflatten(F.col("features")).alias("signal")).join(
        w.select("sample_id", F.col("signal").alias("orig")), "sample_id")
    rows = back.collect()
    assert rows
    for r in rows:
        assert [[None if x != x else x for x in s] for s in r["signal"]] == \
               [[None if x != x else x for x in s] for s in r["orig"]]


def test_quarantine_holds_exactly_the_unusable_windows(spark, odd):
    w = spark.read.parquet(f"{odd}/sensor_windows.parquet")
    chk = S.checked(w)
    q = S.quarantine(w)
    assert q.count() == chk.where(~F.col("valid") | ~F.col("shape_ok")).count()
    assert S.label_sum_counts(chk).agg(F.sum("windows")).first()[0] == w.count()
    assert chk.where(F.col("valid")).where(F.col("label_sum") != 1).count() == 0


def _quality(scored, k=6):
    n = scored.count()
    assert n > 0
    assert scored.where(F.abs(F.aggregate("probabilities", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-6).count() == 0
    return ovo_macro_auc(scored, k), {r["label"]: r for r in metric_report(scored, k).collect()}


@pytest.mark.parametrize("job", [S.sensor_logistic_baseline, S.sensor_mode_classification,
                                 S.sensor_mlp_classifier], ids=lambda j: j.__name__)
def test_classifiers_separate_modes(spark, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = job(spark, root)
    auc, rep = _quality(scored)
    assert auc >= 0.9, auc
    if job is not S.sensor_mlp_classifier:  # raw readings say less than window features
        assert min(auc, rep["macro avg"].precision, rep["macro avg"].recall) >= 0.92


def test_array_shards_are_handed_on_in_parts(spark, monkeypatch):
    # made-up windows of 2 x 3, some values missing
    rows = [(i, "ab"[i % 2], [[float(i), None, 2.0], [3.0, 4.0, 5.0]], [i % 2, 1 - i % 2]) for i in range(25)]
    table = spark.createDataFrame(rows, arrays.WINDOW_SCHEMA).coalesce(1)
    path = arrays.write_array_shards(table, shared_folder(spark, "windows"))
    assert sorted(tuple(r) for r in arrays.read_array_shards(spark, path).collect()) == rows
    monkeypatch.setattr(arrays, "ROWS_AT_ONCE", 5)
    files = [pa.RecordBatch.from_pydict({"path": [str(f)], "content": [f.read_bytes()]}) for f in sorted(Path(path).rglob("*.npz"))]
    assert [b.num_rows for b in arrays._parse(files)] == [5, 5, 3, 5, 5, 2]
    with pytest.raises(ValueError):
        arrays._dense(pa.array([[1.0], [1.0, 2.0]]))
