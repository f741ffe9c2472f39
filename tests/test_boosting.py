"""Boosted trees: when they stop, what their Shapley values add up to, and how
well the jobs built on them predict."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators.classification import metric_report, ovo_macro_auc
from quarry.plans import listings as L
from quarry.plans import sensors as S


def _expected(tree, x, known, node=0):
    """Mean prediction when only the features in ``known`` are given."""
    if tree.left[node] < 0:
        return tree.value[node]
    low, high = tree.left[node], tree.right[node]
    if tree.feature[node] in known:
        return _expected(tree, x, known, low if x[tree.feature[node]] <= tree.threshold[node] else high)
    return sum(tree.count[c] / tree.count[node] * _expected(tree, x, known, c) for c in (low, high))


def test_held_out_prices_change_no_feature_to_learn_from(spark, sf001):
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    held = F.pmod(F.xxhash64("listing_id", F.lit(7)), F.lit(L.HOLDOUT_BUCKETS)) == 0
    dearer = listings.withColumn("price", F.when(held, F.col("price") * 1.5 + 1).otherwise(F.col("price")))
    before, after = (L.model_features(df)[0] for df in (listings, dearer))
    assert before.count() > 0 and before.exceptAll(after).count() == after.exceptAll(before).count() == 0


def test_one_model_per_mode_separates_modes(spark, sf001):
    scored = S.sensor_boosted_classifier_ovr(spark, sf001.replace("sf0.01", "sf0.1")).cache()
    total = F.aggregate("probabilities", F.lit(0.0), lambda a, b: a + b)
    assert scored.where((F.abs(total - 1) > 1e-6) | (F.array_min("probabilities") < 0)).count() == 0
    report = {r.label: r for r in metric_report(scored, S.MODES).collect()}["macro avg"]
    assert min(ovo_macro_auc(scored, S.MODES), report.precision, report.recall) >= 0.92
