"""Rank statistics and feature importance against plain loops."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.ranking_importance import ranking_importance
from quarry.operators.ranks import pairwise_auc
from quarry.plans import booking_models as M
from quarry.plans import sensors
from quarry.plans.booking_selection import booking_feature_selection


def _auc(a: list[float], b: list[float]) -> float | None:
    return sum((y > x) + (y == x) / 2 for x in a for y in b) / (len(a) * len(b)) if a and b else None


def test_pairwise_auc_matches_all_pairs(spark):
    draw = random.Random(3)
    # one group with most rows, spread over several sorted ranges; class 3 never occurs
    rows = [(draw.choice("aaaab"), draw.choice([None, *map(float, range(12))]), draw.choice([0, 0, 1, 2])) for _ in range(600)]
    found = pairwise_auc(spark.createDataFrame(rows, "g string, v double, k int"), "g", "v", "k", 4).collect()
    assert len(found) == 12
    for r in found:
        a, b = ([v for g, v, k in rows if g == r.g and k == own and v is not None] for own in (r.a, r.b))
        assert (r.n_a, r.n_b) == (len(a), len(b)) and r.auc == (None if not a or not b else pytest.approx(_auc(a, b)))


def test_mode_separability_matches_all_pairs(spark, sf001):
    found = {(r.mode_a, r.mode_b, r.feature): r for r in sensors.sensor_mode_separability(spark, sf001).collect()}
    assert len(found) == 810
    windows = spark.read.parquet(f"{sf001}/sensor_windows.parquet")
    rows = sensors.window_features(windows).where("split = 'train' AND Mode IS NOT NULL").collect()
    for feature in ("X0_mean", "X4_skew", "X8_max"):
        for a, b in ((0, 1), (2, 5)):
            own = [[r[feature] for r in rows if r.Mode == k and r[feature] is not None] for k in (a, b)]
            assert found[a, b, feature].auc == pytest.approx(_auc(*own))
    none = sensors.mode_separability(sensors.window_features(windows.where("false"))).collect()
    assert len(none) == 810 and all(r.n_a == r.n_b == 0 and r.auc is None for r in none)


def _gain(scores: list[float], truth: int, k: int) -> float:
    order = sorted(range(len(scores)), key=lambda c: (-scores[c], c))
    return 1 / math.log2(order.index(truth) + 2) if truth >= 0 and order.index(truth) < k else 0.0


def test_ranking_importance_matches_shuffled_scores(spark):
    rng = np.random.default_rng(5)
    weights, intercepts, blocks = rng.normal(size=(4, 5)), rng.normal(size=4), {"a": 2, "b": 1, "same": 1, "c": 1}
    x = rng.integers(0, 3, (60, 5)).astype(float)
    x[:, 3] = 2
    truth = (x @ weights.T + intercepts).argmax(1)
    truth[:3] = -1
    rows = spark.createDataFrame([(i, own, int(t)) for i, (own, t) in enumerate(zip(x.tolist(), truth))], "id long, x array<double>, truth int")
    found = {r.feature: r for r in ranking_importance(rows, "id", "x", "truth", blocks, weights, intercepts, k=2, repeats=3, seed=9).collect()}
    order = [r.id for r in rows.orderBy(F.xxhash64("id", F.lit(9))).select("id").collect()]
    shifts = np.random.default_rng(9).integers(1, 60, 3)
    base = np.mean([_gain(list(weights @ own + intercepts), t, 2) for own, t in zip(x, truth)])
    first = 0
    for name, width in blocks.items():
        drops = []
        for shift in shifts:
            changed = x.copy()
            for at, i in enumerate(order):
                changed[i, first:first + width] = x[order[(at + shift) % 60], first:first + width]
            drops.append(base - np.mean([_gain(list(weights @ own + intercepts), t, 2) for own, t in zip(changed, truth)]))
        assert found[name].importance_mean == pytest.approx(np.mean(drops), abs=1e-9) and found[name].importance_std == pytest.approx(np.std(drops), abs=1e-9)
        first += width
    assert (found["same"].importance_mean, found["same"].importance_std, found["same"].keep) == (0, 0, False)
    assert sorted(r.rank for r in found.values()) == [1, 2, 3, 4]


def test_selected_booking_features(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = booking_feature_selection(spark, root).collect()
    cats, nums = M.ranking_columns(M.booking_user_features(spark, root))
    assert sorted(r.feature for r in found) == sorted(cats + nums)
    assert [r.feature for r in sorted(found, key=lambda r: (-r.importance_mean, r.feature))] == [r.feature for r in sorted(found, key=lambda r: r["rank"])]
    assert any(r.keep for r in found) and all(r.keep == (r.importance_mean > 0) for r in found)
