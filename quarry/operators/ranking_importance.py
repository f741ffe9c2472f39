"""How much each feature helps a softmax classifier to rank the true class high."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.linear import ordered_positions
from quarry.sources.tables import materialize


def ranking_gain(scores: np.ndarray, truth: np.ndarray, k: int) -> np.ndarray:
    """1 / log2(rank + 1) of the true class among ``scores`` (rows x ... x
    classes), 0 below rank ``k`` or if the true class is unknown (-1). Of
    equal scores the lower class comes first."""
    own = truth.reshape(-1, *[1] * (scores.ndim - 1))
    mine = np.take_along_axis(scores, np.maximum(own, 0), -1)
    ahead = (scores > mine) | ((scores == mine) & (np.arange(scores.shape[-1]) < own))
    rank = ahead.sum(-1) + 1
    return np.where((rank <= k) & (own[..., 0] >= 0), 1 / np.log2(rank + 1), 0.0)


def ranking_importance(rows: DataFrame, key: str, x: str, truth: str, blocks: dict[str, int], weights: np.ndarray, intercepts: np.ndarray,
                       k: int = 5, repeats: int = 5, seed: int = 7) -> DataFrame:
    """Drop in mean NDCG@``k`` when one feature's values are shuffled among
    ``rows``: mean and spread over seeded repeats, rank, and whether it helps.

    ``x`` is an array in which each feature of ``blocks`` takes its number of
    places in turn; ``weights`` (classes x places) and ``intercepts`` are the
    classifier's. The rows are put in one random order; a repeat gives every
    row the values of the row some places on, for each feature on its own. As
    scores are sums over features, a row pair answers for all features at once.
    """
    rows = rows.select(F.xxhash64(F.col(key), F.lit(seed)).alias("_order"), F.col(key).alias("_key"), F.col(x).alias("x"), F.col(truth).cast("int").alias("truth"))
    placed = materialize(ordered_positions(rows, "_order").select("pos", "x", "truth"), "shuffled-rows")
    n = placed.count()
    shifts = np.random.default_rng(seed).integers(1, max(n, 2), repeats).tolist()
    moved = placed.select("x", "truth", F.posexplode(F.array(*[F.pmod(F.col("pos") + s, F.lit(max(n, 1))) for s in shifts])).alias("repeat", "pos"))
    pairs = moved.join(placed.select("pos", F.col("x").alias("other")), "pos").select("repeat", "truth", "x", "other")
    ends = np.cumsum([0, *blocks.values()])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeat, true = (np.asarray(batch.column(i)) for i in (0, 1))
            own, other = (np.asarray(batch.column(i).flatten()).reshape(batch.num_rows, -1) for i in (2, 3))
            scores = own @ weights.T + intercepts
            base = ranking_gain(scores, true, k)
            change = [(other[:, a:b] - own[:, a:b]) @ weights[:, a:b].T for a, b in zip(ends[:-1], ends[1:])]
            drops = base[:, None] - ranking_gain(scores[:, None] + np.stack(change, 1), true, k)
            for r in np.unique(repeat):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(blocks), r, "i4")), pa.array(list(blocks)), pa.array(drops[repeat == r].sum(0))], names=["repeat", "feature", "drop"])

    sums = pairs.mapInArrow(compare, "repeat int, feature string, drop double")
    each = sums.groupBy("feature", "repeat").agg((F.sum("drop") / max(n, 1)).alias("drop"))
    summary = each.groupBy("feature").agg(F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std"))
    rank = F.row_number().over(Window.orderBy(F.col("importance_mean").desc(), "feature"))  # one row per feature
    return summary.select("*", rank.cast("int").alias("rank"), (F.col("importance_mean") > 0).alias("keep"))
