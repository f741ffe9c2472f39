"""Text quality judged by compression with dictionaries of good and bad text.

A text that shrinks more with a dictionary of good text than with one of bad
text is likely good. The difference is taken twice, over the text itself and
over its shape (letters, digits and marks only), in short blocks so that a long
text cannot become its own dictionary. A third number is how far the whole
text shrinks alone, which tells endless repetition. A logistic curve fitted on
labelled rows that the dictionaries have not seen turns them into a score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows read per class for fitting, and the characters taken of each.
SAMPLE_ROWS = 3_000
SAMPLE_CHARS = 20_000
#: (block bytes, dictionary bytes, most bytes of one text) for text and shape.
VIEWS = {"text": (1024, 400_000, 4_000), "shape": (256, 60_000, 1_000)}
_SHAPE = bytes(ord("a") if chr(i).islower() or i > 127 else ord("A") if chr(i).isupper() else ord("0") if chr(i).isdigit() else i for i in range(256))
_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries as (view, class, bytes), and the curve's weights: constant,
    text difference, shape difference, share left by compression."""

    dictionaries: tuple[tuple[str, int, bytes], ...]
    weights: tuple[float, ...]


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, int, bytes], ...]) -> dict:
    def one(raw: bytes) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=_LEVEL)
        return zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)

    return {(view, label): one(raw) for view, label, raw in dictionaries}


def _features(raw: bytes, dictionaries: tuple[tuple[str, int, bytes], ...]) -> tuple[float, float, float]:
    if not raw:
        return 0.0, 0.0, 1.0
    pack, found = _compressors(dictionaries), []
    for view, (block, _, _) in VIEWS.items():
        seen = raw if view == "text" else raw.translate(_SHAPE)
        bad, good = (sum(len(pack[view, label].compress(seen[i:i + block])) for i in range(0, len(seen), block)) for label in (0, 1))
        found.append((bad - good) / (bad + good))
    return *found, len(zstandard.compress(raw, _LEVEL)) / (len(raw) + 50)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a ridge-damped logistic regression, by Newton steps."""
    mean, spread = x.mean(0), x.std(0) + 1e-9
    a, w = np.c_[np.ones(len(x)), (x - mean) / spread], np.zeros(x.shape[1] + 1)
    damp = 1e-3 * weight.sum() * np.r_[0, np.ones(x.shape[1])]
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + np.diag(damp + 1e-9)
        w -= np.linalg.solve(curve, a.T @ (weight * (p - y)) + damp * w)
    return np.r_[w[0] - (w[1:] * mean / spread).sum(), w[1:] / spread]


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit on at most ``SAMPLE_ROWS`` labelled rows of each class, drawn by a
    hash of their ids; two thirds feed the dictionaries, the rest the curve,
    weighted so that the classes keep their shares. Without rows of both
    classes every text gets the share of good labels, smoothed. Null labels and
    labels without a document are left out."""
    known = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column), F.col(label_column).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64(F.lit("quality"), id_column)
    picked = [known.where(F.col("label") == c).orderBy(order, id_column).limit(SAMPLE_ROWS) for c in (0, 1)]
    text = F.col(text_column)
    spare = F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0))
    piece = F.substring(text, F.pmod(order, spare + 1).cast("int") + 1, F.lit(SAMPLE_CHARS))
    sample = documents.select(id_column, text_column).join(picked[0].unionByName(picked[1]), id_column).select("label", piece.alias("piece"), order.alias("order")).toPandas()
    sample = sample.dropna(subset="piece").sort_values(["order", "piece"])
    texts = {c: [t.encode() for t in sample.piece[sample.label == c]] for c in (0, 1)}
    if min(len(t) for t in texts.values()) < 3:
        good = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        blank = tuple((view, c, b" " * 64) for view in VIEWS for c in (0, 1))
        return QualityModel(blank, (float(np.log(good / (1 - good))), 0.0, 0.0, 0.0))
    cut = {c: max(1, len(t) * 2 // 3) for c, t in texts.items()}
    dictionaries = tuple(
        (view, c, b"\n".join((t if view == "text" else t.translate(_SHAPE))[:most] for t in texts[c][:cut[c]])[:size])
        for view, (_, size, most) in VIEWS.items() for c in (0, 1))
    rest = [(t, c) for c in (0, 1) for t in texts[c][cut[c]:]]
    weight = np.array([counts[c] / len(texts[c][cut[c]:]) for _, c in rest])
    x = np.array([_features(t, dictionaries) for t, _ in rest])
    return QualityModel(dictionaries, tuple(_logistic(x, np.array([c for _, c in rest]), weight / weight.mean()).tolist()))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score between 0 and 1 of each whole text; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([_features((t or "").encode(), model.dictionaries) for t in texts]).reshape(-1, 3)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.weights[0] + x @ np.array(model.weights[1:]), -30, 30))))

    return score(text)
