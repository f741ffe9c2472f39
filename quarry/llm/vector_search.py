"""Nearest vectors by inner product with cross-polytope hashing.

Each hash table turns the unit vectors by a cheap random rotation (sign flips
and Hadamard transforms) and files them under the signed axis they are nearest
to. A query looks into the cells whose axes it is nearest to over all tables,
and what it finds there is ranked by the exact inner product of the original
vectors. Rows whose lengths differ are split into bands of similar length, each
with cells of its own, and a query looks into every band, so that one long
vector does not push all others into the same cells. A full cell is compared in blocks, so a vector that fills one costs
time but no task's memory, and nothing in a cell is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import materialize

TABLES = 8
#: Cells that a query looks into, of all tables' together: 16 of 128 per table
#: at 64 dimensions, for a recall above 0.9 even without any clusters.
PROBED = 16 / 128
#: The longest vector of a band is so many times as long as its shortest at most.
BAND_RATIO = 1.25
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 2_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Normalised Hadamard transform of each row; the width is a power of two."""
    n, width, half = *x.shape, 1
    while half < width:
        pair = x.reshape(n, -1, 2, half)
        x = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def rotated(x: np.ndarray, seed: int = 7) -> np.ndarray:
    """Rows x tables x signed axes: how near each vector is to each of them."""
    width = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    turned = []
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (TABLES, 3, width)):
        y = x
        for s in signs:
            y = hadamard(y * s)
        turned.append(np.hstack([y, -y]))
    return np.stack(turned, axis=1)


def _filed(vectors: DataFrame, limits: list[float], probes: float | None) -> DataFrame:
    """(``cell``, ``id``, ``vector``): one row per table, or per cell probed.
    With ``limits`` (the largest norm of each band, if norms differ) rows get
    one more coordinate that makes all of a band equally long without changing
    their order, and queries probe the cells of every band."""
    tops = np.array(limits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                x = np.asarray(part.column(1).flatten(), float).reshape(part.num_rows, -1)
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                band = np.zeros(len(x), "i8")
                if limits and probes is None:
                    band = np.searchsorted(tops, np.linalg.norm(x, axis=1)).clip(max=len(tops) - 1)
                    scaled = x / tops[band, None]
                    unit = np.c_[scaled, np.sqrt(np.clip(1 - (scaled ** 2).sum(1), 0, 1))]
                elif limits:
                    unit = np.c_[unit, np.zeros(len(x))]
                near = rotated(unit)
                axes = near.shape[2]
                if probes is None:
                    cells = near.argmax(2) + axes * (np.arange(TABLES) + TABLES * band[:, None])
                else:
                    flat = near.reshape(len(x), -1)
                    cells = np.argsort(-flat, axis=1)[:, :max(TABLES, int(flat.shape[1] * probes))] if probes < 1 else np.tile(np.arange(axes), (len(x), 1))
                row = np.repeat(np.arange(len(x)), cells.shape[1])
                raw = pa.array([v.tobytes() for v in x])
                for other in range(1 if probes is None else max(1, len(limits))):
                    own = cells.ravel().astype("i8") + axes * TABLES * other
                    yield pa.RecordBatch.from_arrays([pa.array(own), part.column(0).take(pa.array(row)), raw.take(pa.array(row))], names=["cell", "id", "vector"])

    return vectors.mapInArrow(run, "cell long, id long, vector binary")


def _blocks(filed: DataFrame, size: int, name: str) -> DataFrame:
    """Blocks per cell. Cells are few (bands times tables times signed axes)."""
    return filed.groupBy("cell").agg(F.ceil(F.count("*") / size).alias(name))


def _ranked(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            ids, own = (np.asarray(t.column("id").combine_chunks()) for t in (rows, queries))
            x, q = (np.frombuffer(b"".join(t.column("vector").to_pylist())).reshape(t.num_rows, -1) for t in (rows, queries))
            for query, v, s in zip(own, q, (part for at in range(0, len(q), 100) for part in q[at:at + 100] @ x.T)):
                s[ids == query] = -np.inf
                least = np.partition(s, -k)[-k] if len(s) > k else s.min()
                # rounding depends on the block: near the limit all are measured anew, one by one
                near = np.flatnonzero((s >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else np.isfinite(s)) & np.isfinite(s))
                exact = np.array([np.multiply(x[i], v).sum() for i in near]) if len(near) <= 4 * k else (x[near] * v).sum(1)
                best = np.lexsort((ids[near], -exact))[:k]
                found += zip([int(query)] * len(best), ids[near[best]].tolist(), exact[best].tolist())
        columns = list(zip(*found)) or [[], [], []]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)), schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    cells = F.broadcast(_blocks(rows, BLOCK_ROWS, "row_blocks").join(_blocks(queries, BLOCK_QUERIES, "query_blocks"), "cell"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rows = rows.join(cells, "cell").withColumn("i", F.pmod(F.xxhash64("id"), "row_blocks")).withColumn("j", every("query_blocks"))
    queries = queries.join(cells, "cell").withColumn("j", F.pmod(F.xxhash64("id"), "query_blocks")).withColumn("i", every("row_blocks"))
    keep, key = ["cell", "i", "j", "id", "vector"], ["cell", "i", "j"]
    hits = rows.select(keep).groupBy(key).cogroup(queries.select(keep).groupBy(key)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)  # k from each cell at most
    return hits.groupBy("query_id").agg(best.alias("best"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each of ``queries``: (``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``), ties to the smaller id.

    Null and zero vectors and those with null or non-finite components take no
    part, nor do those of another dimension than most. A row is no neighbour
    of itself, nor are rows that repeat its id. A query that finds fewer than
    ``k`` is compared with every row. Without rows or queries the result is empty.
    """
    v = F.col("v")
    def usable(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
        sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return own.where(v.isNotNull() & sound & F.col("id").isNotNull())

    rows, asked = usable(vectors), usable(queries)
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = size["size"] if size else 0
    rows, asked = rows.where(F.size("v") == size), asked.where(F.size("v") == size)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    norm = F.greatest(norm, F.lit(1e-150))  # squares of tiny components vanish
    band = F.floor(F.log(norm) / math.log(BAND_RATIO) + 0.5)
    bands = rows.groupBy(band.alias("band")).agg(F.min(norm).alias("low"), F.max(norm).alias("high")).collect()
    limits = sorted(b["high"] for b in bands)
    if not limits or limits[-1] - min(b["low"] for b in bands) <= 1e-3 * limits[-1]:
        limits = []
    filed = materialize(_filed(rows, limits, None), "vector-cells")
    first = materialize(_ranked(filed, _filed(asked, limits, PROBED), k), "nearest")
    short = asked.join(first.where(F.size("best") >= k), F.col("id") == F.col("query_id"), "left_anti")
    axes = 2 << max(0, size - 1 + bool(limits)).bit_length()
    every = _ranked(filed.where(F.col("cell") % (axes * TABLES) < axes), _filed(short, limits, 1.0), k)
    both = first.where(F.size("best") >= k).unionByName(every)
    ranked = both.select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.s")).alias("score"))
