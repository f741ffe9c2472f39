"""Similarity join of documents on the Jaccard index of word shingles.

Documents with a MinHash band in common are connected into groups; two that
reach the threshold have one but for a chance of one in a billion, and two that
merely share a passage hardly ever do, so groups stay small. A group
is compared in tiles of bounded size, and large groups in tiles of like set
size only. Within a tile a hashed bitmap per document bounds the overlap of
two sets from above, and pairs that may still reach the threshold are counted
exactly on the sorted hashes. Two documents already known to be connected
are not compared again, so a tile yields fewer links than documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.membership import key_bitmap, mark_possible
from quarry.llm.shingles import mixed, shingle_sets
from quarry.sources.tables import materialize

#: Shingles (8 bytes each) in a tile; a longer document is still one row.
TILE_SHINGLES = 500_000
#: MinHashes in a band, and the chance that a pair at the threshold shares none.
BAND, MISSED = 5, 1e-9
#: A key that many documents have is dealt to so many tasks.
SPLITS = 64
_AT_ONCE = 1 << 16
#: Documents whose sets a task holds at the same time.
_ROWS_AT_ONCE = 500
_NO_ID = 1 << 62


def band_keys(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Sets (not empty) x keys, one for each band of their MinHashes."""
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND)) if percent < 100 else 1
    salts = np.random.default_rng(17).integers(1, 1 << 31, (bands, BAND), np.uint32) * np.uint32(2) + np.uint32(1)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
    starts = np.cumsum([0, *map(len, sets)])
    first = 0
    while first < len(sets):  # few shingles at once stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _AT_ONCE, "right")) - 1)
        own, at = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32), starts[first:last] - starts[first]
        for band, salt in np.ndindex(salts.shape):
            turned = own * salts[band, salt]
            turned ^= turned >> np.uint32(15)
            turned *= np.uint32(0x2C1B3C6D)
            keys[first:last, band] = mixed(keys[first:last, band] + np.minimum.reduceat(turned, at))
        first = last
    return keys


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as sets take as much memory as texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(start, _ROWS_AT_ONCE)


def _features(rows: DataFrame, width: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            sets = list(shingle_sets(batch.column(2), width))
            sizes = np.array([len(own) for own in sets], np.int64)
            prints = [(int(own.sum()), int(np.bitwise_xor.reduce(mixed(own)))) for own in sets]
            a, b = np.array(prints, np.uint64).reshape(-1, 2).T.copy().view("i8")
            keys = band_keys([own for own in sets if len(own)], percent)
            lengths = np.r_[0, np.cumsum(np.where(sizes > 0, keys.shape[1], 0))].astype("i4")
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes), pa.array(a), pa.array(b), pa.ListArray.from_arrays(pa.array(lengths), pa.array(keys.view("i8").ravel()))], names=["doc", "id", "n", "print_a", "print_b", "keys"])

    return rows.mapInArrow(run, "doc long, id long, n long, print_a long, print_b long, keys array<long>")


def _connected(keyed: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all rows (``id``) of a key. A key's
    rows are split, each part is connected to its first row, and these to the
    first of all."""
    split = F.pmod(F.xxhash64("id"), F.lit(SPLITS))
    part = Window.partitionBy("key", "split")
    within = keyed.withColumn("split", split).select("id", F.min("id").over(part).alias("a")).where("id != a")
    heads = keyed.groupBy("key", split.alias("split")).agg(F.min("id").alias("id"))
    across = heads.select("id", F.min("id").over(Window.partitionBy("key")).alias("a")).where("id != a")
    return within.unionByName(across).select("a", F.col("id").alias("b"))


def tile_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect every two sets of a tile which reach the threshold,
    directly or through others."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    ids, sizes, sets = ids[order], sizes[order], [sets[i] for i in order]
    label = np.arange(len(ids))
    start = 0
    while start < len(ids):
        end = np.searchsorted(sizes, sizes[start] * 100 // percent, "right")
        stop = np.searchsorted(sizes, sizes[end - 1] * 100 // percent, "right")
        width = max(64, 1 << int(2 * sizes[stop - 1] - 1).bit_length())
        bits = np.zeros((stop - start, width // 64), np.uint64)
        for row, own in zip(bits, sets[start:stop]):
            spots = np.zeros(width, bool)
            spots[own & np.uint64(width - 1)] = True
            row[:] = np.packbits(spots).view(np.uint64)
        spare = sizes[start:stop] - np.bitwise_count(bits).sum(1, dtype=np.int64)
        step = max(1, 1_000_000 // bits.size)
        for first in range(start, end, step):
            last = min(first + step, end)
            # common bits, and at most as many common shingles as a side has to spare beyond its bits
            common = np.bitwise_count(bits[first - start:last - start, None] & bits[None, first - start:]).sum(2, dtype=np.int64)
            most = common + np.minimum(spare[first - start:last - start, None], spare[None, first - start:])
            enough = (100 + percent) * most >= percent * (sizes[first:last, None] + sizes[None, first:stop])
            for i in range(first, last):
                others = np.flatnonzero(enough[i - first, i - first + 1:]) + i + 1
                for j in others[label[others] != label[i]].tolist():
                    if label[i] == label[j]:
                        continue
                    a, b = sets[i], sets[j]
                    both = int((b[np.searchsorted(b, a).clip(max=len(b) - 1)] == a).sum())
                    if (100 + percent) * both >= percent * (len(a) + len(b)):
                        yield int(ids[i]), int(ids[j])
                        label[label == label[j]] = label[i]
        start = end


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """(``id``, ``tile``): every two documents of a group whose sizes allow a
    link meet in a tile. Small groups share tiles. A large group is cut into
    bands of set size and these into blocks; each pair of blocks of the same
    band or of neighbouring bands is a tile."""
    load = F.col("n") + 16
    groups = members.groupBy("component").agg(F.sum(load).alias("load"))
    large = groups.where(F.col("load") > TILE_SHINGLES).select("component")
    total = groups.agg(F.sum("load")).first()[0] or 0
    shared = F.pmod(F.xxhash64("component"), F.lit(-(-total // TILE_SHINGLES) or 1))
    small = members.join(large, "component", "left_anti").select("id", shared.alias("tile"))
    if large.isEmpty():
        return small
    band = F.floor(F.log(F.col("n")) / (math.log(100 / percent) * 1.0001))
    banded = members.join(large, "component").withColumn("band", band)
    blocks = materialize(banded.groupBy("component", "band").agg(F.ceil(F.sum(load) / TILE_SHINGLES).alias("blocks")), "blocks")
    for shift, name in ((0, "own"), (-1, "above"), (1, "below")):
        banded = banded.join(blocks.select("component", (F.col("band") + shift).alias("band"), F.col("blocks").alias(name)), ["component", "band"], "left")
    block = F.pmod(F.xxhash64("id"), F.col("own"))

    def pairs(count: str, of) -> F.Column:
        return F.when(F.col(count).isNull(), F.array().cast("array<long>")).otherwise(F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), of))

    tiles = F.concat(pairs("own", lambda j: F.xxhash64("component", "band", F.lit("same"), F.least(block, j), F.greatest(block, j))),
                     pairs("above", lambda j: F.xxhash64("component", "band", F.lit("next"), block, j)),
                     pairs("below", lambda j: F.xxhash64("component", F.col("band") - 1, F.lit("next"), j, block)))
    return small.unionByName(banded.select("id", F.explode(tiles).alias("tile")))


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links, its own included.

    Two documents link when their sets of distinct ``width``-word shingles
    have a Jaccard index of at least ``percent`` / 100. A text with fewer words
    is one shingle; null and blank texts have none and link with nothing.
    Equal sets always link. Rows that repeat an id count as one document. A
    row without an id is a document of its own, and takes its group's component
    if another has an id, else null. An empty table gives no rows; other
    columns are not read.
    """
    doc = F.col(f"`{id_column}`").cast("long")
    text = F.col(f"`{text_column}`")
    # without an id the text names the row, by a number above all ids
    key = F.coalesce(doc, F.lit(_NO_ID) + F.xxhash64(text).bitwiseAND(F.lit(_NO_ID - 1)))
    rows = documents.select(doc.alias("doc"), key.alias("id"), text.alias("text"))
    features = materialize(_features(rows, width, percent), "shingles")
    prints = ["n", "print_a", "print_b"]
    copies = features.where("n > 0").groupBy(prints).agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    copies = materialize(copies.where("rows > 1").drop("rows"), "equal-sets")
    # every text by its first id; the sets that repeat are few, so rows mostly stay as they are
    placed = materialize(features.where("n > 0").join(copies, prints, "left").withColumn("first", F.coalesce("first", "id")), "firsts")
    near = components(_connected(placed.where("id = first").select("id", F.explode("keys").alias("key"))))
    members = placed.where("id = first").select("id", "n").distinct().join(near, F.col("id") == F.col("node")).drop("node")
    members = materialize(members, "near")
    possible = mark_possible(rows, key_bitmap(members, "id"), [F.col("id")], "_near").where("_near").select("id", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            own = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.binary())], names=["id", "shingles"])

    def compare(tile: pa.Table) -> pa.Table:
        own = [np.frombuffer(s, np.uint64) for s in tile.column("shingles").to_pylist()]
        links = list(tile_links(np.asarray(tile.column("id").combine_chunks()), own, percent))
        return pa.table(np.array(links, np.int64).reshape(-1, 2).T.tolist(), schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    tiled = _tiles(members, percent).join(possible.mapInArrow(sets, "id long, shingles binary"), "id")
    links = tiled.groupBy("tile").applyInArrow(compare, "a long, b long")
    found = materialize(components(links), "components")
    linked = placed.join(found, F.col("first") == F.col("node"), "left").select("doc", "n", F.coalesce("component", "first").alias("component_id"))
    result = linked.unionByName(features.where("n = 0").select("doc", "n", F.col("id").alias("component_id")))
    kind = documents.schema[id_column].dataType
    component = F.when(F.col("component_id") < _NO_ID, F.col("component_id"))
    return result.select(F.col("doc").cast(kind).alias(id_column), F.col("n").alias("n_shingles"), component.cast(kind).alias("component_id"))
