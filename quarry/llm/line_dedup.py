"""Lines that recur across documents, exactly or with small edits.

A line is its sequence of words in lower case. Every distinct line gets a
signature of 60 MinHashes of its five-character pieces, so that an edit changes
only the pieces around it. Lines that agree in a few MinHashes of one band are
candidates when their signatures and lengths are close in all. Candidates form
groups, and within a group pairs are verified by edit similarity, the closest
first, until no two parts of it are left that belong together. Of each connected group the first
occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.jaccard_join import _tiles
from quarry.llm.membership import key_bitmap, mark_possible
from quarry.llm.shingles import mixed, word_hashes
from quarry.sources.tables import materialize

PIECE, HASHES = 5, 60
#: Lines of up to so many characters have few pieces, and one edit changes a
#: large share of them: two MinHashes in common are enough, otherwise three.
SHORT = 64
#: Least number of MinHashes that agree in their last two bits, for short lines
#: and others. Unrelated lines agree in about 20 of 60.
ALIKE_SHORT, ALIKE = 28, 34
#: Lengths are kept in 8 bits, as powers of this.
_LENGTH_STEP = 1.05
_SLICE_BYTES = 1 << 20
#: A pack holds about so many keys (20 bytes each) and is compared in one task.
_KEYS_IN_PACK = 500_000
_LINES_AT_ONCE = 50_000
_PAIRS_AT_ONCE = 1 << 20
_PIECES_AT_ONCE = 1 << 16
_NONE = np.uint32(0xFFFFFFFF)
_RANDOM = np.random.default_rng(11)
_TURNS, _SALTS = (_RANDOM.integers(1, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1) for n in (PIECE, HASHES))
_PAIRS, _HASH_BITS = np.uint64(0x5555555555555555), np.uint64((1 << HASHES) - 1)
_POWERS = np.cumprod(np.full(1 << 16, 0xD6E8FEB86659FD93, np.uint64), dtype=np.uint64)


def _plain(line: str) -> str:
    """The characters that are compared: in lower case, words one space apart."""
    return " ".join(line.lower().split())


def _word_sequences(data: np.ndarray) -> np.ndarray:
    """For each line of ``data`` (bytes, closed by a line feed) a hash of its words."""
    ends = np.flatnonzero(data == 10)
    words, places = word_hashes(data)
    own, first = np.unique(np.searchsorted(ends, places), return_index=True)
    hashes = np.zeros(len(ends), np.uint64)
    if len(own):
        at = np.arange(len(words)) - np.repeat(first, np.diff(np.r_[first, len(words)]))
        hashes[own] = mixed(np.add.reduceat(words * _POWERS[at % len(_POWERS)] + (at // len(_POWERS)).astype(np.uint64), first))
    return hashes


def _scrambled(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x7FEB352D)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x846CA68B)
    return h ^ (h >> np.uint32(16))


def min_hashes(lines: list[str]) -> np.ndarray:
    """Lines x ``HASHES``: MinHashes of each line's pieces, one of which starts
    at every character. Lines must not be empty.

    A piece counts for one MinHash only, which its hash chooses, so a long line
    costs one hash per piece. A MinHash that no piece chose is the least of all
    pieces under a hash of its own. Either way two lines agree in it with the
    chance that their sets of pieces have in common.
    """
    sizes = np.array([*map(len, lines)], "i8")
    starts = np.r_[0, np.cumsum(sizes)]
    found = np.full(len(lines) * HASHES, _NONE, np.uint32)
    first = 0
    while first < len(lines):  # few pieces at once stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _PIECES_AT_ONCE, "right")) - 1)
        codes = np.frombuffer(("\n" * (PIECE - 1)).join([*lines[first:last], ""]).encode("utf-32-le", "surrogatepass"), "<u4")
        size = len(codes) - PIECE + 1
        # the last pieces of the last line reach into the end that closes it
        pieces = _scrambled(sum(codes[i:size + i] * turn for i, turn in enumerate(_TURNS))[codes[:size] != 10])
        chosen = ((pieces >> np.uint32(16)) * np.uint32(HASHES) >> np.uint32(16)).astype("i8")
        chosen += np.repeat(np.arange(first, last) * HASHES, sizes[first:last])
        np.minimum.at(found, chosen, _scrambled(pieces * _SALTS[0]) >> np.uint32(1))
        _fill(found, pieces, np.arange(first, last), starts[first:last] - starts[first], sizes[first:last])
        first = last
    return found.reshape(-1, HASHES)


def _fill(found: np.ndarray, pieces: np.ndarray, lines: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
    """Set the MinHashes of ``lines`` that no piece chose."""
    row, which = np.nonzero(found[lines[0] * HASHES:(lines[-1] + 1) * HASHES].reshape(-1, HASHES) == _NONE)
    ends = np.cumsum(sizes[row])
    first = done = 0
    while first < len(row):
        last = max(first + 1, int(np.searchsorted(ends, done + _PIECES_AT_ONCE, "right")))
        own, each = row[first:last], sizes[row[first:last]]
        at = ends[first:last] - each - done
        turned = pieces[np.arange(each.sum()) + np.repeat(starts[own] - at, each)] * np.repeat(_SALTS[which[first:last]], each)
        turned ^= turned >> np.uint32(15)
        turned *= np.uint32(0x2C1B3C6D)
        found[lines[own] * HASHES + which[first:last]] = np.minimum.reduceat(turned, at)
        first, done = last, ends[last - 1]


def _signatures(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Both halves of each line's signature (two bits of every MinHash, and four
    of its length), the keys of all lines' bands, and how many each line has."""
    sizes, known = np.array([len(line) for line in lines], "i8"), np.flatnonzero([line != "" for line in lines])
    a, b, count = np.zeros(len(lines), np.uint64), np.zeros(len(lines), np.uint64), np.zeros(len(lines), "i8")
    if not len(known):
        return a, b, np.empty(0, "i4"), count
    least = _scrambled(min_hashes([lines[i] for i in known]))
    for i in range(HASHES):
        (a if i < HASHES // 2 else b)[known] |= (least[:, i] & np.uint32(3)).astype(np.uint64) << np.uint64(i % (HASHES // 2) * 2)
    length = _length_code(sizes[known]).astype(np.uint64)
    a[known] |= length << np.uint64(60)
    b[known] |= length >> np.uint64(4) << np.uint64(60)
    keys, wanted = [], []
    # a line near the limit may belong with one on its other side, so it has the keys of both
    for rows, use in ((2, sizes[known] <= SHORT * 5 // 4), (3, sizes[known] > SHORT)):
        for band in range(0, HASHES, rows):
            key = np.full(len(known), rows * 1000 + band, np.uint32)
            for i in range(band, band + rows):
                key = _scrambled(key * np.uint32(0x9E3779B1) + least[:, i])
            keys.append(key)
            wanted.append(use)
    keys, wanted = np.stack(keys, 1), np.stack(wanted, 1)
    count[known] = wanted.sum(1)
    return a, b, keys[wanted].view("i4"), count


def _length_code(sizes: np.ndarray | int) -> np.ndarray:
    return np.minimum(np.log(sizes) / np.log(_LENGTH_STEP), 255).astype("i8")


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a >> np.uint64(60) | b >> np.uint64(60) << np.uint64(4)).astype("i8")


def _agreeing(a: np.ndarray, b: np.ndarray, other_a: np.ndarray, other_b: np.ndarray) -> np.ndarray:
    """How many MinHashes agree in their last two bits."""
    apart = sum(np.bitwise_count((x | x >> np.uint64(1)) & _PAIRS) for x in ((a ^ other_a) & _HASH_BITS, (b ^ other_b) & _HASH_BITS))
    return HASHES - apart.astype("i8")


def _reach(percent: int) -> float:
    """How far apart the lengths of like lines can be, in steps."""
    return np.log(100 / percent) / np.log(_LENGTH_STEP) + 1


def alike(a: np.ndarray, b: np.ndarray, other_a: np.ndarray, other_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether signatures agree in enough MinHashes and in length, as lines do
    that are ``percent`` similar."""
    a, b, other_a, other_b = (np.asarray(x).view(np.uint64) for x in (a, b, other_a, other_b))
    length, other = _lengths(a, b), _lengths(other_a, other_b)
    least = np.where(np.minimum(length, other) <= _length_code(SHORT), ALIKE_SHORT, ALIKE)
    return (_agreeing(a, b, other_a, other_b) >= least) & (np.abs(length - other) <= _reach(percent))


def _lines(rows: DataFrame) -> DataFrame:
    """One row per line of ``rows`` (``id``, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.binary_join_element_wise(pc.fill_null(batch.column(1), "").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
            sizes = np.asarray(pc.binary_length(texts), np.int64)
            cut = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1))
            for start, end in zip(cut, [*cut[1:], len(texts)]):
                text = "".join(texts.slice(start, end - start).to_pylist())
                data = np.frombuffer(text.encode(), "u1")
                plain = [_plain(line) for line in text.split("\n")[:-1]]
                a, b, keys, count = _signatures(plain)
                found = _word_sequences(data), np.array([len(line) for line in plain], "i8"), a, b
                keys = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(count)].astype("i4")), pa.array(keys))
                each = np.add.reduceat(data == 10, np.r_[0, np.cumsum(sizes[start:end])[:-1]], dtype=np.int64)
                number = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(start, end), each)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(number), *(pa.array(c.view("i8")) for c in found), keys], names=["id", "line", "hash", "n", "a", "b", "keys"])

    return rows.mapInArrow(run, "id long, line long, hash long, n long, a long, b long, keys array<int>")


def _join(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Labels (each the first row of its part) after linking rows ``u`` and ``v``."""
    while True:
        one, other = label[u], label[v]
        apart = one != other
        if not apart.any():
            return label
        u, v, one, other = u[apart], v[apart], one[apart], other[apart]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label = label[label]


def connected(keys: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """For each row the first one it is connected to by rows that share a key
    and have like signatures. Rows are sorted by key, then by length."""
    sizes, reach = _lengths(a, b), _reach(percent)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    blocks = np.diff(np.r_[starts, len(keys)])
    block, end = np.repeat(np.arange(len(starts)), blocks), np.repeat(starts + blocks, blocks)
    label, at, step = np.arange(len(keys)), np.arange(len(keys)), 0
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while True:  # compare each row with the next, then with the one after, and so on
        step += 1
        at = at[at + step < end[at]]
        at = at[sizes[at + step] - sizes[at] <= reach]
        if step & (step - 1) == 0 or not len(at):
            if found:
                label = _join(label, *(np.concatenate(x) for x in zip(*found)))
                found = []
            # a key whose rows are all connected needs no more comparisons
            at = at[(np.minimum.reduceat(label, starts) != np.maximum.reduceat(label, starts))[block[at]]]
            if not len(at):
                return label
        open_ = at[label[at] != label[at + step]]
        near = open_[alike(a[open_], b[open_], a[open_ + step], b[open_ + step], percent)]
        found.append((near, near + step))


def _near(lines: DataFrame, percent: int) -> DataFrame:
    """Links between signatures (``u`` and ``v``) that share a key and are
    alike, enough to connect all such. A signature that several lines have is
    linked with itself.

    The keys go to their tasks in packs of one row each, as there are some
    twenty per line: ``rows`` has keys of 32 bits, then both signature halves.
    """
    packs = 1 + (lines.agg(F.sum(F.size("keys"))).first()[0] or 0) // _KEYS_IN_PACK

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            keys = batch.column("keys").combine_chunks()
            own = np.asarray(keys.values).view(np.uint32)
            line = np.repeat(np.arange(len(keys)), np.diff(np.asarray(keys.offsets)))
            pack = own % np.uint32(packs)
            order = np.argsort(pack, kind="stable")
            a, b = (np.asarray(batch.column(c)) for c in "ab")
            names, first = np.unique(pack[order], return_index=True)
            rows = [own[o].tobytes() + a[line[o]].tobytes() + b[line[o]].tobytes() for o in np.split(order, first[1:])] if len(own) else []
            yield pa.RecordBatch.from_arrays([pa.array(names.astype("i4")), pa.array(rows, pa.binary())], names=["pack", "rows"])

    def connect(group: pa.Table) -> pa.Table:
        parts = [(r, len(r) // 20) for r in group.column("rows").to_pylist()]
        keys = np.concatenate([np.frombuffer(r, np.uint32, n) for r, n in parts])
        a = np.concatenate([np.frombuffer(r[4 * n:12 * n], np.uint64) for r, n in parts])
        b = np.concatenate([np.frombuffer(r[12 * n:], np.uint64) for r, n in parts])
        order = np.argsort(keys.astype(np.uint64) << np.uint64(8) | _lengths(a, b).astype(np.uint64))
        keys, a, b = keys[order], a[order], b[order]
        label = connected(keys, a, b, percent)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table([pa.array(x.view("i8")) for x in (a[linked], b[linked], a[label[linked]], b[label[linked]])], names=["a", "b", "to_a", "to_b"])

    packed = lines.select("a", "b", "keys").mapInArrow(pack, "pack int, rows binary")
    links = packed.groupBy("pack").applyInArrow(connect, "a long, b long, to_a long, to_b long")
    return links.select(F.xxhash64("a", "b").alias("u"), F.xxhash64("to_a", "to_b").alias("v")).distinct()


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Several batches as one table, so that packs of keys are not tiny."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _LINES_AT_ONCE:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def edit_similar(a: str, b: str, percent: int) -> bool:
    """Whether at most (100 - ``percent``)% of the longer text's characters
    need an edit (Levenshtein). Bit-parallel columns on whole integers."""
    allowed = (100 - percent) * max(len(a), len(b)) // 100
    start, least = 0, min(len(a), len(b))
    while start < least and a[start] == b[start]:
        start += 1
    end = 0
    while end < least - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    if max(len(a), len(b)) <= allowed or abs(len(a) - len(b)) > allowed:
        return max(len(a), len(b)) <= allowed
    spots: dict[str, int] = {}
    for i, c in enumerate(a):
        spots[c] = spots.get(c, 0) | 1 << i
    # ``up`` and ``down``: where the distance grows or falls by one from row to row of the current column
    full, up, down = (1 << len(a)) - 1, (1 << len(a)) - 1, 0
    for column, c in enumerate(b, 1):
        same = spots.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        right, left = (right << 1 | 1) & full, left << 1 & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
        if column % 32 == 0 and (row := column + len(a) - len(b)) > 0:
            # distances never fall along a diagonal, so the last one is no less than this
            above = (1 << row) - 1
            if column + (up & above).bit_count() - (down & above).bit_count() > allowed:
                return False
    return len(b) + up.bit_count() - down.bit_count() <= allowed


def repeated_lines(documents: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per line of every text: the id, ``line`` (from 0), ``group_id``
    and ``group_line`` (where the first line of its group stands, by id and
    line) and ``kept`` (whether it is that first one).

    Blank lines belong to no group and are kept. Null text is one blank line.
    Rows that repeat an id and a line's words are one occurrence. Without an
    id a line is never the first of its group if another has one. An empty
    table gives no rows; other columns are not read.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), text_column)
    lines = materialize(_lines(rows), "lines")
    place = F.struct(F.col("id").isNull().alias("unknown"), "id", "line")
    distinct = lines.where("hash != 0").groupBy("hash").agg(F.min(F.struct(place.alias("place"), "n", "a", "b", "keys")).alias("m"), F.count("*").alias("rows"))
    distinct = materialize(distinct.select("hash", "m.place", "m.n", "m.a", "m.b", "m.keys", "rows"), "distinct-lines")
    links = materialize(_near(distinct, percent), "like-signatures")
    near = components(links, "u", "v")
    alone = links.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("component")).join(near, "node", "left_anti")
    members = materialize(distinct.join(near.unionByName(alone), F.xxhash64("a", "b") == F.col("node")).select(F.col("hash").alias("id"), F.greatest("n", F.lit(1)).alias("n"), "component", "place", "a", "b"), "near-lines")

    at = members.select("id", F.col("place.id").alias("doc"), F.col("place.line").alias("line"), "a", "b")
    possible = mark_possible(rows, key_bitmap(at, "doc"), [F.col("id")], "_near").where("_near")
    texts = possible.select(F.col("id").alias("doc"), F.posexplode(F.split(text_column, "\n")).alias("line", "text"))
    # texts join last, so that they are shuffled as seldom as possible
    tiled = _tiles(members.select("id", "n", "component"), percent).join(at, "id")
    tiled = tiled.join(texts.withColumn("line", F.col("line").cast("long")), ["doc", "line"]).select("tile", "id", "a", "b", "text")

    def verify(tile: pa.Table) -> pa.Table:
        ids = tile.column("id").to_pylist()
        own = [_plain(t) for t in tile.column("text").to_pylist()]
        order = sorted(range(len(ids)), key=lambda i: (len(own[i]), ids[i]))
        a, b = (np.asarray(tile.column(c).combine_chunks()).view(np.uint64)[order] for c in "ab")
        sizes = np.array([len(own[i]) for i in order])
        label, links, pairs = np.arange(len(ids)), [], []

        def settle() -> None:
            # the most alike first: they mostly belong together, and lines already connected are not compared again
            i, j, agreeing = (np.concatenate(x) for x in zip(*pairs))
            for k in np.argsort(-agreeing, kind="stable").tolist():
                x, y = i[k], j[k]
                if label[x] != label[y] and edit_similar(own[order[x]], own[order[y]], percent):
                    links.append((ids[order[x]], ids[order[y]]))
                    label[label == label[y]] = label[x]
            pairs.clear()

        held = 0
        for i in range(len(order)):
            stop = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
            others = np.flatnonzero(label[i + 1:stop] != label[i]) + i + 1
            others = others[alike(a[others], b[others], a[i], b[i], percent)]
            if len(others):
                pairs.append((np.full(len(others), i), others, _agreeing(a[others], b[others], a[i], b[i])))
                held += len(others)
            if held >= _PAIRS_AT_ONCE:
                settle()
                held = 0
        if pairs:
            settle()
        return pa.table(np.array(links, "i8").reshape(-1, 2).T.tolist(), schema=pa.schema([("u", pa.int64()), ("v", pa.int64())]))

    found = components(tiled.groupBy("tile").applyInArrow(verify, "u long, v long"), "u", "v")
    heads = distinct.join(found, F.col("hash") == F.col("node"), "left").withColumn("component", F.coalesce("component", "hash"))
    first = heads.groupBy("component").agg(F.min("place").alias("first"))
    # a line that stands alone needs no join: it is its own first
    groups = materialize(heads.join(first, "component").where("rows > 1 OR place != first").select("hash", "first"), "line-groups")
    placed = lines.join(groups, "hash", "left").withColumn("first", F.when(F.col("hash") != 0, F.coalesce("first", place)))
    kind = documents.schema[id_column].dataType
    return placed.select(F.col("id").cast(kind).alias(id_column), "line", F.col("first.id").cast(kind).alias("group_id"), F.col("first.line").alias("group_line"),
                         F.coalesce(F.col("first").eqNullSafe(place) | F.col("first").isNull(), F.lit(True)).alias("kept"))
