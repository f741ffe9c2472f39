"""Long passages that occur earlier in the same or another document.

Every ``span`` successive words are an edge of a de Bruijn graph of words, and
an edge seen twice is a repeat. Edges that follow each other and share their
anchor, the few successive words in them with the smallest hash, are compacted
to one path, which travels as one row. Equal passages have equal anchors, so
all copies of an edge meet where their anchors do. Source coordinates decide
which copy is first; paths that repeat are joined back to their documents and
merged to spans there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shingles import mixed, text_slices, windows, word_hashes
from quarry.sources.tables import materialize

#: Successive words that make an anchor.
ANCHOR = 4
#: The most frequent anchors are known to every task, which takes others where
#: it can. Only the balance of the work depends on the list, never the result.
FREQUENT = 100_000
_COUNTED_AT_ONCE = 4_000_000
#: Edges that a task compares before any travel; bounds its memory.
EDGES_AT_ONCE = 8_000_000
_EDGES_MET_AT_ONCE = 1_000_000
_HASH_BYTES = 6  # of an edge, beside the 8 of its anchor
_NO_ID = (1 << 63) - 1


def _frequent_anchors(texts: DataFrame) -> Broadcast:
    """Hashes of the successive words that are found most often, sorted."""

    def counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
        anchor, n = np.unique(np.concatenate([*hashes, np.empty(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(anchor[n > 4].view("i8")), pa.array(n[n > 4])], names=["anchor", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = [], 0
        for batch in batches:
            for data, _ in text_slices(batch.column(0)):
                words, _ = word_hashes(data, fold_case=False)
                if len(words) >= ANCHOR:
                    hashes.append(windows(words, ANCHOR))
                    held += len(words)
                if held >= _COUNTED_AT_ONCE:
                    yield counted(hashes)
                    hashes, held = [], 0
        yield counted(hashes)

    counts = texts.mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "anchor").limit(FREQUENT).select("anchor").toArrow()
    return texts.sparkSession.sparkContext.broadcast(np.sort(np.asarray(top.column(0).combine_chunks()).view("u8")))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` successive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:len(values) - reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _ranked(anchors: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Anchors in their order of preference: the frequent ones come last."""
    ranked = anchors >> np.uint64(1)
    if len(frequent):
        at = np.searchsorted(frequent, anchors).clip(max=len(frequent) - 1)
        ranked[frequent[at] == anchors] |= np.uint64(1 << 63)
    return ranked


def _starts_of_runs(*columns: np.ndarray) -> np.ndarray:
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(changed)


def _text_paths(words: np.ndarray, bounds: np.ndarray, span: int, frequent: np.ndarray) -> tuple[np.ndarray, ...] | None:
    """The paths of some texts, whose words begin at ``bounds``: text, first
    word, anchor and number of edges of each path, and all edges."""
    if len(words) < span:
        return None
    edges = windows(words, span)
    anchors = _least(_ranked(windows(words, ANCHOR), frequent), span - ANCHOR + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = np.flatnonzero(text[:len(edges)] == text[span - 1:])
    if not len(whole):
        return None
    text, anchors = text[whole], anchors[whole]
    paths = _starts_of_runs(anchors, text)
    return text[paths], whole[paths] - bounds[text[paths]], anchors[paths], np.diff(np.r_[paths, len(whole)]), edges[whole]


def _paths(rows: DataFrame, span: int, frequent: Broadcast) -> DataFrame:
    """One row per path: its anchor, the document (``doc`` and ``print``), the
    word it starts at, the number of its edges and their hashes. Of equal paths
    in a task only the first needs them: the others are known to be late. They
    have no edges, and an anchor that spreads them evenly."""

    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc, prints, start, anchor, n, edges = (np.concatenate(c) for c in zip(*held))
        begin = np.cumsum(n) - n
        whole = mixed(np.add.reduceat(edges, begin)) ^ edges[begin] + n.astype(np.uint64)
        order = np.lexsort((start, prints, doc, anchor, whole))
        heads = _starts_of_runs(whole[order], anchor[order])
        head = np.repeat(order[heads], np.diff(np.r_[heads, len(order)]))
        late = np.ones(len(doc), bool)
        late[order[heads]] = False
        again = np.zeros(len(doc), bool)  # in a row that repeats a whole document
        again[order] = late[order] & (doc[order] == doc[head]) & (prints[order] == prints[head]) & (start[order] == start[head])
        anchor[late] = mixed(prints[late].view("u8") + start[late].astype(np.uint64))
        ends = np.r_[0, np.cumsum(np.where(late, 0, n))] * _HASH_BYTES
        raw = edges[~np.repeat(late, n)].view("u1").reshape(-1, 8)[:, :_HASH_BYTES].tobytes()
        hashes = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends.astype("i8")), pa.py_buffer(raw)]).cast(pa.binary())
        columns = [pa.array(c) for c in (anchor.view("i8"), doc, prints, start, n)]
        return pa.RecordBatch.from_arrays([*columns, hashes], names=["anchor", "doc", "print", "start", "n", "edges"]).filter(pa.array(~again))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            docs, prints, done = np.asarray(batch.column(0)), np.asarray(batch.column(1)), 0
            for data, begins in text_slices(batch.column(2)):
                words, places = word_hashes(data, fold_case=False)
                first, done = done, done + len(begins) - 1
                found = _text_paths(words, np.searchsorted(places, begins), span, frequent.value)
                if found:
                    text, *rest = found
                    held.append((docs[first + text], prints[first + text], *rest))
                    size += len(found[-1])
                if size >= EDGES_AT_ONCE:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    return rows.mapInArrow(run, "anchor long, doc long, print long, start long, n long, edges binary")


def _repeats(paths: DataFrame) -> DataFrame:
    """Runs of edges (``doc``, ``print``, ``start``, ``n``) that an earlier
    place has too. ``paths`` must hold an anchor's rows together, in order."""
    names = ["doc", "print", "start", "n"]

    def found(rows: pa.RecordBatch) -> pa.RecordBatch:
        late = pc.equal(pc.binary_length(rows.column(5)), 0)
        known, rows = rows.filter(late), rows.filter(pc.invert(late))
        anchor, doc, prints, start, sizes = (np.asarray(rows.column(i)) for i in range(5))
        row = np.repeat(np.arange(len(doc)), sizes)
        at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = np.zeros((len(row), 8), np.uint8)
        hashes[:, :_HASH_BYTES] = np.frombuffer(b"".join(rows.column(5).to_pylist()), np.uint8).reshape(-1, _HASH_BYTES)
        hashes = hashes.view("<u8").ravel()
        order = np.lexsort((at, row, hashes, anchor[row]))  # rows of an anchor come in the order of their places
        heads = _starts_of_runs(anchor[row[order]], hashes[order])
        head = np.repeat(order[heads], np.diff(np.r_[heads, len(order)]))
        # rows of tasks that read the same document twice stand at the same place: neither is earlier
        first = np.zeros(len(row), bool)
        first[order] = (doc[row[order]] == doc[row[head]]) & (prints[row[order]] == prints[row[head]]) & (at[order] == at[head])
        late = np.flatnonzero(~first)
        runs = _starts_of_runs(row[late], late - np.arange(len(late)))
        own = row[late[runs]]
        new = doc[own], prints[own], at[late[runs]], np.diff(np.r_[runs, len(late)])
        return pa.RecordBatch.from_arrays([pa.array(np.r_[np.asarray(known.column(i + 1)), c]) for i, c in enumerate(new)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, enough = [], 0, _EDGES_MET_AT_ONCE
        for batch in batches:
            held.append(batch)
            size += int(np.asarray(batch.column(4)).sum())
            if size < enough:
                continue
            rows = pa.concat_batches(held)
            anchor = np.asarray(rows.column(0))
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            if cut:
                yield found(rows.slice(0, cut))
            held = [rows.slice(cut)]
            size = int(np.asarray(held[0].column(4)).sum())
            enough = max(_EDGES_MET_AT_ONCE, 2 * size)
        if held:
            yield found(pa.concat_batches(held))

    return paths.mapInArrow(run, "doc long, print long, start long, n long")


def without_repeats(documents: DataFrame, span: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_words``, ``removed`` (spans of words,
    ``start`` and ``end``, that are covered by ``span`` words in a row found
    earlier too: in a document of smaller id, or before in the same one),
    ``n_removed`` words, and ``kept_text``, the others one space apart.

    What is earlier is judged on the texts as given. Words are runs of
    characters other than ASCII white space, and case counts. Null text has no
    words. Rows that repeat an id and its text are one document; different
    texts of one id are ordered by their hash. Documents without an id come
    last. An empty table gives no rows; other columns are not read.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    doc = F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(_NO_ID))
    text = F.col(f"`{text_column}`")
    rows = documents.select(doc.alias("doc"), F.xxhash64(text).alias("print"), text.alias("text"))
    paths = _paths(rows, span, _frequent_anchors(rows.select("text")))
    dealt = paths.repartition("anchor").sortWithinPartitions("anchor", "doc", "print", "start")
    late = _repeats(dealt).groupBy("doc", "print").agg(F.collect_set(F.struct("start", "n")).alias("late"))
    late = materialize(late, "repeated-spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value, runs in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = (value or "").encode().split()
                cover = np.zeros(len(words) + 1, np.int64)
                if runs.is_valid and len(runs.values):
                    start, n = (np.asarray(runs.values.field(i)) for i in range(2))
                    np.add.at(cover, start, 1)
                    np.add.at(cover, start + n + span - 1, -1)
                gone = np.cumsum(cover)[:-1] > 0
                edge = np.flatnonzero(np.diff(np.r_[False, gone, False].view("i1"))).tolist()
                kept = []
                for a, b in zip([0, *edge[1::2]], [*edge[::2], len(words)]):
                    kept += words[a:b]
                found.append((len(words), [{"start": a, "end": b} for a, b in zip(edge[::2], edge[1::2])], int(gone.sum()), b" ".join(kept).decode()))
            n, spans, removed, kept = zip(*found) if found else ([], [], [], [])
            spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), spans, pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=[id_column, "n_words", "removed", "n_removed", "kept_text"])

    placed = documents.select(F.col(f"`{id_column}`").alias("id"), doc.alias("doc"), F.xxhash64(text).alias("print"), text.alias("text")).join(late, ["doc", "print"], "left")
    return placed.select("id", "text", "late").mapInArrow(run, f"`{id_column}` {kind}, n_words long, removed array<struct<start: long, `end`: long>>, n_removed long, kept_text string")
