"""Packing documents into fixed-length training sequences of balanced cost.

A document's cost is estimated as linear plus quadratic in the length of each
of its pieces, as attention within a piece grows with its square. Documents
are cut into whole sequences first; what is left of each is assigned, longest
first, to the sequence of lowest cost with room for it. Where no sequence has
room for the whole rest, it is cut again, so only the last sequence of a
group of documents holds padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from quarry.llm.bpe import END_ID, word_encoder

PIECES = "sequence_id bigint, offset bigint, start bigint, doc_tokens bigint, ids binary"
#: Ids that are packed together; bounds a task's memory (4 bytes an id).
GROUP_IDS = 2_000_000


def assign(rests: np.ndarray, length: int, linear: float = 1.0, quadratic: float = 1 / 256) -> Iterator[tuple[int, int, int, int]]:
    """Place rests (each shorter than ``length``) into as few sequences as hold
    their sum. Yields (rest, ids of it before the piece, piece length, sequence)."""
    count = -(-int(rests.sum()) // length)
    room, cost = np.full(count, length), np.zeros(count)
    for i in np.argsort(-rests, kind="stable"):
        done, left = 0, int(rests[i])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            at = int(fits.argmin())
            if room[at] < left:  # nothing holds it whole: cut it where most room is
                at = int(room.argmax())
            n = min(left, int(room[at]))
            yield int(i), done, n, at
            room[at] -= n
            cost[at] += linear * n + quadratic * n * n
            done, left = done + n, left - n


def pack(documents: DataFrame, vocabulary: Broadcast, length: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: the document's id, ``start`` (its ids before the
    piece), ``ids`` (little-endian uint32, an end id closes each document),
    ``doc_tokens``, ``sequence_id`` and ``offset`` therein.

    Each task packs the documents it reads, so nothing is shuffled and a hot
    source or repeated rows change nothing. Null text counts as empty and
    yields the end id alone; repeated and null ids are packed as they come;
    an empty table gives no rows; other columns are not read.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def sequences(ids: list, tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        rows, sizes = [], np.array([len(t) for t in tokens])
        for doc, size in enumerate(sizes):
            for start in range(0, size - length + 1, length):
                rows.append((doc, start, length, first, 0))
                first += 1
        used: dict[int, int] = {}
        whole = sizes - sizes % length
        for doc, done, n, at in assign(sizes % length, length):
            rows.append((doc, int(whole[doc]) + done, n, first + at, used.get(at, 0)))
            used[at] = used.get(at, 0) + n
        pieces = [tokens[doc][start:start + n].tobytes() for doc, start, n, _, _ in rows]
        doc, start, _, sequence, offset = np.array(rows, np.int64).T
        columns = [pa.array(ids).take(pa.array(doc)), *map(pa.array, (sequence, offset, start, sizes[doc])), pa.array(pieces, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=names), first + len(used)

    names = [id_column, "sequence_id", "offset", "start", "doc_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value)
        sequence = TaskContext.get().partitionId() << 32  # a rerun of the task numbers alike
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc, own in zip(batch.column(0), encoder.encode(batch.column(1))):
                ids.append(doc)
                tokens.append(np.append(own, np.uint32(END_ID)))
                held += len(tokens[-1])
                if held >= GROUP_IDS:
                    out, sequence = sequences(ids, tokens, sequence)
                    yield out
                    ids, tokens, held = [], [], 0
        if ids:
            yield sequences(ids, tokens, sequence)[0]

    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, {PIECES}")
