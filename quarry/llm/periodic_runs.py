"""Stretches of a text that repeat one sequence of words over and over.

Words are read in order. An earlier occurrence of a word at distance ``lag``
starts a match on that diagonal, and the match grows as long as the words
``lag`` apart stay equal. When it ends, a long enough one is a run.

Only diagonals that can become a run are started: a run of period ``q`` matches
over ``q`` words at least, so a large lag asks for a long sequence in common
from the start. Texts without such sequences, nearly all, need no more than a
sort. Diagonals that merely multiply a shorter period end early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shingles import sequence_hashes, text_slices, word_hashes

#: Least length of a run, whatever its period.
LEAST = 12
#: The first diagonals start with half as many words in common. Lags of so many
#: times that length and more are searched again with as many words in common.
_STEP = 8


def _earlier(words: np.ndarray, common: int) -> np.ndarray:
    """For each word the nearest earlier one that begins the same ``common``
    words, or -1."""
    keys = sequence_hashes(words, common)
    order = np.argsort(keys, kind="stable")
    before = np.full(len(keys), -1)
    same = keys[order[1:]] == keys[order[:-1]]
    before[order[1:][same]] = order[:-1][same]
    return before


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word hashes, by
    start and period. A run is as long as possible, has no smaller period, and
    is at least twice its period and ``LEAST`` long."""
    found: dict[tuple[int, int], int] = {}
    common, least_lag = LEAST // 2, 1
    while 2 * common <= len(words):
        most_lag = _STEP * common
        before = _earlier(words, common)
        near = np.flatnonzero((before >= 0) & (np.arange(len(before)) - before < most_lag))
        if len(near):
            reach = np.zeros(len(words), np.int64)  # how far a run of smaller period goes that holds this word
            for start, end in found:
                reach[start] = max(reach[start], end)
            _follow(words.tolist(), before.tolist(), near.tolist(), common, least_lag, most_lag, np.maximum.accumulate(reach).tolist(), found)
        common = least_lag = most_lag
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _follow(words: list[int], before: list[int], near: list[int], common: int, least_lag: int, most_lag: int, reach: list[int], found: dict[tuple[int, int], int]) -> None:
    """Add the runs with a period from ``least_lag`` to below ``most_lag``."""
    n = len(words)
    active: dict[int, int] = {}  # lag: the word at which its match began
    unlike: dict[int, int] = {}  # word: the nearest earlier one that starts alike and follows another word
    crowd = 4

    def end(lag: int, began: int, stop: int) -> None:
        start = began - lag
        if stop - start >= max(LEAST, 2 * lag):
            found[start, stop] = min(lag, found.get((start, stop), lag))

    places = iter([*near, n])
    place = following = next(places)
    while place < n:
        for lag in [lag for lag in active if words[place] != words[place - lag]]:
            end(lag, active.pop(lag), place)
        if place == following:
            following = next(places)
            follows_same = lambda word: word > 0 and words[word - 1] == words[place - 1]
            earlier = before[place]
            unlike[place] = unlike.get(earlier, -1) if follows_same(earlier) else earlier
            while earlier >= 0 and place - earlier < most_lag:
                if follows_same(earlier):  # in a match that began before
                    earlier = unlike.get(earlier, -1)
                    continue
                # a smaller period that holds from there to here and beyond rules out this one
                if place - earlier >= least_lag and (least_lag == 1 or reach[earlier] < place + common):
                    active[place - earlier] = place
                earlier = before[earlier]
            if len(active) > crowd:
                _drop_multiples(active, place)
                crowd = max(4, 2 * len(active))
        place = place + 1 if active else max(following, place + 1)
    for lag, began in active.items():
        end(lag, began, n)


def _drop_multiples(active: dict[int, int], place: int) -> None:
    """Two periods that hold together over the sum of both have their common
    divisor as period too, so the larger one is not the smallest."""
    lags = sorted(active)
    for i, lag in enumerate(lags):
        if any(small in active and place + 1 - max(active[lag] - lag, active[small] - small) >= lag + small for small in lags[:i]):
            del active[lag]


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_words``, ``runs`` (array of ``start``,
    ``length``, ``period``, counted in words from 0, by start and period) and
    ``collapsed``, the words that lie in no run after its first period, one
    space apart.

    Words are runs of characters other than ASCII white space, and case counts.
    Null text has no words; repeated rows and rows without an id are treated
    each on its own; an empty table gives no rows; other columns are not read.
    A task holds one text at a time, whole.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    names = ["start", "length", "period"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, kept = [], [], []
            for data, begins in text_slices(batch.column(1)):
                hashes, places = word_hashes(data, fold_case=False)
                bounds = np.searchsorted(places, begins).tolist()
                for a, b, first, last in zip(bounds[:-1], bounds[1:], begins[:-1].tolist(), begins[1:].tolist()):
                    own = periodic_runs(hashes[a:b])
                    words = data[first:last].tobytes().split()
                    if own:
                        within = np.zeros(len(words), bool)
                        for start, length, period in own:
                            within[start + period:start + length] = True
                        words = [words[i] for i in np.flatnonzero(~within)]
                    counts.append(b - a)
                    runs.append([dict(zip(names, r)) for r in own])
                    kept.append(b" ".join(words).decode())
            found = pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in names])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), found, pa.array(kept, pa.string())], names=[id_column, "n_words", "runs", "collapsed"])

    rows = documents.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`"))
    return rows.mapInArrow(run, f"`{id_column}` {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
