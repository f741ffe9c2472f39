"""Periodic stretches against a comparison of all words at all distances."""

from __future__ import annotations

import random

import numpy as np

from quarry.llm.periodic_runs import collapse_runs, periodic_runs


def _all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end > at and end - at + period >= max(12, 2 * period):
                found.setdefault((at - period, end), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_match_all_distances():
    rng = random.Random(1)
    hashes = np.array([rng.getrandbits(64) for _ in range(300)], np.uint64)
    runs = 0
    for _ in range(1500):
        kinds, words = rng.choice([1, 2, 3, 5, 300]), []
        for _ in range(rng.randint(1, 6)):
            piece = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 5, 7, 13, 40, 60, 120]))] * rng.randint(1, 5)
            words += piece[:rng.randint(1, len(piece))]
        expected = _all_runs(words)
        assert periodic_runs(hashes[words]) == expected
        runs += len(expected)
    assert runs > 1000


def test_long_monotonous_texts_stay_cheap():
    words = np.array([3, 5], np.uint64)
    assert periodic_runs(words[np.zeros(50_000, int)]) == [(0, 50_000, 1)]
    assert periodic_runs(words[np.arange(50_000) % 2]) == [(0, 50_000, 2)]


def test_collapse_keeps_the_first_period(spark):
    # made up for the test: no text, blanks, a row twice, no id, a column named like a result, and case that counts
    rows = [(1, "start " + "go on\n" * 9 + "end", "x"), (2, None, "x"), (3, " \t", "x"), (4, "ha " * 12, "x"), (4, "ha " * 12, "x"), (None, "ha " * 11, "x"), (5, "Ha ha " * 6, "x")]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found) == [
        (0, 11, [], " ".join(["ha"] * 11)), (1, 20, [(1, 18, 2)], "start go on end"), (2, 0, [], ""), (3, 0, [], ""),
        (4, 12, [(0, 12, 1)], "ha"), (4, 12, [(0, 12, 1)], "ha"), (5, 12, [(0, 12, 2)], "Ha ha")]
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
