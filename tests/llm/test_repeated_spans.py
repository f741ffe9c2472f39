"""Removal of repeated passages against a search over all windows of words."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm import jobs, repeated_spans
from quarry.llm.repeated_spans import without_repeats


def _expected(docs, span):
    """{doc: (words, removed, kept text)}; ``docs`` maps ids to texts."""
    first, words = {}, {doc: (text or "").encode().split() for doc, text in docs.items()}
    for doc in sorted(words):
        for start in range(len(words[doc]) - span + 1):
            first.setdefault(tuple(words[doc][start:start + span]), (doc, start))
    found = {}
    for doc, own in words.items():
        gone = set()
        for start in range(len(own) - span + 1):
            if first[tuple(own[start:start + span])] < (doc, start):
                gone.update(range(start, start + span))
        found[doc] = len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
    return found


def test_given_documents_match_all_windows(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    expected = _expected({r.doc_id: r.text for r in table.collect()}, 20)
    found = jobs.unrepeated_documents(spark, odd).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == {d: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, (n, gone, kept) in expected.items()}
    assert len(found) == table.count() and sum(r.n_removed for r in found) > 0


@pytest.mark.parametrize("at_once", [50, 8_000_000])
def test_made_up_passages_match_all_windows(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeated_spans, "EDGES_AT_ONCE", at_once)
    rng = random.Random(3)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(4, 30))) for _ in range(12)]
    docs = {i: "\n".join(rng.choices(passages, k=rng.randint(0, 9))) for i in range(80)}
    docs |= {80: None, 81: "", 82: "a " * 500, 83: "a " * 500, 84: " ".join(f"w{i % 700}" for i in range(60_000)), 85: passages[0].upper()}
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, late string").repartition(5)
    found = without_repeats(rows, span=8).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == _expected(docs, 8)
    for r in found:
        assert sum(s["end"] - s["start"] for s in r.removed) == r.n_removed


def test_repeated_rows_and_unknown_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    # made up for the test: a row twice, another text under one id, and a text without id
    rows = [(1, text), (1, text), (2, text + " end"), (2, "start " + text), (None, text)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, r.n_removed) for r in found) == [(1, 0), (1, 0), (2, 30), (2, 30), (9, 30)]
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
