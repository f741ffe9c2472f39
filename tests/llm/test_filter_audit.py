"""Text measures and the audit of filter orders against plain Python."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pandas as pd

from quarry.llm import jobs
from quarry.llm.filter_audit import measure_texts

LONG = " ".join(f"Wort{i % 3000}ü" for i in range(400_000))  # over several slices of a task
LONG_WORD = "x" * 70


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))


def test_measures_match_plain_python(spark):
    # made up for the test: blanks, control characters, wide characters, words that differ late, a very long text
    texts = ["", None, " \n\t", "One one ONE", "a#b $ % 日本 é", LONG, f"{LONG_WORD}a {LONG_WORD}b {LONG_WORD}a", "a\x0bb\x1cc\x85d", "same", "same"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n_words int, text string")
    found = measure_texts(rows.withColumnRenamed("n_words", "key"), "key").collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_words, row.n_distinct, row.n_capitals, row.n_points, row.n_symbols) == _measures(texts[row.key] or "")
    assert len({bytes(r.text_hash) for r in found}) == len({t or "" for t in texts})
    assert measure_texts(spark.createDataFrame([], "key int, text string"), "key").count() == 0


def _outcome(rows):
    """Expected counts of ``rows``: (part, failed filters, good, toxic)."""
    for part in {r[0] for r in rows}:
        own, steps, total = [r for r in rows if r[0] == part], [], Counter()
        for order in permutations("ABCDE"):
            left, gone = own, []
            for i, letter in enumerate(order):
                removed = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                steps.append((letter, part, "".join(order), i + 1, len(left), len(removed), sum(letter in r[1] for r in gone), sum(r[1] == {letter} for r in own), sum(r[2] for r in removed), sum(r[3] for r in removed)))
                total[letter] += len(removed)
                gone += removed
        yield from ((*step[1:], total[step[0]]) for step in steps)


def test_filter_orders_match_applying_every_order(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet").toPandas()
    labels = spark.read.parquet(f"{odd}/labels.parquet").toPandas().groupby("doc_id").max()
    first = table.assign(text=table.text.fillna("")).groupby("text").doc_id.min()
    rows = []
    for doc, text, source in zip(table.doc_id, table.text, table.source):
        text = "" if pd.isna(text) else text
        words, distinct, capitals, points, symbols = _measures(text)
        checks = {"A": words < 50, "B": 100 * distinct < 65 * words, "C": 100 * capitals > 5 * points, "D": symbols > 0, "E": first[text] < doc}
        rows.append(("" if pd.isna(source) else source, {x for x, failed in checks.items() if failed}, labels.quality.get(doc) == 1, labels.toxic.get(doc) == 1))
    found = jobs.filter_interactions(spark, odd)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == sorted(_outcome(rows))


def test_audit_of_unknown_repeated_and_no_rows(spark, tmp_path):
    # made up for the test: an id twice, no id, no source, and a column named like a count
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, None, 5), (1, text, None, 5), (2, text, None, 5), (None, text, None, 5), (None, "own " + text, None, 5)]
    for name, data in (("some", rows), ("none", [])):
        spark.createDataFrame(data, "doc_id long, text string, source string, n long").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert jobs.filter_interactions(spark, f"{tmp_path}/none").count() == 0
    last = jobs.filter_interactions(spark, f"{tmp_path}/some").where("filter_order = 'ABCDE' AND step = 5").collect()
    assert [(r.part, r.kept, r.removed) for r in last] == [("", 3, 2)]
