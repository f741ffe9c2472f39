"""How text filters interact: what each removes in every order of applying them.

One pass of a finite-state transducer over the UTF-8 bytes measures the texts.
Its table maps a state (within a word or between words) and the class of the
next byte to what that byte counts as. The words it finds are inserted into a
hash table that compares their bytes, so a count of distinct words is exact.
Which filters a document fails is then one bit set, and a few counts per set
tell the outcome of all orders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shingles import text_slices, word_hashes

SYMBOLS = b"#$%&*|"
_SPACE, _CAPITAL, _SYMBOL, _CONTINUED, _OTHER = range(5)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[65:91] = _CAPITAL
_CLASS[list(SYMBOLS)] = _SYMBOL
_CLASS[0x80:0xC0] = _CONTINUED
#: What a byte counts as. The state after a byte depends on its class alone.
_WORD, _CAPITALS, _POINT, _SYMBOLS = 1, 2, 4, 8
_TABLE = np.array([
    # white space, capital, symbol, continuation byte, other
    [_POINT, _WORD | _CAPITALS | _POINT, _WORD | _SYMBOLS | _POINT, _WORD, _WORD | _POINT],  # between words
    [_POINT, _CAPITALS | _POINT, _SYMBOLS | _POINT, 0, _POINT],  # within a word
], np.uint8)
_LONG_WORD = 64


def _same_words(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the ``sizes`` bytes from ``a`` equal those from ``b``; eight
    bytes follow the last word of ``data``."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same = np.ones(len(a), bool)
    for step in range(0, min(int(sizes.max(initial=0)), _LONG_WORD), 8):
        at = np.flatnonzero(same & (sizes > step))
        unused = (8 - np.minimum(sizes[at] - step, 8)).astype(np.uint64) * np.uint64(8)
        same[at] = (eight[a[at] + step] ^ eight[b[at] + step]) << unused == 0
    for i in np.flatnonzero(same & (sizes > _LONG_WORD)):
        same[i] = np.array_equal(data[a[i]:a[i] + sizes[i]], data[b[i]:b[i] + sizes[i]])
    return same


def distinct_words(data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct words in each text, by a hash table with open
    addressing. All words look at their next slot at once; equal ones always
    look at the same slot, so each finds the one that was inserted."""
    slots = 1 << (2 * len(hashes) + 1).bit_length()
    table = np.full(slots, -1)
    slot = ((hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(7) & np.uint64(slots - 1)).astype(np.int64)
    left, found = np.arange(len(hashes)), np.zeros(texts, np.int64)
    while len(left):
        free = left[table[slot[left]] < 0]
        table[slot[free]] = free
        held = table[slot[left]]
        new = held == left
        found += np.bincount(text[left[new]], minlength=texts)
        left, held = left[~new], held[~new]
        like = (text[held] == text[left]) & (sizes[held] == sizes[left])
        like[like] = _same_words(data, starts[left[like]], starts[held[like]], sizes[left[like]])
        left = left[~like]
        slot[left] = slot[left] + 1 & slots - 1
    return found


def measure_texts(documents: DataFrame, *columns: str, text_column: str = "text") -> DataFrame:
    """``columns`` of every row with ``n_words``, ``n_distinct`` (words, case
    counts), ``n_capitals`` (A-Z), ``n_points`` (code points), ``n_symbols``
    (any of ``#$%&*|``) and ``text_hash`` (128 bits).

    Null text counts as empty; repeated rows are measured each; an empty table
    gives no rows; other columns are not read.
    """
    names = ["n_words", "n_capitals", "n_points", "n_symbols", "n_distinct"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints = [np.empty((5, 0), np.int64)], []
            for data, begins in text_slices(batch.column(batch.num_columns - 1)):
                kind = _CLASS[data]
                within = np.r_[False, kind[:-1] != _SPACE].view(np.uint8)
                seen = _TABLE.ravel()[within * np.uint8(5) + kind]
                of_text = [np.add.reduceat(seen & bit != 0, begins[:-1], dtype=np.int64) for bit in (_WORD, _CAPITALS, _POINT, _SYMBOLS)]
                of_text[2] -= 1  # the space that closes each text
                hashes, starts = word_hashes(data, fold_case=False)
                sizes = np.flatnonzero((kind == _SPACE) & (within == 1)) - starts
                text = np.repeat(np.arange(len(begins) - 1), of_text[0])
                distinct = distinct_words(np.r_[data, np.zeros(8, np.uint8)], hashes, starts, sizes, text, len(begins) - 1)
                counts.append(np.stack([*of_text, distinct]))
                prints += [hashlib.blake2b(data[a:b - 1], digest_size=16).digest() for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]
            found = [pa.array(c) for c in np.hstack(counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found, pa.array(prints, pa.binary())], names=[*columns, *names, "text_hash"])

    kinds = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns]
    rows = documents.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{text_column}`"))
    return rows.mapInArrow(run, ", ".join([*kinds, *[f"{n} long" for n in names], "text_hash binary"]))


def later_copies(rows: DataFrame, id_column: str, hash_column: str, *columns: str) -> DataFrame:
    """How many ``rows`` with the same ``columns`` there are (``n``), apart for
    those whose text a smaller id has too (``copied``). Rows without an id come
    after all others.

    Copies are added up before they meet, so a text that fills much of the
    table is no more than one row per task and combination of ``columns``.
    """
    place = F.struct(F.col(id_column).isNull().alias("unknown"), F.col(id_column).alias("id"))
    of_id = rows.groupBy(id_column, hash_column, *columns).agg(F.count("*").alias("n"))
    alike = of_id.groupBy(hash_column, *columns).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
    is_first = F.col("first.place") == F.min("first.place").over(Window.partitionBy(hash_column))
    alike = alike.withColumn("originals", F.when(is_first, F.col("first.n")).otherwise(F.lit(0)))
    split = F.array(F.struct(F.lit(False).alias("copied"), F.col("originals").alias("n")), F.struct(F.lit(True).alias("copied"), (F.col("n") - F.col("originals")).alias("n")))
    return alike.select(*columns, F.explode(split).alias("_split")).select(*columns, "_split.*").where("n > 0")


def filter_orders(rows: DataFrame, part: str, fails: dict[str, Column], n: Column, good: Column, toxic: Column) -> DataFrame:
    """For each value of ``part``, every order of the filters and each step in
    it: documents kept, removed, redundant, failing this filter only, good and
    toxic ones removed, and the filter's removals over all orders.

    ``rows`` stands for ``n`` documents each; ``fails`` maps a filter's letter
    to whether they fail it, ``good`` and ``toxic`` say what they are. The
    number of rows out is that of the parts times the orders times the steps.
    """
    letters = list(fails)
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    mask = sum((F.when(c, F.lit(bits[x])).otherwise(F.lit(0)) for x, c in fails.items()), F.lit(0))
    sums = {"n": n, "good": F.when(good, n).otherwise(F.lit(0)), "toxic": F.when(toxic, n).otherwise(F.lit(0))}
    sets = rows.groupBy(part, mask.alias("mask")).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    parts = sets.groupBy(part).agg(F.collect_list(F.struct("mask", *sums)).alias("sets"))  # one entry per set of filters at most
    steps = [("".join(order), step + 1, bits[order[step]], sum(bits[x] for x in order[:step]))
             for order in permutations(letters) for step in range(len(letters))]
    table = F.from_json(F.lit(str([list(map(str, s)) for s in steps]).replace("'", '"')), "array<array<string>>")
    step = parts.select(part, "sets", F.explode(table).alias("s")).select(
        part, "sets", F.col("s")[0].alias("filter_order"), F.col("s")[1].cast("int").alias("step"), F.col("s")[2].cast("int").alias("bit"), F.col("s")[3].cast("int").alias("before"))

    def total(name: str, wanted, weight=lambda s: F.lit(1)) -> Column:
        return F.aggregate("sets", F.lit(0).cast("long"), lambda t, s: t + F.when(wanted(s["mask"]), s[name] * weight(s)).otherwise(F.lit(0)))

    own = lambda m: m.bitwiseAND(F.col("bit")) != 0
    early = lambda m: m.bitwiseAND(F.col("before")) != 0
    removed = lambda m: own(m) & ~early(m)
    # a document that fails k filters falls to each of them in a k-th of all orders
    share = lambda s: (F.lit(factorial(len(letters))) / F.bit_count(s["mask"])).cast("long")
    return step.select(
        part, "filter_order", "step",
        total("n", lambda m: ~own(m) & ~early(m)).alias("kept"), total("n", removed).alias("removed"),
        total("n", lambda m: own(m) & early(m)).alias("redundant"), total("n", lambda m: m == F.col("bit")).alias("unique_fails"),
        total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"), total("n", own, share).alias("shapley"))
