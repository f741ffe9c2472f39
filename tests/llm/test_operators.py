"""Each operator against a brute-force version or an exact round trip, over the
table of odd rows and over small rows made up here."""

from __future__ import annotations

import hashlib
import os
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import jobs, line_dedup
from quarry.llm.bpe import WordEncoder, load_vocabulary
from quarry.llm.components import components
from quarry.llm.exact_copies import copy_groups, drop_copies
from quarry.llm.jaccard_join import similar_documents
from quarry.llm.line_dedup import edit_similar, repeated_lines
from quarry.llm.packing import pack
from quarry.llm.quotes import link_replies
from quarry.llm.shingles import text_slices, word_hashes
from quarry.llm.source_mix import mix
from quarry.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from quarry.llm.url_templates import judge_urls
from quarry.llm.vector_search import nearest
from quarry.sources.tables import materialize, shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count string"
LONG = " ".join(f"word{i % 5000}" for i in range(60_000))
WORDS = "one two three four five six seven eight nine ten eleven twelve"
# made up for the tests: nulls everywhere, blanks, repeated rows, a very long text and a column named like an aggregate
ROWS = [(1, WORDS, "en", "a", 1, "x"), (1, WORDS, "en", "a", 1, "x"), (2, WORDS, None, "a", None, None), (3, None, None, None, None, None),
        (4, "", "en", "b", 0, "x"), (5, " \n\t", "en", "b", 0, "x"), (None, WORDS, "en", "c", 1, "x"), (6, LONG, "en", "c", 1, "x"),
        (7, LONG + " end", "en", "c", 1, "x"), (8, "one", "en", "Z", 1, "x"), (9, "ONE", "en", "é", 1, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_copy_groups_match_grouping_by_text(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet").toPandas()
    table["text"] = table.text.fillna("")
    best = table.groupby("text").doc_id.agg(["max", "size"])
    got = jobs.exact_copies(spark, odd).toPandas().set_index("doc_id")
    assert len(got) == len(table)
    for doc, text in zip(table.doc_id, table.text):
        row = got.loc[doc]
        assert (row.keep_id, row.group_size, row.kept) == (best.loc[text, "max"], best.loc[text, "size"], doc == best.loc[text, "max"])
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_copies_of_odd_rows(docs, empty):
    got = copy_groups(docs).collect()
    assert len(got) == len(ROWS) and sum(r.kept for r in got) == len({r[1] or "" for r in ROWS})
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6, 7, 8, 9]
    assert copy_groups(empty).count() == drop_copies(empty).count() == 0


def _linked(texts: dict[int, str], width: int, percent: int) -> dict[int, int]:
    sets = {}
    for doc, text in texts.items():
        words = text.encode().lower().split()
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    label = {d: d for d in sets}
    order = sorted(sets, key=lambda d: len(sets[d]))
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if len(sets[b]) * percent > 100 * len(sets[a]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if c == high else c for d, c in label.items()}
    return label


def test_similar_documents_match_all_pairs(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = {r.doc_id: r.component_id for r in jobs.near_copies(spark, odd).collect()}
    assert got == _linked(texts, 4, 85)


def test_similar_documents_of_odd_rows(docs, empty):
    got = {(r.doc_id, r.n_shingles): r.component_id for r in similar_documents(docs).collect()}
    assert got == {(1, 8): 1, (2, 8): 1, (None, 8): 1, (3, 0): 3, (4, 0): 4, (5, 0): 5, (6, 5000): 6, (7, 5001): 6, (8, 1): 8, (9, 1): 8}
    assert similar_documents(empty).count() == 0


def test_rows_without_an_id_link_with_like_ones(spark):
    text = " ".join(f"w{i}" for i in range(100))
    # made up for the test: near but not equal texts, two of them without an id
    rows = [(7, text), (None, text + " end"), (None, "start " + text), (None, "other " * 9), (8, "far " + text[::-1])]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (0, 7), (7, 7), (8, 8)]


def test_long_batches_are_hashed_a_little_at_a_time():
    texts = pa.array(["some made-up words of a text " * 300] * 1000)  # 9 MB
    tracemalloc.start()
    for data, _ in text_slices(texts):
        word_hashes(data)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
        return {f for f in blocks.split() if "/shuffle_" in f}

    before = shuffled()
    table = materialize(spark.range(1000).repartition(4, "id").groupBy("id").count(), "test")
    for _ in range(50):  # Spark deletes them in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before and table.count() == 1000


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    from quarry.llm import jaccard_join

    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 400)
    random = np.random.default_rng(3)
    texts = {}
    for doc in range(120):  # a chain of edits: neighbours link, the ends do not
        words = texts[doc - 1].split() if doc % 40 else [f"w{doc}x{i}" for i in range(60)]
        words[random.integers(len(words))] = f"new{doc}"
        texts[doc] = " ".join(words + ["tail"] * (doc % 3))
    got = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == _linked(texts, 5, 80)


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 200), (200, 150), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 150: 100, 200: 100}


def test_repeated_lines(spark, docs, empty):
    line = "the quick brown fox jumps over the lazy dog while seven wise owls watch the old river flow past the mill"
    rows = [(1, f"{line}\nother words here"), (2, f"first\n{line.upper()}"), (3, line.replace("owls", "owl") + "\n\n  "), (4, "nothing alike in this one at all")]
    got = {(r.doc_id, r.line): (r.group_id, r.group_line, r.kept) for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1, 0] == (1, 0, True) and got[2, 1] == (1, 0, False) and got[3, 0] == (1, 0, False)
    assert got[3, 1] == got[3, 2] == (None, None, True) and got[4, 0] == (4, 0, True) and len(got) == 8
    assert repeated_lines(docs).count() == sum((r[1] or "").count("\n") + 1 for r in ROWS)
    assert repeated_lines(empty).count() == 0


def test_lines_with_one_word_replaced_are_found(spark):
    # invented words: every even document is followed by its copy with one word replaced
    random, rows = np.random.default_rng(5), []
    word = lambda: "".join(random.choice(list("abcdefghijklmnoprstuvw"), 5))
    for doc in range(0, 600, 2):
        words = [word() for _ in range((5, 10, 20)[doc // 2 % 3])]
        rows.append((doc, " ".join(words)))
        words[random.integers(len(words))] = word()
        rows.append((doc + 1, " ".join(words)))
    similar = {b: a for (a, x), (b, y) in zip(rows[::2], rows[1::2]) if edit_similar(x, y, 80)}
    got = {r.doc_id: r.group_id for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for length in range(3):
        own = [got[b] == a for b, a in similar.items() if a // 2 % 3 == length]
        assert len(own) > 50 and np.mean(own) >= 0.95
    assert all(got[a] == a for a, _ in rows[::2])


def test_large_groups_of_lines_are_cut_by_compared_length(spark, monkeypatch):
    from quarry.llm import jaccard_join

    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 100)
    line = "the quick brown fox jumps over the lazy dog while seven wise owls watch the old river flow past the mill"
    rows = [(1, line), (2, " " * 300 + line.replace("owls", "owl"))]
    got = {r.doc_id: r.group_id for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1}


def test_lines_with_a_common_key_are_connected_as_by_comparing_all():
    # invented lines: copies of a few, each with some words replaced
    random = np.random.default_rng(8)
    word = lambda: "".join(random.choice(list("abcdefgh"), 4))
    bases, lines = [[word() for _ in range(25)] for _ in range(6)], []
    for i in range(240):
        own = list(bases[i % 6])
        for at in random.integers(0, 25, i % 9):
            own[at] = word()
        lines.append(" ".join(own))
    a, b, _, _ = line_dedup._signatures(lines)
    keys = random.integers(0, 3, len(lines)).astype("u4")
    order = np.lexsort((line_dedup._lengths(a, b), keys))
    keys, a, b = keys[order], a[order], b[order]
    expected, compared = np.arange(len(keys)), 0
    for i in range(len(keys)):
        for j in np.flatnonzero((keys == keys[i]) & line_dedup.alike(a, b, a[i], b[i], 80)):
            one, other = sorted((expected[i], expected[j]))
            expected[expected == other] = one
            compared += i != j
    assert compared and line_dedup.connected(keys, a, b, 80).tolist() == expected.tolist()


def test_min_hashes_agree_as_often_as_pieces_are_shared():
    random = np.random.default_rng(2)
    for size in (12, 60, 300):
        pairs, shares = [], []
        for _ in range(400):  # invented text with one stretch replaced
            one = "".join(random.choice(list("abcdefghijklmnop"), size))
            at = random.integers(0, size - 4)
            other = one[:at] + "z" * max(2, size // 10) + one[at + max(2, size // 10):]
            sets = [{(t + "\n" * 4)[i:i + 5] for i in range(len(t))} for t in (one, other)]
            pairs.append((one, other))
            shares.append(len(sets[0] & sets[1]) / len(sets[0] | sets[1]))
        one, other = (line_dedup.min_hashes(list(t)) for t in zip(*pairs))
        assert abs((one == other).mean() - np.mean(shares)) < 0.02


def test_edit_similarity_stops_early_on_long_unlike_lines():
    class Counted(str):
        read = 0

        def __getitem__(self, at):
            return Counted(str.__getitem__(self, at))

        def __iter__(self):
            for c in str.__iter__(self):
                Counted.read += 1
                yield c

    random = np.random.default_rng(4)
    one, other = ("".join(random.choice(list("abcdefghijklmnop"), 3000)) for _ in range(2))
    assert not edit_similar(Counted(one), Counted(other), 80) and Counted.read < 3000 + 1500


def test_edit_similarity_is_levenshtein():
    random = np.random.default_rng(1)
    for _ in range(500):
        a, b = ("".join(random.choice(list("ab"), random.integers(0, 15))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert edit_similar(a, b, 60) == (100 * row[-1] <= 40 * max(len(a), len(b)))


def test_mix_comes_near_its_targets(spark, odd, docs, empty):
    got = jobs.mixed_sources(spark, odd).toPandas()
    table = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source", "text").toPandas()
    both = got.merge(table, on="doc_id")
    assert len(both) == len(table) and (both["size"] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in both.text]).all()
    assert (both.taken <= 3 * both["size"]).all()
    source = both.groupby("source", dropna=False).agg(target=("target", "first"), size=("size", "sum"), taken=("taken", "sum"), largest=("size", "max"))
    assert abs(source.target.sum() - source["size"].sum()) < 1e-3 and (source.target <= 3 * source["size"] + 1e-6).all()
    assert ((source.taken - source.target).abs() <= source.largest).all()
    again = jobs.mixed_sources(spark, odd).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert mix(docs).count() == len(ROWS) and mix(empty).count() == 0


def test_special_tokens_and_wide_spaces_encode_as_in_whole_texts(tokenizer):
    end = "<|endoftext|>"
    texts = [f"a {end} b", f"a  {end}", end, f"{end}{end} x{end}y  ", "", None, " <|endoftext|", f"x\n{end}\n\n y\u00a0é", "two  spaces", LONG + f" {end}"]
    encoder = WordEncoder(tokenizer.to_str(), remembered=3)
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert [*ids.tolist(), 0] == _ids(tokenizer, text).tolist()


def test_packing_keeps_every_id_once(spark, docs, empty, tokenizer):
    pieces = pack(docs.where("doc_id > 1"), load_vocabulary(spark)).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        whole = _ids(tokenizer, next(r[1] for r in ROWS if r[0] == doc))
        assert b"".join(own.ids) == whole.tobytes() and (own.doc_tokens == len(whole)).all()
    sequences = pieces.assign(n=pieces.ids.map(len) // 4).sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((s.offset == s.n.cumsum() - s.n).all() and s.n.sum() <= 1024 for _, s in sequences)
    assert sum(s.n.sum() < 1024 for _, s in sequences) <= pieces.sequence_id.floordiv(1 << 32).nunique()
    assert pack(empty, load_vocabulary(spark)).count() == 0


def test_token_files_round_trip(spark, docs, empty, tokenizer):
    for ids in (np.empty(0, "<u4"), np.arange(200_000, dtype="<u4") * 7):
        assert from_planes(to_planes(ids)).tolist() == ids.tolist()
    path, start = shared_folder(spark, "tokens"), 0
    write_token_files(docs, path, load_vocabulary(spark))
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in ROWS), key=lambda i: (i is not None, i))
    texts = dict(r[:2] for r in ROWS)
    for row in got:
        assert row.start == start and zlib.crc32(row.ids) == zlib.crc32(_ids(tokenizer, texts[row.doc_id]).tobytes())
        start += len(row.ids) // 4
    path = shared_folder(spark, "tokens")
    write_token_files(empty, path, load_vocabulary(spark))
    assert read_token_files(spark, path).count() == 0


def test_quality_on_held_out_labels(spark, sf001):
    got = jobs.document_quality(spark, sf001).toPandas()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").toPandas()
    held = got.merge(labels, on="doc_id").query("held_out")
    ranks, good = held.score.rank(), held.quality == 1
    auc = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > 0.95 and got.score.between(0, 1).all()
    assert held[good].predicted.mean() > 0.95


def test_vector_search_recall_and_odd_vectors(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    x, ids = np.stack(table.embedding).astype(float), table.vec_id.to_numpy()
    got = jobs.nearest_vectors(spark, sf001).toPandas()
    recall = []
    for query, own in got.groupby("query_id"):
        score = x @ x[ids == query][0]
        score[ids == query] = -np.inf
        recall.append(len(set(ids[np.argsort(-score)[:20]]) & set(own.vec_id)) / 20)
    assert np.mean(recall) >= 0.9 and (got.groupby("query_id").size() == 20).all()
    nan = float("nan")  # only three vectors are usable; two of them are equal
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.5, 0.5]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [None, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest(few, few.where("vec_id = 1")).orderBy("rank").collect()] == [(1, 1, 2, 0.5), (1, 2, 3, 0.5)]
    assert nearest(few.limit(0), few.limit(0)).count() == 0


def test_vector_search_recall_with_unequal_lengths(spark):
    random = np.random.default_rng(2)
    x = random.normal(size=(6_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[1::2] *= random.uniform(0.7, 1.3, (3_000, 1))
    x[0] *= 10
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.where("vec_id % 60 = 1")).toPandas()
    recall = []
    for query, own in got.groupby("query_id"):
        score = x @ x[query]
        score[query] = -np.inf
        recall.append(len(set(np.argsort(-score)[:20]) & set(own.vec_id)) / 20)
    assert len(recall) == 100 and np.mean(recall) >= 0.9


def test_urls(spark):
    rules = {"org/": "allow", "shop.org/sale/": "block"}
    urls = ["http://A.Shop.org/sale/1?x", "https://shop.org/about#t", "http://other.net", None, "no url", "http://notorg/a", "http://shop.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got[0] == ("a.shop.org", "/sale/1", "shop.org/sale/", "block") and got[1] == ("shop.org", "/about", "org/", "allow")
    assert got[3][:3] == got[4][:3] == ("", "", None) and got[5][2] is got[6][2] is None and got[6][:2] == ("shop.org", "")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_quotes_lead_to_the_message_replied_to(spark):
    # made-up messages: a reply, a reply to it with nested quotes, a quote of unknown text, an empty one
    rows = [("a", 1, "Shall we meet?\nOn Monday."), ("b", 2, "> Shall we  MEET?\n> On Monday.\nYes."), ("c", 3, "> > Shall we meet?\n> > On Monday.\n> Yes.\nGood."), ("d", 4, "> never written\nHello"), ("e", 5, None)]
    messages = spark.createDataFrame(rows, "message_id string, sent long, text string")
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.text) for r in link_replies(messages).collect()}
    assert got["b"] == ("a", "a", 1, "Yes.") and got["c"] == ("b", "a", 2, "Good.")
    assert got["d"] == (None, "d", 0, "Hello") and got["e"] == (None, "e", 0, "")
    assert link_replies(messages.limit(0)).count() == 0


def _parents(spark, rows):
    messages = spark.createDataFrame(rows, "message_id string, sent long, text string")
    return {r.message_id: r.parent_id for r in link_replies(messages).collect()}


def test_quotes_of_a_part_lead_to_its_message(spark):
    # made-up messages: replies to one paragraph, to some lines and between lines, and a long unknown quote with a known greeting
    rows = [("a", 1, "Hello all,\nthe hall is booked.\nBring chairs.\n\nWho brings\nthe cake?"), ("b", 2, "Hello all,\nI am new here."),
            ("c", 3, "> Who brings the cake?\nI do."), ("d", 4, "> Hello all,\n> the hall is booked.\nGreat."),
            ("e", 5, "> the hall is booked.\nWhen?\n> Bring chairs.\nHow many?"), ("f", 6, "> Hello all,\n> this was never sent to anyone here.\nOh.")]
    assert _parents(spark, rows) == {"a": None, "b": None, "c": "a", "d": "a", "e": "a", "f": None}


def test_quotes_in_a_circle_and_columns_named_like_results(spark):
    # made-up messages: "a" was sent twice, the second time in answer to its own reply
    rows = [("a", 1, "Is the mill open?", 7, "x"), ("b", 2, "> Is the mill open?\nYes.", 8, "y"), ("a", 3, "> Yes.\nThanks", 9, None), (None, 4, "> Thanks\nBye", None, "z"), ("c", None, "> Thanks", 1, "z")]
    messages = spark.createDataFrame(rows, "`message.id` string, sent long, text string, depth int, _id string")
    got = link_replies(messages, "message.id")
    assert got.columns == ["message.id", "sent", "text", "_id", "parent_id", "conversation_id", "depth"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1] or 9) == [
        ("a", 1, "Is the mill open?", "x", None, "a", 0), ("b", 2, "Yes.", "y", "a", "a", 1), ("a", 3, "Thanks", None, None, "a", 0),
        (None, 4, "Bye", "z", None, None, None), ("c", None, "", "z", None, "c", 0)]


def test_nested_quotes_tell_the_thread(spark):
    # made-up messages: two threads with the same short answer, and replies to a blank and to an unknown message
    rows = [("a", 1, "Is the mill open?"), ("b", 2, "Is the shop open?"), ("c", 3, "> Is the mill open?\nThanks"), ("d", 4, "> Is the shop open?\nThanks"),
            ("e", 5, "> > Is the mill open?\n> Thanks\nWelcome."), ("f", 6, "> > Is the shop open?\n> \nAnyone?"), ("g", 7, "> > Is the mill open?\n> never sent\nYes.")]
    assert _parents(spark, rows) == {"a": None, "b": None, "c": "a", "d": "b", "e": "c", "f": "b", "g": "a"}


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns and 0 < (after := docs.count()) <= before, name
        before = after
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_pipeline_stages_take_any_column_name(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(150)
    # made up for the test: names with a dot or used inside the stages, and one id for two texts
    docs = docs.withColumns({"label": F.lit("x"), "site.name": F.lit("y"), "n": F.lit(1)}).withColumn("doc_id", F.when(F.col("doc_id") % 50 != 0, F.col("doc_id")))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns and docs.count() > 0
