"""Byte-level BPE inside tasks, with a memory of words already encoded.

The split rules of byte-level BPE never join text across a space that is
followed by a visible character, so texts are cut there and every distinct
word is encoded once per batch at most. Corpora repeat their words, so most
come from the memory and only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

END_ID = 0
_CUT = re.compile(r" (?=\S)")
#: A space before white space (as Unicode has it) or the end: no place to cut.
_WIDE_SPACE = r" (?:[\s\x{b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"
_SLICE_BYTES = 4 << 20
#: New words that are encoded as one text.
_JOINED = 64


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file (a few MB at most) as a broadcast string, so that
    executors need no copy of it; ``path`` defaults to ``byte_bpe_50k.json``
    in the folder named by TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class WordEncoder:
    """Texts to ids. At most about ``remembered`` words are kept; a full
    memory starts anew, which only costs time."""

    def __init__(self, vocabulary: str, remembered: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special_ids = {t.content: np.uint32(i).tobytes() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        longest_first = "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
        self.special = re.compile(f"({longest_first or '(?!)'})")
        self.uneven = "|".join(filter(None, [_WIDE_SPACE, longest_first]))
        ids = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(ids.values()) + 1, np.int64)
        for token, i in ids.items():  # in byte-level BPE a character stands for a byte
            self.token_bytes[i] = len(token)
        self.remembered = remembered
        self.words: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of words that follow a space. New ones are encoded joined, as
        many short texts cost far more than one; the byte lengths of tokens
        tell where each word's ids end."""
        known = list(map(self.words.get, words))
        new = [w for w, ids in zip(words, known) if ids is None]
        if not new:
            return known
        ids = np.concatenate(self._encode([" " + " ".join(new[i:i + _JOINED]) for i in range(0, len(new), _JOINED)]))
        sizes = np.asarray(pc.binary_length(pa.array(new)), np.int64) + 1
        ends = (4 * np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes)) + 4).tolist()
        raw = ids.tobytes()
        learned = dict(zip(new, [raw[start:end] for start, end in zip([0, *ends], ends)]))
        if len(self.words) + len(learned) > self.remembered:
            self.words = {}
        self.words.update(learned)
        return [learned[w] if ids is None else ids for w, ids in zip(words, known)]

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without wide spaces, end to end, and each one's count."""
        pieces = pc.split_pattern(texts, " ")
        bounds = np.asarray(pieces.offsets)
        coded = pieces.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        order = np.asarray(coded.indices).copy()
        first = bounds[:-1] - bounds[0]
        openers = [ids.tobytes() for ids in self._encode([words[i] for i in order[first]])]  # no space before them
        order[first] = len(words) + np.arange(len(first))
        ids = [*self._ids_of(words), *openers]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        store = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype("i4")), pa.array(np.frombuffer(b"".join(ids), "<u4")))
        flat = np.asarray(store.take(pa.array(order)).flatten())
        return flat, np.add.reduceat(sizes[order], first)

    def _any(self, text: str) -> np.ndarray:
        """Ids of one text of any kind, by the same cuts. Special tokens are
        cut out first, as nothing is joined across them."""
        found = []
        for part in self.special.split(text):
            if part in self.special_ids:
                found.append(self.special_ids[part])
            else:
                opener, *rest = _CUT.split(part)
                found += [self._encode([opener])[0].tobytes(), *self._ids_of(rest)]
        return np.frombuffer(b"".join(found), "<u4")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, without an end id; null counts as
        empty. Memory is bounded by slices of a few MB, or one longer text."""
        texts = pc.fill_null(texts, "")
        at = np.cumsum(np.asarray(pc.binary_length(texts), np.int64)) // _SLICE_BYTES
        for start, end in zip(starts := np.flatnonzero(np.diff(at, prepend=-1)), [*starts[1:], len(texts)]):
            part = texts.slice(start, end - start)
            odd = np.asarray(pc.match_substring_regex(part, self.uneven))
            plain = part.filter(pa.array(~odd))
            ids, sizes = self._plain(plain) if len(plain) else (None, [])
            each = iter(np.split(ids, np.cumsum(sizes)[:-1])) if len(plain) else iter(())
            for i, wide in enumerate(odd):
                yield self._any(part[i].as_py()) if wide else next(each)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python worker, shared by its tasks."""
    return WordEncoder(vocabulary)
