"""Words and word shingles of whole texts as 64-bit hashes.

Words are maximal runs of bytes other than ASCII white space; shingles take
them with A-Z in lower case. All texts of a slice are hashed at once over their bytes: the hash
of a word is a difference of two running sums, brought to a common power.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 19
_SEED = np.random.default_rng(20_240_607)
_EXACT = _SEED.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_EXACT[_SPACE] = 0
_BYTE = _EXACT.copy()
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_TURNS = _SEED.integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    global _POWERS
    if len(_POWERS[0]) < n:
        each = [np.full(n, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
        for e in each:
            e[0] = 1
        _POWERS = tuple(np.cumprod(e, dtype=np.uint64) for e in each)
    return _POWERS


_POWERS: tuple[np.ndarray, np.ndarray] = (np.empty(0, np.uint64), np.empty(0, np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data`` (bytes) and where it starts."""
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.r_[True, space, True].view("i1")))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    power, inverse = _powers(len(data))
    sums = np.r_[np.uint64(0), np.cumsum((_BYTE if fold_case else _EXACT)[data] * power[:len(data)], dtype=np.uint64)]
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)), starts


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` successive words."""
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * _TURNS[i % 64]
    return mixed(total + np.uint64(width))


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """As ``windows``, at a cost that does not grow with ``width``; meant to
    find candidates that are compared afterwards."""
    power, inverse = _powers(len(words))
    sums = np.r_[np.uint64(0), np.cumsum(words * power[:len(words)], dtype=np.uint64)]
    return (sums[width:] - sums[:-width]) * inverse[:len(words) - width + 1]


def text_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in turn, half a MB at a time or one longer text: their UTF-8
    bytes, each text closed by a space, and where each begins (and the end).
    Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    sizes = np.asarray(pc.binary_length(texts), np.int64)
    at = np.cumsum(sizes + 1) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        part = sizes[start:end]
        offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset + start:texts.offset + end + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0]:offsets[-1]]
        data = np.insert(raw, np.cumsum(part), 32) if len(raw) else np.full(len(part), 32, "u1")
        yield data, np.r_[0, np.cumsum(part + 1)]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.
    A shorter text is one shingle; null and blank texts have none."""
    for data, begins in text_slices(texts):
        words, places = word_hashes(data)
        bounds = np.searchsorted(places, begins)
        shingles = windows(words, width) if len(words) >= width else words[:0]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                own = np.sort(shingles[a:b - width + 1])
                yield own[np.r_[True, own[1:] != own[:-1]]]
            else:
                yield windows(words[a:b], b - a) if b > a else words[:0]
