"""Vectorised handling of words in batches of texts, for functions that run in tasks.

A word is a run of bytes other than the six ASCII white-space characters. Words get
64-bit hashes that are the same in every process.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text is handled on its own.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if len(known) <= 4 * CHUNK_BYTES:
            _powers[int(base)] = known
    return known[:n]


def give_back_memory() -> None:
    """Returns freed memory to the system. Spark keeps Python workers for later tasks, and
    without this they would keep the most that any task needed."""
    pa.system_memory_pool().release_unused()
    pa.default_memory_pool().release_unused()


_kept: list[Callable] = []


def kept_by_worker(make: Callable) -> Callable:
    """``make``, whose results a Python worker keeps for later tasks until one calls
    ``make_room``."""
    kept = functools.lru_cache(maxsize=2)(make)
    _kept.append(kept)
    return kept


def make_room() -> None:
    """Drops what earlier tasks of another kind left in this Python worker."""
    held = [kept for kept in _kept if kept.cache_info().currsize]
    for kept in held:
        kept.cache_clear()
    if held:
        give_back_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    for start in range(0, len(column), 256):
        for text in column.slice(start, 256).cast(pa.binary()).to_pylist():
            yield text or b""


def chunks(texts: Iterable[bytes], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``limit`` bytes."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text) + 1
    if chunk:
        yield chunk


class Words:
    """The words of a list of texts: ``hashes`` in text order, and ``first``, where text
    i has the words ``first[i]`` to ``first[i + 1]``. ASCII capitals count as small
    letters. With ``letters_only``, every ASCII character but letters and digits
    separates words."""

    def __init__(self, texts: list[bytes], letters_only: bool = False):
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        lower = data | (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
        gap = (data == 32) | ((data >= 9) & (data <= 13))
        if letters_only:
            gap = ~((lower >= 128) | ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57)))
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.begin, self.end = edges[::2], edges[1::2]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * _powers_of(_MULTIPLIER, len(data)), out=self._sums[1:])
        self._back = _powers_of(_INVERSE, len(data))
        self.hashes = self._hash(self.begin, self.end)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.first = np.concatenate([[0], np.searchsorted(self.begin, text_ends, "right")])

    def _hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[begin]) * self._back[begin] + (end - begin).astype(np.uint64))

    def beginnings(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word, or of all of a shorter one."""
        return self._hash(self.begin, np.minimum(self.begin + length, self.end))


def shingles(words: Words, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the sorted distinct hashes of its runs of ``size`` words, and for each
    run the number of a word it begins with. A shorter text has one run, of all its words,
    and a text without words none."""
    hashes, n = words.hashes, len(words.hashes)
    runs = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        runs[: n - k] = runs[: n - k] * _MULTIPLIER + hashes[k:]
    runs = mix(runs)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            keys, at = np.unique(runs[a : b - size + 1], return_index=True)
            yield keys, at + a
        elif b > a:
            weights = _powers_of(_MULTIPLIER, b - a + 1)
            yield mix(np.sum(hashes[a:b] * weights[1:], keepdims=True) + np.uint64(b - a)), np.array([a])
        else:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)


def set_hash(keys: np.ndarray) -> int:
    """One signed 64-bit hash for a whole set of shingle hashes."""
    return int(np.bitwise_xor.reduce(mix(keys)).view(np.int64)) ^ len(keys)
