"""Shared helpers for operators that read whole texts in Arrow batches.

Python tasks see texts in small slices, so that the working memory of a task
depends on the longest text and not on the size of an Arrow batch.
"""

from __future__ import annotations

import ctypes
from collections import defaultdict
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_CHARS = 1 << 21
#: Caches that workers keep from task to task, for tasks that read texts with ``keep``.
KEPT_CACHES: list = []


def free_caches() -> None:
    """Empty what other work has left in this worker, and give freed memory back to the system."""
    for cache in KEPT_CACHES:
        cache.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def slices(batches, text: str = "text", keep: bool = False):
    """Record batches cut so that each holds about two million bytes, or one text.

    Workers serve one job after another, so tasks that do not ``keep`` the workers' caches empty them first.
    """
    if not keep:
        free_caches()
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_CHARS, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class WordTable:
    """Numbers distinct words and keeps one described row (numbers) for each.

    ``describe`` turns a list of new words into an array with one row per
    word.  It runs once per distinct word, however often the word occurs.
    The table starts again when it holds more than ``limit`` words, which
    bounds its memory and changes no result.
    """

    def __init__(self, describe, limit: int = 300_000):
        self._describe, self._limit = describe, limit
        self._reset()

    def _reset(self) -> None:
        self._index = defaultdict(count().__next__)
        self._rows = None
        self._known = 0

    def lookup(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of all ``texts`` in one array, the texts' bounds in it, and the rows by number."""
        if self._known > self._limit:
            self._reset()
        bounds = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=bounds[1:])
        get = self._index.__getitem__
        ids = np.fromiter((i for t in texts for i in map(get, t)), np.int64, int(bounds[-1]))
        fresh = len(self._index) - self._known
        if fresh or self._rows is None:
            words = list(islice(reversed(self._index), fresh))[::-1]
            made = self._describe(words)
            if self._rows is None:
                self._rows = made
            else:
                if len(self._index) > len(self._rows):
                    grown = np.zeros((max(len(self._index), 2 * len(self._rows)), *made.shape[1:]), made.dtype)
                    grown[:self._known] = self._rows[:self._known]
                    self._rows = grown
                self._rows[self._known:len(self._index)] = made
            self._known = len(self._index)
        return ids, bounds, self._rows


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring ``bounds``."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that sums and ranges of them behave like random ones."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    import xxhash
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


_BITMAP_BITS = 1 << 25
_ROW_BITS = 8 * 4096


def membership_bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """A 4 MB bitmap of the 64-bit hashes in ``column``, whatever their number.

    Spark builds it in blocks of 4 KB, at most 1,024 of them.  A hash that is
    in the column is always found; others are found by chance, so what passes
    must still be joined exactly.
    """
    place = F.pmod(F.col(column), F.lit(_BITMAP_BITS))
    rows = (hashes.where(F.col(column).isNotNull())
            .groupBy(F.floor(place / _ROW_BITS).cast("int").alias("block"))
            .agg(F.bitmap_construct_agg(F.pmod(place, F.lit(_ROW_BITS))).alias("bits")).collect())
    bits = np.zeros(_BITMAP_BITS // 8, np.uint8)
    for r in rows:
        bits[r["block"] * 4096:(r["block"] + 1) * 4096] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return bits


def in_bitmap(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``hashes`` may be in the bitmap."""
    place = (hashes & np.uint64(_BITMAP_BITS - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
