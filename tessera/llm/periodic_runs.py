"""Stretches of text that repeat themselves: all runs of words with a period.

A run is a stretch of words in which words ``period`` apart are the same, at
least two periods and twelve words long, and as long as it can be.  Periods
are searched from one power of two to the next.  At each scale the words are
cut into blocks so short that every run holds a whole block before its last period.  A
number-theoretic transform convolves each block with the words that follow it;
where the squared differences add up to zero, the block occurs again.  Each
such distance is extended both ways, word by word, into a run.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import WordTable, mix, slices

LEAST_WORDS = 12
_PRIME, _ROOT = np.uint64(998_244_353), 3  # 119 * 2^23 + 1, with the primitive root 3
_BATCH = 1 << 19  # numbers in one batch of transforms
_GRAM = 3


def _powers(length: int, inverse: bool = False) -> np.ndarray:
    """First half of the powers of a ``length``-th root of unity."""
    prime = int(_PRIME)
    root = pow(_ROOT, (prime - 1) // length, prime)
    root = np.uint64(pow(root, -1, prime) if inverse else root)
    out, step = np.ones(1, np.uint64), root
    while len(out) < length // 2:
        out = np.concatenate([out, out * step % _PRIME])
        step = step * step % _PRIME
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order.  Row lengths are powers of two."""
    out, length = rows.astype(np.uint64), rows.shape[1]
    while length > 1:
        parts = out.reshape(len(rows), -1, 2, length // 2)
        low, high = parts[:, :, 0].copy(), parts[:, :, 1]
        parts[:, :, 0] = (low + high) % _PRIME
        parts[:, :, 1] = (low + _PRIME - high) * _powers(length) % _PRIME
        length //= 2
    return out


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Inverse of ``transform``."""
    out, length = rows.copy(), 2
    while length <= rows.shape[1]:
        parts = out.reshape(len(rows), -1, 2, length // 2)
        low, high = parts[:, :, 0].copy(), parts[:, :, 1] * _powers(length, inverse=True) % _PRIME
        parts[:, :, 0] = (low + high) % _PRIME
        parts[:, :, 1] = (low + _PRIME - high) % _PRIME
        length *= 2
    return out * np.uint64(pow(rows.shape[1], -1, int(_PRIME))) % _PRIME


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of each occurrence of a row of ``blocks`` in the same row of ``windows``.

    The sum of squared differences is taken modulo a prime, so a few places
    may be found where the block does not occur; none is missed.
    """
    size, span = blocks.shape[1], windows.shape[1]
    length = 1 << max(1, (span - 1).bit_length())
    a, b = np.zeros((2, len(blocks), length), np.uint64)
    a[:, :size], b[:, :span] = blocks[:, ::-1], windows
    products = transform_back(transform(a) * transform(b) % _PRIME)[:, size - 1:span]
    squares = np.zeros((len(blocks), span + 1), np.uint64)
    np.cumsum(b[:, :span] * b[:, :span] % _PRIME, axis=1, out=squares[:, 1:])
    own = (a * a % _PRIME).sum(1, keepdims=True)
    total = own + squares[:, size:] - squares[:, :span - size + 1]
    return np.nonzero(total % _PRIME == products * np.uint64(2) % _PRIME)


def _next_distance(words: np.ndarray) -> np.ndarray:
    """Distance from each place to the next one with the same three words (or the same hash of them)."""
    n = len(words) - _GRAM + 1
    hashed = np.zeros(n, np.uint64)
    for k in range(_GRAM):
        hashed = mix(hashed + words[k:n + k].astype(np.uint64))
    bits = np.uint64(max(1, n.bit_length()))
    packed = np.sort((hashed >> bits << bits) | np.arange(n, dtype=np.uint64))
    place = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    same = packed[1:] >> bits == packed[:-1] >> bits
    out = np.full(n, np.iinfo(np.int64).max)
    out[place[:-1][same]] = np.diff(place)[same]
    return out


def _reach(words: np.ndarray, start: int, period: int, step: int) -> int:
    """How many places from ``start`` on (``step`` 1) or back (-1) equal the ones ``period`` later."""
    done, size = 0, 32
    while True:
        if step > 0:
            a = words[start + done:start + done + size]
            b = words[start + done + period:start + done + period + size]
            a = a[:len(b)]
        else:
            low = max(0, start - done - size + 1)
            a = words[low:start - done + 1][::-1]
            b = words[low + period:start - done + 1 + period][::-1]
        differ = a != b
        if differ.any():
            return done + int(differ.argmax())
        done += len(a)
        if len(a) < size:
            return done
        size *= 2


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of every run in an array of word numbers (below 2^30), by start, then period.

    ``longest`` is the length of the longest text in it, when several are put
    together with a number of its own after each.
    """
    longest, runs = longest or len(words), {}
    if longest < LEAST_WORDS:
        return []
    distance = _next_distance(words)
    # For each place, the end and period of the run that reaches furthest from it.
    ends, periods = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    low = 1
    while 2 * low <= longest:
        size = (min(max(LEAST_WORDS - p, p) for p in range(low, min(2 * low, 2 * LEAST_WORDS + low))) + 1) // 2
        count = len(distance) // size
        # A block that occurs again does so with every three words in it, at less than two ``low``.
        near = distance[:count * size].reshape(count, size)[:, :size - _GRAM + 1].max(1) < 2 * low
        starts = np.flatnonzero(near) * size
        span = low - 1 + size
        batch = max(1, _BATCH // (2 * span))
        for at in range(0, len(starts), batch):
            some = starts[at:at + batch]
            reach = some[:, None] + low + np.arange(span)
            windows = np.where(reach < len(words), words[np.minimum(reach, len(words) - 1)], 1 << 29)
            row, place = occurrences(words[some[:, None] + np.arange(size)], windows)
            start, period = some[row], place + low
            known = (ends[start] >= start + period + size) & (period % periods[start] == 0)
            order = np.lexsort((start[~known], period[~known]))
            done = (0, 0)
            for s, p in zip(start[~known][order].tolist(), period[~known][order].tolist()):
                if p == done[0] and s < done[1]:
                    continue
                after = _reach(words, s, p, 1)
                if after < size:
                    continue
                begin, end = s - (_reach(words, s - 1, p, -1) if s else 0), s + after + p
                done = (p, s + after)
                if end - begin >= max(LEAST_WORDS, 2 * p) and (begin, end) not in runs:
                    runs[begin, end] = p
                    further = ends[begin:end] < end
                    ends[begin:end][further] = end
                    periods[begin:end][further] = p
        low *= 2
    return sorted((a, b, p) for (a, b), p in runs.items())


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every text of ``docs``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and smallest
    ``period``, in words, by start, then period.  ``collapsed`` holds the
    words that are in the first period of every run around them, joined by
    spaces.  Words are separated by ASCII white space.  A null or empty text
    has no runs and an empty ``collapsed``.  Every row keeps its own result; other columns are left out.
    """
    def run(batches):
        table = WordTable(lambda fresh: np.zeros(len(fresh), np.uint8))
        for part in slices(batches):
            texts = [(t or "").encode().split() for t in part.column("text").to_pylist()]
            ids, bounds, _ = table.lookup(texts)
            # One more number after each text, which occurs nowhere else, ends every run there.
            joined = np.empty(len(ids) + len(texts), np.int64)
            shift = np.repeat(np.arange(len(texts)), np.diff(bounds))
            joined[np.arange(len(ids)) + shift] = ids
            edges = bounds[1:] + np.arange(len(texts))
            joined[edges] = (1 << 29) - 1 - np.arange(len(texts))
            found = find_runs(joined, int(np.diff(bounds).max()))
            change = np.zeros(len(joined) + 1, np.int64)
            for start, end, period in found:
                change[start + period] += 1
                change[end] -= 1
            kept = np.cumsum(change) == 0
            table_of = np.array(found, np.int64).reshape(-1, 3)
            owner = np.searchsorted(edges, table_of[:, 0], "right")
            firsts = bounds[:-1] + np.arange(len(texts))
            runs = pa.ListArray.from_arrays(
                np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32),
                pa.StructArray.from_arrays([table_of[:, 0] - firsts[owner], table_of[:, 1] - table_of[:, 0],
                                            table_of[:, 2]], fields=list(_RUNS.value_type)))
            touched = set(owner.tolist())
            collapsed = [b" ".join(compress(t, kept[firsts[k]:edges[k]]) if k in touched else t).decode()
                         for k, t in enumerate(texts)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, pa.array(collapsed, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def describe_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of all runs and of the collapsed text, for every row."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (collapse_runs(docs).withColumn("_best", longest)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_best.start")).alias("start"),
                    "_best.length", (-F.col("_best.period")).alias("period"),
                    F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
