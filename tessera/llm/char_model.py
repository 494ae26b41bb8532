"""Interpolated Kneser-Ney models of the characters in words, kept in sorted hash arrays.

Spark counts the character n-grams of all texts.  The model holds one sorted
array of n-gram hashes per order with the log-probabilities of every class
(language) beside it, so one binary search serves all classes.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import mix, slices
from tessera.session import cut_lineage

ORDER = 4
START, END = "\x02", "\x03"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNIFORM = 1 / 65_536  # what an unseen character gets
_FLUSH = 250_000


def _windows(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words with their marks, places where an n-gram ends, and the word of each place."""
    text = "".join([START * (order - 1) + w + END for w in words])
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(w) + order for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.flatnonzero(place >= order - 1)
    return points, ends, word[ends]


def _grams(words: Counter, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the counted words as fixed-width strings, and how often each occurs."""
    names = [w if isinstance(w, str) else w.decode() for w in words]
    points, ends, word = _windows(names, order)
    letters, code = np.unique(points, return_inverse=True)
    code = code.astype(np.uint64)
    key = np.zeros(len(ends), np.uint64)
    for back in range(order - 1, -1, -1):
        key = key * np.uint64(len(letters)) + code[ends - back]
    keys, inverse = np.unique(key, return_inverse=True)
    times = np.bincount(inverse, np.fromiter(words.values(), np.float64, len(words))[word])
    out = np.empty((len(keys), order), np.uint32)
    for at in range(order - 1, -1, -1):
        keys, digit = np.divmod(keys, np.uint64(len(letters)))
        out[:, at] = letters[digit.astype(np.int64)]
    return out.view(f"<U{order}").ravel(), times.astype(np.int64)


def count_ngrams(texts: DataFrame, words_of, order: int = ORDER) -> DataFrame:
    """``label``, ``gram`` and ``n`` over all rows of ``texts`` (``label``, ``text``).

    ``words_of`` cuts a text into words (strings or UTF-8).  Tasks count distinct words first and
    pass on one row per distinct n-gram, so a common word costs no more than a rare one.
    """
    def run(batches):
        seen: dict[str, Counter] = {}

        def rows():
            for label, words in seen.items():
                if words:
                    grams, times = _grams(words, order)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([label] * len(grams), pa.string()), pa.array(grams.tolist(), pa.string()),
                         pa.array(times)], ["label", "gram", "n"])
            seen.clear()

        for part in slices(batches):
            for label, text in zip(part.column("label").to_pylist(), part.column("text").to_pylist()):
                seen.setdefault(label, Counter()).update(words_of(text) if text else ())
            if sum(map(len, seen.values())) > _FLUSH:
                yield from rows()
        yield from rows()

    return (texts.select("label", "text").mapInArrow(run, "label string, gram string, n bigint")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")))


def _hash(grams: np.ndarray) -> np.ndarray:
    h = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T:
        h = h * _BASE + column.astype(np.uint64) + np.uint64(1)
    return mix(h)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class CharModel:
    """Log-probabilities of characters after up to ``order - 1`` others, for each label."""

    def __init__(self, grams: pd.DataFrame, discounts: dict[tuple[int, str], np.ndarray], order: int = ORDER):
        """``grams``: columns size, label, gram, n and total (of its context); ``discounts`` by size and label."""
        self.order, self.labels = order, sorted(grams["label"].unique())
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []
        self.backoff: list[tuple[np.ndarray, np.ndarray]] = []
        for size in range(1, order + 1):
            self._add_order(size, grams[grams["size"] == size], discounts)

    def _add_order(self, n: int, level: pd.DataFrame, discounts: dict[tuple[int, str], np.ndarray]) -> None:
        points = np.array(level["gram"].tolist(), f"<U{n}").view(np.uint32).reshape(-1, n)
        own = _hash(points)
        keys, at = np.unique(own, return_index=True)
        context = _hash(points[:, :-1]) if n > 1 else np.zeros(len(points), np.uint64)
        contexts = np.unique(context)
        discounted = np.zeros((len(keys), len(self.labels)))
        gamma = np.ones((len(contexts), len(self.labels)))
        for k, label in enumerate(self.labels):
            mine = (level["label"] == label).to_numpy()
            n_mine, ctx = level["n"].to_numpy()[mine].astype(float), np.searchsorted(contexts, context[mine])
            cut = discounts[n, label][np.minimum(n_mine, 3).astype(int)]
            share = (n_mine - cut) / level["total"].to_numpy()[mine]
            discounted[np.searchsorted(keys, own[mine]), k] = share
            # The lower order gets all that is left.
            gamma[:, k] = np.maximum(1 - np.bincount(ctx, share, len(contexts)), 1e-9)
        if n == 1:
            lower, weight = _UNIFORM, gamma[0]
        else:
            below, there = _find(self.grams[-1][0], _hash(points[at][:, 1:]))
            assert there.all()
            lower = np.exp(self.grams[-1][1][below])
            weight = gamma[np.searchsorted(contexts, context[at])]
        self.grams.append((keys, np.log(discounted + weight * lower).astype(np.float32)))
        self.backoff.append((contexts, np.log(gamma).astype(np.float32)))

    def describe(self, words: list[str]) -> np.ndarray:
        """For each word: its log-probability under each label, then its number of characters with the end mark."""
        out = np.zeros((len(words), len(self.labels) + 1), np.float64)
        if not words:
            return out
        points, ends, word = _windows(words, self.order)
        points = points.astype(np.uint64)
        keys, contexts = [], [np.zeros(len(ends), np.uint64)]
        for n in range(1, self.order + 1):
            h, c = np.full(len(ends), n, np.uint64), np.full(len(ends), n - 1, np.uint64)
            for back in range(n - 1, -1, -1):
                h = h * _BASE + points[ends - back] + np.uint64(1)
                if back:
                    c = c * _BASE + points[ends - back] + np.uint64(1)
            keys.append(mix(h))
            if n > 1:
                contexts.append(mix(c))
        log = self.backoff[0][1][0] + np.float32(np.log(_UNIFORM))
        log = np.repeat(log[None, :], len(ends), 0)
        for n in range(self.order):
            at, there = _find(self.grams[n][0], keys[n])
            if n:
                ctx, known = _find(self.backoff[n][0], contexts[n])
                log += np.where(known[:, None], self.backoff[n][1][ctx], 0)
            log[there] = self.grams[n][1][at[there]]
        for k in range(len(self.labels)):
            out[:, k] = np.bincount(word, log[:, k], len(words))
        out[:, -1] = np.bincount(word, minlength=len(words))
        return out


def _shorter(longer: DataFrame) -> DataFrame:
    """Counts of the n-grams without their first character.

    How many characters come before an n-gram counts, not how often it occurs; a word's start has none before it.
    """
    return (longer.groupBy("label", F.expr("substring(gram, 2)").alias("gram"))
            .agg(F.sum("n").alias("_sum"), F.count("*").alias("_size"))
            .select("label", "gram", F.when(F.col("gram").startswith(START), F.col("_sum"))
                    .otherwise(F.col("_size")).alias("n")))


def _discounts(c: np.ndarray, modified: bool) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more; ``c[k]`` n-grams have the count k."""
    if not c[1] or not c[2] or (modified and not (c[3] and c[4])):
        return np.array([0, 0.5, 0.5, 0.5])
    y = c[1] / (c[1] + 2 * c[2])
    if not modified:
        return np.array([0, y, y, y])
    d = np.array([0, 1 - 2 * y * c[2] / c[1], 2 - 3 * y * c[3] / c[2], 3 - 4 * y * c[4] / c[3]])
    return np.clip(d, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


def fit(texts: DataFrame, words_of, order: int = ORDER, modified: bool = False) -> CharModel | None:
    """A model of all rows of ``texts`` (``label``, ``text``); None if they hold no word.

    It lists every n-gram of every label, so its size follows the number of distinct ones in words: 290,000 in
    half a gigabyte of text in four languages, or 7 MB.
    """
    level, tallies, rows = cut_lineage(count_ngrams(texts, words_of, order)), [], []
    for size in range(order, 0, -1):
        context = F.expr(f"substring(gram, 1, {size - 1})").alias("context")
        totals = level.groupBy("label", context).agg(F.sum("n").alias("total"))
        rows.append(cut_lineage(level.select("label", "gram", "n", context).join(totals, ["label", "context"])
                                .select(F.lit(size).alias("size"), "label", "gram", "n", "total")))
        tallies.append(level.where("n < 5").groupBy(F.lit(size).alias("size"), "label", "n").agg(F.count("*").alias("c")))
        level = cut_lineage(_shorter(level)) if size > 1 else None
    grams = reduce(DataFrame.union, rows).toArrow().to_pandas()
    counts = {(size, label): np.zeros(5) for size in range(1, order + 1) for label in grams["label"].unique()}
    for r in reduce(DataFrame.union, tallies).collect():
        if (r["size"], r["label"]) in counts:
            counts[r["size"], r["label"]][r["n"]] = r["c"]
    return CharModel(grams, {k: _discounts(c, modified) for k, c in counts.items()}, order) if len(grams) else None
