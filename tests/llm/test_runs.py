"""Periodic runs against a search of every period.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tessera.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch for every period, each with its smallest one."""
    runs = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(12, 2 * p):
                runs.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, b - a, p) for (a, b), p in runs.items())


def made_up(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 200))]
    if len(words) > 20:
        at, period = rng.randrange(len(words)), rng.randint(1, 60)
        for i in range(at, len(words)):
            words[i] = words[at + (i - at) % period]
        words[rng.randrange(len(words))] = 99
    return words


def test_runs_equal_a_full_search():
    rng = random.Random(6)
    for _ in range(600):
        words = made_up(rng)
        got = periodic_runs.find_runs(np.array(words, np.int64))
        assert [(a, b - a, p) for a, b, p in got] == plain_runs(words), words


def test_transforms_are_exact():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 998_244_353, (3, 256)).astype(np.uint64)
    assert (periodic_runs.transform_back(periodic_runs.transform(rows)) == rows).all()
    blocks, windows = rng.integers(0, 3, (40, 3)), rng.integers(0, 3, (40, 17))
    want = [(r, i) for r in range(40) for i in range(15) if (windows[r, i:i + 3] == blocks[r]).all()]
    assert list(zip(*map(np.ndarray.tolist, periodic_runs.occurrences(blocks, windows)))) == want


def test_every_text_keeps_its_own_runs(odd_docs, no_docs, spark):
    rng = random.Random(7)
    texts = [" ".join(map(str, made_up(rng))) for _ in range(60)] + ["x " * 60_000, "a b\tc\n" * 9, "one " * 11, "one " * 12]
    more = spark.createDataFrame([(1_000 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    want = []
    for doc_id, text in docs.collect():
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 50_000 else [(0, len(words), 1)]
        dropped = {i for a, n, p in runs for i in range(a + p, a + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        a, n, p = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        want.append((doc_id, len(runs), a, n, p, 1000 * n // p if runs else None,
                     hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    got = periodic_runs.describe_runs(docs).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert periodic_runs.describe_runs(no_docs).count() == 0
