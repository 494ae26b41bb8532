"""The trie of conversations against plain dictionaries of prefixes.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, a string"


def plain_trie(turns, ids):
    talks = defaultdict(list, {i: [] for i in ids if i is not None})
    for t in sorted(turns, key=lambda t: -1 if t[1] is None else t[1]):
        if t[0] is not None:
            talks[t[0]].append((t[2] or "", t[3] or ""))
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].encode().split()) if p else 0
    return sorted(
        (m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p],
         hashlib.sha256(",".join(str(c) for c in m if len(talks[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items())


def some_turns():
    rng = random.Random(8)
    says = [("user", "hello there"), ("user", "one  two\tthree"), ("bot", "yes"), (None, None), ("bot", "é ü"),
            ("", "")]
    turns = []
    for c in range(120):
        base = random.Random(c % 7)
        for t in range(rng.randint(1, 9)):
            role, text = base.choice(says) if rng.random() < 0.9 else rng.choice(says)
            turns.append((c * 3, t * 1_000 if t else None, role, text, 5, "x"))
    turns += [(c, t, "user", "again", 1, "y") for c, n in ((500, 60), (501, 45)) for t in range(n)]
    return turns + [(502, 1, "user", "w " * 30_000, 0, None), (502, 1, "user", "w " * 30_000, 0, None),
                    (None, 1, "user", "nobody's", 0, None)]


@pytest.mark.parametrize("block, shard_rows", [(4_096, 1 << 17), (7, 50), (1, 1_000)])
def test_trie_equals_plain_dictionaries(spark, block, shard_rows):
    turns, ids = some_turns(), [0, 3, 9_000, 9_000, None] + [500, 501, 502] + [3 * c for c in range(120)]
    rows = spark.createDataFrame(turns, SCHEMA).repartition(5)
    known = spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    got = prefix_trie.conversation_trie(rows, known, block, shard_rows).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == plain_trie(turns, ids)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.conversation_trie(none).count() == 0
    alone = spark.createDataFrame([(4,)], "conv_id bigint")
    assert [tuple(r)[:7] for r in prefix_trie.conversation_trie(none, alone).collect()] == [(4, 0, None, 1, 0, 1, 0)]


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(3)
    digests = np.unique(rng.integers(0, 1 << 63, (5_000, 2)).astype(np.uint64), axis=0)
    digests[:50, 0] = digests[0, 0]
    table = prefix_trie.SlotTable(digests)
    slots = table.slots(digests)
    assert sorted(slots.tolist()) == list(range(len(digests)))
    assert (table.digests[slots] == digests).all()
    assert (table.slots(digests + np.uint64(1)) == -1).all()
