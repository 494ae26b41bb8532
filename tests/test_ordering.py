"""Global positions, cumulative weights and chunked previous rows under skew."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import ordering as O
from tessera.operators import sequences as S


def test_positions_are_consecutive_with_a_hot_value(spark):
    rng = np.random.default_rng(1)
    vals = [7.0] * 3000 + rng.normal(size=2000).tolist()       # one value holds 60% of rows
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(13)
    got = O.with_position(df, ["v"], "rank", num_partitions=9).collect()
    assert sorted(r.rank for r in got) == list(range(1, len(vals) + 1))
    by_rank = [r.v for r in sorted(got, key=lambda r: r.rank)]
    assert by_rank == sorted(vals)


def test_cumulative_weights(spark):
    rows = [(float(i), int(w)) for i, w in enumerate([5, 1, 0, 7, 2, 3, 1, 9])]
    df = spark.createDataFrame(rows, "v double, w long").repartition(5)
    got = {r.v: (r._start, r._end) for r in O.with_cumulative_weight(df, "v", "w", 3).collect()}
    running = 0
    for v, w in rows:
        assert got[v] == (running, running + w)
        running += w


def test_previous_row_when_one_key_dominates(spark):
    rows = [(1, p, float(p % 5)) for p in range(0, 30000, 3)] + [(2, p, 1.0) for p in range(50)]
    df = spark.createDataFrame(rows, "series_id long, pos long, value double")
    got = {(r.series_id, r.pos): (r._has_prev, r.prev_value)
           for r in O.with_previous(df, "series_id", "pos", ["value"], chunk=64).collect()}
    assert got[(1, 0)] == (False, None)
    assert got[(1, 3)] == (True, 0.0)
    assert got[(1, 192)] == (True, float(189 % 5))                 # across a chunk edge
    assert got[(2, 0)] == (False, None) and got[(2, 49)] == (True, 1.0)


def test_multiset_groups_exact_when_fingerprints_collide(spark, monkeypatch):
    def weak(hist):
        return (hist.groupBy("series_id")
                .agg(F.count(F.lit(1)).alias("k"), F.sum("c").alias("n"),
                     F.lit(0).cast("long").alias("h1"), F.lit(0).cast("long").alias("h2")))
    monkeypatch.setattr(S, "_fingerprints", weak)
    rows = []
    for sid, seq in {1: [1, 2], 2: [3, 4], 3: [2, 1], 4: [4, 3], 5: [5, 5]}.items():
        rows += [(sid, i, float(v)) for i, v in enumerate(seq)]
    df = spark.createDataFrame(rows, "series_id long, pos long, value double")
    got = {r.series_id: r.group_id for r in S.same_multiset_groups(df).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 2, 5: 5}


def test_distinct_series_exact_when_fingerprints_collide(spark, monkeypatch):
    def weak(ranked):
        return (ranked.groupBy("series_id")
                .agg(F.count(F.lit(1)).alias("n"), F.lit(0).cast("long").alias("h1"),
                     F.lit(0).cast("long").alias("h2")))
    monkeypatch.setattr(S, "_sequence_fingerprints", weak)
    rows = []
    seqs = {1: [1, 2], 2: [2, 1], 3: [1, 2], 4: [7], 5: [None, 1], 6: [None, 1]}
    for sid, seq in seqs.items():
        rows += [(sid, 10 * i, None if v is None else float(v)) for i, v in enumerate(seq)]
    df = spark.createDataFrame(rows, "series_id long, pos long, value double")
    got = [(list(r["values"]), r.series) for r in S.distinct_series(df).collect()]
    assert got == [([None, 1.0], 2), ([1.0, 2.0], 2), ([2.0, 1.0], 1), ([7.0], 1)]


def test_ranks_in_series_with_gaps(spark):
    rows = [(1, p, 0.0) for p in range(0, 100, 7)] + [(2, 5, 0.0)]
    df = spark.createDataFrame(rows, "series_id long, pos long, value double")
    got = {(r.series_id, r.pos): r._rank for r in S._ranks_in_series(df).collect()}
    assert [got[(1, p)] for p in range(0, 100, 7)] == list(range(len(range(0, 100, 7))))
    assert got[(2, 5)] == 0


def test_far_apart_positions_share_chunks(spark):
    """Positions 65,536 apart: chunks follow the rows, so a series is neither one task nor a chunk for each row."""
    values = [0.0, 0.0, 1.0, None, None] * 400
    rows = [(1, p << 16, v) for p, v in enumerate(values)] + [(2, -(7 << 40), 5.0), (2, 7 << 40, 5.0)]
    df = spark.createDataFrame(rows, "series_id long, pos long, value double").repartition(6)
    linked = O.with_previous(df, "series_id", "pos", ["value"], chunk=100)
    sizes = [r["count"] for r in linked.where("series_id = 1").groupBy("_c").count().collect()]
    assert len(sizes) == 20 and max(sizes) == 100
    runs = S.run_lengths(df, chunk=100).orderBy("series_id", "run").collect()
    want = [(1, i + 1, [0.0, 1.0, None][i % 3], [2, 1, 2][i % 3]) for i in range(1_200)] + [(2, 1, 5.0, 2)]
    assert [tuple(r) for r in runs] == want
    assert {r["series_id"]: r["max_after"] for r in S.max_after_marker(df, chunk=100).collect()} == {1: 1.0, 2: None}
