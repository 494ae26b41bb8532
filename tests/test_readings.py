"""Sequence transforms and distribution statistics on small built series."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import distribution as D
from tessera.operators import sequences as S
from tessera.plans.readings_job import summary_report
from tessera.sources.files import read_numbers

SCHEMA = "series_id long, pos long, value double"
NAN = float("nan")


def series(spark, *seqs, gaps=True):
    rows = []
    for sid, seq in enumerate(seqs, start=1):
        for i, v in enumerate(seq):
            rows.append((sid, i * (3 if gaps else 1) + 5, None if v is None else float(v)))
    return spark.createDataFrame(rows, SCHEMA)


def by_series(df, col="value"):
    out = {}
    for r in df.orderBy("series_id", "pos").collect():
        out.setdefault(r.series_id, []).append(r[col])
    return out


def test_negate_between(spark):
    df = series(spark, [3, 4, 7, 8, None, NAN])
    got = by_series(S.negate_between(df))[1]
    assert got[:5] == [3, -4, -7, 8, None] and math.isnan(got[5])


def test_replace_first_max_keeps_later_maxima_and_copies_count_once(spark):
    df = series(spark, [1, 9, 9], [NAN, None], [5, NAN, 2])
    df = df.unionByName(df.where("series_id = 1"))            # exact copies
    got = by_series(S.replace_first_max(df))
    assert got[1] == [1, 0, 9]
    assert got[2][1] is None and math.isnan(got[2][0])
    assert got[3][0] == 0 and math.isnan(got[3][1]) and got[3][2] == 2


def test_cartesian_pairs_order(spark):
    df = series(spark, [1, 2], [3, 4], gaps=False)
    got = [(r.x, r.y) for r in S.cartesian_pairs(df, 1, 2).collect()]
    assert got == [(1, 3), (2, 3), (1, 4), (2, 4)]


def test_rows_containing(spark):
    df = series(spark, [1, 3, 9], [1, 2, 3, 4, 4], [2, 2, NAN])
    pats = [[1, 2], [3, 4]]
    assert sorted(r.series_id for r in S.rows_containing(df, pats, "all").collect()) == [2]
    assert sorted(r.series_id for r in S.rows_containing(df, pats, "any").collect()) == [1, 2]


def test_non_constant_series(spark):
    df = series(spark, [2, 2, 3], [3, 3, 3], [NAN, 1], [None])
    got = {r.series_id: r.n_values for r in S.non_constant_series(df).collect()}
    assert got == {1: 3}


def test_distinct_series(spark):
    df = series(spark, [1, 2], [3, 4], [1, 2], [5, 6], [3, 4], [1, None], [1, None])
    got = [(list(r["values"]), r.series) for r in S.distinct_series(df).collect()]
    assert got == [([1, None], 2), ([1, 2], 2), ([3, 4], 2), ([5, 6], 1)]


def test_diagonal_product(spark):
    df = series(spark, [1, 0, 1, 2, 0, 2, 3, 0, 3, 4, 4, 4], [0, 5], [NAN, 1, 1, 1, 7])
    got = {r.series_id: r.product for r in S.diagonal_product(df).collect()}
    assert got == {1: 3.0, 2: 1.0, 3: 7.0}


def test_same_multiset_groups(spark):
    df = series(spark, [1, 2, 2, 4], [4, 2, 1, 2], [1, 1, 2, 4], [NAN], [None], [2, 4, 1, 2, NAN])
    got = {r.series_id: r.group_id for r in S.same_multiset_groups(df).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 1}


def test_max_after_zero(spark):
    df = series(spark, [6, 2, 0, 3, 0, 0, 5, 7, 0], [1, 2, 0], [0, NAN, 0, 0])
    got = {r.series_id: r.max_after for r in S.max_after_marker(df).collect()}
    assert got == {1: 5.0, 2: None, 3: 0.0}


def test_run_lengths(spark):
    df = series(spark, [2, 2, 2, 3, 3, 3, 5, 2], [None, None, NAN, NAN, 1])
    got = {}
    for r in S.run_lengths(df).orderBy("series_id", "run").collect():
        got.setdefault(r.series_id, []).append((r.value, r.length))
    assert got[1] == [(2, 3), (3, 3), (5, 1), (2, 1)]
    assert got[2][0] == (None, 2) and math.isnan(got[2][1][0]) and got[2][1][1] == 2
    assert got[2][2] == (1, 1)


def test_numbers_file_statistics_match_numpy(spark, tmp_path):
    """Numbers made up for the test, with uneven spacing, line breaks and empty fields between them."""
    values = np.round(np.random.default_rng(21).gamma(9, 9, 123), 1)
    text = tmp_path / "numbers.csv"
    fields = [f"{' ' * (i % 3)}{v}{' ' * (i % 2)}" for i, v in enumerate(values)]
    lines = [",".join(fields[:40]) + ",\n", ",".join(fields[40:90]) + ", ,\r", "," + ",".join(fields[90:]) + "\n"]
    text.write_text("\n".join(lines))
    got = summary_report(spark, str(text), baseline=70, threshold=50).collect()[0]
    grid = np.percentile(values, range(101))
    assert got.n == 123
    assert [got.mean, got.gap, got.median, got.pop_std] == pytest.approx(
        [values.mean(), values.mean() - 70, np.median(values), values.std()], rel=1e-12)
    assert got.pct_above == pytest.approx(100 * (values > 50).mean(), rel=1e-12)
    assert got.first_pct_above == int(np.argmax(grid > 50))


def test_one_line_of_numbers_is_read_by_several_tasks(spark, tmp_path):
    text = tmp_path / "line.csv"
    text.write_text(" ,".join(map(str, range(200_000))))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        numbers = read_numbers(spark, str(text))
        shares = [r["count"] for r in numbers.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(shares) > 4 and max(shares) < 100_000
    assert tuple(numbers.selectExpr("count(*)", "count(distinct value)", "sum(value)").first()) == (
        200_000, 200_000, sum(range(200_000)))


def test_distribution_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(80, 30, 999), 1)
    df = spark.createDataFrame([(float(v),) for v in vals], "value double")
    grid = {r.pct: r.value for r in D.percentile_grid(df).collect()}
    want = np.percentile(vals, range(101))
    assert all(grid[p] == pytest.approx(want[p], rel=1e-12) for p in range(101))
    ranks = [r.value for r in D.sorted_values(df).orderBy("rank").collect()]
    assert ranks == sorted(vals.tolist())
    first = D.first_percentile_above(df, threshold=60).collect()[0].first_pct
    assert first == min(p for p in range(101) if want[p] > 60)
    approx = {r.pct: r.value for r in D.percentile_grid_approx(df).collect()}
    srt = np.sort(vals)
    for p, v in approx.items():
        lo, hi = np.searchsorted(srt, v, "left"), np.searchsorted(srt, v, "right")
        assert lo - 0.01 * 999 <= p / 100 * 999 <= hi + 0.01 * 999


def test_empty_sample(spark):
    df = spark.createDataFrame([], "value double")
    assert D.percentile_grid(df).count() == 0
    row = D.summary(df).collect()[0]
    assert row.n == 0 and row.mean is None and row.median is None and row.first_pct_above is None


def test_chunked_previous_matches_across_chunk_edges(spark):
    rng = np.random.default_rng(11)
    rows = []
    for sid in range(1, 4):
        pos = np.sort(rng.choice(200, size=60, replace=False))
        vals = rng.choice([0.0, 0.0, 1.0, 2.0, None, NAN], size=60)
        rows += [(sid, int(p), None if v is None else float(v)) for p, v in zip(pos, vals)]
    df = spark.createDataFrame(rows, SCHEMA)
    small = sorted(map(tuple, S.run_lengths(df, chunk=7).collect()), key=lambda r: (r[0], r[1]))
    big = sorted(map(tuple, S.run_lengths(df, chunk=1 << 20).collect()), key=lambda r: (r[0], r[1]))
    assert [(a, b, c) for a, b, c, _ in small] == [(a, b, c) for a, b, c, _ in big] or \
        [str(r) for r in small] == [str(r) for r in big]
    assert [r[3] for r in small] == [r[3] for r in big]
    m_small = {r.series_id: r.max_after for r in S.max_after_marker(df, chunk=5).collect()}
    m_big = {r.series_id: r.max_after for r in S.max_after_marker(df).collect()}
    assert m_small == m_big


def test_percentiles_by_rank_match_numpy(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(size=501).tolist() + [1.5] * 300 + [None]
    df = spark.createDataFrame([(v,) for v in vals], "value double")
    fr = [0.0, 0.1, 0.5, 0.77, 1.0]
    got = {r.idx: r.value for r in D.exact_percentiles(df, "value", fr).collect()}
    want = np.percentile([v for v in vals if v is not None], [f * 100 for f in fr])
    assert [got[i] for i in range(len(fr))] == pytest.approx(list(want), rel=1e-12)
    assert D.exact_percentiles(df.where("value > 100"), "value", fr).count() == 0


def test_grouped_percentiles_match_numpy(spark):
    rng = np.random.default_rng(9)
    rows = [(1, float(v)) for v in rng.normal(size=3000)] + [(2, float(v)) for v in [5, 1, 3, 3]] + \
        [(3, 7.0), (4, None)]
    df = spark.createDataFrame(rows, "g long, value double")
    fr = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, r.idx): r.value for r in D.exact_percentiles(df, "value", fr, by=["g"]).collect()}
    for g in (1, 2, 3):
        vals = [v for k, v in rows if k == g]
        want = np.percentile(vals, [f * 100 for f in fr])
        assert [got[(g, i)] for i in range(len(fr))] == pytest.approx(list(want), rel=1e-12)
    assert not any(k[0] == 4 for k in got)
