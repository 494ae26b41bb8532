"""Ordered-sequence and matrix transforms over readings series.

A series is the readings of one ``series_id`` ordered by ``pos`` (gaps in
``pos`` do not matter); rows sharing ``(series_id, pos)`` are copies and
count once.  Unless an operator says otherwise, NaN counts as missing.

Operators that only need per-series summaries (maximum, value sets,
multisets, the first few positions) aggregate with partial aggregation, so
a very long series is reduced map-side.  Operators whose meaning is
"the previous reading" use a window per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import is_present, nan_to_null
from tessera.operators.distribution import distinct_readings
from tessera.operators.ordering import with_position, with_previous
from tessera.session import cut_lineage

def _by_pos():
    return Window.partitionBy("series_id").orderBy("pos")


def negate_between(readings: DataFrame, lo: float = 3, hi: float = 8) -> DataFrame:
    """Negate every reading with ``lo < value < hi``; others (and null, NaN) unchanged."""
    v = F.col("value")
    inside = is_present(v) & (v > F.lit(lo)) & (v < F.lit(hi))
    return distinct_readings(readings).select(
        "series_id", "pos", F.when(inside, -v).otherwise(v).alias("value"))


def replace_first_max(readings: DataFrame, fill: float = 0) -> DataFrame:
    """Replace only the first occurrence (lowest pos) of each series' maximum with ``fill``.

    The position is found by one partially aggregated ``max_by`` per series
    and joined back; later equal maxima stay.
    """
    d = distinct_readings(readings)
    vn = nan_to_null("value")
    target = (d.groupBy("series_id")
              .agg(F.max(vn).alias("_m"),
                   F.max_by("pos", F.struct(vn, -F.col("pos"))).alias("_p"))
              .where(F.col("_m").isNotNull())
              .select("series_id", "_p"))
    return (d.join(target, "series_id", "left")
            .select("series_id", "pos",
                    F.when(F.col("pos") == F.col("_p"), F.lit(float(fill)))
                     .otherwise(F.col("value")).alias("value")))


def cartesian_pairs(readings: DataFrame, left_series: int, right_series: int) -> DataFrame:
    """Every pair of a left-series reading and a right-series reading.

    ``left_pos, right_pos, x, y`` ordered by right_pos then left_pos (the
    left position varies fastest).  The output is the full product by
    definition; the planner broadcasts a side only when its size is known
    to be small and otherwise runs a partitioned product.
    """
    d = distinct_readings(readings)
    left = d.where(F.col("series_id") == left_series).select(
        F.col("pos").alias("left_pos"), F.col("value").alias("x"))
    right = d.where(F.col("series_id") == right_series).select(
        F.col("pos").alias("right_pos"), F.col("value").alias("y"))
    return (left.crossJoin(right)
            .select("left_pos", "right_pos", "x", "y")
            .orderBy("right_pos", "left_pos"))


def _patterns_table(spark, patterns: list[list[float]]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(i).alias("pattern"), F.lit(float(x)).alias("value"))
                     for i, p in enumerate(patterns) for x in p])
    return spark.range(1).select(F.inline(rows)).distinct()


def rows_containing(readings: DataFrame, patterns: list[list[float]], mode: str = "all") -> DataFrame:
    """Series whose distinct present values hold every number of every pattern
    (``mode='all'``) or at least one number of each pattern (``mode='any'``).

    Only readings equal to a pattern number are kept, de-duplicated per
    series, and counted against the small pattern table.
    """
    if not patterns or any(len(p) == 0 for p in patterns):
        raise ValueError("patterns must be a non-empty list of non-empty lists")
    if mode not in ("all", "any"):
        raise ValueError("mode must be 'all' or 'any'")
    numbers = sorted({float(x) for p in patterns for x in p})
    d = distinct_readings(readings)
    hits = (d.where(is_present("value") & F.col("value").isin(*numbers))
            .select("series_id", "value").distinct())
    pats = _patterns_table(readings.sparkSession, patterns)
    joined = hits.join(F.broadcast(pats), "value")
    if mode == "all":
        need = len(numbers)
        got = joined.groupBy("series_id").agg(F.count_distinct("value").alias("k"))
    else:
        need = len(patterns)
        got = joined.groupBy("series_id").agg(F.count_distinct("pattern").alias("k"))
    return got.where(F.col("k") == need).select("series_id")


def non_constant_series(readings: DataFrame) -> DataFrame:
    """Series with at least two distinct present values: ``series_id, n_values``.

    ``n_values`` counts the series' distinct readings.  min < max replaces a
    distinct count, so the aggregate is fully partial.
    """
    vn = nan_to_null("value")
    return (distinct_readings(readings).groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("n_values"), F.min(vn).alias("lo"), F.max(vn).alias("hi"))
            .where(F.col("lo") < F.col("hi"))
            .select("series_id", F.col("n_values").cast("bigint")))


def series_arrays(readings: DataFrame) -> DataFrame:
    """``series_id, values``: each series' values in pos order (nulls and NaN kept)."""
    return (distinct_readings(readings).groupBy("series_id")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("_s"))
            .select("series_id", F.col("_s.value").alias("values")))


def _ranks_in_series(d: DataFrame) -> DataFrame:
    """Add ``_rank``: the 0-based place of each reading in its series, by position.

    It is the place among all readings less that of the series' first one, so no window spans a series.
    """
    placed = with_position(d, ["series_id", "pos"], "_g", start=0)
    first = placed.groupBy("series_id").agg(F.min("_g").alias("_first"))
    return (placed.join(first, "series_id").withColumn("_rank", F.col("_g") - F.col("_first"))
            .drop("_g", "_first"))


def _sequence_fingerprints(ranked: DataFrame) -> DataFrame:
    """``series_id, n, h1, h2``: length and two order-sensitive hash sums per series."""
    v = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))   # -0.0 equals 0.0
    h1 = F.pmod(F.xxhash64("_rank", v), F.lit(2147483647))
    h2 = F.pmod(F.hash(v, "_rank"), F.lit(2147483647))
    return (ranked.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")))


def distinct_series(readings: DataFrame) -> DataFrame:
    """Distinct value sequences with how many series have each, in lexicographic order.

    Series are bucketed by an order-sensitive fingerprint of (rank, value)
    pairs, a partial aggregate, so no series is gathered to be compared.
    Each member of a bucket is checked reading by reading against the
    bucket's smallest series; only one value array per distinct sequence is
    built.  Buckets where the check finds a collision are regrouped by
    their full arrays, so the answer is exact.
    """
    d = distinct_readings(readings).select("series_id", "pos", "value")
    ranked = cut_lineage(_ranks_in_series(d))  # five branches read it
    fp = _sequence_fingerprints(ranked)
    keys = ["n", "h1", "h2"]
    buckets = fp.groupBy(*keys).agg(F.min("series_id").alias("rep"),
                                     F.count(F.lit(1)).alias("members"))
    assigned = fp.join(buckets, keys).select("series_id", "rep", "members", "n")
    shared = assigned.where(F.col("members") > 1)
    rep_rows = ranked.select(F.col("series_id").alias("rep"), "_rank", F.col("value").alias("_rv"))
    matched = (shared.select("series_id", "rep").join(ranked, "series_id")
               .join(rep_rows, ["rep", "_rank"])
               .where(F.col("value").eqNullSafe(F.col("_rv")))
               .groupBy("series_id").agg(F.count(F.lit(1)).alias("m")))
    bad = (shared.join(matched, "series_id", "left")
           .where(F.coalesce("m", F.lit(0)) != F.col("n")).select("rep").distinct())
    good = buckets.join(bad, "rep", "left_anti")
    arrays = (ranked.join(good.select(F.col("rep").alias("series_id")), "series_id", "left_semi")
              .groupBy("series_id")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("_s"))
              .select(F.col("series_id").alias("rep"), F.col("_s.value").alias("values")))
    exact_part = (series_arrays(ranked.join(assigned.join(bad, "rep", "left_semi")
                                            .select("series_id"), "series_id", "left_semi"))
                  .groupBy("values").agg(F.count(F.lit(1)).alias("series")))
    fast_part = good.join(arrays, "rep").select("values", F.col("members").alias("series"))
    return (fast_part.unionByName(exact_part)
            .select("values", F.col("series").cast("bigint"))
            .orderBy("values"))


def diagonal_product(readings: DataFrame, width: int = 3) -> DataFrame:
    """Product of the non-zero present diagonal cells when a series fills a
    ``width``-column matrix row by row; 1 when there are none.

    Only the first ``width * width`` positions can be on the diagonal, so
    the per-series top-k is limited before the shuffle.
    """
    d = distinct_readings(readings)
    top = (d.withColumn("_rn", F.row_number().over(_by_pos()))
           .where(F.col("_rn") <= width * width)
           .withColumn("_r", F.col("_rn") - 1))
    on_diag = (F.floor(F.col("_r") / width) == F.col("_r") % width)
    v = F.col("value")
    keep = on_diag & is_present(v) & (v != 0)
    return (top.groupBy("series_id")
            .agg(F.coalesce(F.product(F.when(keep, v)), F.lit(1.0)).alias("product"))
            .select("series_id", F.col("product").cast("double")))


def _fingerprints(hist: DataFrame) -> DataFrame:
    """Order-free multiset fingerprint per series from its (value, count) histogram."""
    h1 = F.pmod(F.xxhash64("value", "c"), F.lit(2147483647))
    h2 = F.pmod(F.hash("c", "value"), F.lit(2147483647))
    return (hist.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("k"), F.sum("c").alias("n"),
                 F.sum(h1).alias("h1"), F.sum(h2).alias("h2")))


def same_multiset_groups(readings: DataFrame) -> DataFrame:
    """``series_id, group_id``: the smallest series id holding the same multiset.

    Series are bucketed by a fingerprint of their value histogram (partial
    aggregates only, no series is gathered), then every series is checked
    value by value against its bucket's smallest member.  Buckets where the
    check finds a fingerprint collision are regrouped by their sorted value
    arrays, so the answer is exact.
    """
    d = distinct_readings(readings)
    ids = d.select("series_id").distinct()
    present = d.where(is_present("value")).select("series_id", "value")
    hist = present.groupBy("series_id", "value").agg(F.count(F.lit(1)).alias("c"))
    fp = (ids.join(_fingerprints(hist), "series_id", "left")
          .select("series_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ["k", "n", "h1", "h2"]]))
    keys = ["k", "n", "h1", "h2"]
    reps = fp.groupBy(*keys).agg(F.min("series_id").alias("rep"))
    assigned = fp.join(reps, keys)
    rep_hist = hist.select(F.col("series_id").alias("rep"), "value", "c")
    matched = (assigned.select("series_id", "rep").join(hist, "series_id")
               .join(rep_hist, ["rep", "value", "c"])
               .groupBy("series_id").agg(F.count(F.lit(1)).alias("m")))
    checked = (assigned.join(matched, "series_id", "left")
               .withColumn("ok", F.coalesce("m", F.lit(0)) == F.col("k")))
    bad_reps = checked.where(~F.col("ok")).select("rep").distinct()
    good = checked.join(bad_reps, "rep", "left_anti").select("series_id", F.col("rep").alias("group_id"))
    redo = checked.join(bad_reps, "rep", "left_semi").select("series_id")
    canon = (present.join(redo, "series_id", "left_semi").groupBy("series_id")
             .agg(F.sort_array(F.collect_list("value")).alias("ms")))
    canon = redo.join(canon, "series_id", "left").select(
        "series_id", F.coalesce("ms", F.array().cast("array<double>")).alias("ms"))
    exact = canon.withColumn("group_id", F.min("series_id").over(Window.partitionBy("ms")))
    return good.unionByName(exact.select("series_id", "group_id"))


def max_after_marker(readings: DataFrame, marker: float = 0, chunk: int = 1 << 16) -> DataFrame:
    """Per series, the largest present value directly after a ``marker`` reading.

    The previous reading comes from ``with_previous`` (windows over chunks
    of neighbouring rows), so a series holding most rows is still spread over many tasks.
    """
    d = distinct_readings(readings).select("series_id", "pos", nan_to_null("value").alias("v"))
    linked = with_previous(d, "series_id", "pos", ["v"], chunk=chunk)
    return (linked.groupBy("series_id")
            .agg(F.max(F.when(F.col("prev_v") == F.lit(float(marker)), F.col("v"))).alias("max_after"))
            .select("series_id", F.col("max_after").cast("double")))


def run_lengths(readings: DataFrame, chunk: int = 1 << 16) -> DataFrame:
    """Run-length encoding per series: ``series_id, run, value, length``.

    A run is a maximal stretch of consecutive equal readings; null equals
    null and NaN equals NaN here.  A run starts where the previous reading
    differs (or none exists).  Run numbers are the starts counted in
    earlier chunks of the series plus those before the row in its
    own chunk, so no window spans a whole series; runs are then counted by
    a partially aggregated group-by, which also copes with one huge run.
    """
    d = distinct_readings(readings).select("series_id", "pos", "value")
    linked = with_previous(d, "series_id", "pos", ["value"], chunk=chunk)
    start = (~F.col("_has_prev") | ~F.col("value").eqNullSafe(F.col("prev_value"))).cast("long")
    flagged = linked.withColumn("_s", start)
    per_chunk = (flagged.groupBy("series_id", "_c").agg(F.sum("_s").alias("_n"))
                 .withColumn("_before", F.coalesce(F.sum("_n").over(
                     Window.partitionBy("series_id").orderBy("_c")
                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .select("series_id", "_c", "_before"))
    local = F.sum("_s").over(Window.partitionBy("series_id", "_c").orderBy("pos")
                             .rowsBetween(Window.unboundedPreceding, 0))
    runs = (flagged.withColumn("_in", local).join(per_chunk, ["series_id", "_c"])
            .withColumn("run", F.col("_before") + F.col("_in")))
    return (runs.groupBy("series_id", "run")
            .agg(F.first("value").alias("value"), F.count(F.lit(1)).alias("length"))
            .select("series_id", F.col("run").cast("bigint"), "value",
                    F.col("length").cast("bigint")))


def multiset_equal(left: DataFrame, right: DataFrame, by: str = "series_id",
                   value: str = "value") -> DataFrame:
    """Per key, whether the two tables hold the same present values with the same counts.

    Rows are tagged +1 (left) and -1 (right), summed per key and value, and
    a key matches when every sum is 0; a key present on one side only does
    not match.  Everything is a partial aggregate.
    """
    lv = left.where(is_present(value)).select(by, F.col(value).alias("_v"), F.lit(1).alias("_w"))
    rv = right.where(is_present(value)).select(by, F.col(value).alias("_v"), F.lit(-1).alias("_w"))
    keys = (left.select(by, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
            .unionByName(right.select(by, F.lit(0).alias("_l"), F.lit(1).alias("_r")))
            .groupBy(by).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r")))
    sums = lv.unionByName(rv).groupBy(by, "_v").agg(F.sum("_w").alias("_s"))
    balanced = sums.groupBy(by).agg(F.bool_and(F.col("_s") == 0).alias("_ok"))
    return (keys.join(balanced, by, "left")
            .select(by, ((F.col("_l") == 1) & (F.col("_r") == 1)
                         & F.coalesce("_ok", F.lit(True))).alias("equal")))
