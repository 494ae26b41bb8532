"""Distribution statistics over a numeric sample.

The readings sample is every distinct ``(series_id, pos)`` reading whose
value is neither null nor NaN.  Percentiles interpolate linearly between
closest ranks (position ``p * (n - 1)`` in the ascending sample).  Whole-
sample percentiles come from a distributed histogram with cumulative
counts (``exact_percentiles``), so no task ever holds all distinct values;
per-series medians use the same operator per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import PERCENT_GRID, is_present, share
from tessera.operators.ordering import with_cumulative_weight, with_position


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per ``(series_id, pos)``; rows sharing the pair are copies."""
    return readings.dropDuplicates(["series_id", "pos"])


def reading_sample(readings: DataFrame) -> DataFrame:
    """The sample: column ``value`` of distinct readings, nulls and NaN left out."""
    return distinct_readings(readings).where(is_present("value")).select("value")


def _grid_rows(df: DataFrame, col: str) -> DataFrame:
    """Exact percentiles 0..100 as ``pct, value`` rows (see ``exact_percentiles``)."""
    return exact_percentiles(df, col, PERCENT_GRID).select(
        F.col("idx").cast("int").alias("pct"), F.col("value").cast("double"))


def mean_gap(df: DataFrame, col: str = "value", baseline: float = 60.0) -> DataFrame:
    """Mean and mean minus ``baseline``."""
    m = F.avg(col)
    return df.agg(m.alias("mean"), (m - F.lit(float(baseline))).alias("gap"))


def sorted_values(df: DataFrame, col: str = "value") -> DataFrame:
    """Every value with its 1-based ascending position: ``rank, value``."""
    rest = [c for c, kind in df.dtypes if c != col and not kind.startswith("map")]
    spread = df.select(F.col(col).alias("value"), F.xxhash64(*rest).alias("_spread") if rest
                       else F.monotonically_increasing_id().alias("_spread"))
    # The second key lets a value that many rows hold span several partitions.
    return with_position(spread, ["value", "_spread"], "rank").select("rank", "value")


def median_value(df: DataFrame, col: str = "value") -> DataFrame:
    """Exact median (midpoint of the two middle values on an even count); null when empty."""
    return (exact_percentiles(df, col, [0.5])
            .agg(F.max("value").cast("double").alias("median")))


def percentile_grid(df: DataFrame, col: str = "value") -> DataFrame:
    """Exact percentiles 0..100: ``pct, value``; no rows on an empty sample."""
    return _grid_rows(df, col)


def first_percentile_above(df: DataFrame, col: str = "value", threshold: float = 60.0) -> DataFrame:
    """The smallest whole percentile whose value is strictly above ``threshold``."""
    return (_grid_rows(df, col)
            .agg(F.min(F.when(F.col("value") > F.lit(float(threshold)), F.col("pct")))
                 .cast("int").alias("first_pct")))


def percent_above(df: DataFrame, col: str = "value", threshold: float = 60.0) -> DataFrame:
    """100 times the share of values strictly above ``threshold``."""
    c = F.col(col)
    return df.agg((F.lit(100.0) * share(F.count_if(c > threshold), F.count(c))).alias("pct_above"))


def population_std(df: DataFrame, col: str = "value") -> DataFrame:
    """Population standard deviation (divides by n)."""
    return df.agg(F.stddev_pop(col).alias("pop_std"))


def percentile_grid_approx(df: DataFrame, col: str = "value", accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles 0..100 from a mergeable quantile summary.

    Each value is a member of the sample whose rank is within
    ``n / accuracy`` of the exact one.
    """
    grid = F.array(*[F.lit(p) for p in PERCENT_GRID])
    return (df.agg(F.percentile_approx(col, grid, accuracy).alias("v"))
            .select(F.posexplode("v").alias("pct", "value"))
            .select(F.col("pct").cast("int"), F.col("value").cast("double")))


def summary(df: DataFrame, col: str = "value", baseline: float = 60.0,
            threshold: float = 60.0) -> DataFrame:
    """All statistics in one row: n, mean, gap, median, pct_above,
    first_pct_above and pop_std."""
    c = F.col(col)
    stats = df.agg(F.count(c).alias("n"), F.avg(c).alias("mean"),
                   (F.lit(100.0) * share(F.count_if(c > threshold), F.count(c))).alias("pct_above"),
                   F.stddev_pop(c).alias("pop_std"))
    grid = _grid_rows(df, col).agg(F.struct(
        F.max(F.when(F.col("pct") == 50, F.col("value"))).alias("median"),
        F.min(F.when(F.col("value") > F.lit(float(threshold)), F.col("pct"))).cast("int")
        .alias("first_pct_above"))).scalar()
    return stats.select(
        F.col("n").cast("bigint"), "mean", (F.col("mean") - F.lit(float(baseline))).alias("gap"),
        grid["median"].cast("double").alias("median"), "pct_above",
        grid["first_pct_above"].alias("first_pct_above"), "pop_std")


def series_profile(readings: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Per series: n, mean, median, population deviation and percent above ``threshold``.

    Series whose readings are all missing still appear, with n = 0 and null
    statistics.  Medians come from ``exact_percentiles`` per series, so a
    series with most of the rows and many distinct values is still split
    across tasks.
    """
    d = distinct_readings(readings).select(
        "series_id", F.when(is_present("value"), F.col("value")).alias("v"))
    v = F.col("v")
    stats = (d.groupBy("series_id")
             .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("pop_std"),
                  (F.lit(100.0) * share(F.count_if(v > threshold), F.count(v))).alias("pct_above")))
    med = exact_percentiles(d, "v", [0.5], by=["series_id"]).select(
        "series_id", F.col("value").alias("median"))
    return (stats.join(med, "series_id", "left")
            .select("series_id", F.col("n").cast("bigint"), "mean",
                    F.col("median").cast("double"), "pop_std", "pct_above"))


def exact_percentiles(df: DataFrame, col: str, fractions: list[float],
                      by: list[str] | None = None) -> DataFrame:
    """Exact interpolated percentiles, overall or per group, without gathering a group.

    Values are counted per (group, distinct value), a partial aggregate.
    Cumulative counts come from a range-partitioned running sum over
    (group, value), so even a group holding most rows is spread over many
    tasks.  Each histogram row then checks which of the wanted ranks
    (``floor`` and ``ceil`` of ``p * (n - 1)`` within its group) fall inside
    its count interval, emitting only those; the two neighbours of each
    percentile are combined by linear interpolation.  Returns ``*by, idx,
    value`` (``idx`` indexes ``fractions``); groups without a non-null
    value give no rows.
    """
    by = list(by or [])
    hist = (df.where(F.col(col).isNotNull())
            .groupBy(*by, F.col(col).cast("double").alias("_v"))
            .agg(F.count(F.lit(1)).alias("_w")))
    cum = with_cumulative_weight(hist, by + ["_v"], "_w")
    if by:
        per_group = cum.groupBy(*by).agg(F.min("_start").alias("_base"), F.sum("_w").alias("_n"))
        rows = cum.join(per_group, by)
    else:
        # One group: ranks start at 0 and the count is a scalar subquery.
        rows = cum.withColumn("_base", F.lit(0)).withColumn(
            "_n", cum.agg(F.max("_end")).scalar())
    s, e = F.col("_start") - F.col("_base"), F.col("_end") - F.col("_base")
    wanted = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(float(f)).alias("f"))
                       for i, f in enumerate(fractions)])

    def hits(t):
        at = t["f"] * (F.col("_n") - 1)
        lo, hi = F.floor(at), F.ceil(at)
        return F.struct(t["idx"].alias("idx"), at.alias("at"),
                        ((lo >= s) & (lo < e)).alias("has_lo"), ((hi >= s) & (hi < e)).alias("has_hi"))

    marks = (rows.select(*by, "_v", F.explode(F.filter(F.transform(wanted, hits),
                                                       lambda h: h["has_lo"] | h["has_hi"])).alias("h"))
             .select(*by, "_v", "h.*"))
    return (marks.groupBy(*by, "idx", "at")
            .agg(F.max(F.when(F.col("has_lo"), F.col("_v"))).alias("lo"),
                 F.max(F.when(F.col("has_hi"), F.col("_v"))).alias("hi"))
            .select(*by, "idx", (F.col("lo") + (F.col("at") - F.floor("at")) * (F.col("hi") - F.col("lo")))
                    .alias("value")))
