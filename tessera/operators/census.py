"""Census profiling: counts, shares, group statistics and age bands.

Each census row is one person; repeated rows count as separate people.
Text compares exactly ('?' is an ordinary value).  Means and extremes skip
nulls, and group-by reports leave out rows whose grouping key is null.
Scalar answers are one-row DataFrames, never collected values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import share

CENSUS_COLUMNS = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
    "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
    "hours_per_week", "native_country", "salary",
]
# The salary label that marks a high earner.
HIGH_EARNER = ">50K"
# Degrees counted as higher education.
HIGHER_DEGREES = ["Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate"]
# Age bands, right-closed: (label, lowest age, highest age).  16..35 is young,
# 36..70 adult, 71..100 retiree; other ages have no band.
AGE_GROUPS = [("young", 16, 35), ("adult", 36, 70), ("retiree", 71, 100)]


def is_high_earner(salary: str = "salary") -> Column:
    return F.col(salary) == F.lit(HIGH_EARNER)


def preview(df: DataFrame, n: int = 5, cols: list[str] | None = None,
            order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows ordered by ``fnlwgt`` then every other column.

    Each sort key ascends with nulls first; text sorts by code point.  A
    distributed top-n (no full sort).
    """
    order = order or (["fnlwgt"] + [c for c in df.columns if c != "fnlwgt"])
    out = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    return out.select(*(cols or df.columns))


def value_counts(df: DataFrame, col: str, name: str = "people") -> DataFrame:
    """Rows per non-null value of ``col``, most frequent first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).cast("bigint").alias(name))
            .orderBy(F.col(name).desc()))


def filtered_mean(df: DataFrame, col: str, where: Column, name: str) -> DataFrame:
    """Mean of non-null ``col`` over rows matching ``where`` (null when none)."""
    return df.where(where).agg(F.avg(F.col(col).cast("double")).alias(name))


def share_of_rows(df: DataFrame, where: Column, name: str = "share") -> DataFrame:
    """Rows matching ``where`` divided by all rows (null for an empty table)."""
    return df.agg(share(F.count_if(F.coalesce(where, F.lit(False))),
                        F.count(F.lit(1))).alias(name))


def mean_std_by_group(df: DataFrame, by: str, col: str, mean_name: str, std_name: str) -> DataFrame:
    """Mean and sample deviation of ``col`` per non-null ``by`` value."""
    c = F.col(col).cast("double")
    return (df.where(F.col(by).isNotNull()).groupBy(by)
            .agg(F.avg(c).alias(mean_name), F.stddev_samp(c).alias(std_name)))


def all_in_set(df: DataFrame, col: str, values: list[str], where: Column,
               name: str = "all_higher") -> DataFrame:
    """Whether every row matching ``where`` has ``col`` in ``values``.

    A null counts as not in the set; true when no row matches.
    """
    ok = F.coalesce(F.col(col).isin(*values), F.lit(False))
    return df.where(where).agg(F.coalesce(F.bool_and(ok), F.lit(True)).alias(name))


def describe_by_group(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """n, mean, sample std, min, exact quartiles and max of ``col`` per group.

    Quartiles interpolate between closest ranks.  ``percentile`` keeps a
    value -> count map per group, which stays small for a column like age.
    """
    c = F.col(col)
    keep = F.lit(True)
    for b in by:
        keep = keep & F.col(b).isNotNull()
    q = F.percentile(c.cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (df.where(keep).groupBy(*by)
            .agg(F.count(c).alias("n"), F.avg(c.cast("double")).alias("mean"),
                 F.stddev_samp(c.cast("double")).alias("std"),
                 F.min(c).alias("min"), q.alias("q"), F.max(c).alias("max"))
            .select(*by, F.col("n").cast("bigint"), "mean", "std", "min",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"), "max"))


def group_statistic(df: DataFrame, keys: dict[str, str], col: str, stat: str = "max",
                    name: str = "max_age") -> DataFrame:
    """One aggregate of ``col`` over rows whose columns equal ``keys``."""
    cond = F.lit(True)
    for k, v in keys.items():
        cond = cond & (F.col(k) == F.lit(v))
    fn = {"max": F.max, "min": F.min, "avg": F.avg, "sum": F.sum, "count": F.count}[stat]
    return df.where(cond).agg(fn(col).alias(name))


def rate_by_prefix(df: DataFrame, col: str = "marital_status", prefix: str = "Married",
                   sex: str = "Male") -> DataFrame:
    """Among ``sex``, the high-earner share of those whose ``col`` starts with ``prefix`` vs the rest.

    ``married, people, rate``; rows with a null ``col`` are left out.
    """
    return (df.where((F.col("sex") == F.lit(sex)) & F.col(col).isNotNull())
            .groupBy(F.col(col).startswith(prefix).alias("married"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("people"),
                 share(F.count_if(is_high_earner()), F.count(F.lit(1))).alias("rate")))


def profile_at_max(df: DataFrame, col: str = "hours_per_week") -> DataFrame:
    """The largest ``col``, how many rows hold it and the percent of them earning high.

    Groups by the value first (a handful of rows), then takes the top one
    inside a global aggregate, so an all-null column still yields one row.
    """
    per_value = (df.where(F.col(col).isNotNull()).groupBy(col)
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(is_high_earner()).alias("high")))
    return per_value.agg(
        F.max(col).alias("max_hours"),
        F.max_by("n", col).cast("bigint").alias("workers"),
        (F.lit(100.0) * share(F.max_by("high", col), F.max_by("n", col))).alias("high_earner_pct"))


def mean_by_groups(df: DataFrame, by: list[str], col: str, name: str) -> DataFrame:
    """Mean of ``col`` per observed combination of non-null ``by`` values."""
    keep = F.lit(True)
    for b in by:
        keep = keep & F.col(b).isNotNull()
    return df.where(keep).groupBy(*by).agg(F.avg(F.col(col).cast("double")).alias(name))


def age_group(col: str = "age") -> Column:
    """The right-closed age band of ``col`` (null outside every band)."""
    c = F.col(col)
    expr = None
    for label, lo, hi in AGE_GROUPS:
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def with_age_group(df: DataFrame) -> DataFrame:
    """All columns plus ``age_group``."""
    return df.withColumn("age_group", age_group())


def _group_labels(df: DataFrame) -> DataFrame:
    """The band labels with their order, as a three-row DataFrame derived from ``df``'s session."""
    labels = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(g[0]).alias("age_group"))
                       for i, g in enumerate(AGE_GROUPS)])
    return df.sparkSession.range(1).select(F.inline(labels))


def count_by_age_group(df: DataFrame) -> DataFrame:
    """High earners per age band, always three rows, 0 for an empty band."""
    counts = (with_age_group(df).where(F.col("age_group").isNotNull())
              .groupBy("age_group").agg(F.count_if(is_high_earner()).alias("n")))
    return (_group_labels(df).join(counts, "age_group", "left")
            .orderBy("ordinal")
            .select("age_group", F.coalesce("n", F.lit(0)).cast("bigint").alias("high_earners")))


def top_age_group_by_rate(df: DataFrame) -> DataFrame:
    """The band with the highest high-earner share among its members.

    Ties go to the earlier band (young, adult, retiree); no row when every
    band is empty.
    """
    rates = (with_age_group(df).where(F.col("age_group").isNotNull())
             .groupBy("age_group")
             .agg(share(F.count_if(is_high_earner()), F.count(F.lit(1))).alias("rate")))
    return (rates.join(_group_labels(df), "age_group")
            .orderBy(F.col("rate").desc_nulls_last(), F.col("ordinal").asc())
            .limit(1).select("age_group", "rate"))


def group_sizes(df: DataFrame, by: str = "occupation") -> DataFrame:
    """Rows per non-null ``by`` value, ordered by the value (code point order)."""
    return (df.where(F.col(by).isNotNull()).groupBy(by)
            .agg(F.count(F.lit(1)).cast("bigint").alias("people"))
            .orderBy(by))


def filter_groups(df: DataFrame, by: str = "occupation", max_mean_age: float = 40,
                  min_hours_above: float = 5) -> DataFrame:
    """All rows of groups whose mean age is at most ``max_mean_age`` and whose
    minimum hours exceed ``min_hours_above``.

    The group test is an aggregate; rows are kept with a semi join back, so
    no group is ever gathered in one place.
    """
    passing = (df.where(F.col(by).isNotNull()).groupBy(by)
               .agg((F.coalesce(F.avg("age") <= max_mean_age, F.lit(False))
                     & F.coalesce(F.min("hours_per_week") > min_hours_above, F.lit(False)))
                    .alias("ok"))
               .where("ok").select(by))
    return df.join(passing, by, "left_semi").select(*df.columns)


def approx_quartiles_by_group(df: DataFrame, by: list[str], col: str = "age",
                              accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles of ``col`` per group.

    ``percentile_approx`` keeps a mergeable summary per group (rank error
    at most n / accuracy), so very large groups aggregate map-side.
    """
    keep = F.col(col).isNotNull()
    for b in by:
        keep = keep & F.col(b).isNotNull()
    q = F.percentile_approx(col, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (df.where(keep).groupBy(*by)
            .agg(F.count(col).alias("n"), q.alias("q"))
            .select(*by, F.col("n").cast("bigint"),
                    F.col("q")[0].cast("int").alias("p25"),
                    F.col("q")[1].cast("int").alias("p50"),
                    F.col("q")[2].cast("int").alias("p75")))
