"""Distribution and sequence jobs over the ``readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.operators import distribution as D
from tessera.operators import sequences as S
from tessera.sources.tables import read_table


def _readings(spark, folder) -> DataFrame:
    return read_table(spark, folder, "readings")


def _sample(spark, folder) -> DataFrame:
    return D.reading_sample(_readings(spark, folder))


def readings_mean_gap(spark, folder, baseline: float = 60) -> DataFrame:
    """Mean of the sample and its distance above ``baseline``."""
    return D.mean_gap(_sample(spark, folder), baseline=baseline)


def readings_sorted_values(spark, folder) -> DataFrame:
    """Every sample value with its 1-based ascending rank."""
    return D.sorted_values(_sample(spark, folder))


def readings_median(spark, folder) -> DataFrame:
    """Exact median of the sample."""
    return D.median_value(_sample(spark, folder))


def readings_percentile_grid(spark, folder) -> DataFrame:
    """Exact percentiles 0..100 of the sample."""
    return D.percentile_grid(_sample(spark, folder))


def readings_first_percentile_above(spark, folder, threshold: float = 60) -> DataFrame:
    """Smallest whole percentile whose value exceeds ``threshold``."""
    return D.first_percentile_above(_sample(spark, folder), threshold=threshold)


def readings_percent_above(spark, folder, threshold: float = 60) -> DataFrame:
    """Percent of sample values above ``threshold``."""
    return D.percent_above(_sample(spark, folder), threshold=threshold)


def readings_population_std(spark, folder) -> DataFrame:
    """Population standard deviation of the sample."""
    return D.population_std(_sample(spark, folder))


def readings_percentile_grid_approx(spark, folder, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles 0..100 from a mergeable summary."""
    return D.percentile_grid_approx(_sample(spark, folder), accuracy=accuracy)


def readings_series_profile(spark, folder, threshold: float = 60) -> DataFrame:
    """Per-series count, mean, median, deviation and percent above ``threshold``."""
    return D.series_profile(_readings(spark, folder), threshold=threshold)


def readings_negate_between(spark, folder, lo: float = 3, hi: float = 8) -> DataFrame:
    """Every reading, negated when strictly between ``lo`` and ``hi``."""
    return S.negate_between(_readings(spark, folder), lo, hi)


def readings_replace_first_max(spark, folder, fill: float = 0) -> DataFrame:
    """Every reading, with each series' first maximum replaced by ``fill``."""
    return S.replace_first_max(_readings(spark, folder), fill)


def readings_cartesian_pairs(spark, folder, left_series: int = 1, right_series: int = 2) -> DataFrame:
    """All pairs of a left-series and a right-series reading."""
    return S.cartesian_pairs(_readings(spark, folder), left_series, right_series)


def readings_rows_containing(spark, folder, patterns=None, mode: str = "all") -> DataFrame:
    """Series whose value sets contain the patterns (``mode`` all or any)."""
    return S.rows_containing(_readings(spark, folder), patterns or [[1, 2], [2, 3]], mode)


def readings_non_constant_series(spark, folder) -> DataFrame:
    """Series with at least two distinct present values."""
    return S.non_constant_series(_readings(spark, folder))


def readings_distinct_series(spark, folder) -> DataFrame:
    """Distinct value sequences and how many series have each."""
    return S.distinct_series(_readings(spark, folder))


def readings_diagonal_product(spark, folder, width: int = 3) -> DataFrame:
    """Per series, the product of non-zero diagonal cells of its ``width``-column matrix."""
    return S.diagonal_product(_readings(spark, folder), width)


def readings_same_multiset_groups(spark, folder) -> DataFrame:
    """Per series, the smallest series id holding the same multiset."""
    return S.same_multiset_groups(_readings(spark, folder))


def readings_max_after_zero(spark, folder, marker: float = 0) -> DataFrame:
    """Per series, the largest value directly after a ``marker`` reading."""
    return S.max_after_marker(_readings(spark, folder), marker)


def readings_run_lengths(spark, folder) -> DataFrame:
    """Run-length encoding of every series."""
    return S.run_lengths(_readings(spark, folder))


def readings_hot_series_runs(spark, folder) -> DataFrame:
    """Run-length encoding of a table in which one series holds a third of all rows."""
    return S.run_lengths(read_table(spark, folder, "hot_readings"))
