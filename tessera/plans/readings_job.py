"""Whole readings job: summary statistics of a file of comma-separated numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import is_present
from tessera.operators import distribution as D
from tessera.sources.files import read_numbers


def summary_report(spark: SparkSession, path, baseline: float = 60,
                   threshold: float = 60) -> DataFrame:
    """Read numbers separated by commas and any spacing; one summary row.

    ``n, mean, gap, median, pct_above, first_pct_above, pop_std``; NaN
    entries are left out.
    """
    values = read_numbers(spark, path).where(is_present("value"))
    return D.summary(values, baseline=baseline, threshold=threshold)


def summary_of_table(readings: DataFrame, baseline: float = 60, threshold: float = 60) -> DataFrame:
    """The same summary over a readings table (distinct readings, missing values left out)."""
    return D.summary(D.reading_sample(readings).select(F.col("value")), baseline=baseline,
                     threshold=threshold)
