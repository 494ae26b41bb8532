"""Numeric expressions: missing-value handling and percentile grids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole percentiles 0..100 as fractions, the grid every percentile report uses.
PERCENT_GRID = [p / 100.0 for p in range(101)]


def nan_to_null(c) -> Column:
    """Treat NaN as missing: NaN becomes null, other values pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def is_present(c) -> Column:
    """True for a value that is neither null nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def share(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
