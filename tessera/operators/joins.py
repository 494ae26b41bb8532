"""Joins that hold up when one key has a large share of the rows, and tasks of an even size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task takes from an exchange.
TASK_ROWS = 1 << 18


def task_count(df: DataFrame) -> int:
    """The number of tasks that gives each about ``TASK_ROWS`` rows of ``df``, or less.

    Adaptive execution merges partitions up to a size in compressed bytes.  Rows of ids and dates
    compress so well that a merged partition can take gigabytes of memory.  An exchange into a
    stated number of partitions is not merged.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / TASK_ROWS))


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner", parts: int = 16,
                tasks: int | None = None) -> DataFrame:
    """Join on ``key`` with each key of ``left`` dealt over ``parts`` tasks.

    ``right`` has few rows for a key and is repeated for each part; a key that
    holds a large share of ``left`` then never meets in one task.  The part of
    a row follows from its values, so a repeated task deals it out alike.
    ``tasks`` states the number of tasks (see ``task_count``).
    """
    salt = F.pmod(F.xxhash64(*[c for c, t in left.dtypes if not t.startswith("map")]), F.lit(parts)).cast("int")
    dealt = right.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    left = left.withColumn("_part", salt)
    if tasks:
        left, dealt = [df.repartition(tasks, key, "_part") for df in (left, dealt)]
    return left.join(dealt, [key, "_part"], how).drop("_part")
