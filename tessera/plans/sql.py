"""Run SQL with bound parameters over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_table


def run_sql(spark: SparkSession, sql: str, args: dict | list | None = None,
            tables: dict[str, DataFrame] | None = None, folder: str | None = None,
            names: list[str] | None = None) -> DataFrame:
    """Run ``sql`` with bound parameters (``:name`` markers for a dict, ``?`` for a list).

    Tables are visible under their names: the given DataFrames, and the
    ``names`` read from ``folder``.  Values are bound by Spark, never pasted
    into the text.
    """
    views = dict(tables or {})
    for n in names or []:
        views[n] = read_table(spark, folder, n)
    for n, df in views.items():
        df.createOrReplaceTempView(n)
    return spark.sql(sql, args=args)
