"""Named Parquet tables kept one file (or folder) per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """Read several tables into a name -> DataFrame mapping."""
    return {n: read_table(spark, folder, n) for n in names}
