"""Delimited text sources: headed CSV tables and comma-separated number files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_table(spark: SparkSession, path, schema: T.StructType | str | None = None) -> DataFrame:
    """A headed CSV file (or folder) as a table; types from ``schema`` or inferred.

    Surrounding spaces are trimmed and empty fields read as null.
    """
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", True)
              .option("ignoreTrailingWhiteSpace", True))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_numbers(spark: SparkSession, path, sep: str = ",") -> DataFrame:
    """Numbers separated by ``sep`` and any spacing or line breaks: one ``value`` row each.

    The file is split at ``sep`` and not at line breaks, so that several tasks
    read a file of one long line.  Blank fields are skipped; a field that is not a number fails the read.
    """
    fields = spark.read.text(path, lineSep=sep).select(F.explode(F.split("value", r"[\r\n]+")).alias("f"))
    text = F.trim(F.col("f"))
    return (fields.where(text != "")
            .select(text.cast("double").alias("value")))
