"""Tables kept in folders by blocks of neighbouring ids.

A job that handles a few ids of a large table reads only the blocks they lie in.
New ids are mostly neighbours, so a batch of them touches few blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_IDS, BLOCKS = 4096, 1024


def block_of(ids: Column) -> Column:
    """The block of an id, from 0 to ``BLOCKS`` - 1."""
    return F.pmod(F.floor(ids / BLOCK_IDS), F.lit(BLOCKS)).cast("int")


def touched_blocks(ids: Column) -> Column:
    """Aggregate: the blocks that ``ids`` lie in.  There are ``BLOCKS`` at most, whatever the number of rows."""
    return F.collect_set(block_of(ids))


def append_blocks(rows: DataFrame, path: str, key: str = "id") -> None:
    """Append rows to the table at ``path``, one file for each block if it is not large."""
    (rows.withColumn("id_block", block_of(F.col(key))).hint("rebalance", "id_block")
     .write.mode("append").partitionBy("id_block").parquet(path))


def read_blocks(spark: SparkSession, path: str, schema: T.StructType, blocks: list[int] | None = None) -> DataFrame:
    """The table at ``path``, or only those of its ``blocks``."""
    table = spark.read.schema(T.StructType([*schema.fields, T.StructField("id_block", T.IntegerType())])).parquet(path)
    # With all blocks touched, a filter would only cost time.
    if blocks is not None and len(blocks) < BLOCKS:
        table = table.where(F.col("id_block").isin(blocks))
    return table.select(*schema.names)
