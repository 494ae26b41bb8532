"""Global order positions without funnelling rows through one task.

``Window.orderBy`` with no partition moves every row to a single task.
Instead the rows are range-partitioned on the sort keys, sorted within each
partition, and numbered locally.  Rows with equal keys share a partition, so
callers add a further key where one value may hold many rows.
Each partition's offset comes from a table with one row
per partition, whose size is bounded by the partition count and is therefore
safe to broadcast.  The numbered rows are checkpointed once, so partition
sizes and row numbers come from the same (sampled) partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_position(df: DataFrame, order_cols: list, name: str = "rank",
                  num_partitions: int | None = None, start: int = 1) -> DataFrame:
    """Add ``name``: the row's place (from ``start``) in the global order by ``order_cols``.

    Equal keys take consecutive positions in an unspecified order.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_loc", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_loc") + F.lit(start)).cast("bigint"))
            .drop("_mid", "_pid", "_loc", "_off"))



def with_previous(df: DataFrame, key: str, order: str, cols: list[str],
                  prefix: str = "prev_", chunk: int = 1 << 16) -> DataFrame:
    """Add the ``cols`` of each row's previous row (next lower ``order``) within ``key``.

    ``_has_prev`` is false on the first row of a key, and ``_c`` is the row's
    chunk.  Rows are cut into chunks of ``chunk`` neighbouring rows in the order of
    all keys, whatever the gaps in ``order``.  So each window holds one chunk of one
    key, never a whole key, and there are few chunks.  The first row of a chunk
    takes its previous row from a per-chunk summary (the last row of the
    nearest earlier chunk of its key), which has one row per chunk and key in it.
    """
    base = (with_position(df, [key, order], "_g", start=0)
            .withColumn("_c", F.floor(F.col("_g") / F.lit(chunk)).cast("long")))
    w = Window.partitionBy(key, "_c").orderBy("_g")
    local = base.select("*", F.lag("_g").over(w).isNotNull().alias("_lp"),
                        *[F.lag(F.col(x)).over(w).alias("_l_" + x) for x in cols])
    last = (base.groupBy(key, "_c")
            .agg(F.max_by(F.struct(*[F.col(x).alias(x) for x in cols]), F.col("_g")).alias("_last")))
    carried = last.select(key, "_c", F.lag("_last").over(
        Window.partitionBy(key).orderBy("_c")).alias("_carry"))
    joined = local.join(carried, [key, "_c"])
    has_prev = F.col("_lp") | F.col("_carry").isNotNull()
    return joined.select(
        *df.columns, "_c", has_prev.alias("_has_prev"),
        *[F.when(F.col("_lp"), F.col("_l_" + x)).otherwise(F.col("_carry")[x]).alias(prefix + x)
          for x in cols])


def with_cumulative_weight(df: DataFrame, order_cols, weight_col: str,
                           num_partitions: int | None = None) -> DataFrame:
    """Add ``_end``: the running total of ``weight_col`` in ascending ``order_cols`` order
    (inclusive), and ``_start = _end - weight``.  Rows with equal ``order_cols`` all get the
    total after the last of them, so ``_start`` holds only where the combinations are distinct.

    Rows are range-partitioned (a key holding most rows is split across
    partitions by the sampled bounds) and checkpointed once; per-partition
    totals (one row per partition, safe to broadcast) give each partition's
    offset, and a running sum inside each partition gives the rest.  A stated
    ``num_partitions`` also holds for these sums, whose partitions are else merged by size.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = cut_lineage(df.repartitionByRange(n, *[F.col(c) for c in cols])
                         .withColumn("_pid", F.spark_partition_id()))
    placed = tagged.repartition(n, "_pid") if num_partitions else tagged
    totals = tagged.groupBy("_pid").agg(F.sum(weight_col).alias("_t"))
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = F.sum(weight_col).over(Window.partitionBy("_pid").orderBy(*cols)
                                   .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.withColumn("_local", local)
            .join(F.broadcast(offsets), "_pid")
            .withColumn("_end", F.col("_off") + F.col("_local"))
            .withColumn("_start", F.col("_end") - F.col(weight_col))
            .drop("_pid", "_local", "_off"))
