"""A uniform shuffle of rows into shards of exact sizes, in DataFrame operations only.

How many rows each input partition gives to each shard follows a
multivariate hypergeometric law, as for a random permutation of all rows.  So
the counts are drawn first, one small row per partition; then rows are
permuted within their partition, dealt out by the counts, and permuted again
within their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def hypergeometric(rng, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, out of ``good`` and ``bad`` ones, are good.

    Inverts the distribution over 12 standard deviations around its mean,
    from ratios of neighbouring probabilities, so that no population is too large.
    """
    least, most, total = max(0, drawn - bad), min(drawn, good), good + bad
    if least == most:
        return least
    mean = drawn * good / total
    width = 12 * (mean * (bad / total) * (total - drawn) / max(1, total - 1)) ** 0.5 + 12
    k = np.arange(max(least, int(mean - width)), min(most, int(mean + width)) + 1, dtype=np.float64)
    ratios = np.log((good - k[:-1]) * (drawn - k[:-1])) - np.log((k[:-1] + 1) * (bad - drawn + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(ratios)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(k[min(np.searchsorted(weight, rng.random() * weight[-1], "right"), len(k) - 1)])


def communication_matrix(rows: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Counts from each partition (``rows``: its size) to each shard (``shards``: its size)."""
    rng, free, matrix = np.random.default_rng(seed), list(shards), []
    for size in rows:
        counts, rest, left = [], sum(free), size
        for s, room in enumerate(free):
            rest -= room
            n = hypergeometric(rng, room, rest, left)
            counts.append(n)
            free[s] -= n
            left -= n
        matrix.append(counts)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in it) by a uniform random permutation.

    Shard sizes differ by one row at most.  Null and repeated rows count as
    any other; with fewer rows than shards, some shards are empty.  Existing
    columns named ``shard`` or ``slot`` are replaced.
    """
    spark = df.sparkSession
    names = [c for c in df.columns if c not in ("shard", "slot")]
    local = cut_lineage(df.select(F.struct(*names).alias("_row")).withColumn("_key", F.rand(seed)).sortWithinPartitions("_key")
                        .withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", _LOCAL_BITS)
    sizes = local.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    total = sum(r["count"] for r in sizes)
    goal = [total // shards + (s < total % shards) for s in range(shards)]
    ends = np.cumsum(communication_matrix([r["count"] for r in sizes], goal, seed), axis=1) if sizes else []
    matrix = spark.createDataFrame([(r["_part"], e.tolist()) for r, e in zip(sizes, ends)],
                                   "_part bigint, _ends array<bigint>")
    at = F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    dealt = (local.withColumn("_part", part).join(F.broadcast(matrix), "_part")
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= at)).cast("int"))
             .select("_row", "shard", F.xxhash64(F.lit(seed), "_key", "_id").alias("_again")))
    first = F.col("shard") * (total // shards) + F.least(F.col("shard"), F.lit(total % shards))
    return (with_position(dealt, ["shard", "_again"], "_place", start=0)
            .withColumn("slot", (F.col("_place") - first).cast("bigint")).select("_row.*", "shard", "slot"))


def shard_documents(spark, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every row of the table ``documents``, with the size and checksum of its text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
