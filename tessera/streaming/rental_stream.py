"""Rental reports kept current while rentals or payments arrive as a stream.

The fact stream is de-duplicated on its id with streaming state (no
watermark: a copy may arrive arbitrarily late, and late rows must still
count).  Each micro-batch is summed up by the ids it names, looked up, and
summed up by category; the small result is written under the batch id.  The
current report is the sum over all batches.  A replayed batch writes its part
again as a new attempt, and readers take one attempt, so nothing counts twice.

The lookups from a copy, a rental or a renter to what the report needs are
joined once, before the first batch, and stored by blocks of ids.  A batch reads
the blocks that its ids lie in.  They hold the store as it was then: start
a new checkpoint to take in later films, or payments for later rentals.

The de-duplication state holds every id seen; for large streams pass
``rocksdb_state=True`` so that state lives in RocksDB on local disk rather
than in executor memory.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import MICROS_PER_HOUR, elapsed_micros
from tessera.operators import rentals as R
from tessera.sources.blocks import append_blocks, read_blocks, touched_blocks

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class Lookup:
    """A table stored once by blocks of its ``key``, of which ``join`` reads the blocks that are needed."""

    def __init__(self, spark: SparkSession, folder: str, key: str, build: Callable[[], DataFrame]):
        """Use the table that an earlier run has completed below ``folder``, or store what ``build`` returns."""
        self.key, rows = key, build()
        self.schema = rows.schema
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        storage = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        tried = [f.getPath() for f in storage.listStatus(path(folder))] if storage.exists(path(folder)) else []
        ready = sorted(p.getName() for p in tried if storage.exists(path(p, "_SUCCESS")))
        self.path = f"{folder}/{ready[0] if ready else uuid.uuid4().hex}"
        if not ready:
            append_blocks(rows.where(F.col(key).isNotNull()), self.path, key)

    def join(self, rows: DataFrame, blocks: list[int]) -> DataFrame:
        """``rows``, which lie in ``blocks``, with the columns of the lookup."""
        return rows.join(read_blocks(rows.sparkSession, self.path, self.schema, blocks), self.key)


def _part_writer(output: str, reduce: Callable[[DataFrame], DataFrame], look_up: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        sums = reduce(batch).persist()
        try:
            marks = {"batch_id": F.lit(batch_id), "attempt": F.lit(f"{time.time_ns():020d}")}
            look_up(sums).withColumns(marks).coalesce(1).write.mode("append").parquet(output)
        finally:
            sums.unpersist()
    return write


def current_sums(spark: SparkSession, output: str, value: str) -> DataFrame:
    """``value`` summed over all batches, by all other columns; of each batch the last attempt counts."""
    parts = spark.read.parquet(output)
    last = parts.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    keys = [c for c in parts.columns if c not in ("batch_id", "attempt", value)]
    return parts.join(last, ["batch_id", "attempt"]).groupBy(*keys).agg(F.sum(value).alias(value))


def run_summing_query(fresh: DataFrame, reduce: Callable[[DataFrame], DataFrame],
                      look_up: Callable[[DataFrame], DataFrame], checkpoint: str, output: str,
                      available_now: bool = True, name: str | None = None, rocksdb_state: bool = False):
    """Start a query that writes ``look_up(reduce(batch))`` of each batch of ``fresh`` under its batch id.

    With ``available_now`` the query processes everything present and
    stops; the caller awaits it.  Restarting with the same ``checkpoint``
    resumes after the last committed batch.  ``rocksdb_state`` keeps the
    operator state in RocksDB on local disk (it must then be used for every
    run of the same checkpoint).
    """
    writer = (fresh.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_part_writer(output, reduce, look_up)))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = fresh.sparkSession.conf
    before = conf.get(_PROVIDER)
    try:  # a query keeps the settings it was started with
        if rocksdb_state:
            conf.set(_PROVIDER, ROCKSDB_PROVIDER)
        return writer.start()
    finally:
        conf.set(_PROVIDER, before)


def _copy_categories(t: dict) -> DataFrame:
    return (R.inventory_films(t).join(R.film_categories(t), "film_id")
            .select("inventory_id", "category_id", "category_name"))


def rental_hours_by_city_cohort(spark: SparkSession, rentals: DataFrame, t: dict,
                                checkpoint: str, output: str, rocksdb_state: bool = False) -> DataFrame:
    """Run the cohort-hours stream over what has arrived; return the current result."""
    copies = Lookup(spark, f"{output}-copies", "inventory_id", lambda: _copy_categories(t))
    renters = Lookup(spark, f"{output}-renters", "customer_id", lambda: R.city_cohorts(t["renter"]))

    def reduce(batch: DataFrame) -> DataFrame:
        # One row for each renter and copy, so a renter with many rentals is no hot key of the joins.
        return batch.groupBy("customer_id", "inventory_id").agg(F.sum("micros").cast(R.EXACT).alias("micros"))

    def look_up(sums: DataFrame) -> DataFrame:
        touched = sums.agg(touched_blocks(F.col("inventory_id")).alias("copies"),
                           touched_blocks(F.col("customer_id")).alias("renters")).first()
        known = copies.join(renters.join(sums, touched["renters"]), touched["copies"])
        return (known.groupBy("city_type", "category_id", "category_name")
                .agg(F.sum("micros").cast(R.EXACT).alias("micros")))

    fresh = (rentals.dropDuplicates(["rental_id"])
             .where(F.col("rental_date").isNotNull() & F.col("return_date").isNotNull())
             .select("customer_id", "inventory_id",
                     elapsed_micros("rental_date", "return_date").cast(R.EXACT).alias("micros")))
    run_summing_query(fresh, reduce, look_up, checkpoint, output, rocksdb_state=rocksdb_state).awaitTermination()
    return current_sums(spark, output, "micros").select(
        "city_type", "category_name", (F.col("micros").cast("double") / F.lit(MICROS_PER_HOUR)).alias("total_hours"))


def category_revenue(spark: SparkSession, payments: DataFrame, t: dict,
                     checkpoint: str, output: str, rocksdb_state: bool = False) -> DataFrame:
    """Run the category-revenue stream over what has arrived; return the current result."""
    def categories() -> DataFrame:
        rentals = t["rental"].groupBy("rental_id").agg(F.first("inventory_id").alias("inventory_id"))
        return rentals.join(_copy_categories(t), "inventory_id").select("rental_id", "category_id", "category_name")

    lookup = Lookup(spark, f"{output}-rentals", "rental_id", categories)

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("rental_id").agg(F.sum("amount").cast(R.MONEY).alias("total_revenue"))

    def look_up(sums: DataFrame) -> DataFrame:
        touched = sums.agg(touched_blocks(F.col("rental_id")).alias("rentals")).first()
        return (lookup.join(sums, touched["rentals"]).groupBy("category_id", "category_name")
                .agg(F.sum("total_revenue").cast(R.MONEY).alias("total_revenue")))

    fresh = (payments.where(F.col("rental_id").isNotNull()).dropDuplicates(["payment_id"])
             .select("rental_id", F.col("amount").cast(R.MONEY).alias("amount")))
    run_summing_query(fresh, reduce, look_up, checkpoint, output, rocksdb_state=rocksdb_state).awaitTermination()
    return current_sums(spark, output, "total_revenue").select(
        "category_name", F.col("total_revenue").cast(R.MONEY))
