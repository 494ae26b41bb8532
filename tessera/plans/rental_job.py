"""Whole rental job: the seven store reports, each written as its own table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import rentals as R
from tessera.plans.rentals import store_tables
from tessera.session import fresh_dir


def report_set(t: dict, dealt: dict | None = None) -> dict[str, DataFrame]:
    """The seven reports by table name.

    ``dealt`` is ``t`` dealt by rental (``R.dealt_by_rental``); stored buckets need none.
    """
    dealt = dealt or t
    return {
        "films_per_category": R.films_per_category(t),
        "top_actors_by_rentals": R.top_actors_by_rentals(dealt),
        "top_category_by_revenue": R.top_category_by_revenue(dealt),
        "films_not_in_inventory": R.films_not_in_inventory(t),
        "top_children_actors": R.top_children_actors(t),
        "city_customer_activity": R.city_customer_activity(t),
        "rental_hours_by_city_cohort": R.rental_hours_by_city_cohort(t),
    }


def write_reports(spark: SparkSession, t: dict, output: str, dealt: dict | None = None) -> DataFrame:
    """Write every report to ``<output>/<report>`` (Parquet); return ``report, rows`` read back."""
    out = None
    for name, df in report_set(t, dealt).items():
        path = f"{output.rstrip('/')}/{name}"
        df.write.parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("report"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def rental_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the seven reports over the store tables of ``folder`` and write them."""
    t = store_tables(spark, folder)
    return write_reports(spark, t, output or fresh_dir(spark, "rental-reports"), R.dealt_by_rental(t))


def bucket_store(spark: SparkSession, folder: str, root: str, buckets: int = 64,
                 prefix: str = "store_") -> dict[str, DataFrame]:
    """Lay the fact tables out for repeated reports; return the store tables by name.

    ``rental`` and ``payment`` are written bucketed (and sorted) by
    ``rental_id`` with the same bucket count, so the
    de-duplication and per-rental sums of payments and the payment-rental join
    run without a shuffle.  The tables are catalog tables whose data lives below ``root``.
    """
    t = store_tables(spark, folder)
    for name in ("rental", "payment"):
        table = f"{prefix}{name}"
        (t[name].write.bucketBy(buckets, "rental_id").sortBy("rental_id")
         .option("path", f"{root.rstrip('/')}/{name}").saveAsTable(table))
        t[name] = spark.table(table)
    return t
