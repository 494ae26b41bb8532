"""Checks and planning figures over the film-rental store tables.

``t`` is a mapping of table name to DataFrame, as in ``tessera.operators.rentals``.
Large tables are counted per key before any join, so a hot customer or copy
costs one small row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import spread_join, task_count
from tessera.operators.ordering import with_cumulative_weight
from tessera.operators.rentals import MONEY, distinct_payments, distinct_rentals

# Child table, its column, the table it refers to, and that table's key.
REFERENCES = [
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film", "actor_ids", "actor", "actor_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "renter", "customer_id"),
]


def peak_rentals(t: dict) -> DataFrame:
    """Most rentals of each film open at one moment: ``film_id, copies, peak, peak_at``.

    A rental is open from its start up to its return.  Each adds one at its
    start and takes one off at its return; the running total in order of film
    and time is the number open, as every film's changes add up to zero.  So
    one distributed running total serves all films, however popular one is.
    """
    tasks = task_count(t["rental"])
    dated = distinct_rentals(t["rental"].where("rental_date < return_date"), tasks)
    moves = F.array(F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("change")),
                    F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("change")))
    films = t["inventory"].select("inventory_id", "film_id").distinct()
    held = spread_join(dated.select("rental_id", "inventory_id", "rental_date", "return_date"), films,
                       "inventory_id", tasks=tasks)
    steps = held.select("film_id", F.inline(moves))
    peaks = (with_cumulative_weight(steps, ["film_id", "at"], "change", 2 * tasks).where("_end > 0").groupBy("film_id")
             .agg(F.max("_end").alias("peak"), F.min_by("at", F.struct(-F.col("_end"), "at")).alias("peak_at")))
    return (t["inventory"].groupBy("film_id").agg(F.count("*").alias("copies")).join(peaks, "film_id", "left")
            .select("film_id", "copies", F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak"), "peak_at"))


def reconcile_payments(t: dict) -> DataFrame:
    """Per customer, rentals that are unpaid or paid repeatedly, and amounts with and without a known rental.

    ``customer_id, rentals, unpaid, repeated, matched_amount, unmatched_amount``.
    A payment for a known rental belongs to the renter; any other to the
    customer it names, which may be null.
    """
    rentals = t["rental"].groupBy("rental_id").agg(F.first("customer_id").alias("customer_id"))
    paid = (distinct_payments(t["payment"]).groupBy("rental_id", "customer_id")
            .agg(F.count("*").alias("n"), F.sum(F.col("amount").cast(MONEY)).alias("amount")))
    per_rental = (paid.where("rental_id IS NOT NULL").groupBy("rental_id")
                  .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    none = F.lit(0).cast(MONEY)
    matched = (rentals.join(per_rental, "rental_id", "left").groupBy("customer_id")
               .agg(F.count("*").alias("rentals"), F.count_if(F.col("n").isNull()).alias("unpaid"),
                    F.count_if(F.col("n") > 1).alias("repeated"), F.sum("amount").alias("matched_amount"))
               .withColumn("unmatched_amount", none))
    # Payments that name no rental would all meet in one task of the join.
    loose = (paid.where("rental_id IS NOT NULL").join(rentals.select("rental_id"), "rental_id", "left_anti")
             .unionByName(paid.where("rental_id IS NULL")))
    zero = F.lit(0).cast("bigint")
    unmatched = loose.groupBy("customer_id").agg(F.sum("amount").alias("unmatched_amount")).select(
        "customer_id", zero.alias("rentals"), zero.alias("unpaid"), zero.alias("repeated"),
        none.alias("matched_amount"), "unmatched_amount")
    return (matched.unionByName(unmatched).groupBy("customer_id")
            .agg(*[F.sum(c).alias(c) for c in ("rentals", "unpaid", "repeated")],
                 *[F.coalesce(F.sum(c), none).cast(MONEY).alias(c) for c in ("matched_amount", "unmatched_amount")]))


def audit_references(t: dict) -> DataFrame:
    """Each reference between the tables: how many there are, how many are null, and how many lead nowhere.

    ``child, child_column, parent, checked, missing, orphans``, always one row
    per entry of ``REFERENCES``.  Every child table is read once, and counted
    per value before the one join with the keys of all parents.
    """
    tables = {**t, "rental": distinct_rentals(t["rental"]), "payment": distinct_payments(t["payment"])}

    def tagged(ref):
        return lambda value: F.struct(F.lit(ref).alias("ref"), value.cast("bigint").alias("value"))

    def uses(child):
        values = []
        for i, (name, column, _, _) in enumerate(REFERENCES):
            if name == child:
                held = F.col(column) if column == "actor_ids" else F.array(column)
                values.append(F.transform(F.coalesce(held, F.array()), tagged(i)))
        return tables[child].select(F.inline(F.concat(*values)))

    used = (reduce(DataFrame.union, [uses(c) for c in dict.fromkeys(r[0] for r in REFERENCES)])
            .groupBy("ref", "value").agg(F.count("*").alias("n")))
    keys = reduce(DataFrame.union, [t[parent].select(F.lit(i).alias("ref"), F.col(key).cast("bigint").alias("value"))
                                    for i, (_, _, parent, key) in enumerate(REFERENCES)])
    known = keys.distinct().withColumn("known", F.lit(True))
    found = (used.join(known, ["ref", "value"], "left").groupBy("ref")
             .agg(F.sum("n").alias("checked"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"),
                  F.sum(F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("n"))).alias("orphans")))
    names = t["rental"].sparkSession.createDataFrame(
        [(i, *r[:3]) for i, r in enumerate(REFERENCES)], "ref int, child string, child_column string, parent string")
    return names.join(found, "ref", "left").select(
        "child", "child_column", "parent",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("checked", "missing", "orphans")])


def renter_retention(rental: DataFrame) -> DataFrame:
    """How many customers of each first month rent again in later months.

    ``cohort, months_since, customers, share``; months without any of them are absent.
    A customer is one list of distinct months, whatever the number of rentals.
    """
    month = F.trunc("rental_date", "month")
    months = (rental.where("rental_date IS NOT NULL").groupBy("customer_id")
              .agg(F.collect_set(month).alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    since = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).cast("int")
    counts = months.groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("customers"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_since", "customers",
                         (F.col("customers").cast("double") / everyone).alias("share"))
