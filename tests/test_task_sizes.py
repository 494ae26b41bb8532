"""Exchanges of rentals have a number of tasks that follows from the number of rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import joins, rentals, store_review


@pytest.fixture(scope="module")
def store(spark):
    """A made-up store: 2,000 rentals of 40 copies of 10 films by 50 customers, each paid once."""
    n = F.col("id")
    start = F.timestamp_micros(n * 3_600_000_000).cast("timestamp_ntz")
    rental = spark.range(2_000).select(
        n.alias("rental_id"), (n % 40).alias("inventory_id"), (n % 50).alias("customer_id"),
        start.alias("rental_date"), (start + F.expr("INTERVAL 5 HOURS")).alias("return_date"))
    return {
        "actor": spark.range(10).select(n.alias("actor_id"), F.lit("A").alias("first_name"), F.lit("B").alias("last_name")),
        "category": spark.range(2).select(n.alias("category_id"), n.cast("string").alias("name")),
        "film": spark.range(10).select(n.alias("film_id"), F.array(n).alias("actor_ids")),
        "film_category": spark.range(10).select(n.alias("film_id"), (n % 2).alias("category_id")),
        "inventory": spark.range(40).select(n.alias("inventory_id"), (n % 10).alias("film_id")),
        "renter": spark.range(50).select(n.alias("customer_id"), F.struct(F.lit("Aa-b").alias("city")).alias("address")),
        "rental": rental,
        "payment": rental.select(F.col("rental_id").alias("payment_id"), "rental_id", F.lit(2).alias("amount")),
    }


def stated(df, key: str) -> set[int]:
    """Partition counts that exchanges by ``key`` were asked for."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)}


def test_open_rentals_are_counted_in_even_tasks(spark, store, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 50)
    peaks = store_review.peak_rentals(store)
    assert stated(peaks, "_pid") == {80}  # each rental is a start and a return
    assert {(r["copies"], r["peak"]) for r in peaks.collect()} == {(4, 1)}


def test_moves_at_one_moment_count_together(spark):
    rows = [(1, 1, 0, 2), (2, 2, 0, 2), (3, 1, 2, 4), (4, 2, 2, 3), (5, 3, 2, 3)]
    at = [F.timestamp_micros(F.col(c)).cast("timestamp_ntz").alias(c) for c in ("rental_date", "return_date")]
    rental = spark.createDataFrame(rows, "rental_id bigint, inventory_id bigint, rental_date bigint, return_date bigint")
    inventory = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "inventory_id bigint, film_id bigint")
    [peak] = store_review.peak_rentals({"rental": rental.select("rental_id", "inventory_id", *at),
                                        "inventory": inventory}).collect()
    assert (peak["copies"], peak["peak"], peak["peak_at"].microsecond) == (3, 3, 2)


@pytest.mark.parametrize("report", [
    rentals.rental_hours_by_city_cohort,
    rentals.top_category_by_city_cohort,
    rentals.rental_hours_percentiles_approx,
    lambda t: rentals.category_revenue(rentals.dealt_by_rental(t)),
    lambda t: rentals.top_actors_by_rentals(rentals.dealt_by_rental(t)),
])
def test_rentals_meet_their_copies_in_even_tasks(spark, store, monkeypatch, report):
    monkeypatch.setattr(joins, "TASK_ROWS", 50)
    assert stated(report(store), "rental_id") == {40}
