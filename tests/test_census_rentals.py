"""Census edge cases and rental report ties, built from small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tessera.operators import census as C
from tessera.operators import rentals as R

CENSUS = ("age int, workclass string, fnlwgt long, education string, education_num int, "
          "marital_status string, occupation string, relationship string, race string, sex string, "
          "capital_gain int, capital_loss int, hours_per_week int, native_country string, salary string")


def person(age, sex="Male", salary="<=50K", hours=40, occ="a", edu="HS-grad", marital="Never-married",
           race="White", country="United-States", fnlwgt=1):
    return (age, "Private", fnlwgt, edu, 9, marital, occ, "Husband", race, sex, 0, 0, hours, country, salary)


def test_age_band_edges(spark):
    df = spark.createDataFrame([person(a) for a in [15, 16, 35, 36, 70, 71, 100, 101, None]], CENSUS)
    got = [r.age_group for r in C.with_age_group(df).orderBy("age").collect()]
    assert got == [None, None, "young", "young", "adult", "adult", "retiree", "retiree", None]


def test_empty_groups_and_rates(spark):
    df = spark.createDataFrame([person(20, salary=">50K"), person(20), person(50)], CENSUS)
    assert [(r.age_group, r.high_earners) for r in C.count_by_age_group(df).collect()] == [
        ("young", 1), ("adult", 0), ("retiree", 0)]
    top = C.top_age_group_by_rate(df).collect()
    assert [(r.age_group, r.rate) for r in top] == [("young", 0.5)]
    tie = spark.createDataFrame([person(20, salary=">50K"), person(50, salary=">50K")], CENSUS)
    assert C.top_age_group_by_rate(tie).collect()[0].age_group == "young"


def test_all_in_set_and_nulls(spark):
    df = spark.createDataFrame([person(30, salary="<=50K", edu=None)], CENSUS)
    assert C.all_in_set(df, "education", C.HIGHER_DEGREES, C.is_high_earner()).collect()[0][0] is True
    df = spark.createDataFrame([person(30, salary=">50K", edu=None)], CENSUS)
    assert C.all_in_set(df, "education", C.HIGHER_DEGREES, C.is_high_earner()).collect()[0][0] is False


def test_profile_at_max_all_null(spark):
    df = spark.createDataFrame([person(30, hours=None)], CENSUS)
    row = C.profile_at_max(df).collect()
    assert len(row) == 1 and row[0].max_hours is None and row[0].workers is None


def test_profile_at_max_counts_ties(spark):
    df = spark.createDataFrame([person(30, hours=99, salary=">50K"), person(31, hours=99),
                                person(32, hours=10)], CENSUS)
    row = C.profile_at_max(df).collect()[0]
    assert (row.max_hours, row.workers, row.high_earner_pct) == (99, 2, 50.0)


def test_filter_groups_keeps_whole_groups(spark):
    df = spark.createDataFrame([person(30, occ="x"), person(30, occ="x"), person(60, occ="y"),
                                person(20, occ="z", hours=5), person(20, occ=None)], CENSUS)
    kept = C.filter_groups(df)
    assert kept.count() == 2 and {r.occupation for r in kept.collect()} == {"x"}


def test_describe_single_age(spark):
    df = spark.createDataFrame([person(30)], CENSUS)
    row = C.describe_by_group(df, ["race", "sex"], "age").collect()[0]
    assert row.n == 1 and row.std is None and row.p25 == 30.0 and row.p75 == 30.0


def store(spark, actors, films, film_category, categories, inventory=(), rental=(), payment=(), renter=()):
    ts = dt.datetime(2024, 1, 1)
    return {
        "actor": spark.createDataFrame(actors, "actor_id long, first_name string, last_name string"),
        "film": spark.createDataFrame(films, "film_id long, title string, actor_ids array<long>"),
        "film_category": spark.createDataFrame(film_category, "film_id long, category_id int"),
        "category": spark.createDataFrame(categories, "category_id int, name string"),
        "inventory": spark.createDataFrame(list(inventory), "inventory_id long, film_id long"),
        "rental": spark.createDataFrame(
            [r + (ts,) if len(r) == 5 else r for r in rental],
            "rental_id long, inventory_id long, customer_id long, rental_date timestamp_ntz, "
            "return_date timestamp_ntz, last_update timestamp_ntz"),
        "payment": spark.createDataFrame(list(payment), "payment_id long, rental_id long, amount decimal(5,2)"),
        "renter": spark.createDataFrame(
            list(renter), "customer_id long, active int, address struct<city_id:int,city:string>"),
    }


def test_top_children_actors_keeps_ties_with_third(spark):
    actors = [(i, f"A{i}", None if i == 5 else f"L{i}") for i in range(1, 6)]
    counts = {1: 7, 2: 5, 3: 5, 4: 5, 5: 4}
    films, links, fid = [], [], 0
    for a, n in counts.items():
        for _ in range(n):
            fid += 1
            films.append((fid, f"F{fid}", [a]))
            links.append((fid, 3))
    t = store(spark, actors, films, links, [(3, "Children"), (4, "children")])
    got = sorted(r.film_count for r in R.top_children_actors(t).collect())
    assert got == [5, 5, 5, 7]


def test_actor_names_keep_space_and_namesakes(spark):
    t = store(spark, [(1, "ANN", None), (2, "BO", "LEE"), (3, "BO", "LEE")],
              [(1, "X", [1, 2, 3])], [(1, 1)], [(1, "Drama")],
              inventory=[(10, 1)],
              rental=[(100, 10, 7, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),
                      (100, 10, 7, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))])
    got = [(r.actor_name, r.total_rentals) for r in R.top_actors_by_rentals(t).collect()]
    assert got == [("ANN ", 1), ("BO LEE", 1), ("BO LEE", 1)]


def test_cohorts_overlap_and_negative_hours(spark):
    t = store(spark, [(1, "A", "B")], [(1, "X", [1]), (2, "Y", [1])], [(1, 1), (2, 1), (2, 2)],
              [(1, "Drama"), (2, "Children")], inventory=[(10, 1), (20, 2)],
              rental=[(1, 10, 7, dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 12)),
                      (2, 20, 8, dt.datetime(2024, 1, 2, 0), dt.datetime(2024, 1, 1, 18)),
                      (3, 20, 8, None, dt.datetime(2024, 1, 1, 18)),
                      (4, 10, 9, dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 1))],
              renter=[(7, 1, (1, "al-Mina")), (8, 0, (2, "Ås-Berg")), (9, 1, (3, "Åland"))])
    got = {(r.city_type, r.category_name): r.total_hours for r in R.rental_hours_by_city_cohort(t).collect()}
    assert got == {("starts_with_a", "Drama"): 12.0, ("contains_hyphen", "Drama"): 12.0 - 6.0,
                   ("contains_hyphen", "Children"): -6.0}
    top = {(r.city_type, r.category_name) for r in R.top_category_by_city_cohort(t).collect()}
    assert top == {("starts_with_a", "Drama"), ("contains_hyphen", "Drama")}


def test_revenue_credits_both_categories_and_counts_refunds(spark):
    t = store(spark, [(1, "A", "B")], [(1, "X", [1])], [(1, 1), (1, 2)], [(1, "Drama"), (2, "Comedy")],
              inventory=[(10, 1)],
              rental=[(1, 10, 7, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))],
              payment=[(1, 1, D("5.00")), (1, 1, D("5.00")), (2, 1, D("-1.50")), (3, None, D("9.99")),
                       (4, 99, D("9.99"))])
    got = {r.category_name: r.total_revenue for r in R.category_revenue(t).collect()}
    assert got == {"Drama": D("3.50"), "Comedy": D("3.50")}
    stats = {r.category_name: (r.payments, r.mean_amount) for r in R.category_payment_stats(t).collect()}
    assert stats["Drama"] == (2, pytest.approx(1.75))
