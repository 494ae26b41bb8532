"""Approximate reports stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import bisect
import os

import pytest

from tessera.plans import census, readings, rentals

from compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rank_ok(sorted_vals, value, q) -> bool:
    """``value`` is in the data and some rank of it lies within 0.01 n of q n."""
    n = len(sorted_vals)
    lo, hi = bisect.bisect_left(sorted_vals, value), bisect.bisect_right(sorted_vals, value)
    if lo == hi:
        return False
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_age_quartiles(spark, folder):
    con = duck(folder)
    got = census.census_age_quantiles_approx(spark, folder).collect()
    assert got
    for r in got:
        ages = [a for (a,) in con.execute(
            "SELECT age FROM census WHERE race = ? AND sex = ? AND age IS NOT NULL ORDER BY age",
            [r.race, r.sex]).fetchall()]
        assert r.n == len(ages)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            assert _rank_ok(ages, v, q), (r, q, v)


def test_readings_grid(spark, folder):
    con = duck(folder)
    vals = [v for (v,) in con.execute(
        "SELECT value FROM (SELECT DISTINCT ON (series_id, pos) value FROM readings) "
        "WHERE value IS NOT NULL AND NOT isnan(value) ORDER BY value").fetchall()]
    got = readings.readings_percentile_grid_approx(spark, folder).collect()
    assert len(got) == 101
    for r in got:
        assert _rank_ok(vals, r.value, r.pct / 100), r


def test_rental_hours_grid(spark, folder):
    con = duck(folder)
    rows = con.execute("""
        SELECT c.name, (epoch_us(r.return_date) - epoch_us(r.rental_date)) / 3.6e9 AS h
        FROM category c JOIN film_category fc USING (category_id) JOIN film f ON f.film_id = fc.film_id
             JOIN inventory i ON i.film_id = f.film_id
             JOIN (SELECT DISTINCT ON (rental_id) * FROM rental) r ON r.inventory_id = i.inventory_id
        WHERE r.rental_date IS NOT NULL AND r.return_date IS NOT NULL""").fetchall()
    by_cat = {}
    for name, h in rows:
        by_cat.setdefault(name, []).append(h)
    for v in by_cat.values():
        v.sort()
    got = rentals.rental_hours_percentiles_approx(spark, folder).collect()
    assert len(got) == 101 * len(by_cat)
    for r in got:
        vals = by_cat[r.category_name]
        # exact hours computed in two engines may differ in the last bits
        near = min(vals, key=lambda x: abs(x - r.hours))
        assert abs(near - r.hours) <= 1e-9 * max(1.0, abs(near))
        assert _rank_ok(vals, near, r.pct / 100), r


def test_distinct_renters(spark, folder):
    con = duck(folder)
    exact = dict(con.execute("""
        SELECT c.name, count(DISTINCT r.customer_id)
        FROM category c JOIN film_category fc USING (category_id) JOIN film f ON f.film_id = fc.film_id
             JOIN inventory i ON i.film_id = f.film_id JOIN rental r ON r.inventory_id = i.inventory_id
        GROUP BY c.category_id, c.name""").fetchall())
    got = {r.category_name: r.renters for r in rentals.distinct_renters_per_category_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)
