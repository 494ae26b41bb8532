"""Review jobs against their reference SQL and hand-worked rows."""

from __future__ import annotations

import os

import pytest

from tessera.operators import store_review as S
from tessera.plans import readings, reference_sql, store_review

from compare import duck, rows_equal


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(store_review.REFERENCE_SQL))
def test_matches_reference(spark, folder, name):
    con = duck(folder)
    want = con.execute(store_review.REFERENCE_SQL[name]).fetchall()
    con.close()
    ok, why = rows_equal(getattr(store_review, name)(spark, folder).collect(), want)
    assert ok, f"{name}: {why}"


def test_runs_of_a_series_with_a_third_of_all_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duck(folder)
    con.execute("CREATE OR REPLACE TEMP VIEW readings AS "
                f"SELECT * FROM read_parquet('{folder}/hot_readings.parquet')")
    want = con.execute(reference_sql.QUERIES["readings_run_lengths"]).fetchall()
    con.close()
    ok, why = rows_equal(readings.readings_hot_series_runs(spark, folder).collect(), want)
    assert ok, why


def test_references_that_are_null_or_lead_nowhere(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    t = {
        "category": table([(1,)], "category_id int"),
        "film": table([(1, [5, 5, 6, None]), (2, None), (3, [])], "film_id bigint, actor_ids array<bigint>"),
        "film_category": table([(1, 1), (9, 2), (None, 1)], "film_id bigint, category_id int"),
        "actor": table([(5,)], "actor_id bigint"),
        "inventory": table([], "inventory_id bigint, film_id bigint"),
        "renter": table([(7,)], "customer_id bigint"),
        "rental": table([(1, 3, 7), (1, 3, 7), (2, 3, 8)], "rental_id bigint, inventory_id bigint, customer_id bigint"),
        "payment": table([(1, 1, None), (2, None, 7), (2, None, 7), (3, 5, 7)],
                         "payment_id bigint, rental_id bigint, customer_id bigint"),
    }
    got = {(r["child"], r["child_column"]): (r["checked"], r["missing"], r["orphans"])
           for r in S.audit_references(t).collect()}
    assert got == {
        ("film_category", "film_id"): (3, 1, 1), ("film_category", "category_id"): (3, 0, 1),
        ("film", "actor_ids"): (4, 1, 1), ("inventory", "film_id"): (0, 0, 0),
        ("rental", "inventory_id"): (2, 0, 2), ("rental", "customer_id"): (2, 0, 1),
        ("payment", "rental_id"): (3, 1, 1), ("payment", "customer_id"): (3, 1, 0),
    }
