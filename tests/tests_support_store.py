"""A tiny store built for tests (made-up films, copies, rentals and payments)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D


def small_store(spark):
    ts = dt.datetime(2024, 1, 1)
    return {
        "category": spark.createDataFrame([(1, "Drama"), (2, "Children")], "category_id int, name string"),
        "film": spark.createDataFrame([(1, "X", [1]), (2, "Y", [1])], "film_id long, title string, actor_ids array<long>"),
        "film_category": spark.createDataFrame([(1, 1), (2, 2), (2, 1)], "film_id long, category_id int"),
        "actor": spark.createDataFrame([(1, "A", "B")], "actor_id long, first_name string, last_name string"),
        "inventory": spark.createDataFrame([(10, 1), (20, 2)], "inventory_id long, film_id long"),
        "renter": spark.createDataFrame([(7, 1, (1, "al-Mina"))],
                                        "customer_id long, active int, address struct<city_id:int,city:string>"),
        "rental": spark.createDataFrame(
            [(1, 10, 7, ts, ts), (2, 20, 7, ts, ts), (3, 20, 7, ts, ts)],
            "rental_id long, inventory_id long, customer_id long, rental_date timestamp_ntz, return_date timestamp_ntz"),
        "payment": spark.createDataFrame(
            [(1, 1, D("4.99")), (2, 2, D("2.00")), (3, 3, D("-1.00")), (4, None, D("9.00"))],
            "payment_id long, rental_id long, amount decimal(5,2)"),
    }
