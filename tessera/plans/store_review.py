"""Review jobs over the film-rental store tables, with reference SQL for three of them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.operators import store_review as S
from tessera.plans.rentals import store_tables
from tessera.sources.tables import read_table


def film_peak_rentals(spark, folder) -> DataFrame:
    """Most rentals of each film open at one moment, against the copies owned."""
    return S.peak_rentals(store_tables(spark, folder))


def payment_reconciliation(spark, folder) -> DataFrame:
    """Per customer: unpaid and repeatedly paid rentals, and payments for no known rental."""
    return S.reconcile_payments(store_tables(spark, folder))


def rental_reference_audit(spark, folder) -> DataFrame:
    """References between the store tables that are null or lead nowhere."""
    return S.audit_references(store_tables(spark, folder))


def renter_retention(spark, folder) -> DataFrame:
    """Customers of each first month who rent again in later months."""
    return S.renter_retention(read_table(spark, folder, "rental"))


REFERENCE_SQL = {
    "film_peak_rentals": """
WITH held AS (
  SELECT DISTINCT ON (rental_id) * FROM rental WHERE rental_date < return_date
), moves AS (
  SELECT film_id, moment, sum(change) AS change
  FROM (SELECT inventory_id, rental_date AS moment, 1 AS change FROM held
        UNION ALL SELECT inventory_id, return_date, -1 FROM held)
  JOIN inventory USING (inventory_id) GROUP BY ALL
), levels AS (
  SELECT film_id, moment, sum(change) OVER (PARTITION BY film_id ORDER BY moment) AS level FROM moves
), peaks AS (
  SELECT film_id, level, moment FROM levels
  WHERE level > 0 QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY level DESC, moment) = 1
)
SELECT i.film_id, i.copies, coalesce(level, 0)::BIGINT AS peak, moment AS peak_at
FROM (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id) i LEFT JOIN peaks USING (film_id)
""",
    "payment_reconciliation": """
WITH r AS (SELECT DISTINCT ON (rental_id) rental_id, customer_id FROM rental),
p AS (SELECT DISTINCT ON (payment_id) payment_id, rental_id, customer_id, amount FROM payment),
paid AS (
  SELECT r.rental_id, r.customer_id, count(p.payment_id) AS n, coalesce(sum(p.amount), 0) AS total
  FROM r LEFT JOIN p ON p.rental_id = r.rental_id GROUP BY ALL
), parts AS (
  SELECT customer_id, 1 AS rentals, (n = 0)::INT AS unpaid, (n > 1)::INT AS repeated, total AS matched, 0 AS unmatched
  FROM paid
  UNION ALL
  SELECT customer_id, 0, 0, 0, 0, amount FROM p WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.rental_id = p.rental_id)
)
SELECT customer_id, sum(rentals)::BIGINT AS rentals, sum(unpaid)::BIGINT AS unpaid, sum(repeated)::BIGINT AS repeated,
       sum(matched)::DECIMAL(38,2) AS matched_amount, sum(unmatched)::DECIMAL(38,2) AS unmatched_amount
FROM parts GROUP BY customer_id
""",
    "renter_retention": """
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', rental_date)::DATE AS month FROM rental WHERE rental_date IS NOT NULL
), cohorts AS (
  SELECT min(month) OVER (PARTITION BY customer_id) AS cohort, month FROM active
), sizes AS (
  SELECT cohort, count(*) AS everyone FROM cohorts WHERE month = cohort GROUP BY cohort
)
SELECT cohort, datediff('month', cohort, month)::INT AS months_since, count(*) AS customers,
       count(*)::DOUBLE / any_value(everyone) AS share
FROM cohorts JOIN sizes USING (cohort) GROUP BY cohort, month
""",
}
