"""Film-rental store report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.operators import rentals as R
from tessera.sources.tables import read_tables

STORE_TABLES = ["category", "film", "film_category", "actor", "inventory",
                "renter", "rental", "payment"]


def store_tables(spark, folder) -> dict[str, DataFrame]:
    """The store tables by name."""
    return read_tables(spark, folder, STORE_TABLES)


def films_per_category(spark, folder) -> DataFrame:
    """Film-category links per category, most first."""
    return R.films_per_category(store_tables(spark, folder))


def top_actors_by_rentals(spark, folder, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were rented most."""
    return R.top_actors_by_rentals(R.dealt_by_rental(store_tables(spark, folder)), k)


def top_category_by_revenue(spark, folder, k: int = 1) -> DataFrame:
    """The ``k`` categories with the most payment revenue."""
    return R.top_category_by_revenue(R.dealt_by_rental(store_tables(spark, folder)), k)


def films_not_in_inventory(spark, folder) -> DataFrame:
    """Titles of films with no copy."""
    return R.films_not_in_inventory(store_tables(spark, folder))


def top_children_actors(spark, folder, category: str = "Children", k: int = 3) -> DataFrame:
    """Actors with the most films in ``category``, ties with the k-th kept."""
    return R.top_children_actors(store_tables(spark, folder), category, k)


def city_customer_activity(spark, folder) -> DataFrame:
    """Active and inactive renters per city."""
    return R.city_customer_activity(store_tables(spark, folder))


def rental_hours_by_city_cohort(spark, folder) -> DataFrame:
    """Rental hours per category for each city cohort."""
    return R.rental_hours_by_city_cohort(store_tables(spark, folder))


def top_category_by_city_cohort(spark, folder) -> DataFrame:
    """The leading category per city cohort, ties kept."""
    return R.top_category_by_city_cohort(store_tables(spark, folder))


def distinct_renters_per_category_approx(spark, folder) -> DataFrame:
    """Approximate distinct renting customers per category."""
    return R.distinct_renters_per_category_approx(store_tables(spark, folder))


def rental_duration_stats(spark, folder, threshold: float = 72) -> DataFrame:
    """Count, mean, median, deviation and share of long rentals in hours."""
    return R.rental_duration_stats(store_tables(spark, folder)["rental"], threshold)


def rental_hours_percentiles_approx(spark, folder) -> DataFrame:
    """Approximate rental-hour percentiles per category."""
    return R.rental_hours_percentiles_approx(store_tables(spark, folder))


def category_payment_stats(spark, folder) -> DataFrame:
    """Payment count, mean and sample deviation per category."""
    return R.category_payment_stats(R.dealt_by_rental(store_tables(spark, folder)))


def top_actors_per_category(spark, folder, k: int = 3) -> DataFrame:
    """Per category, the actors with the most films, ties with the k-th kept."""
    return R.top_actors_per_category(store_tables(spark, folder), k)
