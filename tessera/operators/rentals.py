"""Film-rental store reports.

``t`` is a mapping of table name to DataFrame with the store tables
``category, film, film_category, actor, inventory, renter, rental, payment``.
All links are inner equi-joins, so a row whose referenced id has no match
drops out.  ``film.actor_ids`` is the film-actor bridge.

Plan shape, chosen for very large ``rental`` and ``payment`` tables:

* copies (same ``rental_id`` / ``payment_id``) are removed by a keyed
  aggregate, which combines map-side;
* the big tables are reduced to one row per ``inventory_id`` (or per
  ``rental_id``) *before* any join with the dimension tables, so a hot
  customer or film never becomes a hot join key and the joins that follow
  are between tables no larger than the inventory;
* joins are left to the planner; adaptive execution turns a join into a
  broadcast only when a side's runtime size is below its threshold and
  splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import MICROS_PER_HOUR, elapsed_hours, elapsed_micros
from tessera.functions.numbers import PERCENT_GRID
from tessera.functions.text import join_name
from tessera.operators.distribution import exact_percentiles
from tessera.operators.joins import spread_join, task_count

# Cohort labels and how a city name qualifies for them.
COHORT_STARTS_WITH_A = "starts_with_a"
COHORT_CONTAINS_HYPHEN = "contains_hyphen"
MONEY = "decimal(38,2)"
# Exact whole-number sums (durations in microseconds).
EXACT = "decimal(38,0)"


def distinct_rentals(rental: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per ``rental_id`` (rows sharing an id are copies), in ``tasks`` tasks if stated."""
    if tasks:
        rental = rental.repartition(tasks, "rental_id")
    return rental.dropDuplicates(["rental_id"])


def dealt_by_rental(t: dict) -> dict:
    """``t`` with ``rental`` and ``payment`` dealt by ``rental_id`` into tasks of an even size.

    Copies, and a rental and its payments, then meet without a further exchange, as in stored buckets.
    """
    tasks = max(task_count(t["rental"]), task_count(t["payment"]))
    return {**t, **{name: t[name].repartition(tasks, "rental_id") for name in ("rental", "payment")}}


def distinct_payments(payment: DataFrame) -> DataFrame:
    """One row per ``payment_id`` (rows sharing an id are copies)."""
    return payment.dropDuplicates(["payment_id"])


def film_actors(film: DataFrame) -> DataFrame:
    """The film-actor bridge ``(film_id, actor_id)`` from ``film.actor_ids``."""
    return film.select("film_id", F.explode(F.array_distinct("actor_ids")).alias("actor_id"))


def film_categories(t: dict) -> DataFrame:
    """``(film_id, category_id, category_name)`` for films and categories that exist."""
    cat = t["category"].select("category_id", F.col("name").alias("category_name"))
    return (t["film_category"].select("film_id", "category_id")
            .join(t["film"].select("film_id"), "film_id", "left_semi")
            .join(cat, "category_id"))


def inventory_films(t: dict) -> DataFrame:
    """``(inventory_id, film_id)`` for copies whose film exists."""
    return (t["inventory"].select("inventory_id", "film_id")
            .join(t["film"].select("film_id"), "film_id", "left_semi"))


def rental_hours(rental: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct rentals with both dates, their whole ``micros`` and fractional ``hours``."""
    dated = rental.where(F.col("rental_date").isNotNull() & F.col("return_date").isNotNull())
    return (distinct_rentals(dated, tasks)
            .withColumn("micros", elapsed_micros("rental_date", "return_date"))
            .withColumn("hours", elapsed_hours("rental_date", "return_date")))


def _micros_sum(col: str = "micros"):
    """An exact, order-independent sum of microseconds (no overflow)."""
    return F.sum(F.col(col).cast(EXACT))


def films_per_category(t: dict) -> DataFrame:
    """Film-category links per category with at least one: ``category_name, number_of_films``."""
    per_cat = t["film_category"].groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    return (t["category"].join(per_cat, "category_id")
            .select(F.col("name").alias("category_name"),
                    F.col("n").cast("bigint").alias("number_of_films"))
            .orderBy(F.col("number_of_films").desc()))


def top_actors_by_rentals(t: dict, k: int = 10) -> DataFrame:
    """The ``k`` actors whose films were rented most: ``actor_name, total_rentals``.

    Rentals are counted per copy first, then rolled up to films and actors.
    Namesakes stay separate; ties go to the lower actor id.
    """
    per_copy = (distinct_rentals(t["rental"]).groupBy("inventory_id")
                .agg(F.count(F.lit(1)).alias("n")))
    per_film = (per_copy.join(inventory_films(t), "inventory_id")
                .groupBy("film_id").agg(F.sum("n").alias("n")))
    per_actor = (per_film.join(film_actors(t["film"]), "film_id")
                 .groupBy("actor_id").agg(F.sum("n").alias("total_rentals")))
    return (per_actor.join(t["actor"], "actor_id")
            .orderBy(F.col("total_rentals").desc(), F.col("actor_id").asc())
            .limit(k)
            .select(join_name("first_name", "last_name").alias("actor_name"),
                    F.col("total_rentals").cast("bigint").alias("total_rentals")))


def _payments_per_inventory(t: dict, extra_aggs: bool = False) -> DataFrame:
    """Payment totals per copy: payments de-duplicated, summed per rental, then per copy."""
    amount = F.col("amount").cast(MONEY)
    aggs = [F.sum(amount).alias("s")]
    if extra_aggs:
        aggs += [F.count(F.lit(1)).alias("n"), F.sum(amount * amount).alias("ss")]
    # Copies are identical rows, so the null filter can run before de-duplication
    # and reach the Parquet scan, and de-duplicating on (rental_id, payment_id)
    # equals de-duplicating on payment_id; it lets a payment table bucketed by
    # rental_id skip both shuffles.
    per_rental = (t["payment"].where(F.col("rental_id").isNotNull())
                  .dropDuplicates(["rental_id", "payment_id"])
                  .groupBy("rental_id").agg(*aggs))
    rentals = t["rental"].groupBy("rental_id").agg(F.first("inventory_id").alias("inventory_id"))
    cols = ["s"] + (["n", "ss"] if extra_aggs else [])
    return (per_rental.join(rentals, "rental_id")
            .groupBy("inventory_id").agg(*[F.sum(c).alias(c) for c in cols]))


def _per_category(per_inventory: DataFrame, t: dict, cols: list[str]) -> DataFrame:
    per_film = (per_inventory.join(inventory_films(t), "inventory_id")
                .groupBy("film_id").agg(*[F.sum(c).alias(c) for c in cols]))
    return (per_film.join(film_categories(t), "film_id")
            .groupBy("category_id", "category_name")
            .agg(*[F.sum(c).alias(c) for c in cols]))


def category_revenue(t: dict) -> DataFrame:
    """Revenue per category: ``category_id, category_name, total_revenue``.

    A film in two categories credits its whole revenue to both.
    """
    return (_per_category(_payments_per_inventory(t), t, ["s"])
            .select("category_id", "category_name",
                    F.col("s").cast(MONEY).alias("total_revenue")))


def top_category_by_revenue(t: dict, k: int = 1) -> DataFrame:
    """The ``k`` categories with the most revenue (ties to the lower id)."""
    return (category_revenue(t)
            .orderBy(F.col("total_revenue").desc(), F.col("category_id").asc())
            .limit(k)
            .select("category_name", "total_revenue"))


def films_not_in_inventory(t: dict) -> DataFrame:
    """Titles of films with no copy; films sharing a title give a row each."""
    return (t["film"].join(t["inventory"].select("film_id"), "film_id", "left_anti")
            .select("title"))


def _actor_film_counts(t: dict, categories: DataFrame) -> DataFrame:
    """Distinct films per (category, actor) for the given ``categories``."""
    links = (t["film_category"].select("film_id", "category_id")
             .join(categories.select("category_id"), "category_id", "left_semi")
             .distinct())
    return (links.join(film_actors(t["film"]), "film_id")
            .groupBy("category_id", "actor_id")
            .agg(F.count_distinct("film_id").alias("film_count")))


def top_children_actors(t: dict, category: str = "Children", k: int = 3) -> DataFrame:
    """Actors with the most films in ``category``, keeping ties with the k-th place.

    The threshold is the k-th largest film count, found with a distributed
    top-k and used as a scalar subquery; everyone at or above it is kept.
    """
    cats = t["category"].where(F.col("name") == category)
    per_actor = _distinct_films_per_actor(t, cats)
    counted = per_actor.join(t["actor"], "actor_id")
    threshold = (counted.select("film_count").orderBy(F.col("film_count").desc()).limit(k)
                 .agg(F.min("film_count")).scalar())
    return (counted.where(F.col("film_count") >= threshold)
            .select("first_name", "last_name",
                    F.col("film_count").cast("bigint").alias("film_count"))
            .orderBy(F.col("film_count").desc()))


def _distinct_films_per_actor(t: dict, categories: DataFrame) -> DataFrame:
    films = (t["film_category"].join(categories.select("category_id"), "category_id", "left_semi")
             .select("film_id").distinct())
    return (films.join(film_actors(t["film"]), "film_id")
            .groupBy("actor_id").agg(F.count_distinct("film_id").alias("film_count")))


def top_actors_per_category(t: dict, k: int = 3) -> DataFrame:
    """Per category, the actors with the most films in it, keeping ties with the k-th.

    ``rank() <= k`` per category; the planner adds a per-partition group
    limit before the shuffle, so only candidate rows move.
    """
    counts = _actor_film_counts(t, t["category"]).join(t["actor"], "actor_id")
    w = Window.partitionBy("category_id").orderBy(F.col("film_count").desc())
    cat = t["category"].select("category_id", F.col("name").alias("category_name"))
    return (counts.withColumn("rk", F.rank().over(w)).where(F.col("rk") <= k)
            .join(cat, "category_id")
            .select("category_name", "actor_id", "first_name", "last_name",
                    F.col("film_count").cast("bigint").alias("film_count")))


def city_customer_activity(t: dict) -> DataFrame:
    """Active and inactive renters per city id: ``city_name, active_customers, inactive_customers``.

    Renters whose ``active`` is neither 1 nor 0 still make their city appear.
    """
    r = t["renter"].where(F.col("address").isNotNull() & F.col("address.city_id").isNotNull())
    return (r.groupBy(F.col("address.city_id").alias("city_id"))
            .agg(F.any_value("address.city").alias("city_name"),
                 F.count_if(F.col("active") == 1).alias("active_customers"),
                 F.count_if(F.col("active") == 0).alias("inactive_customers"))
            .select("city_name",
                    F.col("active_customers").cast("bigint"),
                    F.col("inactive_customers").cast("bigint"))
            .orderBy(F.col("inactive_customers").desc()))


def city_cohorts(renter: DataFrame) -> DataFrame:
    """``(customer_id, city_type)``: one row per cohort a renter's city belongs to.

    ``starts_with_a``: the city name begins with ASCII a or A.
    ``contains_hyphen``: the name contains '-'.  A city can be in both.
    """
    city = F.col("address.city")
    labels = F.array(
        F.when(F.substring(city, 1, 1).isin("a", "A"), F.lit(COHORT_STARTS_WITH_A)),
        F.when(city.contains("-"), F.lit(COHORT_CONTAINS_HYPHEN)))
    return (renter.where(F.col("address").isNotNull())
            .select("customer_id",
                    F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("city_type")))


def cohort_hours_per_inventory(rentals_with_hours: DataFrame, renter: DataFrame,
                               tasks: int | None = None) -> DataFrame:
    """Exact microseconds summed per ``(city_type, inventory_id)`` for renters in a cohort."""
    hours = rentals_with_hours.select("rental_id", "customer_id", "inventory_id", "micros")
    return (spread_join(hours, city_cohorts(renter), "customer_id", tasks=tasks)
            .groupBy("city_type", "inventory_id").agg(_micros_sum().alias("micros")))


def cohort_hours_by_category(per_inventory: DataFrame, t: dict) -> DataFrame:
    """Roll ``(city_type, inventory_id, micros)`` up to ``city_type, category_name, total_hours``.

    Durations stay whole microseconds until the final division, so totals
    do not depend on summation order and equal totals compare equal.
    """
    per_film = (per_inventory.join(inventory_films(t), "inventory_id")
                .groupBy("city_type", "film_id").agg(_micros_sum().alias("micros")))
    return (per_film.join(film_categories(t), "film_id")
            .groupBy("city_type", "category_id", "category_name")
            .agg(_micros_sum().alias("micros"))
            .select("city_type", "category_name",
                    (F.col("micros").cast("double") / F.lit(MICROS_PER_HOUR)).alias("total_hours")))


def rental_hours_by_city_cohort(t: dict) -> DataFrame:
    """Total rental hours per category for each city cohort.

    ``city_type, category_name, total_hours``; rentals with a missing date
    are skipped and negative durations are kept.
    """
    tasks = task_count(t["rental"])
    per_inv = cohort_hours_per_inventory(rental_hours(t["rental"], tasks), t["renter"], tasks)
    return cohort_hours_by_category(per_inv, t)


def top_per_cohort(hours: DataFrame) -> DataFrame:
    """Rows holding the largest ``total_hours`` of their ``city_type`` (ties kept)."""
    w = Window.partitionBy("city_type")
    return (hours.withColumn("_m", F.max("total_hours").over(w))
            .where(F.col("total_hours") == F.col("_m")).drop("_m"))


def top_category_by_city_cohort(t: dict) -> DataFrame:
    """The category with the most rental hours within each city cohort (ties kept)."""
    return top_per_cohort(rental_hours_by_city_cohort(t))


def distinct_renters_per_category_approx(t: dict, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct renting customers per category: ``category_name, renters``.

    Each copy's renters are folded into an HLL sketch first, so the rental
    table shrinks to one sketch per inventory item before any join; sketches
    are unioned per category.  With ``lg_config_k=14`` the relative standard
    error is about 0.8%.
    """
    per_copy = (t["rental"].groupBy("inventory_id")
                .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("sk")))
    per_film = (per_copy.join(inventory_films(t), "inventory_id")
                .groupBy("film_id").agg(F.hll_union_agg("sk").alias("sk")))
    return (per_film.join(film_categories(t), "film_id")
            .groupBy("category_id", "category_name")
            .agg(F.hll_union_agg("sk").alias("sk"))
            .select("category_name", F.hll_sketch_estimate("sk").cast("bigint").alias("renters")))


def rental_duration_stats(rental: DataFrame, threshold: float = 72.0) -> DataFrame:
    """Count, mean, exact median, population deviation and share over ``threshold`` hours.

    Hours are continuous, so the median is taken by rank
    (``exact_percentiles``) rather than a value-count map, which
    would hold every distinct duration in one task.
    """
    h = F.col("hours")
    hours = rental_hours(rental).select("hours", "micros")
    stats = hours.agg(F.count(h).alias("rentals"),
                      (_micros_sum().cast("double") / F.count(h) / F.lit(MICROS_PER_HOUR))
                      .alias("mean_hours"),
                      F.stddev_pop(h).alias("std_hours"),
                      (F.lit(100.0) * F.try_divide(F.count_if(h > threshold).cast("double"),
                                                   F.count(h).cast("double"))).alias("pct_over_72"))
    median = exact_percentiles(hours, "hours", [0.5]).agg(F.max("value")).scalar()
    return stats.select(F.col("rentals").cast("bigint"), "mean_hours",
                        median.cast("double").alias("median_hours"), "std_hours", "pct_over_72")


def rental_hours_percentiles_approx(t: dict, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles 0..100 of rental hours per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    it aggregates map-side; rank error is at most n / accuracy.
    """
    tasks = task_count(t["rental"])
    hours = rental_hours(t["rental"], tasks).select("inventory_id", "hours")
    linked = (spread_join(hours, inventory_films(t), "inventory_id", tasks=tasks)
              .join(film_categories(t), "film_id"))
    grid = F.array(*[F.lit(p) for p in PERCENT_GRID])
    return (linked.groupBy("category_id", "category_name")
            .agg(F.percentile_approx("hours", grid, accuracy).alias("v"))
            .select("category_name", F.posexplode("v").alias("pct", "hours"))
            .select("category_name", F.col("pct").cast("int"), F.col("hours").cast("double")))


def category_payment_stats(t: dict) -> DataFrame:
    """Payments per category with mean and sample deviation of the amount.

    Count, sum and sum of squares are carried as exact decimals from
    payments to categories; the deviation is formed only at the end.
    """
    per_cat = _per_category(_payments_per_inventory(t, extra_aggs=True), t, ["s", "n", "ss"])
    n = F.col("n").cast("double")
    var = F.try_divide((F.col("ss") - F.col("s") * F.col("s") / F.col("n")).cast("double"),
                       n - F.lit(1.0))
    return per_cat.select(
        "category_name",
        F.col("n").cast("bigint").alias("payments"),
        (F.col("s").cast("double") / n).alias("mean_amount"),
        F.when(F.col("n") > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std_amount"))
