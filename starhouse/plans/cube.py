"""Subtotals of the rentals over every set of attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.plans.direct_load import customer_rows, film_rows
from starhouse.plans.rental_model import current_rentals
from starhouse.runtime import spread

ATTRIBUTES = ["month", "country", "category", "store_id"]


def rental_cube(t: dict[str, DataFrame]) -> DataFrame:
    """``rentals``, different ``customers`` and ``income`` for every combination of month, country, category
    and store, and for each subset of these, where the others are NULL.

    Rentals are summed for each customer within the finest combinations first. These sums are dealt out by
    customer, so that each customer counts once in a task for every combination, and tasks pass on only
    numbers per combination.
    """
    rentals = current_rentals(t["rentals"], ["rental_date", "inventory_id", "customer_id"]).where("rental_date IS NOT NULL")
    films = film_rows(t).select("film_id", "category").join(t["films"].select("film_id", "rental_rate"), "film_id")
    per_copy = (spread(rentals, "inventory_id").groupBy("inventory_id", "customer_id", F.trunc(F.to_date("rental_date"), "MM").alias("month")).agg(F.count("rental_id").alias("n"))
                .join(t["inventory"].select("inventory_id", "film_id", "store_id"), "inventory_id").join(films, "film_id"))
    sums = [F.sum("n").alias("n"), F.sum("income").alias("income")]
    rented = per_copy.withColumn("income", F.col("n") * F.col("rental_rate")).groupBy("month", "category", "store_id", "customer_id").agg(*sums)
    finest = spread(rented, "customer_id").join(customer_rows(t).select("customer_id", "country"), "customer_id")
    per_customer = finest.select("customer_id", "n", "income", F.inline(F.array(*_subsets(finest)))).groupBy("customer_id", "_subset", *ATTRIBUTES).agg(*sums)
    return per_customer.groupBy("_subset", *ATTRIBUTES).agg(
        F.sum("n").alias("rentals"), F.count("customer_id").alias("customers"), F.sum("income").alias("income")).drop("_subset")


def _subsets(df: DataFrame) -> list[Column]:
    """The attributes of a row once for each subset of them, with NULL for those outside, and the subset's number."""
    return [F.struct(F.lit(number).alias("_subset"), *[(F.col(a) if number >> i & 1 else F.lit(None).cast(df.schema[a].dataType)).alias(a) for i, a in enumerate(ATTRIBUTES)])
            for number in range(2 ** len(ATTRIBUTES))]
