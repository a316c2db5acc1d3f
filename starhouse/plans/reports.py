"""The five rental reports over the star schema.

Each report aggregates the fact first (a partial hash aggregate, so the hot customer or a
busy day costs one row per map task) and joins the small per-key counts to a dimension
afterwards, instead of joining every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.cleansing import full_name


def rentals_per_customer(fact: DataFrame) -> DataFrame:
    """Report 1: ``(customer_key, RentalCount)``."""
    return fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("RentalCount"))


def rentals_per_date(fact: DataFrame) -> DataFrame:
    """Report 2: ``(rental_date, RentalsCount)``; NULL dates form one group."""
    return fact.groupBy("rental_date").agg(F.count(F.lit(1)).alias("RentalsCount"))


def rentals_per_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Report 3: ``(day_of_week, RentalsCount)`` through the date dimension, matched on the
    date itself."""
    per_day = (fact.where(F.col("rental_date").isNotNull())
               .groupBy("rental_date").agg(F.count(F.lit(1)).alias("_n")))
    days = dim_date.select(F.col("date").alias("rental_date"), "day_of_week")
    return (per_day.join(days, "rental_date")
            .groupBy("day_of_week").agg(F.sum("_n").cast("long").alias("RentalsCount")))


def rentals_per_category(fact: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Report 4: ``(category, RentalsCount)``, fact joined to the film dimension key to key."""
    per_film = fact.groupBy("film_key").agg(F.count(F.lit(1)).alias("_n"))
    films = dim_film.select("film_key", "category")
    return (per_film.join(films, "film_key")
            .groupBy("category").agg(F.sum("_n").cast("long").alias("RentalsCount")))


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """Report 5: the ``k`` customers with the most rentals, ``(FullName, RentalCount)``,
    in descending count with ties to the lower customer_id. Namesakes stay apart. Every fact
    row counts: rental_key is the fact's primary key and never NULL."""
    per_customer = fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("RentalCount"))
    named = per_customer.join(
        dim_customer.select("customer_key", "customer_id", "first_name", "last_name"), "customer_key")
    top = named.orderBy(F.col("RentalCount").desc(), F.col("customer_id").asc()).limit(k)
    return top.select(full_name("first_name", "last_name").alias("FullName"), "RentalCount")
