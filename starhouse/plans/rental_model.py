"""The rental business's building blocks: current rows, geography, film labels.

Functions take and return DataFrames; column names are those of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.versions import latest_by_key
from starhouse.runtime import spread

GEOGRAPHY_COLUMNS = ["customer_id", "first_name", "last_name", "email", "address", "city", "country"]
FILM_LABEL_COLUMNS = ["film_id", "title", "description", "release_year", "language", "category"]


def _narrow(df: DataFrame, key: str, columns) -> DataFrame:
    if not columns:
        return df
    keep = [key, "last_update"] + [c for c in columns if c not in (key, "last_update")]
    return df.select(*keep)


def current_rentals(rentals: DataFrame, columns=None) -> DataFrame:
    """Per rental_id the row with the latest last_update.

    ``columns`` limits the result (and so the Parquet scan) to the columns a job needs;
    rows tied on (rental_id, last_update) are copies, so any subset picks the same values.
    Rentals have few versions each, so they are dealt out by id before they are compared.
    """
    return latest_by_key(spread(_narrow(rentals, "rental_id", columns), "rental_id"), "rental_id")


def current_customers(customers: DataFrame, columns=None) -> DataFrame:
    """Per customer_id the row with the latest last_update (``columns`` as for rentals)."""
    return latest_by_key(_narrow(customers, "customer_id", columns), "customer_id")


def customer_geography(customers: DataFrame, addresses: DataFrame, cities: DataFrame,
                       countries: DataFrame, how: str = "inner") -> DataFrame:
    """Customers flattened with address, city and country text.

    ``how="inner"`` keeps only customers whose whole chain resolves; ``how="left"`` keeps
    every customer, and an unresolved link makes that level and all beyond it NULL.
    NULL keys never match.
    """
    addr = addresses.select("address_id", "address", F.col("city_id").alias("_city_id"))
    city = cities.select(F.col("city_id").alias("_city_id"), "city", F.col("country_id").alias("_country_id"))
    country = countries.select(F.col("country_id").alias("_country_id"), "country")
    joined = (customers.select("customer_id", "first_name", "last_name", "email", "address_id")
              .join(addr, "address_id", how)
              .join(city, "_city_id", how)
              .join(country, "_country_id", how))
    return joined.select(*GEOGRAPHY_COLUMNS)


def film_top_category(film_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """Per film, the name of its matching category with the highest category_id:
    ``(film_id, category)``. Repeated bridge rows do not matter."""
    named = film_categories.select("film_id", "category_id").join(
        categories.select("category_id", F.col("name").alias("_name")), "category_id")
    best = named.groupBy("film_id").agg(F.max(F.struct("category_id", "_name")).alias("_best"))
    return best.select("film_id", F.col("_best._name").alias("category"))


def film_language_category(films: DataFrame, languages: DataFrame, film_categories: DataFrame,
                           categories: DataFrame, how: str = "inner") -> DataFrame:
    """Films with their language name and one category name.

    ``how="inner"`` leaves out films without a known language or category; ``"left"``
    keeps every film with NULL labels.
    """
    lang = languages.select("language_id", F.col("name").alias("language"))
    top = film_top_category(film_categories, categories)
    joined = (films.select("film_id", "title", "description", "release_year", "language_id")
              .join(lang, "language_id", how)
              .join(top, "film_id", how))
    return joined.select(*FILM_LABEL_COLUMNS)


def rentals_with_film(rentals: DataFrame, inventory: DataFrame, how: str = "inner") -> DataFrame:
    """Rentals with the film_id (and store_id) of their copy."""
    copies = inventory.select("inventory_id", "film_id", F.col("store_id").alias("copy_store_id"))
    return rentals.join(copies, "inventory_id", how)


def rental_details(rentals: DataFrame, customers: DataFrame, inventory: DataFrame,
                   films: DataFrame) -> DataFrame:
    """Every rental with customer names, film id and film title; unresolved links give
    NULL (left joins)."""
    names = customers.select("customer_id", "first_name", "last_name")
    copies = inventory.select("inventory_id", "film_id")
    titles = films.select("film_id", "title")
    joined = (rentals.select("rental_id", "rental_date", "return_date", "customer_id", "inventory_id")
              .join(names, "customer_id", "left")
              .join(copies, "inventory_id", "left")
              .join(titles, "film_id", "left"))
    return joined.select("rental_id", "rental_date", "return_date", "customer_id", "inventory_id",
                         "first_name", "last_name", "film_id", "title")


def orphan_rentals(rentals: DataFrame, inventory: DataFrame, customers: DataFrame) -> DataFrame:
    """Rentals whose copy or customer does not exist, with ``missing`` = copy, customer
    or both."""
    copies = inventory.select("inventory_id", F.lit(True).alias("_copy")).distinct()
    known = customers.select("customer_id", F.lit(True).alias("_cust")).distinct()
    joined = (rentals.select("rental_id", "inventory_id", "customer_id")
              .join(copies, "inventory_id", "left")
              .join(known, "customer_id", "left"))
    no_copy = F.col("_copy").isNull()
    no_cust = F.col("_cust").isNull()
    missing = (F.when(no_copy & no_cust, "both").when(no_copy, "copy").when(no_cust, "customer"))
    return (joined.where(no_copy | no_cust)
            .select("rental_id", "inventory_id", "customer_id", missing.alias("missing")))
