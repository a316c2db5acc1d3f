"""The staged warehouse load: landed text is cleaned, the whole star is rebuilt with left
joins, written as one complete version, and published by day.

Cleaning rules: NULL text becomes ``''``; an id is its value when the text is only ASCII
digits and fits 64 bits, else 0 (and 0 matches nothing); a time is valid only as
``YYYY-MM-DD`` optionally followed by `` HH:MM:SS`` naming a real date and time, else NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.calendar import date_key
from starhouse.functions.cleansing import blank_if_null, digits_to_long, full_name, parse_time_text
from starhouse.functions.holidays import holidays_between_years_of
from starhouse.operators.calendar_ops import activity_dates, date_dimension
from starhouse.operators.keys import assign_surrogate_keys
from starhouse.operators.versions import latest_by_key
from starhouse.sources.tables import as_text

#: How each input table's text columns are typed: (ids, times, texts).
CLEANING = {
    "customers": (("customer_id", "store_id", "address_id"), ("create_date", "last_update"),
                  ("first_name", "last_name", "email")),
    "addresses": (("address_id", "city_id"), (), ("address",)),
    "cities": (("city_id", "country_id"), (), ("city",)),
    "countries": (("country_id",), (), ("country",)),
    "films": (("film_id", "language_id"), ("last_update",), ("title", "description")),
    "languages": (("language_id",), (), ("name",)),
    "film_categories": (("film_id", "category_id"), (), ()),
    "categories": (("category_id",), ("last_update",), ("name",)),
    "inventory": (("inventory_id", "film_id", "store_id"), (), ()),
    "landed_rentals": (("rental_id", "inventory_id", "customer_id", "staff_id"),
                       ("rental_date", "return_date", "last_update"), ()),
}
CLEANING["rentals"] = CLEANING["landed_rentals"]


def clean_table(text: DataFrame, name: str) -> DataFrame:
    """Type one text table by the cleaning rules; other columns stay text."""
    ids, times, texts = CLEANING[name]
    typed = {c: digits_to_long(c) for c in ids}
    typed.update({c: parse_time_text(c) for c in times})
    typed.update({c: blank_if_null(c) for c in texts})
    return text.select(*[typed.get(c, F.col(c)).alias(c) for c in text.columns])


def clean_inputs(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Read every input as text, then clean it."""
    return {name: clean_table(as_text(df), name) for name, df in tables.items() if name in CLEANING}


def _known(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key) != 0)


def staged_dim_customer(c: dict[str, DataFrame]) -> DataFrame:
    """Every current customer, geography by left joins (NULL from the first unresolved
    link on, else the stored text), keys 1..n by customer_id."""
    current = latest_by_key(c["customers"], "customer_id")
    addr = _known(c["addresses"], "address_id").select("address_id", "address", F.col("city_id").alias("_city"))
    city = _known(c["cities"], "city_id").select(F.col("city_id").alias("_city"), "city",
                                                 F.col("country_id").alias("_country"))
    country = _known(c["countries"], "country_id").select(F.col("country_id").alias("_country"), "country")
    joined = (current.select("customer_id", "first_name", "last_name", "email", "address_id", "create_date")
              .join(addr, "address_id", "left").join(city, "_city", "left").join(country, "_country", "left"))
    rows = joined.select("customer_id", "first_name", "last_name", "email", "address", "city", "country",
                         "create_date")
    return assign_surrogate_keys(rows, ["customer_id"], "customer_key")


def staged_dim_film(c: dict[str, DataFrame]) -> DataFrame:
    """Every film with its language name and highest category name (NULL when unknown),
    keys 1..n by film_id."""
    lang = _known(c["languages"], "language_id").select("language_id", F.col("name").alias("language"))
    named = (c["film_categories"].select("film_id", "category_id")
             .join(_known(c["categories"], "category_id").select("category_id", F.col("name").alias("_n")),
                   "category_id"))
    top = named.groupBy("film_id").agg(F.max(F.struct("category_id", "_n")).alias("_b")) \
        .select("film_id", F.col("_b._n").alias("category"))
    rows = (c["films"].select("film_id", "title", "description", "release_year", "language_id", "last_update")
            .join(lang, "language_id", "left").join(top, "film_id", "left")
            .select("film_id", "title", "description", F.col("release_year").try_cast("int").alias("release_year"),
                    "language", "category", "last_update"))
    return assign_surrogate_keys(rows, ["film_id"], "film_key")


def staged_dim_category(c: dict[str, DataFrame]) -> DataFrame:
    return assign_surrogate_keys(c["categories"].select("category_id", "name", "last_update"),
                                 ["category_id"], "category_key")


def staged_dim_date(c: dict[str, DataFrame]) -> DataFrame:
    """Every valid landed rental and return date, with US holiday flags."""
    days = activity_dates(c["landed_rentals"], out_col="date")
    return date_dimension(days, "date", holidays_between_years_of(days, "date"))


def staged_fact(c: dict[str, DataFrame], dim_customer: DataFrame, dim_film: DataFrame) -> DataFrame:
    """One row per landed row (repeats included) with both dates valid, a known customer
    and a copy of a known film; keys 1..n."""
    # Ids that couldn't be read are 0, which no customer or copy has; they would all meet in one join partition.
    landed = _known(_known(c["landed_rentals"], "customer_id"), "inventory_id").where(F.col("rental_date").isNotNull() & F.col("return_date").isNotNull())
    # Copies get their film's key and title first, so that rentals are shuffled for two joins instead of three.
    copies = (_known(c["inventory"], "inventory_id").select("inventory_id", "film_id")
              .join(dim_film.select("film_id", "film_key", F.col("title").alias("film_title")), "film_id"))
    rows = (landed.select("rental_id", "customer_id", "inventory_id",
                          F.to_date("rental_date").alias("rental_date"), F.to_date("return_date").alias("return_date"))
            .join(copies, "inventory_id")
            .join(dim_customer.select("customer_id", "customer_key",
                                      full_name("first_name", "last_name").alias("customer_name")), "customer_id"))
    keyed = assign_surrogate_keys(rows, ["rental_id", "rental_date", "return_date", "customer_key", "film_key"],
                                  "rental_key")
    return keyed.select("rental_key", "rental_id", "rental_date", "return_date", "customer_key", "film_key",
                        date_key("rental_date").alias("date_key"), "customer_name", "film_title")


def staged_star(c: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five star tables from cleaned inputs, and the rentals whose copy is unknown."""
    dim_customer, dim_film = staged_dim_customer(c), staged_dim_film(c)
    return {
        "dim_customer": dim_customer,
        "dim_film": dim_film,
        "dim_category": staged_dim_category(c),
        "dim_date": staged_dim_date(c),
        "fact_rentals": staged_fact(c, dim_customer, dim_film),
        "unknown_copy_rentals": unknown_copy_rentals(c),
    }


def unknown_copy_rentals(c: dict[str, DataFrame]) -> DataFrame:
    """Landed rows whose copy is unknown, reported and skipped."""
    copies = _known(c["inventory"], "inventory_id").select("inventory_id")
    return c["landed_rentals"].join(copies, "inventory_id", "left_anti")
