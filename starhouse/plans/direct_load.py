"""The direct warehouse load: source tables to the rental star schema with inner joins
and upserts.

Dimensions are upserted on their natural ids (type 1: attributes overwritten, surrogate
keys kept, new ids numbered after the highest key), the fact is upserted on rental_id, so
a rerun on unchanged input changes nothing and a changed rental updates its row in place.
Each table is written as a new version and read back before the next table joins to it,
which fixes its keys and cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.calendar import date_key
from starhouse.operators.calendar_ops import DIM_DATE_COLUMNS, activity_dates, date_dimension
from starhouse.operators.keys import assign_surrogate_keys, max_key
from starhouse.operators.upsert import scd1_upsert
from starhouse.plans.rental_model import (
    current_customers, current_rentals, customer_geography, film_language_category,
)
from starhouse.sources.versioned import read_current, write_new_version

DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", "first_name", "last_name", "email",
                        "address", "city", "country"]
DIM_FILM_COLUMNS = ["film_key", "film_id", "title", "description", "release_year", "language", "category"]
FACT_COLUMNS = ["rental_key", "rental_id", "rental_date", "return_date", "customer_key", "film_key", "date_key"]


def customer_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Current customers whose address, city and country all resolve."""
    current = current_customers(t["customers"], ["first_name", "last_name", "email", "address_id"])
    return customer_geography(current, t["addresses"], t["cities"], t["countries"])


def film_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Films with a known language and a category."""
    return film_language_category(t["films"], t["languages"], t["film_categories"], t["categories"])


def keyed_dimension(rows: DataFrame, natural_key: str, key_col: str, columns: list[str],
                    existing: DataFrame | None) -> DataFrame:
    """Number a fresh dimension, or upsert into an existing one."""
    if existing is None:
        return assign_surrogate_keys(rows, [natural_key], key_col).select(*columns)
    return scd1_upsert(existing.select(*columns), rows, natural_key, key_col).select(*columns)


def fact_rows(rentals: DataFrame, inventory: DataFrame, dim_customer: DataFrame,
              dim_film: DataFrame) -> DataFrame:
    """Fact rows of current rentals whose copy exists and whose customer and film are in
    the dimensions; open rentals and NULL rental dates are kept."""
    copies = inventory.select("inventory_id", "film_id")
    joined = (rentals.select("rental_id", "rental_date", "return_date", "inventory_id", "customer_id")
              .join(copies, "inventory_id")
              .join(dim_customer.select("customer_id", "customer_key"), "customer_id")
              .join(dim_film.select("film_id", "film_key"), "film_id"))
    return joined.select(
        "rental_id",
        F.to_date("rental_date").alias("rental_date"),
        F.to_date("return_date").alias("return_date"),
        "customer_key", "film_key",
        date_key(F.to_date("rental_date")).alias("date_key"))


def upsert_fact(stored: DataFrame, rows: DataFrame, rentals: DataFrame) -> DataFrame:
    """The stored fact after the latest versions of some ``rentals``, whose fact rows are ``rows``.
    A rental whose latest version names no known copy, customer or film leaves the fact."""
    lost = rentals.select("rental_id").join(rows.select("rental_id"), "rental_id", "left_anti")
    kept = stored.join(lost, "rental_id", "left_anti").select(*FACT_COLUMNS)
    return scd1_upsert(kept, rows, "rental_id", "rental_key", first_key=max_key(stored, "rental_key") + 1).select(*FACT_COLUMNS)


def date_rows(rentals: DataFrame, existing: DataFrame | None, holidays: DataFrame | None) -> DataFrame:
    """dim_date over every date of a rental or return, versions included. Dates already in
    the dimension keep their row; new dates get is_holiday from ``holidays`` (false
    without one)."""
    days = activity_dates(rentals, out_col="date")
    if existing is None:
        return date_dimension(days, "date", holidays)
    new_days = days.join(existing.select("date"), "date", "left_anti")
    return existing.select(*DIM_DATE_COLUMNS).unionByName(date_dimension(new_days, "date", holidays))


def direct_star(t: dict[str, DataFrame], existing: dict[str, DataFrame | None] | None = None,
                holidays: DataFrame | None = None, persist=None) -> dict[str, DataFrame]:
    """Compute the four star tables. ``persist(name, df)`` stores a table and returns it as
    read back; by default the DataFrames are returned as computed."""
    existing = existing or {}
    keep = persist or (lambda name, df: df)
    dim_customer = keep("dim_customer", keyed_dimension(
        customer_rows(t), "customer_id", "customer_key", DIM_CUSTOMER_COLUMNS, existing.get("dim_customer")))
    dim_film = keep("dim_film", keyed_dimension(
        film_rows(t), "film_id", "film_key", DIM_FILM_COLUMNS, existing.get("dim_film")))
    dim_date = keep("dim_date", date_rows(t["rentals"], existing.get("dim_date"), holidays))
    rentals = current_rentals(t["rentals"], ["rental_date", "return_date", "inventory_id", "customer_id"])
    rows = fact_rows(rentals, t["inventory"], dim_customer, dim_film)
    old_fact = existing.get("fact_rentals")
    if old_fact is None:
        fact = assign_surrogate_keys(rows, ["rental_id"], "rental_key").select(*FACT_COLUMNS)
    else:
        fact = upsert_fact(old_fact, rows, rentals)
    fact = keep("fact_rentals", fact)
    return {"dim_customer": dim_customer, "dim_film": dim_film, "dim_date": dim_date, "fact_rentals": fact}


STAR_TABLES = ["dim_customer", "dim_film", "dim_date", "fact_rentals"]


def load_direct(spark: SparkSession, t: dict[str, DataFrame], warehouse_root: str,
                holidays: DataFrame | None = None) -> dict[str, DataFrame]:
    """Build or update the star under ``warehouse_root`` and return the tables as read back."""
    root = warehouse_root.rstrip("/")
    existing = {name: read_current(spark, f"{root}/{name}") for name in STAR_TABLES}

    def persist(name: str, df: DataFrame) -> DataFrame:
        path = write_new_version(df, f"{root}/{name}")
        return spark.read.parquet(path)

    return direct_star(t, existing, holidays, persist)
