"""Comparison of a stored fact with what the source implies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.plans.direct_load import (
    DIM_CUSTOMER_COLUMNS, DIM_FILM_COLUMNS, customer_rows, fact_rows, film_rows, keyed_dimension,
)
from starhouse.plans.rental_model import current_rentals


def compare_tables(stored: DataFrame, expected: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key``, ``finding`` and ``changed_columns`` of every row that differs: ``missing`` from the stored
    table, ``surplus`` in it, or ``changed`` in some ``columns``. NULL equals NULL only. ``key`` is unique in both."""
    sides = [df.select(key, F.struct(*columns).alias(name)) for df, name in ((stored, "_stored"), (expected, "_expected"))]
    differing = [F.when(~F.col(f"_stored.{c}").eqNullSafe(F.col(f"_expected.{c}")), F.lit(c)) for c in columns]
    both = F.col("_stored").isNotNull() & F.col("_expected").isNotNull()
    changed = F.when(both, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    finding = F.when(F.col("_stored").isNull(), "missing").when(F.col("_expected").isNull(), "surplus").when(F.size("changed_columns") > 0, "changed")
    compared = sides[0].join(sides[1], key, "full_outer").withColumn("changed_columns", changed)
    return compared.select(key, finding.alias("finding"), "changed_columns").where("finding IS NOT NULL")


def audit_fact(star: dict[str, DataFrame], t: dict[str, DataFrame]) -> DataFrame:
    """Every rental for which the fact of a stored ``star`` isn't what the source tables ``t`` imply. Customers
    and films keep the keys that the star gave them; the rental's own key isn't compared."""
    customers = keyed_dimension(customer_rows(t), "customer_id", "customer_key", DIM_CUSTOMER_COLUMNS, star["dim_customer"])
    films = keyed_dimension(film_rows(t), "film_id", "film_key", DIM_FILM_COLUMNS, star["dim_film"])
    rentals = current_rentals(t["rentals"], ["rental_date", "return_date", "inventory_id", "customer_id"])
    expected = fact_rows(rentals, t["inventory"], customers, films)
    return compare_tables(star["fact_rentals"], expected, "rental_id", ["rental_date", "return_date", "customer_key", "film_key", "date_key"])
