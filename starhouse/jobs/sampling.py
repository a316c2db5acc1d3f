"""Seeded sampling jobs: weighted customer draws, a uniform copy per film, and synthetic
rentals appended to the rentals table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.keys import max_key
from starhouse.operators.sampling import pick_uniform_member, weighted_sample
from starhouse.plans.augment import RENTAL_COLUMNS, draw_rentals
from starhouse.plans.rental_model import current_rentals
from starhouse.runtime import new_run_folder, path_exists
from starhouse.sources.tables import read_table

DEFAULT_SEED = 20240101
DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def weighted_sample_customers(spark: SparkSession, root: str, n: int = 1_000_000,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` customer ids drawn with replacement in proportion to their current rentals."""
    current = current_rentals(read_table(spark, root, "rentals"))
    weights = current.groupBy("customer_id").agg(F.count(F.lit(1)).alias("w"))
    return weighted_sample(spark, weights, "customer_id", "w", n, seed, "customer")


def pick_copy_of_film(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One copy per film, uniformly among the film's copies."""
    inventory = read_table(spark, root, "inventory")
    return pick_uniform_member(inventory, "film_id", "inventory_id", seed, "copy")


def augment_rentals(spark: SparkSession, root: str, n: int = 100, seed: int = DEFAULT_SEED,
                    as_of: dt.datetime = DEFAULT_AS_OF, rentals_path: str | None = None) -> DataFrame:
    """Draw ``n`` synthetic rentals and append them to a rentals table; return the appended
    rows as read back. Their ids follow the highest id of that table. By default the table is
    a fresh copy of the source rentals under the shared scratch root."""
    rentals = read_table(spark, root, "rentals")
    inventory = read_table(spark, root, "inventory")
    target = rentals_path or f"{new_run_folder(spark, 'augmented')}/rentals"
    if not path_exists(spark, target):
        rentals.select(*RENTAL_COLUMNS).write.parquet(target)
    held = spark.read.parquet(target).select("rental_id")
    last = max(max_key(held, "rental_id"), max_key(rentals, "rental_id"))
    new = draw_rentals(spark, current_rentals(rentals), inventory, n, seed, as_of, last + 1)
    new.write.mode("append").parquet(target)
    return spark.read.parquet(target).where(F.col("rental_id") > F.lit(last)).select(*RENTAL_COLUMNS)
