"""Synthetic rentals that follow the observed rental mix.

Customers are drawn in proportion to their current rentals, films in proportion to their
current rentals of existing copies, independently and with replacement; the copy is
uniform among the film's copies and the return comes 1 to 7 days later. Every random
number is a hash of (seed, stream, draw), so the same seed and inputs give the same rows
under any partitioning, and any number of rows is produced on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.calendar import add_days, wall_clock
from starhouse.operators.keys import max_key
from starhouse.operators.sampling import numbered_members, uniform_below, weighted_sample

RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"]


def draw_rentals(spark: SparkSession, current: DataFrame, inventory: DataFrame, n: int, seed: int,
                 as_of: dt.datetime, next_id: int) -> DataFrame:
    """``n`` new rentals with ids ``next_id``, ``next_id + 1``, ..."""
    customer_weights = current.groupBy("customer_id").agg(F.count(F.lit(1)).alias("w"))
    film_weights = (current.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("_n"))
                    .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                    .groupBy("film_id").agg(F.sum("_n").alias("w")))
    customers = weighted_sample(spark, customer_weights, "customer_id", "w", n, seed, "customer")
    films = weighted_sample(spark, film_weights, "film_id", "w", n, seed, "film")
    indexed, groups = numbered_members(inventory, "film_id", "inventory_id")
    picked = (films.join(groups, "film_id")
              .withColumn("_g", F.col("_first") + uniform_below(F.col("_count"), seed, "copy", "draw"))
              .join(indexed.select("_g", "inventory_id"), "_g")
              .select("draw", "inventory_id"))
    start = wall_clock(as_of)
    days = uniform_below(7, seed, "duration", "draw") + 1
    rows = customers.join(picked, "draw").select(
        (F.lit(int(next_id)) + F.col("draw")).alias("rental_id"),
        start.alias("rental_date"),
        "inventory_id", "customer_id",
        add_days(start, days.cast("int")).alias("return_date"),
        F.lit(1).cast("long").alias("staff_id"),
        start.alias("last_update"))
    return rows.select(*RENTAL_COLUMNS)


def augment(spark: SparkSession, rentals: DataFrame, current: DataFrame, inventory: DataFrame, n: int,
            seed: int, as_of: dt.datetime) -> DataFrame:
    """New rentals numbered after the highest rental_id of the table."""
    return draw_rentals(spark, current, inventory, n, seed, as_of, max_key(rentals, "rental_id") + 1)
