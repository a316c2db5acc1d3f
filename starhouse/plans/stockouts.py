"""Periods in which every copy of a film in a store is out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.calendar import wall_clock
from starhouse.runtime import spread


def copy_holds(rentals: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``inventory_id``, ``start`` and ``end`` of the times in which each copy is out, before ``as_of``.

    Rentals that overlap or touch are one. An open rental ends when the copy is next rented, or else at
    ``as_of``. ``rentals`` are current ones.
    """
    limit, copy = wall_clock(as_of), Window.partitionBy("inventory_id").orderBy("start")
    starts = spread(rentals.where(F.col("rental_date") < limit), "inventory_id").groupBy("inventory_id", F.col("rental_date").alias("start")).agg(
        F.max("return_date").alias("_back"), F.max(F.col("return_date").isNull()).alias("_open"))
    until = F.when(F.col("_open"), F.coalesce(F.lead("start").over(copy), limit))
    held = starts.withColumn("end", F.least(F.greatest("_back", until), limit)).where("end > start")
    before = F.max("end").over(copy.rowsBetween(Window.unboundedPreceding, -1))
    blocks = held.withColumn("_new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int")).withColumn("_block", F.sum("_new").over(copy))
    return blocks.groupBy("inventory_id", "_block").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_block")


def stockouts(rentals: DataFrame, inventory: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``film_id``, ``store_id``, ``copies``, ``out_from`` and ``out_until`` of each period.

    Copies going out and coming back change the number that is out. It is summed up over the months
    first and within each month then, so a film of very many rentals is dealt over its months.
    """
    place = ["film_id", "store_id"]
    copies = inventory.groupBy(*place).agg(F.count("inventory_id").alias("copies"))
    held = copy_holds(rentals, as_of).join(inventory.select("inventory_id", *place), "inventory_id")
    moves = held.select(*place, F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))))
    dealt = spread(moves.withColumn("_month", F.trunc(F.to_date("at"), "MM")), *place, "_month")
    changes = dealt.groupBy(*place, "_month", "at").agg(F.sum("n").alias("n")).where("n != 0")
    months = changes.groupBy(*place, "_month").agg(F.sum("n").alias("_total"), F.min("at").alias("_first"))
    order = Window.partitionBy(*place).orderBy("_month")
    months = months.select(*place, "_month", F.coalesce(F.sum("_total").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"), F.lead("_first").over(order).alias("_after"))
    within = Window.partitionBy(*place, "_month").orderBy("at")
    levels = changes.join(months, [*place, "_month"]).select(
        *place, F.col("at").alias("out_from"), (F.col("_before") + F.sum("n").over(within)).alias("_out"), F.coalesce(F.lead("at").over(within), F.col("_after")).alias("out_until"))
    return levels.join(copies, place).where("_out = copies").select(*place, "copies", "out_from", "out_until")
