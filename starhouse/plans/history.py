"""History of the source: every version of a customer with the time in which it held, rentals
linked to the version of their time, and monthly reports as they looked at earlier times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.keys import assign_surrogate_keys, max_key

HISTORY_COLUMNS = ["customer_version_key", "customer_id", "first_name", "last_name", "email", "address_id", "active", "valid_from", "valid_until", "version_time", "is_latest"]
VERSION_FACT_COLUMNS = ["rental_id", "rental_date", "customer_id", "customer_version_key", "version_time", "is_latest", "city", "country"]


def customer_history(customers: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per version of a customer, with the span from ``valid_from`` up to, and without,
    ``valid_until``; NULL is an open end, as the first version also holds for all time before.

    Versions that ``stored`` has keep their ``customer_version_key``; new ones are numbered after its
    highest by customer and time. Versions are few for each customer, also for one of very many rentals.
    """
    versions = customers.select("customer_id", "first_name", "last_name", "email", "address_id", "active", F.col("last_update").alias("version_time"))
    versions = versions.dropDuplicates(["customer_id", "version_time"])
    if stored is None:
        keyed = assign_surrogate_keys(versions, ["customer_id", "version_time"], "customer_version_key")
    else:
        keys = stored.select("customer_id", "version_time", "customer_version_key")
        new = assign_surrogate_keys(versions.join(keys, ["customer_id", "version_time"], "left_anti"), ["customer_id", "version_time"], "customer_version_key",
                                    start_after=max_key(stored, "customer_version_key"))
        keyed = versions.join(keys, ["customer_id", "version_time"]).unionByName(new)
    order = Window.partitionBy("customer_id").orderBy("version_time")
    later = F.lead("version_time").over(order)
    first = F.row_number().over(order) == 1
    return keyed.withColumns({"valid_from": F.when(~first, F.col("version_time")), "valid_until": later}).withColumn("is_latest", F.col("valid_until").isNull()).select(*HISTORY_COLUMNS)


def link_versions(rentals: DataFrame, history: DataFrame, addresses: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Current rentals that have a start, each with its customer's version at that time and where
    that version lived. The join is on the customer, with the span as a condition, so a customer of very
    many rentals can be split over tasks; nothing is sorted by customer and time."""
    lived = (history.join(addresses.select("address_id", "city_id"), "address_id", "left")
             .join(cities.select("city_id", "city", "country_id"), "city_id", "left")
             .join(countries.select("country_id", "country"), "country_id", "left"))
    started = rentals.where("rental_date IS NOT NULL").select("rental_id", "rental_date", F.col("customer_id").alias("_customer"))
    holds = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("rental_date"))) & (F.col("valid_until").isNull() | (F.col("rental_date") < F.col("valid_until")))
    return started.join(lived, (F.col("_customer") == F.col("customer_id")) & holds).select(*VERSION_FACT_COLUMNS)


def monthly_restatements(rentals: DataFrame) -> DataFrame:
    """How many rentals each month's report counted at the start of every later month.

    A version counts in reports made after it arrived and up to the arrival of the next one. So it adds
    to its month once and is taken off again once, and sums over time give all reports. What remains
    after the first sum is a few thousand rows at any input size: pairs of months.
    """
    month = lambda c: F.trunc(F.to_date(c), "MM")
    versions = rentals.select("rental_id", "last_update", "rental_date", "return_date").dropDuplicates(["rental_id", "last_update"])
    following = F.lead("last_update").over(Window.partitionBy("rental_id").orderBy("last_update"))
    spans = versions.withColumn("_next", following).where("rental_date IS NOT NULL").select(
        month("rental_date").alias("month"), F.col("return_date").isNull().cast("long").alias("_open"),
        F.array(F.struct(F.add_months(month("last_update"), 1).alias("at"), F.lit(1).alias("n")), F.struct(F.add_months(month("_next"), 1).alias("at"), F.lit(-1).alias("n"))).alias("_changes"))
    changes = spans.select("month", "_open", F.inline("_changes")).where("at IS NOT NULL").select(
        "month", F.greatest("at", F.add_months("month", 1)).alias("as_of"), "n", (F.col("n") * F.col("_open")).alias("_open"))
    summed = changes.groupBy("month", "as_of").agg(F.sum("n").alias("_n"), F.sum("_open").alias("_open"))
    last = rentals.agg(F.add_months(month(F.max("last_update")), 1)).first()[0]
    known = changes.select("month").distinct().where(F.add_months("month", 1) <= F.lit(last))
    months = known.select("month", F.explode(F.sequence(F.add_months("month", 1), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("as_of"))
    so_far = Window.partitionBy("month").orderBy("as_of")
    reports = months.join(summed, ["month", "as_of"], "left").select(
        "month", "as_of", F.sum(F.coalesce("_n", F.lit(0))).over(so_far).alias("rentals"), F.sum(F.coalesce("_open", F.lit(0))).over(so_far).alias("open_rentals"))
    final = F.last("rentals").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return reports.withColumn("known_share", F.when(final != 0, F.col("rentals") / final))
