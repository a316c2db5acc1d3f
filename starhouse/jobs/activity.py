"""Jobs on who rents and who serves, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.cleansing import digits_to_long, parse_date_text
from starhouse.jobs.sql_common import CURRENT_ROWS_CTES
from starhouse.jobs.staged import date_sql, id_sql
from starhouse.plans.rental_model import current_customers, current_rentals
from starhouse.sources.tables import read_table


def _month(day: Column) -> Column:
    """The first day of a day's month."""
    return F.trunc(day.cast("date"), "month")


def rentals_per_staff_month(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, clerk and month: the feed's rows, which add up to its snapshot's count, and the
    rentals handled. A rental counts once, by its current version; in the landed feed, whose ids
    may be invalid, rows equal in all columns are one rental."""
    rentals, landed = read_table(spark, root, "rentals"), read_table(spark, root, "landed_rentals")
    month = _month(F.col("rental_date")).alias("month")
    versions = rentals.select("staff_id", month, F.lit(1).alias("rows"), F.lit(0).alias("handled"))
    current = current_rentals(rentals, ["staff_id", "rental_date"]).select("staff_id", month, F.lit(0).alias("rows"), F.lit(1).alias("handled"))
    different = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("rows")).select(
        digits_to_long("staff_id").alias("staff_id"), _month(parse_date_text("rental_date")).alias("month"), "rows", F.lit(1).alias("handled"))
    feeds = [(rows.withColumn("feed", F.lit(feed))) for feed, rows in (("rentals", versions.unionByName(current)), ("landed_rentals", different))]
    return feeds[0].unionByName(feeds[1]).groupBy("feed", "staff_id", "month").agg(F.sum("rows").alias("snapshot_rows"), F.sum("handled").alias("rentals"))


RENTALS_PER_STAFF_MONTH_SQL = f"""WITH {CURRENT_ROWS_CTES},
served AS (
  SELECT 'rentals' AS feed, staff_id, rental_date AS day, 1 AS rows, 0 AS handled FROM rentals
  UNION ALL SELECT 'rentals', staff_id, rental_date, 0, 1 FROM cur_rentals
  UNION ALL SELECT 'landed_rentals', {id_sql('staff_id')}, {date_sql('rental_date')}, 1, 0 FROM landed_rentals
  UNION ALL SELECT 'landed_rentals', {id_sql('staff_id')}, {date_sql('rental_date')}, 0, 1 FROM (SELECT DISTINCT * FROM landed_rentals))
SELECT feed, staff_id, CAST(date_trunc('month', day) AS DATE) AS month, sum(rows) AS snapshot_rows, sum(handled) AS rentals
FROM served GROUP BY ALL"""


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """For the customers who signed up in a month: how many of them rent in each later month in
    which anybody rents."""
    customers = current_customers(read_table(spark, root, "customers"), ["create_date"]).where("create_date IS NOT NULL")
    customers = customers.select("customer_id", _month(F.col("create_date")).alias("cohort_month"))
    rentals = current_rentals(read_table(spark, root, "rentals"), ["customer_id", "rental_date"]).where("rental_date IS NOT NULL")
    active = rentals.select("customer_id", _month(F.col("rental_date")).alias("month")).distinct()
    renting = active.join(customers, "customer_id").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("renting_customers"))
    # All months make one short list, twelve a year, which every cohort gets.
    months = active.groupBy(F.lit(1).alias("_every")).agg(F.collect_set("month").alias("_months"))
    cohorts = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers")).withColumn("_every", F.lit(1))
    later = cohorts.join(months, "_every").select("cohort_month", "cohort_customers", F.explode("_months").alias("month")).where("month > cohort_month")
    found = later.join(renting, ["cohort_month", "month"], "left").withColumn("renting_customers", F.coalesce("renting_customers", F.lit(0)))
    return found.select("cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                        "cohort_customers", "renting_customers", (F.col("renting_customers") / F.col("cohort_customers")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {CURRENT_ROWS_CTES},
joined AS (SELECT customer_id, CAST(date_trunc('month', create_date) AS DATE) AS cohort_month FROM cur_customers WHERE create_date IS NOT NULL),
rented AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM cur_rentals WHERE rental_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS customers FROM joined GROUP BY cohort_month),
again AS (SELECT cohort_month, month, count(*) AS customers FROM joined JOIN rented USING (customer_id) GROUP BY ALL)
SELECT s.cohort_month, m.month, date_diff('month', s.cohort_month, m.month) AS months_since, s.customers AS cohort_customers,
       coalesce(a.customers, 0) AS renting_customers, coalesce(a.customers, 0) / s.customers AS retention
FROM sizes s JOIN (SELECT DISTINCT month FROM rented) m ON m.month > s.cohort_month
LEFT JOIN again a ON a.cohort_month = s.cohort_month AND a.month = m.month"""
