"""Warehouse maintenance jobs: incremental upserts of a dimension and of the fact, and the
monthly holiday calendar refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.calendar import date_attributes, horizon_end, horizon_start, wall_clock
from starhouse.functions.holidays import us_holidays
from starhouse.jobs.sql_common import DIRECT_STAR_CTES, us_holidays_cte
from starhouse.operators.calendar_ops import DIM_DATE_COLUMNS, activity_dates, date_dimension, date_spine, flag_holidays
from starhouse.operators.keys import assign_surrogate_keys
from starhouse.operators.upsert import scd1_upsert
from starhouse.operators.versions import latest_by_key
from starhouse.plans.direct_load import (
    DIM_CUSTOMER_COLUMNS, FACT_COLUMNS, customer_rows, date_rows, fact_rows, film_rows, keyed_dimension, upsert_fact,
)
from starhouse.plans.rental_model import customer_geography
from starhouse.runtime import new_run_folder
from starhouse.sources.tables import read_tables
from starhouse.sources.versioned import read_current, write_new_version

CUSTOMER_CUTOFF = dt.datetime(2024, 1, 1)
FACT_CUTOFF = dt.datetime(2024, 7, 1)
REFRESH_RUN_DAY = dt.date(2024, 12, 26)


def upsert_dimension_version(spark: SparkSession, table_root: str, batch: DataFrame, natural_key: str,
                             key_col: str) -> DataFrame:
    """Merge a batch into the current version of a dimension, write the merge as the next
    version (readers switch once it is complete) and return it as read back."""
    current = read_current(spark, table_root)
    merged = scd1_upsert(current, batch, natural_key, key_col)
    return spark.read.parquet(write_new_version(merged, table_root))


def incremental_customer_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = CUSTOMER_CUTOFF,
                                out_root: str | None = None) -> DataFrame:
    """Build the customer dimension from rows before ``cutoff``, then apply the changed and
    new customers from rows at or after it as a type 1 upsert."""
    t = read_tables(spark, root, ("customers", "addresses", "cities", "countries"))
    before = dict(t, customers=t["customers"].where(F.col("last_update") < wall_clock(cutoff)))
    table_root = f"{out_root or new_run_folder(spark, 'customer-upsert')}/dim_customer"
    target = assign_surrogate_keys(customer_rows(before), ["customer_id"], "customer_key").select(
        *DIM_CUSTOMER_COLUMNS)
    write_new_version(target, table_root)
    changed = latest_by_key(t["customers"].where(F.col("last_update") >= wall_clock(cutoff)), "customer_id")
    batch = customer_geography(changed, t["addresses"], t["cities"], t["countries"])
    return upsert_dimension_version(spark, table_root, batch, "customer_id", "customer_key")


INCREMENTAL_CUSTOMER_UPSERT_SQL = """
WITH cur_before AS (
  SELECT * FROM customers WHERE last_update < TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
target AS (
  SELECT row_number() OVER (ORDER BY c.customer_id) AS customer_key, c.customer_id, c.first_name, c.last_name,
         c.email, a.address, ci.city, co.country
  FROM cur_before c JOIN addresses a ON c.address_id = a.address_id JOIN cities ci ON a.city_id = ci.city_id
  JOIN countries co ON ci.country_id = co.country_id),
batch_rows AS (
  SELECT * FROM customers WHERE last_update >= TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
batch AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, a.address, ci.city, co.country
  FROM batch_rows c JOIN addresses a ON c.address_id = a.address_id JOIN cities ci ON a.city_id = ci.city_id
  JOIN countries co ON ci.country_id = co.country_id)
SELECT t.customer_key, t.customer_id, t.first_name, t.last_name, t.email, t.address, t.city, t.country
FROM target t WHERE t.customer_id NOT IN (SELECT customer_id FROM batch)
UNION ALL
SELECT t.customer_key, b.* FROM batch b JOIN target t ON b.customer_id = t.customer_id
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM target) + row_number() OVER (ORDER BY b.customer_id), b.*
FROM batch b WHERE b.customer_id NOT IN (SELECT customer_id FROM target)"""


def incremental_fact_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = FACT_CUTOFF,
                            out_root: str | None = None) -> DataFrame:
    """Load the fact from rental rows before ``cutoff``, then upsert the rows that arrived
    at or after it: late returns update their rental, new rentals get the next keys."""
    t = read_tables(spark, root, ("customers", "addresses", "cities", "countries", "films", "languages",
                                  "film_categories", "categories", "inventory", "rentals"))
    base = f"{out_root or new_run_folder(spark, 'fact-upsert')}"
    dim_customer = spark.read.parquet(write_new_version(
        keyed_dimension(customer_rows(t), "customer_id", "customer_key", DIM_CUSTOMER_COLUMNS, None),
        f"{base}/dim_customer"))
    dim_film = spark.read.parquet(write_new_version(
        keyed_dimension(film_rows(t), "film_id", "film_key",
                        ["film_key", "film_id", "title", "description", "release_year", "language", "category"],
                        None), f"{base}/dim_film"))
    early = t["rentals"].where(F.col("last_update") < wall_clock(cutoff))
    late = t["rentals"].where(F.col("last_update") >= wall_clock(cutoff))
    state = assign_surrogate_keys(fact_rows(latest_by_key(early, "rental_id"), t["inventory"], dim_customer, dim_film),
                                  ["rental_id"], "rental_key").select(*FACT_COLUMNS)
    fact_root = f"{base}/fact_rentals"
    write_new_version(state, fact_root)
    dates_root = f"{base}/dim_date"
    write_new_version(date_rows(early, None, None), dates_root)
    write_new_version(date_rows(late, read_current(spark, dates_root), None), dates_root)
    arrived = latest_by_key(late, "rental_id")
    merged = upsert_fact(read_current(spark, fact_root), fact_rows(arrived, t["inventory"], dim_customer, dim_film), arrived)
    return spark.read.parquet(write_new_version(merged, fact_root))


INCREMENTAL_FACT_UPSERT_SQL = f"""WITH {DIRECT_STAR_CTES},
state_rows AS (
  SELECT r.rental_id, CAST(r.rental_date AS DATE) AS rental_date, CAST(r.return_date AS DATE) AS return_date,
         dc.customer_key, df.film_key, CAST(strftime(r.rental_date, '%Y%m%d') AS INTEGER) AS date_key
  FROM (SELECT * FROM rentals WHERE last_update < TIMESTAMP '2024-07-01 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1) r
  JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN dim_customer dc ON r.customer_id = dc.customer_id JOIN dim_film df ON i.film_id = df.film_id),
state AS (SELECT row_number() OVER (ORDER BY rental_id) AS rental_key, * FROM state_rows),
full_fact AS (SELECT * FROM fact_rows)
SELECT s.rental_key, f.rental_id, f.rental_date, f.return_date, f.customer_key, f.film_key, f.date_key
FROM full_fact f JOIN state s ON f.rental_id = s.rental_id
UNION ALL
SELECT (SELECT coalesce(max(rental_key), 0) FROM state) + row_number() OVER (ORDER BY f.rental_id),
       f.rental_id, f.rental_date, f.return_date, f.customer_key, f.film_key, f.date_key
FROM full_fact f WHERE f.rental_id NOT IN (SELECT rental_id FROM state)"""


def refresh_calendar(existing: DataFrame, run_day: dt.date) -> DataFrame:
    """Extend a date dimension over the rolling horizon of ``run_day`` and refresh the
    holiday flags inside it; rows outside the horizon are kept as they are. On dates
    already present only ``is_holiday`` changes."""
    spark = existing.sparkSession
    bounds = spark.range(1).select(F.lit(run_day).alias("run_day"))
    start, end = horizon_start("run_day"), horizon_end("run_day")
    first_year = run_day.year
    last_year = (dt.date(run_day.year, run_day.month, 1) + dt.timedelta(days=365)).year
    horizon = flag_holidays(date_spine(bounds, start, end, "date"), "date", us_holidays(spark, first_year, last_year),
                            "_flag")
    joined = existing.select(*DIM_DATE_COLUMNS).join(horizon, "date", "full_outer")
    attrs = date_attributes(F.col("date"), prefix="_new_")
    with_new = joined.select("*", *attrs)
    keep_or_new = [F.coalesce(F.col(c), F.col(f"_new_{c}")).alias(c)
                   for c in ("date_key", "day", "month", "year", "day_of_week", "is_weekend", "quarter")]
    holiday = F.when(F.col("_flag").isNotNull(), F.col("_flag")).otherwise(F.col("is_holiday")).alias("is_holiday")
    return with_new.select("date", holiday, *keep_or_new).select(*DIM_DATE_COLUMNS)


def refresh_holiday_calendar(spark: SparkSession, root: str, as_of: dt.date = REFRESH_RUN_DAY,
                             out_root: str | None = None) -> DataFrame:
    """The monthly calendar refresh run on ``as_of`` against a date dimension of every
    rental and return date, written as a new version of dim_date."""
    rentals = read_tables(spark, root, ("rentals",))["rentals"]
    table_root = f"{out_root or new_run_folder(spark, 'calendar-refresh')}/dim_date"
    write_new_version(date_dimension(activity_dates(rentals, out_col="date"), "date"), table_root)
    refreshed = refresh_calendar(read_current(spark, table_root), as_of)
    return spark.read.parquet(write_new_version(refreshed, table_root))


REFRESH_HOLIDAY_CALENDAR_SQL = f"""WITH activity_days AS (
  SELECT CAST(rental_date AS DATE) AS d FROM rentals WHERE rental_date IS NOT NULL
  UNION SELECT CAST(return_date AS DATE) FROM rentals WHERE return_date IS NOT NULL),
horizon AS (SELECT CAST(unnest(generate_series(DATE '2024-12-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
{us_holidays_cte("2024", "2025")},
all_days AS (SELECT d FROM activity_days UNION SELECT d FROM horizon)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year, strftime(d, '%A') AS day_of_week,
       CASE WHEN d IN (SELECT d FROM horizon) THEN d IN (SELECT holiday_date FROM holidays) ELSE false END
         AS is_holiday,
       dayofweek(d) IN (0, 6) AS is_weekend, CAST(quarter(d) AS INTEGER) AS quarter
FROM all_days"""
