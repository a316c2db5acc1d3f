"""Jobs that build the rental star schema and answer the five reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.holidays import holidays_between_years_of
from starhouse.jobs.sql_common import CURRENT_ROWS_CTES, DIRECT_STAR_CTES, us_holidays_cte
from starhouse.operators.calendar_ops import activity_dates, date_dimension
from starhouse.operators.keys import assign_surrogate_keys
from starhouse.plans import reports
from starhouse.plans.direct_load import (
    DIM_CUSTOMER_COLUMNS, DIM_FILM_COLUMNS, customer_rows, date_rows, fact_rows, film_rows, load_direct,
)
from starhouse.plans.rental_model import current_rentals
from starhouse.runtime import new_run_folder
from starhouse.sources.tables import read_tables
from starhouse.sources.versioned import write_new_version

STAR_SOURCES = ("customers", "addresses", "cities", "countries", "films", "languages",
                "film_categories", "categories", "inventory", "rentals")


def _reported(spark: SparkSession, root: str, number_customers: bool = False) -> dict[str, DataFrame]:
    """The star's tables as the reports count them. Natural ids stand in for surrogate keys, which
    only a report that returns them needs; so nothing is numbered or written first."""
    t = read_tables(spark, root, STAR_SOURCES)
    customers, films = customer_rows(t), film_rows(t).withColumn("film_key", F.col("film_id"))
    customers = assign_surrogate_keys(customers, ["customer_id"], "customer_key") if number_customers else customers.withColumn("customer_key", F.col("customer_id"))
    rentals = current_rentals(t["rentals"], ["rental_date", "return_date", "inventory_id", "customer_id"])
    return {"dim_customer": customers, "dim_film": films, "dim_date": date_rows(t["rentals"], None, None),
            "fact_rentals": fact_rows(rentals, t["inventory"], customers, films)}


def load_warehouse_direct(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Build (or update, when ``warehouse_root`` already holds a star) the star schema by
    the direct load and return the fact rows as stored."""
    target = warehouse_root or new_run_folder(spark, "direct-warehouse")
    star = load_direct(spark, read_tables(spark, root, STAR_SOURCES), target)
    return star["fact_rentals"]


LOAD_WAREHOUSE_DIRECT_SQL = f"WITH {DIRECT_STAR_CTES} SELECT * FROM fact_rentals"


#: Customers with a known country, and the day, customer and film of each current rental that the
#: star counts, straight from the source tables.
REPORTED_RENTALS_CTES = CURRENT_ROWS_CTES + """,
located AS (
  SELECT customer_id, first_name, last_name FROM cur_customers WHERE address_id IN (
    SELECT address_id FROM addresses WHERE city_id IN (
      SELECT city_id FROM cities WHERE country_id IN (SELECT country_id FROM countries)))),
reported AS (
  SELECT CAST(rental_date AS DATE) AS day, customer_id, film_id
  FROM cur_rentals JOIN (SELECT inventory_id, film_id FROM inventory) USING (inventory_id)
  WHERE customer_id IN (SELECT customer_id FROM located)
    AND film_id IN (SELECT film_id FROM films WHERE language_id IN (SELECT language_id FROM languages))
    AND film_id IN (SELECT film_id FROM film_categories WHERE category_id IN (SELECT category_id FROM categories)))
"""


def rentals_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Report 1 on a first direct load: rentals per customer surrogate key."""
    return reports.rentals_per_customer(_reported(spark, root, number_customers=True)["fact_rentals"])


RENTALS_PER_CUSTOMER_SQL = f"""WITH {REPORTED_RENTALS_CTES}
SELECT numbered.position AS customer_key, count(*) AS RentalCount
FROM reported JOIN (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS position FROM located) numbered USING (customer_id)
GROUP BY numbered.position"""


def rentals_per_date(spark: SparkSession, root: str) -> DataFrame:
    """Report 2: rentals per rental date."""
    return reports.rentals_per_date(_reported(spark, root)["fact_rentals"])


RENTALS_PER_DATE_SQL = f"""WITH {REPORTED_RENTALS_CTES}
SELECT day AS rental_date, count(*) AS RentalsCount FROM reported GROUP BY day"""


def rentals_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Report 3: rentals per day of the week through the date dimension."""
    star = _reported(spark, root)
    return reports.rentals_per_weekday(star["fact_rentals"], star["dim_date"])


RENTALS_PER_WEEKDAY_SQL = f"""WITH {REPORTED_RENTALS_CTES}
SELECT dayname(day) AS day_of_week, count(*) AS RentalsCount FROM reported WHERE day IS NOT NULL GROUP BY 1"""


def rentals_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Report 4: rentals per film category name."""
    star = _reported(spark, root)
    return reports.rentals_per_category(star["fact_rentals"], star["dim_film"])


RENTALS_PER_CATEGORY_SQL = f"""WITH {REPORTED_RENTALS_CTES}
SELECT category, count(*) AS RentalsCount
FROM reported JOIN (SELECT film_id, arg_max(name, category_id) AS category
                    FROM film_categories JOIN categories USING (category_id) GROUP BY film_id) USING (film_id)
GROUP BY category"""


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Report 5: the ten customers with the most rentals."""
    star = _reported(spark, root)
    return reports.top_customers(star["fact_rentals"], star["dim_customer"])


TOP_CUSTOMERS_SQL = f"""WITH {REPORTED_RENTALS_CTES}
SELECT first_name || ' ' || last_name AS FullName, rented AS RentalCount
FROM located JOIN (SELECT customer_id, count(*) AS rented FROM reported GROUP BY customer_id) USING (customer_id)
ORDER BY rented DESC, customer_id LIMIT 10"""


def _write_and_read(spark: SparkSession, df: DataFrame, label: str, table: str,
                    out_root: str | None) -> DataFrame:
    root = out_root or new_run_folder(spark, label)
    return spark.read.parquet(write_new_version(df, f"{root}/{table}"))


def build_dim_customer(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The customer dimension of a first load: resolved geography, keys by customer_id."""
    t = read_tables(spark, root, ("customers", "addresses", "cities", "countries"))
    dim = assign_surrogate_keys(customer_rows(t), ["customer_id"], "customer_key").select(*DIM_CUSTOMER_COLUMNS)
    return _write_and_read(spark, dim, "dim-customer", "dim_customer", out_root)


BUILD_DIM_CUSTOMER_SQL = f"WITH {DIRECT_STAR_CTES} SELECT * FROM dim_customer"


def build_dim_film(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The film dimension of a first load: language, top category, keys by film_id."""
    t = read_tables(spark, root, ("films", "languages", "film_categories", "categories"))
    dim = assign_surrogate_keys(film_rows(t), ["film_id"], "film_key").select(*DIM_FILM_COLUMNS)
    return _write_and_read(spark, dim, "dim-film", "dim_film", out_root)


BUILD_DIM_FILM_SQL = f"WITH {DIRECT_STAR_CTES} SELECT * FROM dim_film"


def build_dim_category(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The category dimension: keys by category_id, names kept exactly."""
    cats = read_tables(spark, root, ("categories",))["categories"]
    dim = assign_surrogate_keys(cats.select("category_id", "name", "last_update"), ["category_id"],
                                "category_key")
    return _write_and_read(spark, dim, "dim-category", "dim_category", out_root)


BUILD_DIM_CATEGORY_SQL = """
SELECT row_number() OVER (ORDER BY category_id) AS category_key, category_id, name, last_update
FROM categories"""


def build_dim_date(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The date dimension over every rental and return date, with US holiday flags."""
    rentals = read_tables(spark, root, ("rentals",))["rentals"]
    days = activity_dates(rentals, out_col="date")
    dim = date_dimension(days, "date", holidays_between_years_of(days, "date"))
    return _write_and_read(spark, dim, "dim-date", "dim_date", out_root)


BUILD_DIM_DATE_SQL = f"""WITH activity_days AS (
  SELECT CAST(rental_date AS DATE) AS d FROM rentals WHERE rental_date IS NOT NULL
  UNION SELECT CAST(return_date AS DATE) FROM rentals WHERE return_date IS NOT NULL),
bounds AS (SELECT min(year(d)) AS lo, max(year(d)) AS hi FROM activity_days),
{us_holidays_cte("(SELECT lo FROM bounds)", "(SELECT hi FROM bounds)")}
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year, strftime(d, '%A') AS day_of_week,
       d IN (SELECT holiday_date FROM holidays) AS is_holiday,
       dayofweek(d) IN (0, 6) AS is_weekend, CAST(quarter(d) AS INTEGER) AS quarter
FROM activity_days"""
