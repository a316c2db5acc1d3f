"""Jobs on the history of customers and of monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.jobs.sql_common import CURRENT_ROWS_CTES
from starhouse.plans.history import customer_history, link_versions, monthly_restatements
from starhouse.plans.rental_model import current_rentals
from starhouse.runtime import new_run_folder
from starhouse.sources.tables import read_table, read_tables
from starhouse.sources.versioned import current_star, write_star_version

HISTORY_TABLES = ["dim_customer_history", "fact_rental_versions"]


def load_warehouse_with_history(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Store every version of the customers, and the rentals linked to the version that held when they
    started; return the latter. Both tables are one new version of ``warehouse_root``; customer versions
    that an earlier one holds keep their keys."""
    t = read_tables(spark, root, ("customers", "addresses", "cities", "countries", "rentals"))
    target = warehouse_root or new_run_folder(spark, "history")
    stored = current_star(spark, target, HISTORY_TABLES)
    history = customer_history(t["customers"], stored and stored["dim_customer_history"])
    rentals = current_rentals(t["rentals"], ["rental_date", "customer_id"])
    write_star_version({"dim_customer_history": history, "fact_rental_versions": link_versions(rentals, history, t["addresses"], t["cities"], t["countries"])}, target)
    return current_star(spark, target, HISTORY_TABLES)["fact_rental_versions"]


LOAD_WAREHOUSE_WITH_HISTORY_SQL = f"""WITH {CURRENT_ROWS_CTES},
versions AS (SELECT DISTINCT customer_id, address_id, last_update FROM customers),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY customer_id, last_update) AS version_key,
         last_update = max(last_update) OVER (PARTITION BY customer_id) AS newest,
         last_update = min(last_update) OVER (PARTITION BY customer_id) AS oldest FROM versions)
SELECT r.rental_id, r.rental_date, v.customer_id, v.version_key AS customer_version_key, v.last_update AS version_time,
       v.newest AS is_latest, ci.city, co.country
FROM cur_rentals r JOIN numbered v ON r.customer_id = v.customer_id AND (v.oldest OR v.last_update <= r.rental_date)
LEFT JOIN addresses a ON v.address_id = a.address_id LEFT JOIN cities ci ON a.city_id = ci.city_id
LEFT JOIN countries co ON ci.country_id = co.country_id
WHERE r.rental_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.rental_id ORDER BY v.last_update DESC) = 1"""


def monthly_report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each month's number of rentals, and of open ones, as reported at the start of every later month."""
    return monthly_restatements(read_table(spark, root, "rentals"))


MONTHLY_REPORT_RESTATEMENTS_SQL = """WITH
months AS (SELECT DISTINCT CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rentals WHERE rental_date IS NOT NULL),
moments AS (
  SELECT month, CAST(unnest(generate_series(month + INTERVAL 1 MONTH, (SELECT date_trunc('month', max(last_update)) + INTERVAL 1 MONTH FROM rentals),
                                            INTERVAL 1 MONTH)) AS DATE) AS as_of FROM months),
days AS (SELECT DISTINCT as_of FROM moments),
known AS (
  SELECT d.as_of, r.rental_id, max_by(struct_pack(m := date_trunc('month', rental_date), o := return_date IS NULL), last_update) AS newest
  FROM days d JOIN rentals r ON r.last_update < d.as_of GROUP BY ALL),
counted AS (
  SELECT CAST(newest.m AS DATE) AS month, as_of, count(*) AS n, count(*) FILTER (newest.o) AS still_out FROM known GROUP BY ALL),
reports AS (
  SELECT month, as_of, coalesce(n, 0) AS rentals, coalesce(still_out, 0) AS open_rentals FROM moments LEFT JOIN counted USING (month, as_of))
SELECT month, as_of, rentals, open_rentals,
       rentals / nullif(last_value(rentals) OVER (PARTITION BY month ORDER BY as_of ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS known_share
FROM reports"""
