"""Jobs that answer business questions across the warehouse: where copies lack, what to recommend,
which accounts belong together, and the cube behind the dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starhouse.jobs.sql_common import CURRENT_ROWS_CTES, DIRECT_STAR_CTES
from starhouse.jobs.star import STAR_SOURCES
from starhouse.plans.accounts import linked_accounts
from starhouse.plans.cube import rental_cube
from starhouse.plans.recommend import recommend
from starhouse.plans.rental_model import current_rentals
from starhouse.plans.stockouts import stockouts
from starhouse.runtime import new_run_folder
from starhouse.sources.tables import read_tables
from starhouse.sources.versioned import write_new_version

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def film_stockouts(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The periods before ``as_of`` in which every copy of a film in a store was out."""
    t = read_tables(spark, root, ("inventory", "rentals"))
    return stockouts(current_rentals(t["rentals"], ["rental_date", "return_date", "inventory_id"]), t["inventory"], as_of)


FILM_STOCKOUTS_SQL = f"""WITH {CURRENT_ROWS_CTES},
r AS (SELECT inventory_id, rental_date AS s, return_date AS e FROM cur_rentals WHERE rental_date < TIMESTAMP '2025-01-01'),
holds AS (
  SELECT inventory_id, s, least(TIMESTAMP '2025-01-01', coalesce(e, (SELECT min(n.s) FROM r n WHERE n.inventory_id = r.inventory_id AND n.s > r.s),
                                                                 TIMESTAMP '2025-01-01')) AS e FROM r),
held AS (SELECT h.*, film_id, store_id FROM holds h JOIN inventory USING (inventory_id) WHERE e > s),
places AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL),
times AS (SELECT film_id, store_id, s AS t FROM held UNION SELECT film_id, store_id, e FROM held),
spans AS (SELECT *, lead(t) OVER (PARTITION BY film_id, store_id ORDER BY t) AS t_end FROM times),
full_spans AS (
  SELECT sp.film_id, sp.store_id, p.copies, sp.t, sp.t_end
  FROM spans sp JOIN places p USING (film_id, store_id)
  JOIN held h ON h.film_id = sp.film_id AND h.store_id = sp.store_id AND h.s <= sp.t AND h.e >= sp.t_end
  GROUP BY ALL HAVING count(DISTINCT h.inventory_id) = p.copies),
marked AS (SELECT *, t IS DISTINCT FROM lag(t_end) OVER (PARTITION BY film_id, store_id ORDER BY t) AS fresh FROM full_spans),
grouped AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY film_id, store_id ORDER BY t) AS block FROM marked)
SELECT film_id, store_id, copies, min(t) AS out_from, max(t_end) AS out_until FROM grouped GROUP BY film_id, store_id, copies, block"""


def recommend_films(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Up to ``k`` films for each customer that they haven't rented yet, best first."""
    t = read_tables(spark, root, ("customers", "films", "inventory", "rentals"))
    return recommend(current_rentals(t["rentals"], ["customer_id", "inventory_id"]), t["customers"], t["films"], t["inventory"], k)


def link_customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of customer accounts that share addresses or e-mails, directly or through others."""
    t = read_tables(spark, root, ("customers", "addresses"))
    return linked_accounts(t["customers"], t["addresses"])


LINK_CUSTOMER_ACCOUNTS_SQL = """WITH RECURSIVE
shared AS (
  SELECT DISTINCT customer_id, 'a' || address_id AS v FROM customers WHERE address_id IN (SELECT address_id FROM addresses)
  UNION SELECT DISTINCT customer_id, 'e' || lower(trim(email)) FROM customers WHERE trim(email) <> ''),
links AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM shared x JOIN shared y USING (v) WHERE x.customer_id <> y.customer_id),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
grouped AS (SELECT a AS customer_id, least(a, min(b)) AS group_id FROM reach GROUP BY a)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM grouped"""


def build_rental_cube(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store all subtotals of the rentals by month, country, category and store, and return them."""
    target = f"{out_root or new_run_folder(spark, 'cube')}/rental_cube"
    return spark.read.parquet(write_new_version(rental_cube(read_tables(spark, root, STAR_SOURCES)), target))


BUILD_RENTAL_CUBE_SQL = f"""WITH {DIRECT_STAR_CTES}
SELECT CAST(date_trunc('month', f.rental_date) AS DATE) AS month, c.country, d.category, i.store_id, count(*) AS rentals,
       count(DISTINCT c.customer_id) AS customers, sum(rental_rate) AS income
FROM fact_rentals f JOIN dim_customer c USING (customer_key) JOIN dim_film d USING (film_key) JOIN films USING (film_id)
JOIN cur_rentals r ON f.rental_id = r.rental_id JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE f.rental_date IS NOT NULL GROUP BY CUBE (1, 2, 3, 4) HAVING count(*) > 0"""
