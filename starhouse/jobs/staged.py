"""The staged load, the same load from CSV copies, the declared star tables, and the customer dimension."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.jobs.sql_common import CURRENT_ROWS_CTES
from starhouse.jobs.star import STAR_SOURCES
from starhouse.plans import staged_load as staged
from starhouse.plans.rental_model import current_rentals
from starhouse.runtime import new_run_folder
from starhouse.sources import catalog
from starhouse.sources.daily_parquet import with_day, write_days
from starhouse.sources.landing import read_csv_text, snapshot_tables
from starhouse.sources.tables import as_text, read_tables
from starhouse.sources.versioned import current_star, current_star_path, write_new_version, write_star_version

STAGED_INPUTS = ("landed_rentals", "customers", "addresses", "cities", "countries", "films", "languages",
                 "film_categories", "categories", "inventory")
STAGED_TABLES = ["dim_customer", "dim_film", "dim_category", "dim_date", "fact_rentals", "unknown_copy_rentals"]
#: Published star tables and the column each is split by day on.
PUBLISH_BY = (("dim_customer", "create_date", "customer_key"), ("dim_film", "last_update", "film_key"),
              ("dim_category", "last_update", "category_key"), ("dim_date", "date", "date_key"),
              ("fact_rentals", "rental_date", "rental_key"))

DIM_CUSTOMER_STAGED_COLUMNS = ["customer_key", "customer_id", "first_name", "last_name", "email",
                               "address", "city", "country"]


def store_staged(spark: SparkSession, cleaned: dict[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """Rebuild the whole star from cleaned inputs as one new version under ``out_root/star``,
    publish it by day under ``published`` in the folder of that version, and return the tables
    as stored. Days that only an older version had are thereby published no more."""
    version = write_star_version(staged.staged_star(cleaned), f"{out_root}/star")
    stored = current_star(spark, f"{out_root}/star", STAGED_TABLES)
    for name, time_col, key in PUBLISH_BY:
        write_days(with_day(stored[name], time_col), f"{version}/published/{name}", sort_cols=[key])
    return stored


def load_staged(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> dict[str, DataFrame]:
    """Clean the inputs and rebuild the star from them (see ``store_staged``)."""
    return store_staged(spark, staged.clean_inputs(tables), out_root)


def load_warehouse_staged(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The staged load over the source tables; returns the fact rows of closed rentals."""
    stored = load_staged(spark, read_tables(spark, root, STAGED_INPUTS), out_root or new_run_folder(spark, "staged"))
    return stored["fact_rentals"].drop("rental_id")


def land_and_load(spark: SparkSession, tables: dict[str, DataFrame], landing_root: str, out_root: str) -> dict[str, DataFrame]:
    """Copy source tables to a CSV landing zone and rebuild the star from the copies alone, with the
    current rows of ``rentals``; return the tables as stored.

    ``tables`` may come from anywhere, also from a database by ``jdbc_table_scan``. A new copy replaces
    the one before. If a table can't be copied, the load stops and the star stays as it was.
    """
    copied = {r.table_name: r.status for r in snapshot_tables(spark, {name: as_text(df) for name, df in tables.items()}, landing_root).collect()}
    if failed := [name for name, status in copied.items() if status == "failed"]:
        raise RuntimeError(f"could not land {', '.join(sorted(failed))}")
    landed = {name: read_csv_text(spark, f"{landing_root}/{name}", df.columns) if copied[name] == "copied" else as_text(df).limit(0) for name, df in tables.items()}
    cleaned = {name: staged.clean_table(text, name) for name, text in landed.items()}
    # Four steps of the load read the current rentals; stored, they are parsed and compared only once.
    cleaned["landed_rentals"] = spark.read.parquet(write_new_version(current_rentals(cleaned.pop("rentals")), f"{out_root}/current_rentals"))
    return store_staged(spark, cleaned, out_root)


def load_warehouse_from_landing(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Land the source tables as CSV, rebuild the star from the landed copies and return the fact rows of
    closed rentals."""
    target = out_root or new_run_folder(spark, "landed")
    return land_and_load(spark, read_tables(spark, root, STAR_SOURCES), f"{target}/landing", target)["fact_rentals"]


LOAD_WAREHOUSE_FROM_LANDING_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT row_number() OVER (ORDER BY rental_id) AS rental_key, rental_id, CAST(rental_date AS DATE) AS rental_date, CAST(return_date AS DATE) AS return_date,
       customer_key, film_key, CAST(strftime(rental_date, '%Y%m%d') AS INTEGER) AS date_key, customer_name, film_title
FROM cur_rentals
JOIN (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key, first_name || ' ' || last_name AS customer_name FROM cur_customers) USING (customer_id)
JOIN (SELECT inventory_id, film_id FROM inventory) USING (inventory_id)
JOIN (SELECT film_id, row_number() OVER (ORDER BY film_id) AS film_key, title AS film_title FROM films) USING (film_id)
WHERE rental_date IS NOT NULL AND return_date IS NOT NULL"""


#: The star's tables and columns as the catalog declares them, for reports and any other SQL.
DECLARED = {
    "dim_customer": "customer_key bigint, customer_id bigint, first_name string, last_name string, email string, address string, city string, country string",
    "dim_film": "film_key bigint, film_id bigint, title string, description string, release_year int, language string, category string",
    "dim_date": "date_key int, date date, day int, month int, year int, day_of_week string, is_holiday boolean, is_weekend boolean, quarter int",
    "dim_category": "category_key bigint, category_id bigint, name string",
    "fact_rentals": "rental_key bigint, rental_date date, return_date date, customer_key bigint, film_key bigint, date_key int, customer_name string, film_title string",
}


def declare_star(spark: SparkSession, star_root: str, database: str) -> DataFrame:
    """Declare the five tables over the current version of the star, or move them to it after a reload.
    Return ``table_name``, ``position``, ``column_name``, ``data_type`` and ``row_count`` of every column."""
    catalog.create_database(spark, database, "rental star schema", f"{star_root}/_catalog_{database}")
    version = current_star_path(spark, star_root, STAGED_TABLES)
    reports = []
    for name, columns in DECLARED.items():
        table = catalog.declare_table_at(spark, database, name, columns, f"{version}/{name}")
        fields = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields, 1)]
        described = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type")) for i, c, t in fields])
        reports.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), F.inline(described), "row_count"))
    return reduce(DataFrame.unionByName, reports).select("table_name", "position", "column_name", "data_type", "row_count")


def register_star_tables(spark: SparkSession, root: str, out_root: str | None = None, database: str | None = None) -> DataFrame:
    """Run the staged load and declare its star in the catalog."""
    target = out_root or new_run_folder(spark, "declared")
    load_staged(spark, read_tables(spark, root, STAGED_INPUTS), target)
    return declare_star(spark, f"{target}/star", database or f"rental_star_{uuid.uuid4().hex[:8]}")


_TIME_OK = ("(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            "AND substr({c}, 1, 4) <> '0000' AND (length({c}) = 10 OR (CAST(substr({c}, 12, 2) AS INTEGER) < 24 "
            "AND CAST(substr({c}, 15, 2) AS INTEGER) < 60 AND CAST(substr({c}, 18, 2) AS INTEGER) < 60)))")


def date_sql(c: str) -> str:
    return f"CASE WHEN {_TIME_OK.format(c=c)} THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END"


def id_sql(c: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END, 0)"


STAGED_DIM_CUSTOMER_CTE = """
sc AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1),
staged_dim_customer AS (
  SELECT row_number() OVER (ORDER BY sc.customer_id) AS customer_key, sc.customer_id,
         coalesce(sc.first_name, '') AS first_name, coalesce(sc.last_name, '') AS last_name,
         coalesce(sc.email, '') AS email,
         CASE WHEN a.address_id IS NOT NULL THEN coalesce(a.address, '') END AS address,
         CASE WHEN ci.city_id IS NOT NULL THEN coalesce(ci.city, '') END AS city,
         CASE WHEN co.country_id IS NOT NULL THEN coalesce(co.country, '') END AS country
  FROM sc LEFT JOIN addresses a ON sc.address_id = a.address_id
  LEFT JOIN cities ci ON a.city_id = ci.city_id LEFT JOIN countries co ON ci.country_id = co.country_id)
"""

LOAD_WAREHOUSE_STAGED_SQL = f"""WITH {STAGED_DIM_CUSTOMER_CTE},
staged_dim_film AS (SELECT row_number() OVER (ORDER BY film_id) AS film_key, film_id, coalesce(title, '') AS title
                    FROM films),
l AS (SELECT {id_sql('rental_id')} AS rid, {id_sql('customer_id')} AS cid, {id_sql('inventory_id')} AS iid,
             {date_sql('rental_date')} AS rd, {date_sql('return_date')} AS ret FROM landed_rentals),
f AS (SELECT l.rid, l.rd, l.ret, dc.customer_key, df.film_key,
             dc.first_name || ' ' || dc.last_name AS customer_name, df.title AS film_title
      FROM l JOIN staged_dim_customer dc ON l.cid = dc.customer_id
      JOIN inventory i ON l.iid = i.inventory_id JOIN staged_dim_film df ON i.film_id = df.film_id
      WHERE l.rd IS NOT NULL AND l.ret IS NOT NULL)
SELECT row_number() OVER (ORDER BY rid, rd, ret, customer_key, film_key) AS rental_key, rd AS rental_date,
       ret AS return_date, customer_key, film_key, CAST(strftime(rd, '%Y%m%d') AS INTEGER) AS date_key,
       customer_name, film_title
FROM f"""


def build_dim_customer_staged(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The staged load's customer dimension, replacing the whole table with a new version."""
    t = read_tables(spark, root, ("customers", "addresses", "cities", "countries"))
    dim = staged.staged_dim_customer(staged.clean_inputs(t)).select(*DIM_CUSTOMER_STAGED_COLUMNS)
    target = f"{out_root or new_run_folder(spark, 'staged-customer')}/dim_customer"
    return spark.read.parquet(write_new_version(dim, target))


BUILD_DIM_CUSTOMER_STAGED_SQL = f"WITH {STAGED_DIM_CUSTOMER_CTE} SELECT * FROM staged_dim_customer"


REGISTER_STAR_TABLES_SQL = f"""WITH days AS (
  SELECT {date_sql('rental_date')} AS d FROM landed_rentals UNION SELECT {date_sql('return_date')} FROM landed_rentals),
sizes AS (
  SELECT 'dim_customer' AS table_name, count(DISTINCT customer_id) AS row_count FROM customers
  UNION ALL SELECT 'dim_film', count(*) FROM films UNION ALL SELECT 'dim_category', count(*) FROM categories
  UNION ALL SELECT 'dim_date', count(d) FROM days UNION ALL SELECT 'fact_rentals', count(*) FROM ({LOAD_WAREHOUSE_STAGED_SQL})),
declared AS (SELECT * FROM (VALUES {", ".join(f"('{t}', {i}, '{c.split()[0]}', '{c.split()[1]}')" for t, columns in DECLARED.items() for i, c in enumerate(columns.split(", "), 1))})
             v(table_name, position, column_name, data_type))
SELECT table_name, position, column_name, data_type, row_count FROM declared JOIN sizes USING (table_name)"""
