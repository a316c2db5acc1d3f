"""Jobs that flatten, label and audit the rental source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.calendar import days_between
from starhouse.functions.cleansing import code_point_length
from starhouse.jobs.sql_common import CURRENT_ROWS_CTES
from starhouse.operators.constraints import key_violations, orphan_references, union_all
from starhouse.plans import rental_model as model
from starhouse.runtime import new_run_folder
from starhouse.sources.tables import read_tables

GEO_TABLES = ("customers", "addresses", "cities", "countries")


def join_customer_geography(spark: SparkSession, root: str) -> DataFrame:
    """Current customers whose address, city and country all resolve, flattened."""
    t = read_tables(spark, root, GEO_TABLES)
    return model.customer_geography(model.current_customers(t["customers"]), t["addresses"], t["cities"],
                                    t["countries"], "inner")


JOIN_CUSTOMER_GEOGRAPHY_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT c.customer_id, c.first_name, c.last_name, c.email, a.address, ci.city, co.country
FROM cur_customers c JOIN addresses a ON c.address_id = a.address_id
JOIN cities ci ON a.city_id = ci.city_id JOIN countries co ON ci.country_id = co.country_id"""


def left_join_customer_geography(spark: SparkSession, root: str) -> DataFrame:
    """Every current customer, with geography NULL from the first unresolved link on."""
    t = read_tables(spark, root, GEO_TABLES)
    return model.customer_geography(model.current_customers(t["customers"]), t["addresses"], t["cities"],
                                    t["countries"], "left")


LEFT_JOIN_CUSTOMER_GEOGRAPHY_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT c.customer_id, c.first_name, c.last_name, c.email, a.address, ci.city, co.country
FROM cur_customers c LEFT JOIN addresses a ON c.address_id = a.address_id
LEFT JOIN cities ci ON a.city_id = ci.city_id LEFT JOIN countries co ON ci.country_id = co.country_id"""


def film_language_category(spark: SparkSession, root: str) -> DataFrame:
    """Films with their language name and the name of their highest category."""
    t = read_tables(spark, root, ("films", "languages", "film_categories", "categories"))
    return model.film_language_category(t["films"], t["languages"], t["film_categories"], t["categories"])


FILM_LANGUAGE_CATEGORY_SQL = """
WITH top_cat AS (SELECT fc.film_id, arg_max(c.name, c.category_id) AS category
                 FROM film_categories fc JOIN categories c ON fc.category_id = c.category_id GROUP BY fc.film_id)
SELECT f.film_id, f.title, f.description, f.release_year, l.name AS language, t.category
FROM films f JOIN languages l ON f.language_id = l.language_id JOIN top_cat t ON t.film_id = f.film_id"""


def left_join_rental_details(spark: SparkSession, root: str) -> DataFrame:
    """Every current rental with customer names, film id and title (NULL when unknown)."""
    t = read_tables(spark, root, ("rentals", "customers", "inventory", "films"))
    return model.rental_details(model.current_rentals(t["rentals"]), model.current_customers(t["customers"]),
                                t["inventory"], t["films"])


LEFT_JOIN_RENTAL_DETAILS_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT r.rental_id, r.rental_date, r.return_date, r.customer_id, r.inventory_id,
       c.first_name, c.last_name, i.film_id, f.title
FROM cur_rentals r LEFT JOIN cur_customers c ON r.customer_id = c.customer_id
LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN films f ON i.film_id = f.film_id"""


def find_orphan_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Current rentals whose copy or customer does not exist."""
    t = read_tables(spark, root, ("rentals", "inventory", "customers"))
    return model.orphan_rentals(model.current_rentals(t["rentals"]), t["inventory"], t["customers"])


FIND_ORPHAN_RENTALS_SQL = f"""WITH {CURRENT_ROWS_CTES},
f AS (SELECT r.rental_id, r.inventory_id, r.customer_id,
             r.inventory_id NOT IN (SELECT inventory_id FROM inventory) AS no_copy,
             r.customer_id NOT IN (SELECT customer_id FROM customers) AS no_cust
      FROM cur_rentals r)
SELECT rental_id, inventory_id, customer_id,
       CASE WHEN no_copy AND no_cust THEN 'both' WHEN no_copy THEN 'copy' ELSE 'customer' END AS missing
FROM f WHERE no_copy OR no_cust"""

#: Length limits, in characters, of the customer dimension's text columns, in check order.
CUSTOMER_LENGTH_LIMITS = (("first_name", 50), ("last_name", 50), ("email", 100), ("address", 100),
                          ("city", 50), ("country", 50))


def reject_reason(limits=CUSTOMER_LENGTH_LIMITS):
    """NULL when every value fits, else '<column> too long' for the first column that does
    not. NULL values pass."""
    reason = F.lit(None).cast("string")
    for name, limit in reversed(limits):
        reason = F.when(code_point_length(F.col(name)) > limit, F.lit(f"{name} too long")).otherwise(reason)
    return reason


def conform_and_reject_customers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Split current customers with geography into rows that fit the dimension's limits and
    rejected rows with a reason; both are written, and returned together as read back."""
    t = read_tables(spark, root, GEO_TABLES)
    rows = model.customer_geography(model.current_customers(t["customers"]), t["addresses"], t["cities"],
                                    t["countries"], "left")
    checked = rows.withColumn("reject_reason", reject_reason())
    target = out_root or new_run_folder(spark, "conform-customers")
    checked.where(F.col("reject_reason").isNull()).write.mode("overwrite").parquet(f"{target}/accepted")
    checked.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{target}/rejected")
    accepted = spark.read.parquet(f"{target}/accepted")
    rejected = spark.read.parquet(f"{target}/rejected")
    return accepted.unionByName(rejected)


CONFORM_AND_REJECT_CUSTOMERS_SQL = f"""WITH {CURRENT_ROWS_CTES},
g AS (SELECT c.customer_id, c.first_name, c.last_name, c.email, a.address, ci.city, co.country
      FROM cur_customers c LEFT JOIN addresses a ON c.address_id = a.address_id
      LEFT JOIN cities ci ON a.city_id = ci.city_id LEFT JOIN countries co ON ci.country_id = co.country_id)
SELECT *, CASE WHEN length(first_name) > 50 THEN 'first_name too long'
               WHEN length(last_name) > 50 THEN 'last_name too long'
               WHEN length(email) > 100 THEN 'email too long'
               WHEN length(address) > 100 THEN 'address too long'
               WHEN length(city) > 50 THEN 'city too long'
               WHEN length(country) > 50 THEN 'country too long' END AS reject_reason
FROM g"""

#: The single-column primary keys of the source tables.
PRIMARY_KEYS = (("countries", "country_id"), ("cities", "city_id"), ("languages", "language_id"),
                ("categories", "category_id"), ("addresses", "address_id"), ("customers", "customer_id"),
                ("films", "film_id"), ("inventory", "inventory_id"), ("rentals", "rental_id"))

#: References between source tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("cities", "country_id", "countries", "country_id"),
    ("addresses", "city_id", "cities", "city_id"),
    ("customers", "address_id", "addresses", "address_id"),
    ("films", "language_id", "languages", "language_id"),
    ("films", "original_language_id", "languages", "language_id"),
    ("film_categories", "film_id", "films", "film_id"),
    ("film_categories", "category_id", "categories", "category_id"),
    ("inventory", "film_id", "films", "film_id"),
    ("rentals", "inventory_id", "inventory", "inventory_id"),
    ("rentals", "customer_id", "customers", "customer_id"),
)


def check_key_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Primary key values that are NULL or held by more than one row, per table."""
    t = read_tables(spark, root, [name for name, _ in PRIMARY_KEYS])
    return union_all([key_violations(t[name], key, name) for name, key in PRIMARY_KEYS])


CHECK_KEY_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS row_count FROM {name} "
    f"GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL" for name, key in PRIMARY_KEYS)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reference values that point to no row of the referenced table, with row counts."""
    names = sorted({c for c, _, _, _ in FOREIGN_KEYS} | {p for _, _, p, _ in FOREIGN_KEYS})
    t = read_tables(spark, root, names)
    return union_all([orphan_references(t[child], ccol, t[parent], pcol, child)
                      for child, ccol, parent, pcol in FOREIGN_KEYS])


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{ccol}' AS child_column, {ccol} AS key_value, count(*) AS row_count "
    f"FROM {child} WHERE {ccol} IS NOT NULL AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
    f"GROUP BY {ccol}" for child, ccol, parent, pcol in FOREIGN_KEYS)

CUSTOMER_AUDIT_COLUMNS = ("store_id", "first_name", "last_name", "email", "address_id", "active", "create_date")


def customer_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """For each customer version after the first, the attributes that changed from the
    previous version (NULL against a value counts, text compared exactly)."""
    customers = read_tables(spark, root, ("customers",))["customers"]
    versions = customers.select("customer_id", "last_update", *CUSTOMER_AUDIT_COLUMNS).distinct()
    w = Window.partitionBy("customer_id").orderBy("last_update")
    prev = versions.select("customer_id", "last_update", *CUSTOMER_AUDIT_COLUMNS,
                           *[F.lag(c).over(w).alias(f"_p_{c}") for c in CUSTOMER_AUDIT_COLUMNS],
                           F.row_number().over(w).alias("_n"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in CUSTOMER_AUDIT_COLUMNS]))
    return prev.where(F.col("_n") > 1).select("customer_id", "last_update", changed.alias("changed_columns"))


def rental_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per rental: rows, versions, first and last update, whether it was first seen open
    and later closed, and how many days after the return (or start) the last version came."""
    rentals = read_tables(spark, root, ("rentals",))["rentals"]
    agg = rentals.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("last_update").alias("versions"),
        F.min("last_update").alias("first_update"),
        F.max(F.struct("last_update", "return_date", "rental_date")).alias("_latest"),
        F.min(F.when(F.col("return_date").isNull(), F.col("last_update"))).alias("_first_open"))
    latest = F.col("_latest.last_update")
    closed_late = (F.col("_latest.return_date").isNotNull() & F.col("_first_open").isNotNull()
                   & (F.col("_first_open") < latest))
    anchor = F.coalesce(F.col("_latest.return_date"), F.col("_latest.rental_date"))
    return agg.select("rental_id", "row_count", "versions", "first_update", latest.alias("last_update"),
                      F.coalesce(closed_late, F.lit(False)).alias("closed_late"),
                      days_between(anchor, latest).alias("lag_days"))


RENTAL_VERSION_HISTORY_SQL = """
WITH latest AS (SELECT * FROM rentals
                QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
agg AS (SELECT rental_id, count(*) AS row_count, count(DISTINCT last_update) AS versions,
               min(last_update) AS first_update, max(last_update) AS last_update,
               min(CASE WHEN return_date IS NULL THEN last_update END) AS first_open
        FROM rentals GROUP BY rental_id)
SELECT a.rental_id, a.row_count, a.versions, a.first_update, a.last_update,
       coalesce(l.return_date IS NOT NULL AND a.first_open IS NOT NULL AND a.first_open < a.last_update, false)
         AS closed_late,
       (epoch(a.last_update) - epoch(coalesce(l.return_date, l.rental_date))) / 86400.0 AS lag_days
FROM agg a JOIN latest l ON a.rental_id = l.rental_id"""


CUSTOMER_CHANGE_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT customer_id, last_update, store_id, first_name, last_name, email, address_id,
                  active, create_date FROM customers),
p AS (SELECT *, lag(store_id) OVER w AS p_store_id, lag(first_name) OVER w AS p_first_name,
             lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email,
             lag(address_id) OVER w AS p_address_id, lag(active) OVER w AS p_active,
             lag(create_date) OVER w AS p_create_date, row_number() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY last_update))
SELECT customer_id, last_update, list_filter([
  CASE WHEN store_id IS DISTINCT FROM p_store_id THEN 'store_id' END,
  CASE WHEN first_name IS DISTINCT FROM p_first_name THEN 'first_name' END,
  CASE WHEN last_name IS DISTINCT FROM p_last_name THEN 'last_name' END,
  CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
  CASE WHEN address_id IS DISTINCT FROM p_address_id THEN 'address_id' END,
  CASE WHEN active IS DISTINCT FROM p_active THEN 'active' END,
  CASE WHEN create_date IS DISTINCT FROM p_create_date THEN 'create_date' END], lambda x: x IS NOT NULL)
  AS changed_columns
FROM p WHERE n > 1"""
