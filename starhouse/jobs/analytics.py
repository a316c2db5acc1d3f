"""Operational rental analytics over current rows.

Joins of rentals to copies are preceded by an aggregate on the copy id wherever the result
only needs counts, so the join sees one row per copy instead of one per rental, and a hot
copy or customer never meets a join as thousands of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions.calendar import add_days, date_attributes, days_between, wall_clock
from starhouse.functions.holidays import holidays_between_years_of
from starhouse.jobs.sql_common import CURRENT_ROWS_CTES, us_holidays_cte
from starhouse.operators.calendar_ops import activity_dates, date_spine
from starhouse.operators.gaps import gap_stats
from starhouse.operators.ranking import top_k_per_group
from starhouse.operators.versions import latest_with_version_count
from starhouse.plans.rental_model import (
    current_customers, current_rentals, customer_geography, film_top_category,
)
from starhouse.runtime import cut_lineage
from starhouse.sources.tables import read_tables

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


def _current(spark: SparkSession, root: str, *names: str, rental_cols=None, customer_cols=None) -> dict[str, DataFrame]:
    """Source tables with rentals and customers reduced to current rows, keeping only the
    listed columns so the scans read no more."""
    t = read_tables(spark, root, names)
    if "rentals" in t:
        t["rentals"] = current_rentals(t["rentals"], rental_cols)
    if "customers" in t:
        t["customers"] = current_customers(t["customers"], customer_cols)
    return t


def open_rentals_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Rentals still out per store of the copy, with the oldest start among them."""
    t = _current(spark, root, "rentals", "inventory", rental_cols=["inventory_id", "rental_date", "return_date"])
    per_copy = (t["rentals"].where(F.col("return_date").isNull())
                .groupBy("inventory_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("rental_date").alias("_oldest")))
    return (per_copy.join(t["inventory"].select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id")
            .agg(F.sum("_n").cast("long").alias("open_rentals"), F.min("_oldest").alias("oldest_rental_date")))


OPEN_RENTALS_BY_STORE_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT i.store_id, count(*) AS open_rentals, min(r.rental_date) AS oldest_rental_date
FROM cur_rentals r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE r.return_date IS NULL GROUP BY i.store_id"""


def inventory_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Every copy with its number of current rentals and the latest start among them."""
    t = _current(spark, root, "rentals", "inventory", rental_cols=["inventory_id", "rental_date"])
    per_copy = t["rentals"].groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("last_rental_date"))
    return (t["inventory"].select("inventory_id", "film_id", "store_id")
            .join(per_copy, "inventory_id", "left")
            .select("inventory_id", "film_id", "store_id",
                    F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"), "last_rental_date"))


INVENTORY_UTILIZATION_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT i.inventory_id, i.film_id, i.store_id, count(r.rental_id) AS rentals,
       max(r.rental_date) AS last_rental_date
FROM inventory i LEFT JOIN cur_rentals r ON r.inventory_id = i.inventory_id
GROUP BY i.inventory_id, i.film_id, i.store_id"""


def films_never_rented(spark: SparkSession, root: str) -> DataFrame:
    """Films no current rental touched, with their number of copies."""
    t = _current(spark, root, "rentals", "inventory", "films", rental_cols=["inventory_id"])
    rented_copies = t["rentals"].select("inventory_id").distinct()
    rented_films = rented_copies.join(t["inventory"].select("inventory_id", "film_id"), "inventory_id") \
        .select("film_id").distinct()
    copies = t["inventory"].groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (t["films"].select("film_id", "title")
            .join(rented_films, "film_id", "left_anti")
            .join(copies, "film_id", "left")
            .select("film_id", "title", F.coalesce("copies", F.lit(0)).cast("long").alias("copies")))


FILMS_NEVER_RENTED_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT f.film_id, f.title, (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies
FROM films f
WHERE f.film_id NOT IN (SELECT i.film_id FROM cur_rentals r JOIN inventory i ON r.inventory_id = i.inventory_id)"""


def inactive_customers(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current customers with no current rental start in the 180 days before ``as_of``."""
    t = _current(spark, root, "rentals", "customers", rental_cols=["customer_id", "rental_date"],
                 customer_cols=["active"])
    since = as_of - dt.timedelta(days=180)
    before = t["rentals"].where(F.col("rental_date") < wall_clock(as_of))
    last = before.groupBy("customer_id").agg(F.max("rental_date").alias("last_rental_date"))
    recent = before.where(F.col("rental_date") >= wall_clock(since)).select("customer_id").distinct()
    return (t["customers"].select("customer_id", "active")
            .join(recent, "customer_id", "left_anti")
            .join(last, "customer_id", "left"))


INACTIVE_CUSTOMERS_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT c.customer_id, c.active,
       (SELECT max(r.rental_date) FROM cur_rentals r
        WHERE r.customer_id = c.customer_id AND r.rental_date < TIMESTAMP '2025-01-01 00:00:00') AS last_rental_date
FROM cur_customers c
WHERE NOT EXISTS (SELECT 1 FROM cur_rentals r WHERE r.customer_id = c.customer_id
                  AND r.rental_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 180 DAY
                  AND r.rental_date < TIMESTAMP '2025-01-01 00:00:00')"""


def monthly_rentals_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and distinct renting customers per store and calendar month."""
    t = _current(spark, root, "rentals", "inventory", rental_cols=["inventory_id", "customer_id", "rental_date"])
    joined = (t["rentals"].where(F.col("rental_date").isNotNull())
              .join(t["inventory"].select("inventory_id", "store_id"), "inventory_id"))
    return (joined.groupBy("store_id", F.trunc(F.to_date("rental_date"), "MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("rentals"), F.count_distinct("customer_id").alias("customers")))


MONTHLY_RENTALS_PER_STORE_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, count(*) AS rentals,
       count(DISTINCT r.customer_id) AS customers
FROM cur_rentals r JOIN inventory i ON r.inventory_id = i.inventory_id
WHERE r.rental_date IS NOT NULL GROUP BY 1, 2"""


def _rentals_per_film(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    per_copy = rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("_n").cast("long").alias("rental_count")))


def rentals_per_film(spark: SparkSession, root: str) -> DataFrame:
    """Current rentals per film across all its copies; unknown copies left out."""
    t = _current(spark, root, "rentals", "inventory", rental_cols=["inventory_id"])
    return _rentals_per_film(t["rentals"], t["inventory"])


RENTALS_PER_FILM_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT i.film_id, count(*) AS rental_count
FROM cur_rentals r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY i.film_id"""


def top_films_per_category(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most rented films of each category name, ties to the lower film_id."""
    t = _current(spark, root, "rentals", "inventory", "films", "film_categories", "categories",
                 rental_cols=["inventory_id"])
    per_film = _rentals_per_film(t["rentals"], t["inventory"]).withColumnRenamed("rental_count", "rentals")
    membership = (t["film_categories"].select("film_id", "category_id")
                  .join(t["categories"].select("category_id", F.col("name").alias("category")), "category_id")
                  .select("category", "film_id").distinct())
    candidates = (per_film.join(t["films"].select("film_id", "title"), "film_id")
                  .join(membership, "film_id"))
    ranked = top_k_per_group(candidates, ["category"], [F.col("rentals").desc(), F.col("film_id").asc()],
                             k, salt_cols=["film_id"])
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "film_id", "title", "rentals")


TOP_FILMS_PER_CATEGORY_SQL = f"""WITH {CURRENT_ROWS_CTES},
per_film AS (SELECT i.film_id, count(*) AS rentals
             FROM cur_rentals r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY i.film_id),
member AS (SELECT DISTINCT c.name AS category, fc.film_id
           FROM film_categories fc JOIN categories c ON fc.category_id = c.category_id),
ranked AS (SELECT m.category, p.film_id, f.title, p.rentals,
                  row_number() OVER (PARTITION BY m.category ORDER BY p.rentals DESC, p.film_id) AS rank
           FROM per_film p JOIN films f ON p.film_id = f.film_id JOIN member m ON m.film_id = p.film_id)
SELECT category, CAST(rank AS INTEGER) AS rank, film_id, title, rentals FROM ranked WHERE rank <= 5"""


def customer_rental_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per customer with two or more rental starts: number, mean and longest gap in days."""
    t = _current(spark, root, "rentals", rental_cols=["customer_id", "rental_date"])
    return gap_stats(t["rentals"], "customer_id", "rental_date").select(
        "customer_id", "gaps", "avg_gap_days", "max_gap_days")


CUSTOMER_RENTAL_GAPS_SQL = f"""WITH {CURRENT_ROWS_CTES},
g AS (SELECT customer_id,
             epoch(rental_date) - epoch(lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date, rental_id)) AS s
      FROM cur_rentals WHERE rental_date IS NOT NULL)
SELECT customer_id, count(s) AS gaps, avg(s) / 86400.0 AS avg_gap_days, max(s) / 86400.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING count(s) >= 1"""


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: first and last rental, rentals, distinct films, share returned late."""
    t = _current(spark, root, "rentals", "inventory", "films",
                 rental_cols=["customer_id", "inventory_id", "rental_date", "return_date"])
    joined = (t["rentals"]
              .join(t["inventory"].select("inventory_id", "film_id"), "inventory_id", "left")
              .join(t["films"].select("film_id", "rental_duration"), "film_id", "left"))
    eligible = (F.col("rental_date").isNotNull() & F.col("return_date").isNotNull()
                & F.col("rental_duration").isNotNull())
    late = F.col("return_date") > add_days(F.col("rental_date"), F.col("rental_duration"))
    return joined.groupBy("customer_id").agg(
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct("film_id").alias("films"),
        F.avg(F.when(eligible, late.cast("double"))).alias("late_share"))


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT r.customer_id, min(r.rental_date) AS first_rental, max(r.rental_date) AS last_rental,
       count(*) AS rentals, count(DISTINCT i.film_id) AS films,
       avg(CASE WHEN r.rental_date IS NOT NULL AND r.return_date IS NOT NULL AND f.rental_duration IS NOT NULL
                THEN CASE WHEN r.return_date > r.rental_date + to_days(f.rental_duration) THEN 1.0 ELSE 0.0 END
           END) AS late_share
FROM cur_rentals r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
LEFT JOIN films f ON i.film_id = f.film_id
GROUP BY r.customer_id"""


def daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct renting customers per day and over the trailing seven days, every day from
    the first to the last rental start."""
    t = _current(spark, root, "rentals", rental_cols=["customer_id", "rental_date"])
    pairs = (t["rentals"].where(F.col("rental_date").isNotNull())
             .select("customer_id", F.to_date("rental_date").alias("day")).distinct())
    # A customer counts for seven days, or until the next day that renews the count.
    renewed = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    changes = pairs.withColumn("_until", F.least(F.date_add("day", 7), renewed)).select(F.inline(F.array(
        F.struct("day", F.lit(1).alias("daily"), F.lit(1).alias("n")), F.struct(F.col("_until").alias("day"), F.lit(0).alias("daily"), F.lit(-1).alias("n")))))
    per_day = cut_lineage(changes.groupBy("day").agg(F.sum("daily").alias("daily_customers"), F.sum("n").alias("n")))
    days = date_spine(per_day.where("daily_customers > 0").agg(F.min("day").alias("lo"), F.max("day").alias("hi")), F.col("lo"), F.col("hi"), "day")
    return days.join(per_day, "day", "left").select(
        "day", F.coalesce("daily_customers", F.lit(0)).alias("daily_customers"), F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("day")).alias("weekly_customers"))


DAILY_ACTIVE_CUSTOMERS_SQL = f"""WITH {CURRENT_ROWS_CTES},
p AS (SELECT DISTINCT customer_id, CAST(rental_date AS DATE) AS day FROM cur_rentals WHERE rental_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM p)
SELECT d.day,
       (SELECT count(*) FROM p WHERE p.day = d.day) AS daily_customers,
       (SELECT count(DISTINCT customer_id) FROM p WHERE p.day BETWEEN d.day - 6 AND d.day) AS weekly_customers
FROM days d"""


def repeat_film_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Customer and film pairs rented two or more times, whichever copies."""
    t = _current(spark, root, "rentals", "inventory", rental_cols=["customer_id", "inventory_id"])
    joined = t["rentals"].join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
    return (joined.groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("times"))
            .where(F.col("times") >= 2))


REPEAT_FILM_RENTALS_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT r.customer_id, i.film_id, count(*) AS times
FROM cur_rentals r JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2 HAVING count(*) >= 2"""


def customer_rental_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each renting customer's share of all current rentals (a sampling weight)."""
    t = _current(spark, root, "rentals", rental_cols=["customer_id"])
    counts = cut_lineage(t["rentals"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("rental_count")))
    total = counts.agg(F.sum("rental_count")).first()[0] or 0
    return counts.withColumn("weight", F.col("rental_count") / F.lit(float(total)))


CUSTOMER_RENTAL_WEIGHTS_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT customer_id, count(*) AS rental_count, count(*) / (SELECT count(*) FROM cur_rentals) AS weight
FROM cur_rentals GROUP BY customer_id"""


def heavy_hitter_customers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all current rentals.

    The counts are exact: a partial hash aggregate per customer is as cheap as a sketch
    here (one row per customer and map task) and has no error.
    """
    t = _current(spark, root, "rentals", rental_cols=["customer_id"])
    counts = cut_lineage(t["rentals"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_rentals")))
    total = counts.agg(F.sum("est_rentals")).first()[0] or 0
    return counts.where(F.col("est_rentals") >= F.lit(share * total))


HEAVY_HITTER_CUSTOMERS_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT customer_id, count(*) AS est_rentals FROM cur_rentals GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM cur_rentals)"""


def approx_distinct_customers_per_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct renting customers per month."""
    t = _current(spark, root, "rentals", rental_cols=["customer_id", "rental_date"])
    return (t["rentals"].where(F.col("rental_date").isNotNull())
            .groupBy(F.trunc(F.to_date("rental_date"), "MM").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")))


def _closed_durations(t: dict[str, DataFrame]) -> DataFrame:
    closed = t["rentals"].where(F.col("rental_date").isNotNull() & F.col("return_date").isNotNull()
                                & (F.col("return_date") >= F.col("rental_date")))
    return (closed.join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
            .join(film_top_category(t["film_categories"], t["categories"]), "film_id")
            .select("category", days_between(F.col("rental_date"), F.col("return_date")).alias("days")))


def rental_duration_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest duration in days of closed rentals per category name."""
    t = _current(spark, root, "rentals", "inventory", "film_categories", "categories",
                 rental_cols=["inventory_id", "rental_date", "return_date"])
    return _closed_durations(t).groupBy("category").agg(
        F.count(F.lit(1)).alias("rentals"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days"))


RENTAL_DURATION_BY_CATEGORY_SQL = f"""WITH {CURRENT_ROWS_CTES},
top_cat AS (SELECT fc.film_id, arg_max(c.name, c.category_id) AS category
            FROM film_categories fc JOIN categories c ON fc.category_id = c.category_id GROUP BY fc.film_id)
SELECT t.category, count(*) AS rentals,
       avg((epoch(r.return_date) - epoch(r.rental_date)) / 86400.0) AS avg_days,
       max((epoch(r.return_date) - epoch(r.rental_date)) / 86400.0) AS max_days
FROM cur_rentals r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN top_cat t ON t.film_id = i.film_id
WHERE r.rental_date IS NOT NULL AND r.return_date IS NOT NULL AND r.return_date >= r.rental_date
GROUP BY t.category"""


def approx_duration_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of closed rental durations per category
    (rank error at most 1/10,000 of the category's rentals)."""
    t = _current(spark, root, "rentals", "inventory", "film_categories", "categories",
                 rental_cols=["inventory_id", "rental_date", "return_date"])
    q = F.percentile_approx("days", [0.5, 0.9], 10000)
    agg = _closed_durations(t).groupBy("category").agg(F.count(F.lit(1)).alias("rentals"), q.alias("_q"))
    return agg.select("category", "rentals", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def overdue_rentals(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rentals returned, or still out at ``as_of``, after their film's allowed period."""
    t = _current(spark, root, "rentals", "inventory", "films",
                 rental_cols=["customer_id", "inventory_id", "rental_date", "return_date"])
    joined = (t["rentals"].where(F.col("rental_date").isNotNull())
              .join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
              .join(t["films"].select("film_id", "rental_duration"), "film_id"))
    due = add_days(F.col("rental_date"), F.col("rental_duration"))
    end = F.coalesce(F.col("return_date"), wall_clock(as_of))
    out = joined.select("rental_id", "customer_id", "film_id", due.alias("due_date"), end.alias("_end"),
                        F.col("return_date").isNull().alias("is_open"))
    return (out.where(F.col("_end") > F.col("due_date"))
            .select("rental_id", "customer_id", "film_id", "due_date",
                    days_between(F.col("due_date"), F.col("_end")).alias("days_late"), "is_open"))


OVERDUE_RENTALS_SQL = f"""WITH {CURRENT_ROWS_CTES},
j AS (SELECT r.rental_id, r.customer_id, i.film_id, r.rental_date + to_days(f.rental_duration) AS due_date,
             coalesce(r.return_date, TIMESTAMP '2025-01-01 00:00:00') AS e, r.return_date IS NULL AS is_open
      FROM cur_rentals r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON f.film_id = i.film_id
      WHERE r.rental_date IS NOT NULL)
SELECT rental_id, customer_id, film_id, due_date, (epoch(e) - epoch(due_date)) / 86400.0 AS days_late, is_open
FROM j WHERE e > due_date"""


def rentals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Current rentals and renting customers per customer country (resolved chains only)."""
    t = _current(spark, root, "rentals", "customers", "addresses", "cities", "countries",
                 rental_cols=["customer_id"], customer_cols=["first_name", "last_name", "email", "address_id"])
    per_customer = t["rentals"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    geo = customer_geography(t["customers"], t["addresses"], t["cities"], t["countries"]).select(
        "customer_id", "country")
    return (per_customer.join(geo, "customer_id").groupBy("country")
            .agg(F.sum("_n").cast("long").alias("rentals"), F.count_distinct("customer_id").alias("customers")))


RENTALS_BY_COUNTRY_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT co.country, count(*) AS rentals, count(DISTINCT r.customer_id) AS customers
FROM cur_rentals r JOIN cur_customers c ON r.customer_id = c.customer_id
JOIN addresses a ON c.address_id = a.address_id JOIN cities ci ON a.city_id = ci.city_id
JOIN countries co ON ci.country_id = co.country_id
GROUP BY co.country"""


def rentals_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Current rentals and distinct rented films per film language."""
    t = _current(spark, root, "rentals", "inventory", "films", "languages", rental_cols=["inventory_id"])
    per_copy = t["rentals"].groupBy("inventory_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = (per_copy.join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
              .join(t["films"].select("film_id", "language_id"), "film_id")
              .join(t["languages"].select("language_id", F.col("name").alias("language")), "language_id"))
    return joined.groupBy("language").agg(F.sum("_n").cast("long").alias("rentals"),
                                          F.count_distinct("film_id").alias("films"))


RENTALS_BY_LANGUAGE_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT l.name AS language, count(*) AS rentals, count(DISTINCT f.film_id) AS films
FROM cur_rentals r JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN films f ON i.film_id = f.film_id JOIN languages l ON f.language_id = l.language_id
GROUP BY l.name"""


def holiday_vs_workday_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Average current rentals per day on US holidays, weekends and ordinary workdays."""
    t = _current(spark, root, "rentals", rental_cols=["rental_date"])
    per_day = (t["rentals"].where(F.col("rental_date").isNotNull())
               .groupBy(F.to_date("rental_date").alias("day")).agg(F.count(F.lit(1)).alias("_n")))
    holidays = holidays_between_years_of(per_day, "day")
    flagged = per_day.join(F.broadcast(holidays), F.col("day") == F.col("holiday_date"), "left")
    day_type = (F.when(F.col("holiday_date").isNotNull(), "holiday")
                .when(F.dayofweek("day").isin(1, 7), "weekend").otherwise("workday"))
    agg = flagged.groupBy(day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("_n").cast("long").alias("rentals"))
    return agg.withColumn("rentals_per_day", F.col("rentals") / F.col("days"))


HOLIDAY_VS_WORKDAY_RENTALS_SQL = f"""WITH {CURRENT_ROWS_CTES},
per_day AS (SELECT CAST(rental_date AS DATE) AS day, count(*) AS n FROM cur_rentals
            WHERE rental_date IS NOT NULL GROUP BY 1),
{us_holidays_cte("(SELECT min(year(day)) FROM per_day)", "(SELECT max(year(day)) FROM per_day)")},
typed AS (SELECT CASE WHEN day IN (SELECT holiday_date FROM holidays) THEN 'holiday'
                      WHEN dayofweek(day) IN (0, 6) THEN 'weekend' ELSE 'workday' END AS day_type, n
          FROM per_day)
SELECT day_type, count(*) AS days, sum(n) AS rentals, sum(n) / count(*) AS rentals_per_day
FROM typed GROUP BY day_type"""


def distinct_activity_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every date on which a rental started or was returned, over all rows."""
    rentals = read_tables(spark, root, ("rentals",))["rentals"]
    return activity_dates(rentals)


DISTINCT_ACTIVITY_DATES_SQL = """
SELECT CAST(rental_date AS DATE) AS activity_date FROM rentals WHERE rental_date IS NOT NULL
UNION SELECT CAST(return_date AS DATE) FROM rentals WHERE return_date IS NOT NULL"""


def rental_date_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of each current rental's start date."""
    t = _current(spark, root, "rentals", rental_cols=["rental_date"])
    attrs = [c for c in date_attributes(F.to_date("rental_date"))]
    return t["rentals"].select("rental_id", *attrs)


RENTAL_DATE_ATTRIBUTES_SQL = f"""WITH {CURRENT_ROWS_CTES},
d AS (SELECT rental_id, CAST(rental_date AS DATE) AS d FROM cur_rentals)
SELECT rental_id, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(day(d) AS INTEGER) AS day,
       CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year, strftime(d, '%A') AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend, CAST(quarter(d) AS INTEGER) AS quarter
FROM d"""


def latest_customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer, with its number of versions."""
    customers = read_tables(spark, root, ("customers",))["customers"]
    return latest_with_version_count(customers, "customer_id")


LATEST_CUSTOMER_VERSIONS_SQL = """
SELECT c.*, v.version_count
FROM (SELECT * FROM customers
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1) c
JOIN (SELECT customer_id, count(DISTINCT last_update) AS version_count FROM customers GROUP BY 1) v
  ON c.customer_id = v.customer_id"""


def preview_customers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five current customers with the lowest ids, as a logged preview."""
    t = _current(spark, root, "customers")
    return t["customers"].orderBy("customer_id").limit(k)


PREVIEW_CUSTOMERS_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT * FROM cur_customers ORDER BY customer_id LIMIT 5"""


def revenue_per_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Rental income per store of the copy and calendar month: current rentals with a start
    whose copy and film resolve, each earning its film's rental rate."""
    t = _current(spark, root, "rentals", "inventory", "films", rental_cols=["inventory_id", "rental_date"])
    per_copy_month = (t["rentals"].where(F.col("rental_date").isNotNull())
                      .groupBy("inventory_id", F.trunc(F.to_date("rental_date"), "MM").alias("month"))
                      .agg(F.count(F.lit(1)).alias("_n")))
    joined = (per_copy_month.join(t["inventory"].select("inventory_id", "film_id", "store_id"), "inventory_id")
              .join(t["films"].select("film_id", "rental_rate"), "film_id"))
    return joined.groupBy("store_id", "month").agg(
        F.sum("_n").cast("long").alias("rentals"),
        F.round(F.sum(F.col("_n") * F.col("rental_rate")), 2).alias("revenue"))


REVENUE_PER_STORE_MONTH_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, count(*) AS rentals,
       round(sum(f.rental_rate), 2) AS revenue
FROM cur_rentals r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN films f ON f.film_id = i.film_id
WHERE r.rental_date IS NOT NULL GROUP BY 1, 2"""
