"""Shared SQL fragments for the reference SQL of the jobs.

The reference SQL states each job's result over the source tables registered as views
under their own names; the tests run it in DuckDB and compare it with the Spark job.
"""

CURRENT_ROWS_CTES = """
cur_rentals AS (
  SELECT * FROM rentals
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1),
cur_customers AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1)
"""

DIRECT_STAR_CTES = CURRENT_ROWS_CTES + """,
geo AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, a.address, ci.city, co.country
  FROM cur_customers c
  JOIN addresses a ON c.address_id = a.address_id
  JOIN cities ci ON a.city_id = ci.city_id
  JOIN countries co ON ci.country_id = co.country_id),
dim_customer AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * FROM geo),
top_cat AS (
  SELECT fc.film_id, arg_max(cat.name, cat.category_id) AS category
  FROM film_categories fc JOIN categories cat ON fc.category_id = cat.category_id
  GROUP BY fc.film_id),
film_rows AS (
  SELECT f.film_id, f.title, f.description, f.release_year, l.name AS language, tc.category
  FROM films f JOIN languages l ON f.language_id = l.language_id
  JOIN top_cat tc ON f.film_id = tc.film_id),
dim_film AS (SELECT row_number() OVER (ORDER BY film_id) AS film_key, * FROM film_rows),
fact_rows AS (
  SELECT r.rental_id, CAST(r.rental_date AS DATE) AS rental_date,
         CAST(r.return_date AS DATE) AS return_date, dc.customer_key, df.film_key,
         CAST(strftime(r.rental_date, '%Y%m%d') AS INTEGER) AS date_key
  FROM cur_rentals r
  JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN dim_customer dc ON r.customer_id = dc.customer_id
  JOIN dim_film df ON i.film_id = df.film_id),
fact_rentals AS (SELECT row_number() OVER (ORDER BY rental_id) AS rental_key, * FROM fact_rows),
activity_days AS (
  SELECT CAST(rental_date AS DATE) AS d FROM rentals WHERE rental_date IS NOT NULL
  UNION SELECT CAST(return_date AS DATE) FROM rentals WHERE return_date IS NOT NULL),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date,
         CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
         CAST(year(d) AS INTEGER) AS year, strftime(d, '%A') AS day_of_week,
         false AS is_holiday, dayofweek(d) IN (0, 6) AS is_weekend,
         CAST(quarter(d) AS INTEGER) AS quarter
  FROM activity_days)
"""


def us_holidays_cte(lo: str, hi: str, name: str = "holidays") -> str:
    """A CTE ``name(holiday_date)`` of US federal holidays and observed days falling in
    the years ``lo``..``hi`` (SQL expressions)."""
    return f"""
{name}_years AS (SELECT CAST(range AS INTEGER) AS y, {lo} AS lo, {hi} AS hi
                 FROM range(({lo}), ({hi}) + 2)),
{name}_fixed AS (
  SELECT make_date(y, m, d) AS h, lo, hi FROM {name}_years,
    (VALUES (1, 1), (6, 19), (7, 4), (11, 11), (12, 25)) t(m, d)
  WHERE NOT (m = 6 AND y < 2021)),
{name}_floating AS (
  SELECT make_date(y, 1, 1) + CAST((1 - dayofweek(make_date(y, 1, 1)) + 7) % 7 AS INTEGER) + 14 AS h, lo, hi
    FROM {name}_years WHERE y >= 1986
  UNION ALL SELECT make_date(y, 2, 1) + CAST((1 - dayofweek(make_date(y, 2, 1)) + 7) % 7 AS INTEGER) + 14, lo, hi FROM {name}_years
  UNION ALL SELECT make_date(y, 5, 31) - CAST((dayofweek(make_date(y, 5, 31)) - 1 + 7) % 7 AS INTEGER), lo, hi FROM {name}_years
  UNION ALL SELECT make_date(y, 9, 1) + CAST((1 - dayofweek(make_date(y, 9, 1)) + 7) % 7 AS INTEGER), lo, hi FROM {name}_years
  UNION ALL SELECT make_date(y, 10, 1) + CAST((1 - dayofweek(make_date(y, 10, 1)) + 7) % 7 AS INTEGER) + 7, lo, hi FROM {name}_years
  UNION ALL SELECT make_date(y, 11, 1) + CAST((4 - dayofweek(make_date(y, 11, 1)) + 7) % 7 AS INTEGER) + 21, lo, hi FROM {name}_years),
{name}_all AS (
  SELECT h, lo, hi FROM {name}_fixed
  UNION ALL SELECT CASE dayofweek(h) WHEN 6 THEN h - 1 WHEN 0 THEN h + 1 END, lo, hi FROM {name}_fixed
  UNION ALL SELECT h, lo, hi FROM {name}_floating),
{name} AS (SELECT DISTINCT CAST(h AS DATE) AS holiday_date FROM {name}_all
           WHERE h IS NOT NULL AND year(h) BETWEEN lo AND hi)
"""
