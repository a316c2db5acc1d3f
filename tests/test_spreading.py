"""Tasks keep their size when tables grow: rows are dealt into more partitions then."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starhouse import runtime
from starhouse.jobs import models
from starhouse.jobs.insight import DEFAULT_AS_OF
from starhouse.plans.cube import rental_cube
from starhouse.plans.rental_model import current_rentals
from starhouse.plans.stockouts import copy_holds

TIME = "timestamp_ntz'2024-01-01 10:00:00'"


@pytest.fixture
def tables(spark, scratch):
    """3,000 rentals of 60 copies, all by one customer, and the tables they refer to."""
    made = {
        "rentals": spark.range(3000).selectExpr("id AS rental_id", f"{TIME} + make_dt_interval(id) AS rental_date", "id % 60 AS inventory_id", "7L AS customer_id",
                                                f"if(id % 9 = 0, NULL, {TIME} + make_dt_interval(id + 1 + id % 7)) AS return_date", "1L AS staff_id", f"{TIME} AS last_update"),
        "inventory": spark.range(60).selectExpr("id AS inventory_id", "id % 20 AS film_id", "id % 2 AS store_id"),
        "films": spark.range(20).selectExpr("id AS film_id", "'t' AS title", "'d' AS description", "2020 AS release_year", "1L AS language_id", "3 AS rental_duration",
                                            "2.5D AS rental_rate", "9D AS replacement_cost", "90 AS length", "'G' AS rating"),
        "film_categories": spark.range(20).selectExpr("id AS film_id", "id % 3 AS category_id"),
        "categories": spark.range(3).selectExpr("id AS category_id", "concat('c', id) AS name"),
        "languages": spark.sql("SELECT 1L AS language_id, 'English' AS name"),
        "customers": spark.sql(f"SELECT 7L AS customer_id, 'A' AS first_name, 'B' AS last_name, 'e' AS email, 1L AS address_id, {TIME} AS last_update"),
        "addresses": spark.sql("SELECT 1L AS address_id, 'a' AS address, 1L AS city_id"),
        "cities": spark.sql("SELECT 1L AS city_id, 'c' AS city, 1L AS country_id"),
        "countries": spark.sql("SELECT 1L AS country_id, 'X' AS country"),
    }
    for name, df in made.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    return {name: spark.read.parquet(f"{scratch}/{name}.parquet") for name in made}


def test_holds_of_copies_are_found_in_more_tasks_for_more_input(tables, monkeypatch):
    monkeypatch.setattr(runtime, "SPREAD_BYTES", runtime.input_bytes(tables["rentals"]) // 40)
    current = current_rentals(tables["rentals"])
    assert current.rdd.getNumPartitions() >= 40 and current.count() == 3000
    assert copy_holds(current, DEFAULT_AS_OF).rdd.getNumPartitions() >= 40


def test_subtotals_count_customers_before_rows_are_shuffled(tables):
    cube = rental_cube(tables)
    rows = {(r.month, r.country, r.category, r.store_id): (r.rentals, r.customers, r.income) for r in cube.collect()}
    assert rows[None, None, None, None] == (3000, 1, 7500.0)
    assert rows[None, "X", None, 1] == rows[None, None, None, 1] == (1500, 1, 3750.0)
    assert sum(n for key, (n, _, _) in rows.items() if key[0] and key[1:] == (None, None, None)) == 3000
    assert all(key[0] is None or isinstance(key[0], dt.date) for key in rows)
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", cube._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not any("country#" in keys and "customer_id#" in keys for keys in shuffles)


def test_model_tasks_get_equal_shares_of_a_frequent_customer(spark, tables, scratch, monkeypatch):
    monkeypatch.setattr(models, "score_open_rentals", lambda features: (features, None))
    shares = [r["count"] for r in models.predict_late_returns(spark, scratch).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 3000 and max(shares) < 1500
