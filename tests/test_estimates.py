import math
import os

from pyspark.sql import functions as F

from starhouse.jobs import analytics
from starhouse.plans.rental_model import current_rentals


def test_distinct_customers_per_month_within_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r["month"]: r["approx_customers"] for r in analytics.approx_distinct_customers_per_month(spark, root).collect()}
    cur = current_rentals(spark.read.parquet(f"{root}/rentals.parquet")).where(F.col("rental_date").isNotNull())
    exact = {r["month"]: r["n"] for r in cur.groupBy(F.trunc(F.to_date("rental_date"), "MM").alias("month"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_duration_quantiles_have_bounded_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["category"]: r for r in analytics.approx_duration_quantiles_by_category(spark, root).collect()}
    exact = {r["category"]: r for r in analytics.rental_duration_by_category(spark, root).collect()}
    assert set(got) == set(exact)
    t = {"rentals": spark.read.parquet(f"{root}/rentals.parquet"),
         "inventory": spark.read.parquet(f"{root}/inventory.parquet"),
         "film_categories": spark.read.parquet(f"{root}/film_categories.parquet"),
         "categories": spark.read.parquet(f"{root}/categories.parquet")}
    t["rentals"] = current_rentals(t["rentals"])
    per_cat = {}
    for r in analytics._closed_durations(t).collect():
        per_cat.setdefault(r["category"], []).append(r["days"])
    for cat, values in per_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["rentals"] == n == exact[cat]["rentals"]
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[cat][col]) < 1e-9]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_heavy_hitters_include_the_hot_customer(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    hitters = {r["customer_id"]: r["est_rentals"] for r in analytics.heavy_hitter_customers(spark, root).collect()}
    total = current_rentals(spark.read.parquet(f"{root}/rentals.parquet")).count()
    assert 17 in hitters
    assert all(v >= 0.005 * total for v in hitters.values())
