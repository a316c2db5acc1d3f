"""Loads over a warehouse that already holds an earlier state of the source: the result equals a
fresh load, apart from the surrogate keys."""

import os

from pyspark.sql import functions as F

from starhouse.jobs.maintenance import incremental_fact_upsert
from starhouse.jobs.staged import STAGED_INPUTS, load_staged
from starhouse.plans.direct_load import STAR_TABLES, load_direct
from starhouse.runtime import input_bytes, list_subfolders, target_partitions
from starhouse.sources.tables import read_tables
from tests.helpers import as_bag

DIRECT = ("customers", "addresses", "cities", "countries", "films", "languages", "film_categories", "categories", "inventory", "rentals")


def changed_source(spark, root, scratch):
    """A copy of the source, made up for the test: some rentals get a later version that names no known copy,
    some another customer, and some customers a new name."""
    t = read_tables(spark, root, DIRECT)
    later = t["rentals"].where("rental_id % 10 < 2").dropDuplicates(["rental_id"]).withColumn("last_update", F.lit("2026-01-01").cast("timestamp_ntz"))
    later = later.withColumn("inventory_id", F.when(F.col("rental_id") % 10 == 0, -5).otherwise(F.col("inventory_id"))).withColumn("customer_id", F.lit(17).cast("long"))
    renamed = t["customers"].where("customer_id % 3 = 0").dropDuplicates(["customer_id"]).withColumns({"last_update": F.lit("2026-01-01").cast("timestamp_ntz"), "first_name": F.lit("New")})
    for name, df in {**t, "rentals": t["rentals"].unionByName(later), "customers": t["customers"].unionByName(renamed)}.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def natural(star):
    """Fact rows with natural ids instead of surrogate keys."""
    named = star["fact_rentals"].join(star["dim_customer"], "customer_key").join(star["dim_film"], "film_key")
    return as_bag(map(tuple, named.select("rental_id", "rental_date", "return_date", "customer_id", "first_name", "film_id", "date_key").collect()))


def test_second_direct_load_equals_a_fresh_one(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    load_direct(spark, read_tables(spark, root, DIRECT), f"{scratch}/warehouse")
    keys = {r.rental_id: r.rental_key for r in load_direct(spark, read_tables(spark, root, DIRECT), f"{scratch}/warehouse")["fact_rentals"].collect()}
    changed = read_tables(spark, changed_source(spark, root, f"{scratch}/source"), DIRECT)
    again, fresh = load_direct(spark, changed, f"{scratch}/warehouse"), load_direct(spark, changed, f"{scratch}/fresh")
    assert natural(again) == natural(fresh)
    assert all(keys.get(r.rental_id, r.rental_key) == r.rental_key for r in again["fact_rentals"].collect())
    assert {t: again[t].count() for t in STAR_TABLES[:2]} == {t: fresh[t].count() for t in STAR_TABLES[:2]}


def test_late_rows_take_lost_rentals_out_of_the_fact(spark, data_dir, scratch):
    root = changed_source(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/source")
    fresh = load_direct(spark, read_tables(spark, root, DIRECT), f"{scratch}/fresh")["fact_rentals"].drop("rental_key")
    found = incremental_fact_upsert(spark, root)
    assert found.select("rental_key").distinct().count() == found.count()
    assert as_bag(map(tuple, found.drop("rental_key").collect())) == as_bag(map(tuple, fresh.collect()))


def test_staged_reload_publishes_the_new_star_only(spark, data_dir, scratch):
    tables = read_tables(spark, os.path.join(data_dir, "sf0.001"), STAGED_INPUTS)
    load_staged(spark, tables, scratch)
    few = {**tables, "landed_rentals": tables["landed_rentals"].where("rental_date < '2022-06'")}
    rows = load_staged(spark, few, scratch)["fact_rentals"].count()
    newest = list_subfolders(spark, f"{scratch}/star")[-1]
    assert 0 < rows == spark.read.parquet(f"{scratch}/star/{newest}/published/fact_rentals").count()


def test_partitions_follow_the_input_also_if_it_is_cached(spark, data_dir):
    rentals = spark.read.parquet(os.path.join(data_dir, "sf0.01", "rentals.parquet"))
    size = input_bytes(rentals)
    assert target_partitions(rentals, size // 100) >= 100
    kept = rentals.where("rental_id > 0").cache()
    assert input_bytes(kept.select("rental_id")) == size
    kept.unpersist()
    assert target_partitions(rentals.repartition(23).checkpoint()) == 23
