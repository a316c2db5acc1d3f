"""Later loads of the customer history, and recommendations on rentals that the model hasn't seen."""

import os

from pyspark.sql import functions as F

from starhouse.jobs.history import load_warehouse_with_history
from starhouse.plans.recommend import recommend, taste_strength
from starhouse.plans.rental_model import current_rentals
from starhouse.sources.tables import read_tables
from tests.helpers import as_bag


def test_known_customer_versions_keep_their_keys(spark, data_dir, scratch):
    t = read_tables(spark, os.path.join(data_dir, "sf0.001"), ("customers", "addresses", "cities", "countries", "rentals"))
    for folder, customers in (("old", t["customers"].where("customer_id % 4 != 0 AND last_update < '2024-01-01'")), ("new", t["customers"])):
        for name, df in {**t, "customers": customers}.items():
            df.write.parquet(f"{scratch}/{folder}/{name}.parquet")
    key = lambda df: {(r.customer_id, r.version_time): r.customer_version_key for r in df.collect()}
    old = key(load_warehouse_with_history(spark, f"{scratch}/old", f"{scratch}/warehouse"))
    later = load_warehouse_with_history(spark, f"{scratch}/new", f"{scratch}/warehouse")
    new = key(later)
    assert old and len(new) > len(old) and len(set(new.values())) == len(new)
    assert all(old[v] == k for v, k in new.items() if v in old) and min(k for v, k in new.items() if v not in old) > max(old.values())
    fresh = load_warehouse_with_history(spark, f"{scratch}/new", f"{scratch}/fresh").drop("customer_version_key")
    assert as_bag(map(tuple, later.drop("customer_version_key").collect())) == as_bag(map(tuple, fresh.collect()))


def test_recommended_films_do_as_well_as_the_most_rented(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"), ("customers", "films", "inventory", "rentals"))
    current = current_rentals(t["rentals"])
    before = current.where("rental_date < '2024-10-01'")
    found = recommend(before, t["customers"], t["films"], t["inventory"], 10).collect()
    seen = {}
    named = current.where("rental_date IS NOT NULL").join(t["inventory"], "inventory_id").join(t["films"], "film_id")
    for r in named.groupBy("customer_id", "film_id").agg(F.min("rental_date").alias("first")).collect():
        seen.setdefault(r.customer_id, {})[r.film_id] = f"{r['first']}" < "2024-10-01"
    popular = [r.film_id for r in before.join(t["inventory"], "inventory_id").join(t["films"], "film_id").groupBy("film_id").count().orderBy(F.desc("count"), "film_id").collect()]
    mine = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        mine.setdefault(r.customer_id, []).append((r.film_id, r["score"]))
    hits = base = 0
    for customer, films in mine.items():
        assert len({f for f, _ in films}) == 10 and [s for _, s in films] == sorted((s for _, s in films), reverse=True)
        old = {f for f, known in seen.get(customer, {}).items() if known}
        assert not old & {f for f, _ in films}
        new = seen.get(customer, {}).keys() - old
        hits += len(new & {f for f, _ in films})
        base += len(new & set([f for f in popular if f not in old][:10]))
    assert hits >= base > 0


def test_taste_decides_where_customers_have_one(spark):
    # Made up for the test: even customers rent films of one rating only, odd ones of the other.
    films = spark.range(40).select(F.col("id").alias("film_id"), F.when(F.col("id") < 20, "G").otherwise("R").alias("rating"))
    inventory = films.select(F.col("film_id").alias("inventory_id"), "film_id")
    rentals = spark.range(2000).select((F.col("id") % 100).alias("customer_id"), (F.col("id") % 2 * 20 + F.pmod(F.xxhash64("id"), F.lit(15))).alias("inventory_id"))
    found = recommend(rentals, rentals.select("customer_id").distinct(), films, inventory, 3)
    assert found.where("(customer_id % 2 = 0) != (film_id < 20)").where("score > 0 AND rank = 1").count() == 0
    counts = rentals.join(inventory, "inventory_id").join(films, "film_id").groupBy("customer_id", "rating").agg(F.count("film_id").alias("n"))
    assert taste_strength(counts) > 0.9
    assert taste_strength(counts.withColumn("rating", F.lit("G"))) == 0
