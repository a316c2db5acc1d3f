import datetime as dt
import os
import uuid

from pyspark.sql import functions as F
from starhouse.jobs.sampling import augment_rentals
from starhouse.plans.augment import augment
from starhouse.plans.rental_model import current_rentals

AS_OF = dt.datetime(2025, 1, 1, 12, 0, 0)


def test_augmented_rentals_follow_the_rules(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rentals = spark.read.parquet(f"{root}/rentals.parquet")
    inventory = spark.read.parquet(f"{root}/inventory.parquet")
    cur = current_rentals(rentals)
    first = augment(spark, rentals, cur, inventory, 300, 42, AS_OF).collect()
    again = augment(spark, rentals.repartition(3), cur, inventory, 300, 42, AS_OF).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len(first) == 300 and len({r["rental_id"] for r in first}) == 300
    top = rentals.agg(F.max("rental_id")).first()[0]
    assert min(r["rental_id"] for r in first) == top + 1
    copies = {r["inventory_id"] for r in inventory.collect()}
    renters = {r["customer_id"] for r in cur.collect()}
    for r in first:
        assert r["inventory_id"] in copies and r["customer_id"] in renters
        assert r["rental_date"] == AS_OF == r["last_update"] and r["staff_id"] == 1
        assert 1 <= (r["return_date"] - AS_OF).days <= 7
