import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.operators.keys import assign_surrogate_keys, running_total
from starhouse.operators.upsert import scd1_upsert
from starhouse.operators.versions import latest_by_key


def test_keys_equal_row_number_under_any_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("nk"))
    expected = base.withColumn("k", F.row_number().over(Window.orderBy("nk")) + 10)
    for parts in (1, 3, 17):
        got = assign_surrogate_keys(base.repartition(parts), ["nk"], "k", start_after=10, num_partitions=parts + 2)
        assert got.select("k", "nk").exceptAll(expected.select("k", "nk")).count() == 0
        assert got.count() == 5000


def test_running_total_is_exclusive_prefix_sum(spark):
    df = spark.createDataFrame([(i, i % 4 + 1) for i in range(1, 200)], "id long, w long")
    got = {r["id"]: r["lo"] for r in running_total(df.repartition(5), ["id"], "w", "lo").collect()}
    acc = 0
    for i in range(1, 200):
        assert got[i] == acc
        acc += i % 4 + 1


def test_latest_by_key_takes_newest_version_and_its_nulls(spark):
    rows = [(1, dt.datetime(2024, 1, 1), "a@x"), (1, dt.datetime(2024, 2, 1), None),
            (1, dt.datetime(2024, 2, 1), None), (2, dt.datetime(2024, 1, 1), "b@x")]
    df = spark.createDataFrame(rows, "customer_id long, last_update timestamp_ntz, email string")
    got = {r["customer_id"]: r["email"] for r in latest_by_key(df, "customer_id").collect()}
    assert got == {1: None, 2: "b@x"}


def test_scd1_upsert_keeps_keys_overwrites_with_null_and_numbers_new_ids(spark):
    target = spark.createDataFrame([(1, 10, "a", "x"), (2, 20, "b", "y"), (3, 30, "c", "z")],
                                   "k long, nk long, name string, city string")
    batch = spark.createDataFrame([(20, "B", None), (5, "new5", "q"), (40, "new40", "r")],
                                  "nk long, name string, city string")
    merged = scd1_upsert(target, batch, "nk", "k")
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [(1, 10, "a", "x"), (2, 20, "B", None), (3, 30, "c", "z"), (4, 5, "new5", "q"), (5, 40, "new40", "r")]
    again = scd1_upsert(merged, batch, "nk", "k")
    assert sorted(tuple(r) for r in again.collect()) == got


def test_partial_upsert_changes_only_listed_columns(spark):
    target = spark.createDataFrame([(1, 10, "a", False)], "k long, nk long, name string, flag boolean")
    batch = spark.createDataFrame([(10, "other", True)], "nk long, name string, flag boolean")
    got = scd1_upsert(target, batch, "nk", "k", update_columns=["flag"]).collect()
    assert [tuple(r) for r in got] == [(1, 10, "a", True)]
