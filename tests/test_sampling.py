import math

from pyspark.sql import functions as F

from starhouse.operators.sampling import pick_uniform_member, weighted_sample


def test_weighted_sample_is_exact_size_deterministic_and_proportional(spark):
    weights = spark.createDataFrame([(1, 1), (2, 3), (3, 6), (4, 0), (17, 90)], "id long, w long")
    n = 50000
    a = weighted_sample(spark, weights.repartition(1), "id", "w", n, seed=11)
    b = weighted_sample(spark, weights.repartition(4), "id", "w", n, seed=11)
    assert a.count() == n and a.select("draw").distinct().count() == n
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {r["id"]: r["count"] for r in a.groupBy("id").count().collect()}
    assert 4 not in counts
    total = 100
    for key, w in ((1, 1), (2, 3), (3, 6), (17, 90)):
        p = w / total
        e = n * p
        assert abs(counts[key] - e) <= 5 * math.sqrt(e * (1 - p)) + 1


def test_pick_uniform_member_is_uniform_and_independent_across_groups(spark):
    inv = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 20)], "film_id long, inventory_id long")
    trials = 3000
    # the same film repeated under many group ids: each group is an independent pick
    repeated = spark.range(trials).crossJoin(inv).select(
        (F.col("id") * 100 + F.col("film_id")).alias("group_id"), "inventory_id")
    picks = pick_uniform_member(repeated, "group_id", "inventory_id", seed=9)
    seen = {r["inventory_id"]: r["count"] for r in picks.groupBy("inventory_id").count().collect()}
    assert seen[20] == trials
    for copy in (10, 11, 12):
        p = 1 / 3
        assert abs(seen[copy] - trials * p) <= 5 * math.sqrt(trials * p * (1 - p))
    film_picks = pick_uniform_member(inv, "film_id", "inventory_id", 5)
    assert film_picks.join(inv, ["film_id", "inventory_id"]).count() == 2
    again = pick_uniform_member(inv.repartition(3), "film_id", "inventory_id", 5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, film_picks.collect()))
