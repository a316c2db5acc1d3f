"""Films to recommend to each customer: the most rented ones that they haven't rented yet, weighted by
their taste as far as rentals show that customers have one.

Taste is how much more often than others a customer rents films of a rating. Its weight is learned:
if two rentals of one customer share a rating no more often than any two rentals do, all customers
get the films that are most rented overall.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.keys import assign_surrogate_keys
from starhouse.runtime import cut_lineage

#: The first films of each rating, which most recommendations come from, are broadcast.
HEAD = 2000


def taste_strength(counts: DataFrame) -> float:
    """Correlation of the ratings that one customer rents, from ``counts`` (``customer_id``, ``rating``, ``n``).
    0 unless it exceeds three standard errors."""
    per_rating = [float(r.n) for r in counts.groupBy("rating").agg(F.sum("n").alias("n")).collect()]
    own = counts.groupBy("customer_id").agg(F.sum("n").alias("n"), F.sum(F.expr("n * (n - 1D)")).alias("same"))
    same, pairs = own.agg(F.sum("same"), F.sum(F.expr("n * (n - 1D)"))).first()
    chance = sum((n / sum(per_rating)) ** 2 for n in per_rating)
    if not pairs or chance >= 1 or same / pairs - chance < 3 * math.sqrt(2 * chance * (1 - chance) / pairs):
        return 0.0
    return (same / pairs - chance) / (1 - chance)


def recommend(rentals: DataFrame, customers: DataFrame, films: DataFrame, inventory: DataFrame, k: int = 10) -> DataFrame:
    """``customer_id``, ``rank``, ``film_id`` and ``score`` of up to ``k`` films for every customer who has
    rented a known film. Only films with a copy are recommended. ``rentals`` are current ones.

    Films are ranked within each rating. A customer's candidates are the first ``k`` ranks of each that
    their own rentals leave free, so neither all films nor all pairs of customers are compared.
    """
    copies = inventory.select("inventory_id", "film_id").join(films.select("film_id", F.coalesce("rating", F.lit("")).alias("rating")), "film_id")
    rented = cut_lineage(rentals.select("customer_id", "inventory_id").join(copies, "inventory_id").groupBy("customer_id", "film_id", "rating").agg(F.count("film_id").alias("n")))
    known = rented.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    counts = rented.groupBy("customer_id", "rating").agg(F.sum("n").alias("n"))
    strength = taste_strength(counts)
    group = F.col("rating") if strength else F.lit("")
    popular = copies.select("film_id", group.alias("group")).distinct().join(rented.groupBy("film_id").agg(F.sum("n").alias("popularity")), "film_id", "left").fillna(0, "popularity")
    ordered = assign_surrogate_keys(popular, ["group", F.desc("popularity"), "film_id"], "place")
    groups = ordered.groupBy("group").agg(F.min("place").alias("first"), F.count("film_id").alias("films"))
    ranked = cut_lineage(ordered.join(groups, "group").select("group", "film_id", "popularity", (F.col("place") - F.col("first") + 1).alias("place")))
    total = float(rented.agg(F.sum("n")).first()[0] or 1)
    shares = {r.group: (r.films, r.n / total) for r in groups.join(rented.select(group.alias("group"), "n").groupBy("group").agg(F.sum("n").alias("n")), "group", "left").fillna(0, "n").collect()}
    every = F.array(*[F.struct(F.lit(g).alias("group"), F.lit(films).alias("films"), F.lit(share).alias("share")) for g, (films, share) in shares.items()]) if shares else None
    if every is None:
        return known.select("customer_id", F.lit(0).alias("rank"), "film_id", F.lit(0.0).alias("score")).limit(0)
    taken = known.join(ranked.select("film_id", "group", "place"), "film_id").groupBy("customer_id", "group").agg(F.collect_list("place").alias("places"), F.sum("n").alias("own"))
    people = known.groupBy("customer_id").agg(F.sum("n").alias("all"))
    asked = people.select("customer_id", "all", F.inline(every)).join(taken, ["customer_id", "group"], "left")
    weight = F.col("all") * strength / (1 + (F.col("all") - 1) * strength)
    fit = F.when(F.col("share") > 0, 1 - weight + weight * F.coalesce("own", F.lit(0)) / F.col("all") / F.col("share")).otherwise(1.0)
    places = F.coalesce("places", F.array().cast("array<bigint>"))
    free = F.array_except(F.sequence(F.lit(1).cast("long"), F.least(F.col("films"), k + F.size(places)).cast("long")), places)
    free = cut_lineage(asked.select("customer_id", "group", fit.alias("fit"), F.explode(F.slice(free, 1, k)).alias("place")))
    head = ranked.where(F.col("place") <= HEAD)
    near = free.where(F.col("place") <= HEAD).join(F.broadcast(head), ["group", "place"])
    far = free.where(F.col("place") > HEAD).join(ranked.where(F.col("place") > HEAD), ["group", "place"])
    scored = near.unionByName(far).select("customer_id", "film_id", (F.col("popularity") * F.col("fit")).alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "film_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("customer_id", "rank", "film_id", "score")
