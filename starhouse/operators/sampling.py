"""Seeded sampling operators that give the same rows under any partitioning.

Every random number is a hash of (seed, stream name, draw or row id), so a draw does not
depend on which task computes it or on the order rows arrive in.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators.keys import assign_surrogate_keys, running_total


#: Buckets of the number line that are made at a time for a weighted id.
BUCKET_RUN = 4096


def uniform_hash(seed: int, stream: str, *cols) -> Column:
    """A 64-bit hash of (seed, stream, cols): the random source of all draws."""
    return F.xxhash64(F.lit(int(seed)), F.lit(stream), *[F.col(c) if isinstance(c, str) else c for c in cols])


def uniform_below(bound, seed: int, stream: str, *cols) -> Column:
    """A uniform integer in [0, bound) (bias below bound / 2^63)."""
    b = bound if isinstance(bound, Column) else F.lit(int(bound))
    return F.pmod(uniform_hash(seed, stream, *cols), b)


def normalized_weights(counts: DataFrame, count_col: str, weight_col: str = "weight") -> DataFrame:
    """Each row's share of the total of ``count_col``. The total is one scalar aggregate."""
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    return counts.withColumn(weight_col, F.col(count_col) / F.lit(float(total) if total else float("nan")))


def weighted_sample(spark: SparkSession, weights: DataFrame, id_col: str, weight_col: str,
                    n: int, seed: int, stream: str = "draw") -> DataFrame:
    """Exactly ``n`` independent draws with replacement, ``P(id) = weight / total``.

    Each id owns the integer range ``[lo, lo + weight)`` of a prefix sum in id order; draw
    ``i`` takes ``u = hash(seed, stream, i) mod total`` and finds the range holding u. The
    range lookup is an equi-join on fixed-width buckets of the number line, with the range
    bounds as a residual filter, so no draw is compared with more than a few ranges and a
    heavy id simply spans many buckets. Ids with zero weight are never drawn.

    Returns ``(draw, <id_col>)`` with ``draw`` from 0 to n - 1.
    """
    positive = weights.select(id_col, F.col(weight_col).cast("long").alias("_w")).where(F.col("_w") > 0)
    stats = positive.agg(F.sum("_w").alias("total"), F.count(F.lit(1)).alias("ids")).first()
    total, ids = stats["total"], stats["ids"]
    if not total:
        return spark.createDataFrame([], f"draw long, {id_col} long")
    width = max(1, math.ceil(total / max(ids, 1)))
    ranges = running_total(positive, [id_col], "_w", "_lo")
    ranges = ranges.withColumn("_hi", F.col("_lo") + F.col("_w"))
    # In two steps, so that the many buckets of a heavy id are made by many tasks.
    first, last = F.expr(f"_lo div {width}"), F.expr(f"(_hi - 1) div {width}")
    runs = ranges.select(id_col, "_lo", "_hi", F.explode(F.sequence(F.expr(f"_lo div {width * BUCKET_RUN}"), F.expr(f"(_hi - 1) div {width * BUCKET_RUN}"))).alias("_run"))
    buckets = runs.repartition(id_col, "_run").select(
        id_col, "_lo", "_hi", F.explode(F.sequence(F.greatest(first, F.col("_run") * BUCKET_RUN), F.least(last, (F.col("_run") + 1) * BUCKET_RUN - 1))).alias("_b"))
    draws = (spark.range(n).withColumnRenamed("id", "draw")
             .withColumn("_u", uniform_below(total, seed, stream, "draw"))
             .withColumn("_b", F.floor(F.col("_u") / width).cast("long")))
    hit = draws.join(buckets, "_b").where((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    return hit.select("draw", id_col)


def pick_uniform_member(df: DataFrame, group_col: str, member_col: str, seed: int,
                        stream: str = "member") -> DataFrame:
    """One member per group, each member of a group equally likely, independent across
    groups: the member with the smallest hash of (seed, group, member). A hash aggregate,
    so a group with a third of all rows costs one row per map task."""
    h = uniform_hash(seed, stream, group_col, member_col)
    return (df.select(group_col, member_col).where(F.col(member_col).isNotNull())
            .groupBy(group_col)
            .agg(F.min_by(F.col(member_col), h).alias(member_col)))


def numbered_members(df: DataFrame, group_col: str, member_col: str) -> tuple[DataFrame, DataFrame]:
    """Index the (group, member) pairs globally in (group, member) order.

    Returns the members with their global index ``_g`` and one row per group with the
    first index and the member count, so that a uniform pick per draw is an equi-join on
    ``first + hash mod count`` instead of a scan of the group.
    """
    pairs = df.select(group_col, member_col).where(F.col(member_col).isNotNull()).distinct()
    indexed = assign_surrogate_keys(pairs, [group_col, member_col], "_g")
    groups = indexed.groupBy(group_col).agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("_count"))
    return indexed, groups
