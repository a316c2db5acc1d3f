"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments. If two codes differ in fewer than ``segments * (radius + 1)`` bits,
they differ in at most ``radius`` bits of some segment. So the search looks up, segment by
segment, all codes within a radius, and lets the radius grow until the k-th nearest code found
lies within the distance that the radius covers. Then no code that was not seen can be nearer.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.runtime import cut_lineage

BITS = 64
SEGMENT_BITS = 16
SEGMENTS = BITS // SEGMENT_BITS

#: Codes are dealt by hash into blocks of about this many; a task searches one segment of one block.
BLOCK_CODES = 50_000

_FOUND = "query bigint, code bigint, distance int"


def sign_codes(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``code`` of each vector: bit i is set if component i is above 0, for up to 64
    components. Rows with a NULL id or vector have no code and are left out."""
    bits = F.transform(vector, lambda x, i: F.when(F.coalesce((x > 0) & ~F.isnan(x), F.lit(False)), F.expr("1L")).otherwise(F.expr("0L")))
    code = F.aggregate(F.reverse(F.slice(bits, 1, BITS)), F.expr("0L"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))
    return vectors.where(F.col(id).isNotNull() & F.col(vector).isNotNull()).select(F.col(id).cast("long").alias("id"), code.alias("code"))


def _segment(codes: np.ndarray, segment: int) -> np.ndarray:
    return (codes >> np.uint64(segment * SEGMENT_BITS) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)


def _search(k: int, radius: int):
    """Looks up, in one segment of one block, the codes that differ from a query in exactly
    ``radius`` bits of the segment, and yields the nearest for each query."""
    flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], dtype=np.int64)

    def search(queries: pa.Table, codes: pa.Table) -> pa.Table:
        if not len(queries) or not len(codes):
            return pa.table({"query": pa.array([], pa.int64()), "code": pa.array([], pa.int64()), "distance": pa.array([], pa.int32())})
        segment = codes.column("segment")[0].as_py()
        stored = codes.column("code").to_numpy().view(np.uint64)
        values = _segment(stored, segment)
        stored = stored[np.argsort(values, kind="stable")]
        first = np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS))])
        asked = queries.column("code").to_numpy().view(np.uint64)
        out: list[tuple[np.ndarray, ...]] = []
        for query, value in zip(asked, _segment(asked, segment)):
            buckets = value ^ flips
            sizes = first[buckets + 1] - first[buckets]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(first[buckets] - ends + sizes, sizes)
            distance = np.bitwise_count(stored[at] ^ query).astype(np.int64)
            if len(at) > k:
                near = distance <= np.partition(distance, k - 1)[k - 1]
                at, distance = at[near], distance[near]
            best = np.lexsort((stored[at].view(np.int64), distance))[:k]
            out.append((np.full(len(best), query), stored[at][best], distance[best]))
        query, code, distance = (np.concatenate(x) for x in zip(*out))
        return pa.table({"query": pa.array(query.view(np.int64)), "code": pa.array(code.view(np.int64)), "distance": pa.array(distance, pa.int32())})

    return search


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``codes`` of each of the ``queries`` (both ``id``, ``code``).

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``distance``. Equal distances are ordered by
    code and id. A query that is among the codes finds itself. Codes that many rows share are
    searched once and stand for their ``k`` smallest ids. With fewer than ``k`` codes, all are returned.
    """
    own = Window.partitionBy("code").orderBy("id")
    kept = cut_lineage(codes.distinct().withColumn("_place", F.row_number().over(own)).where(F.col("_place") <= k).drop("_place"))
    several = kept.select("code").distinct()
    total = several.count()
    blocks = total // BLOCK_CODES + 1
    segments = F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment")
    index = cut_lineage(several.select("code", F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int").alias("block"), segments))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    open_queries = cut_lineage(queries.where("code IS NOT NULL").select("code").distinct())
    found = done = None
    for radius in range(SEGMENT_BITS + 1):
        spread = open_queries.select("code", everywhere).select("code", "block", segments)
        new = spread.groupBy("block", "segment").cogroup(index.groupBy("block", "segment")).applyInArrow(_search(k, radius), _FOUND)
        every = (new if found is None else found.unionByName(new)).distinct()
        nearest = Window.partitionBy("query").orderBy("distance", "code")
        ranked = every.withColumn("_place", F.row_number().over(nearest)).where(F.col("_place") <= k)
        found = cut_lineage(ranked.drop("_place"))
        covered = SEGMENTS * (radius + 1) - 1
        settled = found.where(F.col("distance") <= covered).groupBy("query").count().where(F.col("count") >= min(k, total))
        finished = found.join(settled.select("query"), "query", "left_semi")
        done = finished if done is None else done.unionByName(finished)
        open_queries = cut_lineage(open_queries.join(settled, F.col("code") == F.col("query"), "left_anti"))
        found = found.join(open_queries, F.col("query") == open_queries["code"], "left_semi")
        if open_queries.isEmpty():
            break
    answers = done.select(F.col("query"), F.col("code").alias("_near"), "distance").join(kept, F.col("_near") == F.col("code")).select("query", "_near", "id", "distance")
    order = Window.partitionBy("query").orderBy("distance", "_near", "id")
    answers = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = queries.select(F.col("id").alias("query_id"), F.col("code").alias("_code")).distinct()
    return named.join(answers, F.col("_code") == F.col("query")).select("query_id", "rank", "id", "distance")
