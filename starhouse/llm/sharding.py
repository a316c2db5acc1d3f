"""Put documents into shards by jump consistent hashing.

A document's key and the number of shards decide its shard, without a table of shard ranges.
When one shard is appended, only the share of keys that it needs moves, and only into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered in pieces of about this many, each in one task.
ROWS_PER_PIECE = 10_000


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a key, 0 to ``shards - 1``.

    A key jumps forward through the shard numbers; how far is drawn from a hash of the key and
    the number of the jump. Its shard is the last stop below ``shards``, so a larger number of
    shards either leaves it there or moves it to one of the new shards. NULL is a key as well.
    """
    def jump(stop, number):
        draw = F.shiftrightunsigned(F.xxhash64(key, number), 33) + F.lit(1)
        further = F.floor((stop["next"] + 1) * F.lit(float(1 << 31)) / draw).cast("long")
        return F.when(stop["next"] < shards, F.struct(stop["next"].alias("at"), further.alias("next"))).otherwise(stop)

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda stop: stop["at"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int = 24) -> DataFrame:
    """``rows`` with ``placed``: a struct of ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard`` is the row's shard
    if one shard were added. Slots follow hashed pieces of the shard and the key within them,
    so no task holds a whole shard. Rows that share a key share its shard and get slots of their own.
    A column named ``placed`` is replaced.
    """
    pieces = rows.count() // (shards * ROWS_PER_PIECE) + 1
    piece = F.pmod(F.xxhash64(F.lit("piece"), F.col(key)), F.lit(pieces))
    columns = [F.col(c) for c in rows.columns if c != "placed"]
    placed = rows.select(*columns, F.struct(jump_shard(F.col(key), shards).alias("shard"), piece.alias("piece")).alias("_at"))
    before = Window.partitionBy("_at.shard").orderBy("_at.piece").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("_at").count().select(F.col("_at").alias("_piece"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("_at").orderBy(F.col(key)))
    out = placed.withColumn("_row", within).join(first, F.col("_at") == F.col("_piece"))
    return out.select(*columns, F.struct(F.col("_at.shard"), (F.col("_first") + F.col("_row") - 1).alias("slot"),
                                         jump_shard(F.col(key), shards + 1).alias("grown_shard")).alias("placed"))
