"""Mix sources of documents to target weights.

The words of each source are summed, targets follow from the weights, and every document is
repeated by its source's repetition rate: ``floor(rate)`` times, plus one copy drawn with the
fraction as its probability. The draw is a hash of a seed and the document, so a rerun, a
retried task or another partitioning gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.keys import assign_surrogate_keys
from starhouse.runtime import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"

#: Up to this many sources, their targets are broadcast (a few dozen bytes each); beyond it
#: the documents are joined by a shuffle, in which Spark splits large sources.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size of every source.

    ``sources`` has one row per source: ``source`` and ``source_size``. In code point order,
    NULL last, the sources get the weights in turn and share ``share`` times all sizes by
    weight. A target stops at ``most`` times its source's size; what is left over is shared
    again by weight among the others. So a target is the smaller of its bound and
    ``weight * level`` for one common level, which a few aggregates over the sources find.
    """
    ranked = assign_surrogate_keys(sources.select("source", "source_size", F.col("source").isNull().alias("_last")), ["_last", "source"], "_rank")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = cut_lineage(ranked.select("source", "source_size", (F.col("source_size") * F.lit(float(most))).alias("_bound"),
                                       F.get(turn, ((F.col("_rank") - 1) % len(weights)).cast("int")).alias("_weight")))
    level, bounded = 0.0, -1
    while True:
        over = F.col("_bound") < F.col("_weight") * F.lit(level)
        total, held, open_weight, count = ranked.agg(
            F.sum("source_size"), F.sum(F.when(over, F.col("_bound"))), F.sum(F.when(~over, F.col("_weight"))), F.count(F.when(over, 1))).first()
        if count == bounded or not open_weight:
            break
        bounded, level = count, (share * total - (held or 0.0)) / open_weight
    return ranked.select("source", "source_size", F.least(F.col("_bound"), F.col("_weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, seed: int = 17, **rules) -> DataFrame:
    """Every document with ``mix``: a struct of its ``size`` in words, its source's
    ``source_size`` and ``target``, and ``copies``, how often the mix holds it (0 or more).

    Documents with NULL as source form a source. A NULL or empty text has size 0. Rows that
    are equal in ``doc_id`` and ``text`` share one draw. Other columns pass unchanged, but for
    one that is named ``mix``, which is replaced.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    targets = cut_lineage(source_targets(sizes, **rules))
    known = targets.select(F.col("source").alias("_source"), F.struct("source_size", "target").alias("_target"))
    if targets.count() <= BROADCAST_SOURCES:
        known = F.broadcast(known)
    joined = docs.join(known, docs["source"].eqNullSafe(known["_source"]), "left")
    rate = F.when(F.col("_target.source_size") > 0, F.col("_target.target") / F.col("_target.source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)
    mix = F.struct(word_count(docs["text"]).alias("size"), F.col("_target.source_size"), F.col("_target.target"), copies.cast("int").alias("copies"))
    return joined.select(*[docs[c] for c in docs.columns if c != "mix"], mix.alias("mix"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as its ``mix.copies`` says."""
    columns = [c for c in mixed.columns if c != "mix"]
    return mixed.where("mix.copies > 0").select(*columns, F.explode(F.sequence(F.lit(1), F.col("mix.copies"))).alias("_copy")).select(*columns)
