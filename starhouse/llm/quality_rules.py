"""Rule-based quality of documents, with an n-gram likelihood ratio as the verdict.

Two multinomials over hashed word n-grams (single words and word pairs) are counted: one over
trusted documents, one over the whole corpus. A document's verdict is the mean log ratio of
its n-grams under the two: how much more it reads like the trusted text than like the average
of the corpus. Everything runs as Spark expressions; no Python worker takes part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

#: Hash buckets of the two multinomials. Their log ratios, one number each, are the whole
#: model, so it fits into the plan of the job.
BUCKETS = 10_000

#: The trusted multinomial is estimated from at most this many trusted documents, those whose
#: ids hash lowest. Their ids are broadcast.
TRUSTED_DOCUMENTS = 50_000

#: Least mean log ratio of a document that is kept. Trusted text lies near 0 or above.
LEAST_RATIO = -0.33


def _words(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and what else is to be kept) with the array of words and the array of their hashes."""
    words = docs.withColumn("_words", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)))
    return words.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))


def _buckets(hashes: Column) -> Column:
    """Bucket of every word and of every pair of neighbouring words."""
    bucket = lambda hashed: F.pmod(hashed, F.lit(BUCKETS)).cast("int")
    firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0)))
    seconds = F.slice(hashes, F.lit(2), F.greatest(F.size(hashes) - 1, F.lit(0)))
    pairs = F.zip_with(firsts, seconds, lambda a, b: bucket(F.xxhash64(a, b)))
    return F.concat(F.transform(hashes, bucket), pairs)


def ngram_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """An array with, for every bucket, the log ratio of its share among trusted documents to
    its share in the corpus.

    ``trusted`` has the ``doc_id`` of trusted documents. Counts are smoothed by one, so with no
    trusted document at all every ratio leans to what the corpus rarely holds, and stays small.
    """
    chosen = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("_trusted", F.lit(1))), "doc_id", "left")
    grams = _words(marked).select("_trusted", F.explode(_buckets(F.col("_hashes"))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("_trusted").alias("good"), F.count(F.lit(1)).alias("raw")).collect()
    all_good, all_raw = sum(c.good for c in counts) + BUCKETS, sum(c.raw for c in counts) + BUCKETS
    ratios = [math.log(all_raw / all_good)] * BUCKETS
    for c in counts:
        ratios[c.bucket] = math.log((c.good + 1) / all_good) - math.log((c.raw + 1) / all_raw)
    return F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in windows of five words that occur twice or more."""
    hashes = F.col("_hashes")
    starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    docs = docs.withColumn("_windows", F.when(F.size(hashes) >= WINDOW, windows))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    docs = docs.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    same = lambda x, i: F.get("_sorted", i)["hash"] == x["hash"]
    twice = F.filter("_sorted", lambda x, i: F.coalesce((i > 0) & same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
    spans = F.sort_array(F.transform(twice, lambda x: x["at"]))
    step = lambda s, at: F.struct((s["words"] + at + WINDOW - F.greatest(s["end"], at)).alias("words"), (at + WINDOW).alias("end"))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), step, lambda s: s["words"])
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Counts of words, their characters, symbols, repeated lines and repeated words;
    ``base_failed`` for texts with under ten words or over a fifth of repeated words;
    ``log_ratio``, the mean log ratio (NULL without words); and ``kept``. A NULL text has no
    words, so it fails. Equal texts get equal results.
    """
    ratios = ngram_ratios(docs, trusted)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    counted = _repeated_words(_words(docs.select("doc_id", "text")).withColumn("_lines", lines)).withColumn("_buckets", _buckets(F.col("_hashes")))
    total = F.aggregate("_buckets", F.lit(0.0), lambda sum, bucket: sum + F.get(ratios, bucket))
    scored = counted.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOL, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.when(F.size("_buckets") > 0, total / F.size("_buckets")).alias("log_ratio"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    kept = ~failed & F.coalesce(F.col("log_ratio") >= least_ratio, F.lit(False))
    return scored.select(*scored.columns[:-1], failed.alias("base_failed"), kept.alias("kept"), "log_ratio")
