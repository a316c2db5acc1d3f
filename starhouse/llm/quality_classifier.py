"""Quality of documents by co-training of two classifiers that see different things.

One sees only the text: its words and word pairs, how much of it repeats, and which kinds of
characters follow each other. The other sees only the metadata: source, language and length. In each round, either labels all unlabelled
documents of which it is sure, and the other learns from those labels too. At the end, the
scores of both are calibrated and weighed on labelled documents that neither has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starhouse.llm.text_bytes import LOWER, RangeHashes, find_words, mix, text_slices
from starhouse.runtime import cut_lineage

ROUNDS = 3

#: Probability from which on a classifier is sure of a label.
SURE = 0.97

#: Documents are kept from this score on.
LEAST_SCORE = 0.3

#: Kinds of characters, by their bytes; letters beyond ASCII are the last kind but one.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:", b"!", b"?", b"|", b"#*$%&", b"<>{}[]", b"-_'\"()", b"/\\@=+~^`")
_kind = np.full(256, len(KINDS) + 1, dtype=np.int64)
for _number, _bytes in enumerate(KINDS):
    _kind[list(_bytes)] = _number
_kind[128:] = len(KINDS)
_WIDTH = len(KINDS) + 2

#: Words are hashed into so many bits, and word pairs into as many.
BUCKET_BITS = 12
COMMON_BITS = 20

#: Bytes of text whose features are computed together. They take some dozen times as much memory.
VIEW_BYTES = 1 << 18
_DENSE = _WIDTH * _WIDTH + 4
_COLUMNS = _DENSE + (2 << BUCKET_BITS)
_in_line = np.ones(256, dtype=bool)
_in_line[list(b"\r\n")] = False


def _hashed(keys: np.ndarray, texts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text and bucket of ``keys``: the text, the bucket and the square root of its share
    of the text's keys. Then the share of each text's keys that are different."""
    held = np.sort(texts.astype(np.uint64) << np.uint64(48) | keys >> np.uint64(16))
    number = np.maximum(1, np.bincount(texts, minlength=count))
    new = np.ones(len(held), dtype=bool)
    new[1:] = held[1:] != held[:-1]
    different = np.bincount((held[new] >> np.uint64(48)).astype(np.int64), minlength=count) / number
    places = (held >> np.uint64(48 - BUCKET_BITS)).astype(np.int64)
    at = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]])) if len(places) else places
    text, bucket = places[at] >> BUCKET_BITS, places[at] & (1 << BUCKET_BITS) - 1
    return text, bucket, np.sqrt(np.diff(np.append(at, len(places))) / number[text]), different


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the different words of each text."""
    for batch in batches:
        for _, data, offsets in text_slices(batch.column("text"), VIEW_BYTES):
            starts, ends, first = find_words(data, offsets)
            held = np.unique(np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first)) << np.uint64(48) | RangeHashes(LOWER[data]).of(starts, ends) >> np.uint64(16))
            words, texts = np.unique(held & np.uint64((1 << 48) - 1), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": pa.array(words.astype(np.int64)), "texts": pa.array(texts)})


def find_common_words(good: DataFrame) -> np.ndarray:
    """Which hashes, by their first ``COMMON_BITS`` bits, are of words in at least a hundredth of the texts of ``good``."""
    words = good.select("text").mapInArrow(_list_words, "word bigint, texts bigint").groupBy("word").agg(F.sum("texts").alias("texts"))
    common = words.where(F.col("texts") >= F.lit(max(2, good.count() / 100))).select("word").toArrow()
    known = np.zeros(1 << COMMON_BITS, dtype=bool)
    known[common.column("word").to_numpy() >> 48 - COMMON_BITS] = True
    return known


def text_view(texts: pa.Array, common: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Features of the texts, slice by slice: its first row, its number of texts, and for every
    feature that is not 0 its text in the slice, its column and its value.

    The columns are the square roots of the shares of all pairs of neighbouring kinds of
    characters, the shares of repeated words, word pairs and lines, the share of words that are
    ``common``, and the square roots of the shares of hashed words and word pairs.
    """
    for row, data, offsets in text_slices(texts, VIEW_BYTES):
        count = len(offsets) - 1
        kinds = _kind[data]
        text = np.repeat(np.arange(count) * _WIDTH * _WIDTH, np.diff(offsets))
        pairs = (text[1:] + kinds[:-1] * _WIDTH + kinds[1:])[text[1:] == text[:-1]]
        table = np.bincount(pairs, minlength=count * _WIDTH * _WIDTH).reshape(count, -1)
        table = np.sqrt(table / np.maximum(1, table.sum(axis=1, keepdims=True)))

        hashes = RangeHashes(LOWER[data])
        starts, ends, first = find_words(data, offsets)
        words, owner = hashes.of(starts, ends), np.repeat(np.arange(count), np.diff(first))
        inner = owner[1:] == owner[:-1]
        both = mix(words[:-1] * np.uint64(3) + words[1:])[inner]
        *word, different = _hashed(words, owner, count)
        *pair, different_pairs = _hashed(both, owner[1:][inner], count)
        starts, ends, first = find_words(data, offsets, _in_line)
        *_, different_lines = _hashed(hashes.of(starts, ends), np.repeat(np.arange(count), np.diff(first)), count)
        shares = [np.where(x > 0, 1 - x, 0) for x in (different, different_pairs, different_lines)]

        known = common[words >> np.uint64(64 - COMMON_BITS)]
        dense = np.column_stack([table, *shares, np.bincount(owner, known, count) / np.maximum(1, np.bincount(owner, minlength=count))])
        at, column = np.nonzero(dense)
        yield (row, count, np.concatenate([at, word[0], pair[0]]),
               np.concatenate([column, word[1] + _DENSE, pair[1] + _DENSE + (1 << BUCKET_BITS)]), np.concatenate([dense[at, column], word[2], pair[2]]))


def _text_vectors(common: np.ndarray):
    """A function of texts that returns their text views as vectors, slice by slice: those of a whole batch take several times the memory of its texts."""
    @F.arrow_udf(VectorUDT())
    def vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, count, text, column, value in text_view(texts, common):
                order = np.argsort(text, kind="stable")
                bounds = pa.array(np.concatenate([[0], np.cumsum(np.bincount(text, minlength=count))]), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order], kind)) for x, kind in ((column, pa.int32()), (value, pa.float64()))]
                yield pa.StructArray.from_arrays([pa.array(np.zeros(count), pa.int8()), pa.array(np.full(count, _COLUMNS), pa.int32()), *lists], ["type", "size", "indices", "values"])
    return vectors


def _text_scores(common: np.ndarray, model: LogisticRegressionModel):
    """A function of texts that returns their probabilities under ``model``, without a vector for each."""
    weights, intercept = model.coefficients.toArray(), model.intercept

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        sums = [np.bincount(text, weights[column] * value, count) for _, count, text, column, value in text_view(texts, common)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *sums]) + intercept, -700, 700))))
    return scores


_METADATA = ["_source", "_lang", "_length"]
_hasher = {"inputCols": _METADATA, "outputCol": "_metadata_view", "numFeatures": 512}


def _with_metadata(docs: DataFrame) -> DataFrame:
    length = F.coalesce(F.round(F.log2(F.greatest("n_chars", F.lit(1)))), F.lit(-1)).cast("string")
    return docs.withColumns(dict(zip(_METADATA, (F.coalesce("source", F.lit("")), F.coalesce("lang", F.lit("")), length))))


def _logit(probability: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), probability))
    return F.log(bounded / (1 - bounded))


def _fit_text(rows: DataFrame) -> LogisticRegressionModel:
    # Unscaled, the many rare words weigh less than what holds for the whole text.
    return LogisticRegression(featuresCol="_text_view", labelCol="label", maxIter=25, regParam=1e-4, standardization=False).fit(rows)


def _fit_metadata(counts: DataFrame) -> LogisticRegressionModel:
    """Learns from the number of documents with each metadata and label, as from the documents themselves."""
    return LogisticRegression(featuresCol="_metadata_view", labelCol="label", weightCol="_count", maxIter=25, regParam=1e-4).fit(FeatureHasher(**_hasher).transform(counts))


def _judge_metadata(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    judged = model.transform(FeatureHasher(**_hasher).transform(rows))
    return judged.withColumn("_metadata_score", vector_to_array(model.getProbabilityCol())[1]).drop("_metadata_view", model.getRawPredictionCol(), model.getProbabilityCol(), model.getPredictionCol())


def _sure(score: str) -> Column:
    return F.when(F.col(score) >= SURE, 1.0).when(F.col(score) <= 1 - SURE, 0.0)


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``quality``: a struct of ``score``, ``text_score``, ``metadata_score`` (0 to 1,
    higher is better) and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``; ``labelled`` the same
    columns and ``label``, 1 for good and 0 for bad, and should be bounded, as by
    ``choose_labelled``. NULL in a column counts as a value of its own, and a NULL text as an empty
    one. If there are not both kinds of labels, nothing can be learned: all scores are 1 and every
    document is kept. A column named ``quality`` is replaced.
    """
    docs = docs.drop("quality")
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 0
    marked = labelled.where("label IS NOT NULL").select("doc_id", "text", "source", "lang", "n_chars", F.col("label").cast("double").alias("label"), held.alias("_held"))
    unknown = docs.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(labelled.select("doc_id")), "doc_id", "left_anti")
    unknown = _with_metadata(unknown)
    common = find_common_words(marked.where("label = 1"))
    rows = cut_lineage(_with_metadata(marked).withColumn("_text_view", _text_vectors(common)("text")).drop("text"))
    kinds = {(r["_held"], r["label"]) for r in rows.select("_held", "label").distinct().collect()}
    if len({label for _, label in kinds}) < 2:
        return docs.withColumn("quality", F.struct(*[F.lit(1.0).alias(c) for c in ("score", "text_score", "metadata_score")], F.lit(True).alias("kept")))
    apart = all(len({label for h, label in kinds if h is part}) == 2 for part in (False, True))
    learned, tested = (rows.where("NOT _held"), rows.where("_held")) if apart else (rows, rows)

    by_hand = learned.groupBy(*_METADATA, "label").agg(F.count(F.lit(1)).alias("_count"))
    by_text = _fit_text(learned)
    for _ in range(ROUNDS - 1):
        judged = unknown.withColumn("_text_score", _text_scores(common, by_text)("text")).withColumn("label", _sure("_text_score"))
        counts = cut_lineage(judged.groupBy(*_METADATA, "label").agg(F.count(F.lit(1)).alias("_count")))
        by_metadata = _fit_metadata(by_hand.unionByName(counts.where("label IS NOT NULL")))
        if _judge_metadata(by_metadata, counts).where(_sure("_metadata_score").isNotNull()).isEmpty():
            break  # The text's classifier would learn the same again, and so would the other.
        taught = _judge_metadata(by_metadata, unknown).withColumn("label", _sure("_metadata_score")).where("label IS NOT NULL")
        by_text = _fit_text(learned.select("label", "_text_view").unionByName(taught.select("label", _text_vectors(common)("text").alias("_text_view"))))

    def both(rows: DataFrame) -> DataFrame:
        return _judge_metadata(by_metadata, rows).withColumn("_both", array_to_vector(F.array(_logit(F.col("_text_score")), _logit(F.col("_metadata_score")))))

    tested = by_text.transform(tested).withColumn("_text_score", vector_to_array(by_text.getProbabilityCol())[1]).select("label", "_text_score", *_METADATA)
    weighed = LogisticRegression(featuresCol="_both", labelCol="label", maxIter=25, regParam=1e-4).fit(both(tested))
    # The rows are packed, so that no column of theirs meets one that the models add.
    packed = docs.select(F.struct(*docs.columns).alias("_row"), "source", "lang", "n_chars", _text_scores(common, by_text)("text").alias("_text_score"))
    scored = weighed.transform(both(_with_metadata(packed))).withColumn("_score", vector_to_array(weighed.getProbabilityCol())[1])
    quality = F.struct(F.col("_score").alias("score"), F.col("_text_score").alias("text_score"), F.col("_metadata_score").alias("metadata_score"), (F.col("_score") >= LEAST_SCORE).alias("kept"))
    return scored.select("_row.*", quality.alias("quality"))
