"""Toxicity of documents: boosted trees over a few dense features, with calibrated scores.

The features are rates in the text: words of a lexicon, how near those stand to a word for the
reader, capitals, exclamation, and signs hidden in words. The lexicon is learned from labelled
documents: word stems that toxic ones use far more often than the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starhouse.llm.text_bytes import LOWER, RangeHashes, find_words, text_slices
from starhouse.runtime import cut_lineage

#: At most this many stems make up the lexicon, the best supported ones.
LEXICON_SIZE = 5_000

#: Insults that the lexicon holds in any case, so that few labels suffice for plain English.
INSULTS = ("clown", "disgusting", "dumb", "idiot", "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

#: Words for the reader in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "vous", "votre", "vos", "usted", "ustedes", "vosotros")
NEAR = 5

_letters = np.zeros(256, dtype=bool)
_letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_token = _letters.copy()
_token[48:58] = True
_hiding = np.zeros(256, dtype=bool)
_hiding[list(b"*@$#%!+013457")] = True


def _stems(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes, of 48 bits, of each word's first four, five and six bytes and of the whole word."""
    hashes = RangeHashes(LOWER[data])
    return np.stack([hashes.of(starts, np.minimum(ends, starts + n)) >> np.uint64(16) for n in (4, 5, 6, 1 << 40)])


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each stem, the number of toxic and of all texts that have it."""
    for batch in batches:
        label = np.asarray(batch.column("label"), dtype=np.int64)
        for row, data, offsets in text_slices(batch.column("text")):
            starts, ends, first = find_words(data, offsets, _token)
            if not len(starts):
                continue
            text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first))
            pairs = np.unique(_stems(data, starts, ends) << np.uint64(16) | text)
            stems, at, count = np.unique(pairs >> np.uint64(16), return_index=True, return_counts=True)
            toxic = np.add.reduceat(label[row + (pairs & np.uint64(0xFFFF)).astype(np.int64)], at)
            yield pa.RecordBatch.from_pydict({"stem": pa.array(stems.astype(np.int64)), "toxic": pa.array(toxic), "every": pa.array(count.astype(np.int64))})


def _whole_words(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), dtype=np.uint8)
    starts, ends, _ = find_words(data, np.array([0, len(data)]), _token)
    return np.sort(_stems(data, starts, ends)[3])


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """``INSULTS``, and stems whose share of toxic texts can't be chance, given ``labelled`` (``text``, ``label``)."""
    insults = _whole_words(INSULTS)
    texts, toxic = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < texts:
        return insults
    base, share = toxic / texts, F.col("toxic") / F.col("every")
    counts = labelled.mapInArrow(_count_stems, "stem bigint, toxic bigint, every bigint").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("every").alias("every"))
    clean = F.col("every") - F.col("toxic")
    gain = F.col("toxic") * F.log(share / base) + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0.0)
    found = counts.where((share >= 0.7) & (share > base) & (gain >= 9)).orderBy(F.desc(gain), "stem").limit(LEXICON_SIZE)
    return np.union1d(insults, np.array([r.stem for r in found.select("stem").collect()], dtype=np.uint64))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def text_features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of features per text."""
    readers = _whole_words(SECOND_PERSON)
    parts = [np.zeros((0, 9))]
    for _, data, offsets in text_slices(texts):
        starts, ends, first = find_words(data, offsets, _token)
        stems = _stems(data, starts, ends)
        hit = np.isin(stems, lexicon).any(axis=0)
        reader = np.concatenate([[0], np.cumsum(np.isin(stems[3], readers))])
        places = np.arange(len(starts))
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        near = hit & (reader[np.minimum(places + NEAR + 1, first[text + 1])] > reader[np.maximum(places - NEAR, first[text])])
        letter, capital = _letters[data], (data >= 65) & (data <= 90)
        hidden = np.zeros(len(data), dtype=bool)
        hidden[1:-1] = _hiding[data[1:-1]] & letter[:-2] & letter[2:]
        words, letters, size = (np.maximum(1, x) for x in (np.diff(first), _sums(letter, offsets), np.diff(offsets)))
        hits = _sums(hit, first)
        parts.append(np.column_stack([
            hits / words, np.log1p(hits), _sums(near, first) / np.maximum(1, hits), reader[first[1:]] / words - reader[first[:-1]] / words,
            _sums(capital, offsets) / letters, _sums(data == 33, offsets) / size, _sums((data > 32) & (data < 127) & ~_token[data], offsets) / size,
            _sums(hidden, offsets) / words, np.log1p(words)]))
    return np.concatenate(parts)


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, the calibrated probability (0 to 1) that a text is toxic.

    ``labelled`` has a ``text`` and its ``label``, 1 for toxic and 0 for not, and should be
    bounded, as by ``choose_labelled``; rows without a label are skipped. Three quarters of it
    grow the trees and the rest calibrates them. If it has only one kind of label, every text
    gets that kind's 0 or 1, and 0 if it has none. A NULL text is scored as an empty one. A
    column named ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    labelled = cut_lineage(labelled.where("label IS NOT NULL").select("text", F.col("label").cast("int").alias("label")))
    shared = docs.sparkSession.sparkContext.broadcast(learn_lexicon(labelled))

    @F.arrow_udf(ArrayType(DoubleType()))
    def features(texts: pa.Array) -> pa.Array:
        rows = text_features(texts, shared.value)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))

    data = cut_lineage(labelled.select("label", array_to_vector(features("text")).alias("_features"), (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("_held")))
    kinds = {(r["_held"], r["label"]) for r in data.select("_held", "label").distinct().collect()}
    if len({label for _, label in kinds}) < 2:
        return docs.withColumn("toxicity", F.lit(float(max((label for _, label in kinds), default=0))))
    fitted = data.where("NOT _held") if len({label for held, label in kinds if not held}) == 2 else data
    grower = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_predicted", maxIter=20, maxDepth=3, stepSize=0.3, seed=7)
    trees = grower.setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(fitted)
    raw = vector_to_array("_probability")[1]
    judged = trees.transform(data.where("_held") if len({label for held, label in kinds if held}) == 2 else data).select("label", raw.alias("_score"))
    calibration = IsotonicRegression(featuresCol="_score", labelCol="label", predictionCol="toxicity").fit(judged)
    scored = trees.transform(docs.withColumn("_features", array_to_vector(features("text")))).withColumn("_score", raw)
    return calibration.transform(scored).select(*docs.columns, F.least(F.lit(1.0), F.greatest(F.lit(0.0), "toxicity")).alias("toxicity"))
