"""Language of documents that may mix several.

A text is seen as letter trigrams, each drawn from one of the languages. Expectation-maximisation
estimates in what proportions the languages took part, and a language belongs to the text only
if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets of letter trigrams. The model holds one number for each bucket and language.
BUCKETS = 1 << 15

#: Languages counted at a time in one task.
COUNTED_AT_ONCE = 64

UNKNOWN = "und"

_letters: list[np.ndarray] = []


def trigrams(text: str) -> np.ndarray:
    """Buckets of the trigrams of a text's lower-cased letters; what stands between words counts
    as one space. Empty if the text has no letter."""
    if not _letters:
        _letters.append(np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)]))
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters[0][codes]
    if not letter.any():
        return np.zeros(0, dtype=np.int64)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    codes = codes[kept]
    mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (codes[2:] * np.uint64(0x165667B19E3779F9))
    return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - 15)).astype(np.int64)


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Trigram counts per ``lang``, over all rows of ``docs`` (``text``, ``lang``) that have both."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def flush():
            for lang, total in counts.items():
                found = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "bucket": pa.array(found, pa.int32()), "count": pa.array(total[found], pa.int64())})
            counts.clear()

        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if lang not in counts:
                    if len(counts) == COUNTED_AT_ONCE:
                        yield from flush()
                    counts[lang] = np.zeros(BUCKETS, dtype=np.int64)
                counts[lang] += np.bincount(trigrams(text), minlength=BUCKETS)
        yield from flush()

    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    return known.mapInArrow(count, "lang string, bucket int, count bigint").groupBy("lang", "bucket").agg(F.sum("count").alias("count"))


class LanguageMixtures:
    """Languages with their trigram probabilities, fitted from counts."""

    def __init__(self, counts: pd.DataFrame, penalty: float = 6.0):
        self.languages = sorted(counts["lang"].unique())
        table = np.zeros((BUCKETS, len(self.languages)))
        table[counts["bucket"], np.searchsorted(self.languages, counts["lang"])] = counts["count"]
        self.probabilities = ((table + 0.5) / (table.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32) * np.float32(BUCKETS)
        self.logs = np.log(self.probabilities)
        self.penalty = penalty

    def _fit(self, likelihoods: np.ndarray, counts: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions of the languages after expectation-maximisation, and the log likelihood."""
        total, shares = counts.sum(), start
        for _ in range(30):
            mixed = likelihoods @ shares
            new = shares * ((counts / mixed) @ likelihoods) / total
            done = np.abs(new - shares).max() < 0.002
            shares = new
            if done:
                break
        return shares, float(counts @ np.log(likelihoods @ shares))

    def proportions(self, text: str) -> dict[str, float]:
        """Languages of a text and their proportions, the largest first; none without a letter.

        The set grows from the best single language: the language with the largest proportion
        outside the set joins it while the log likelihood rises by more than the penalty times
        the log of the text's length.
        """
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return {}
        if len(grams) > 2000:
            counts = np.bincount(grams, minlength=BUCKETS)
            grams = np.flatnonzero(counts)
            counts = counts[grams].astype(np.float32)
        else:
            counts = np.ones(len(grams), dtype=np.float32)
        single = counts @ self.logs[grams]
        likelihoods = self.probabilities[grams]
        order = np.full(len(self.languages), 1 / len(self.languages), dtype=np.float32)
        order, most = self._fit(likelihoods, counts, order)
        chosen = [int(single.argmax())]
        shares, reached = np.ones(1, dtype=np.float32), float(single.max())
        cost = self.penalty * np.log(counts.sum() + 1)
        for language in np.argsort(-order, kind="stable"):
            if most - reached <= cost or len(chosen) == len(self.languages):
                break
            if language in chosen:
                continue
            wider = [*chosen, int(language)]
            new, likelihood = self._fit(likelihoods[:, wider], counts, np.full(len(wider), 1 / len(wider), dtype=np.float32))
            if likelihood - reached <= cost:
                break
            chosen, shares, reached = wider, new, likelihood
        return {self.languages[i]: float(s) for s, i in sorted(zip(shares, chosen), key=lambda x: (-x[0], x[1]))}


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``languages``: a struct of ``main``, its ``share`` of the text (0 to 1) and the
    array ``all`` of every language found.

    ``labelled`` (``text``, ``lang``) teaches the trigram probabilities, from all its rows. A NULL
    text, one without letters, or any text if nothing was learned has ``main`` ``und`` and share
    0. A column named ``languages`` is replaced.
    """
    counts = count_trigrams(labelled).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(LanguageMixtures(counts))

    @F.pandas_udf("struct<main: string, share: double, all: array<string>>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.proportions(text or "") for text in texts]
        return pd.DataFrame({"main": [next(iter(f), UNKNOWN) for f in found], "share": [min(1.0, next(iter(f.values()), 0.0)) for f in found], "all": [list(f) for f in found]})

    return docs.select(*[c for c in docs.columns if c != "languages"], identify("text").alias("languages"))
