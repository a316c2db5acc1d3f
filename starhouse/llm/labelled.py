"""Labelled documents to learn from, within a bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many labelled documents are learned from, those whose ids hash lowest.
LABELLED_DOCUMENTS = 20_000


def choose_labelled(docs: DataFrame, labels: DataFrame, label: str, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """``docs`` that ``labels`` marks, with their ``label``: at most ``most``, those whose ids hash lowest."""
    marks = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.drop("label").join(F.broadcast(chosen), "doc_id")
