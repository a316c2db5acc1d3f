"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

Each stage reads what the one before it wrote. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.byte_pair_encoding import encode_documents
from starhouse.llm.jaccard_join import group_similar
from starhouse.llm.labelled import choose_labelled
from starhouse.llm.languages import identify_languages
from starhouse.llm.mixing import mix_sources, repeat_documents
from starhouse.llm.quality_classifier import score_quality
from starhouse.runtime import cut_lineage, new_run_folder
from starhouse.sources.tables import read_table

#: Least share of a document's main language.
LEAST_LANGUAGE_SHARE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the co-trained quality classifiers keep."""
    labelled = choose_labelled(docs, read_table(spark, sf_dir, "labels"), "quality")
    return score_quality(docs, labelled).where("quality.kept").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a main language. Those without letters or with no prevailing language go."""
    return identify_languages(docs, docs.select("text", "lang")).where(F.col("languages.share") >= LEAST_LANGUAGE_SHARE).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones. Rows are told apart by id and text, so those without
    an id or with one that repeats are documents like others; of rows equal in both, one stays."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = group_similar(keyed.select(F.col("_key").alias("doc_id"), "text"))
    kept = cut_lineage(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_key")).agg(F.count(F.lit(1)).alias("_rows")))
    single = keyed.join(kept.where("_rows = 1"), "_key", "left_semi")
    repeated = keyed.join(kept.where("_rows > 1"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(repeated).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources holds them."""
    return repeat_documents(mix_sources(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the ids of their tokens, as little-endian 32-bit integers, instead of their text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(docs, ranks).select("doc_id", "lang", "source", "encoded.n_tokens", "encoded.ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix_to_weights),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``sf_dir``, each written to the shared run folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
