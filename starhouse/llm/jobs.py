"""Corpus jobs: each reads the tables of a folder and returns one row per document, or per
answer of a search."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.byte_pair_encoding import encode_documents
from starhouse.llm.code_search import nearest_codes, sign_codes
from starhouse.llm.context_tree import score_probability
from starhouse.llm.jaccard_join import group_similar
from starhouse.llm.labelled import choose_labelled
from starhouse.llm.languages import identify_languages
from starhouse.llm.mixing import mix_sources
from starhouse.llm.piece_encoding import encode_pieces
from starhouse.llm.quality_classifier import score_quality
from starhouse.llm.quality_rules import apply_quality_rules
from starhouse.llm.sharding import assign_shards
from starhouse.llm.toxicity import score_toxicity
from starhouse.sources.tables import read_table


def fold(folds: int):
    """Fold of a document, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix holds each document, with its size, its source's size and target."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id").select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "placed.shard", "placed.slot", "placed.grown_shard")


def encode_corpus(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of each document, and checksums of its ids and of the text they decode to."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), path)
    return encoded.select("doc_id", "encoded.n_tokens", F.sha2("encoded.ids", 256).alias("ids_sha256"), F.sha2("encoded.decoded", 256).alias("decoded_sha256"))


def encode_corpus_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Number of SentencePiece tokens of each document with the end, and checksums of its ids and of the text they decode to."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"), path)
    ids = F.array_join(F.col("pieces.ids").cast("array<string>"), " ")
    return encoded.select("doc_id", "pieces.n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("pieces.decoded", 256).alias("decoded_sha256"))


def filter_corpus_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of each document and whether it is kept; documents labelled as good are the trusted text."""
    trusted = read_table(spark, root, "labels").where("quality = 1")
    return apply_quality_rules(read_table(spark, root, "documents"), trusted)


def identify_corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of each document; four of five folds teach, the documents of the first are held out."""
    docs = read_table(spark, root, "documents").withColumn("held_out", fold(5) == 0)
    found = identify_languages(docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")).select("text", "lang"))
    return found.select("doc_id", "held_out", F.col("languages.main").alias("lang_pred"), F.col("languages.share").alias("score"))


def score_corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic; four of five folds of the labels teach it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", fold(5) == 0)
    labels = read_table(spark, root, "labels").where(fold(5) != 0)
    scored = score_toxicity(docs, choose_labelled(docs, labels, "toxic"))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def classify_corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document by its text, by its metadata and by both, and whether it is kept."""
    docs = read_table(spark, root, "documents")
    scored = score_quality(docs, choose_labelled(docs, read_table(spark, root, "labels"), "quality"))
    return scored.select("doc_id", "quality.*")


def search_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth vector, the ten nearest of all vectors by the Hamming distance of their sign codes."""
    codes = sign_codes(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return nearest_codes(codes, codes.where("id % 100 = 0"), k=10)


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of word shingles of each document and the group of similar documents that it belongs to."""
    return group_similar(read_table(spark, root, "documents"))


def score_corpus_probability(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under context trees, one for each language, and under single words; six of seven folds teach both."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", (fold(7) != 2).alias("learned"), F.col("lang").alias("kind"))
    return score_probability(docs).withColumn("held_out", ~F.col("learned")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
