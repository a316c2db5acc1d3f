"""Every stage of the corpus pipeline on rows with NULLs, repeated ids, very long and empty texts, and
columns named as those that models add."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starhouse.llm.labelled import choose_labelled
from starhouse.llm.toxicity import score_toxicity

CLASHING = ["prediction", "probability", "rawPrediction", "features", "label", "_row", "score"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents and labels, made up for the test: English sentences, junk, near copies and odd rows."""
    draw, folder = np.random.default_rng(2), str(tmp_path_factory.mktemp("corpus"))
    words = "the river runs past old stone houses and green fields where people walk with their children in summer".split()
    fine = [" ".join(draw.choice(words, 80)) for _ in range(240)]
    rows = [(i, text, "en", f"s{i % 3}") for i, text in enumerate(fine)]
    rows += [(300 + i, "### $$$ " * 30 + f"!! {i}", "en", "s1") for i in range(60)]
    rows += [(400, fine[0] + " end", "en", "s0"), (1, fine[1], "en", "s1"), (2, fine[3] + " more", "en", None), (None, " ".join(draw.choice(words, 90)), "en", "s2")]
    rows += [(None, fine[4], None, None), (500, None, None, None), (501, "", "en", "s0"), (502, " ".join(draw.choice(words, 40_000)), "en", "s0")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.withColumns({c: F.lit("mine") for c in CLASHING}).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 300), 0 if i < 300 else 1) for i in range(0, 360, 2) if i < 240 or i >= 300]
    spark.createDataFrame([*labels, (502, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_columns_and_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    good = corpus_pipeline.keep_good_quality(spark, docs, corpus)
    ids = {r.doc_id for r in good.select("doc_id").collect()}
    assert good.columns == docs.columns and set(range(240)) <= ids and 502 in ids and not ids & set(range(300, 360))
    known = corpus_pipeline.keep_known_languages(spark, docs.where("doc_id < 240 OR doc_id >= 500 OR doc_id IS NULL"), corpus)
    assert known.columns == docs.columns and {r.doc_id for r in known.select("doc_id").collect()} == {*range(240), 502, None}
    mixed = corpus_pipeline.mix_to_weights(spark, docs, corpus)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_one_row_of_each_group_stays(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id IS NULL OR doc_id < 300 OR doc_id >= 400")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, corpus)
    rows = kept.select("doc_id", "text").collect()
    base = {r.doc_id: r.text for r in docs.where("doc_id < 240").select("doc_id", "text").dropDuplicates(["doc_id"]).collect()}
    assert kept.columns == docs.columns
    # 240 sentences with their copies, and four that resemble nothing: one without an id, two without words, one long.
    assert len(rows) == 244
    starts = [(r.text or "")[:100] for r in rows if r.text]
    assert len(starts) == len(set(starts)) and len(base) == 240


def test_the_whole_pipeline_encodes_what_it_keeps(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus)
    assert tokens.columns == ["doc_id", "lang", "source", "n_tokens", "ids"]
    assert tokens.count() > 100 and tokens.where("n_tokens * 4 != octet_length(ids) OR doc_id BETWEEN 300 AND 359").count() == 0


def test_toxicity_takes_columns_of_any_name(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    scored = score_toxicity(docs, choose_labelled(docs, spark.read.parquet(f"{corpus}/labels.parquet"), "toxic"))
    assert scored.count() == docs.count() and scored.where("toxicity IS NULL").count() == 0
