"""Corpus operators against brute-force versions, exact round trips and held-out labels, on
small rows that also hold NULLs, empty texts, repeated rows and clashing column names."""

import math
import os
import re
import tracemalloc
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from starhouse.llm import jobs
from starhouse.llm.byte_pair_encoding import PATTERN, ByteBpe, encode_documents, read_ranks
from starhouse.llm.code_search import nearest_codes
from starhouse.llm.context_tree import score_probability
from starhouse.llm.jaccard_join import group_similar
from starhouse.llm.languages import identify_languages
from starhouse.llm.mixing import mix_sources, repeat_documents
from starhouse.llm.piece_encoding import encode_pieces
from starhouse.llm.quality_classifier import COMMON_BITS, _text_vectors, score_quality
from starhouse.llm.quality_rules import apply_quality_rules
from starhouse.llm.sharding import assign_shards
from starhouse.llm.toxicity import score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
# Texts made up for these tests.
TEXTS = [None, "", " \n\t ", "one two", "One TWO", "a b c d e f g h i j k l m n o p q r s t u v w x y z",
         "a b c d e f g h i j k l m n o p q r s t u v w x y q", "Das ist ein Satz.\nDas ist ein Satz.\n\n", "é漢字🙂 ## $$ 12", LONG, LONG + " end",
         "the cat sat on the mat and the cat sat on the mat again"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "one two", None, None, None)], "doc_id long, text string, source string, lang string, n_chars long").checkpoint()


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = Counter((r.doc_id, len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, group_similar(docs).collect())) == expected


def test_encoding_equals_the_public_tokenizer_and_round_trips(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(path)
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in encode_documents(docs.withColumn("encoded", F.lit(1)), path).collect():
        assert np.frombuffer(row.encoded.ids, dtype="<u4").tolist() == public.encode_ordinary(row.text or "")
        assert row.encoded.decoded.decode() == (row.text or "")
    hashed = ByteBpe(ranks).hash
    assert len({hashed[entry] for entry in ranks}) == len(ranks)


def test_pieces_equal_the_public_tokenizer(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    public = sentencepiece.SentencePieceProcessor(model_file=path)
    # Texts made up for the test: markers and white space of all kinds, control characters and names of special pieces.
    odd = [" ", "   ", " a", "  a b  ", "▁a▁", "a\t\r\n\x00b", "<s>x</s><0x41><unk>", "x" * 3000, " " * 99 + "y", "a\u3000ﬁ", "$$$## $5.99 ab1c"]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string").withColumn("pieces", F.lit("x"))
    for row in encode_pieces(docs.select("doc_id", "text").withColumn("pieces", F.lit("x")).unionByName(more), path).collect():
        ids = public.encode(row.text or "", add_eos=True)
        assert (row.pieces.ids, row.pieces.n_tokens, row.pieces.decoded) == (ids, len(ids), public.decode(ids))
    assert encode_pieces(docs.limit(0), path).count() == 0


def test_rules_equal_brute_force(spark, docs):
    trusted = spark.createDataFrame([(5,), (9,), (None,)], "doc_id long")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = apply_quality_rules(docs.withColumn("kept", F.lit("x")), trusted).collect()
    assert len(rows) == docs.count()
    for row in rows:
        words = WORD.findall(texts[row.doc_id])
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in texts[row.doc_id].split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (row.base_failed and row.kept)


def test_shards_move_only_into_the_new_one(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(1).alias("placed")).unionByName(spark.createDataFrame([(None, 1), (7, 1)], "doc_id long, placed int"))
    found = assign_shards(rows, "doc_id", 24).select("doc_id", "placed.*").collect()
    grown = {r.doc_id: r.shard for r in assign_shards(rows, "doc_id", 25).select("doc_id", "placed.shard").collect()}
    assert len(found) == 3002 and all(r.grown_shard == grown[r.doc_id] and r.grown_shard in (r.shard, 24) for r in found)
    for shard in range(24):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and 70 < len(slots) < 190


def test_mix_reaches_targets_and_repeats(spark, docs):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.when(F.col("id") % 4 > 0, F.concat(F.lit("s"), F.col("id") % 4)).alias("source"))
    mixed = mix_sources(many).select("source", "mix.*").groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    # The weights are 5, 2, 1 and 5 again; the two sources of weight 5 stop at twice their size.
    assert {r.source: r.target for r in mixed} == pytest.approx({"s1": 8000, "s2": 16000 / 3, "s3": 8000 / 3, None: 8000})
    assert all(abs(r.taken - r.target) < 0.1 * r.target for r in mixed)
    again = mix_sources(docs.withColumn("mix", F.lit(1)))
    assert repeat_documents(again).count() == again.agg(F.sum("mix.copies")).first()[0] and again.count() == docs.count()
    assert mix_sources(docs.limit(0)).count() == 0


def test_search_equals_brute_force(spark):
    codes = np.random.default_rng(3).integers(-2**62, 2**62, 300).tolist() + [5] * 20
    table = spark.createDataFrame(list(enumerate(codes)), "id long, code long")
    found = nearest_codes(table, table.where("id % 100 = 0 OR id = 310"), k=7).collect()
    for query in (0, 100, 200, 300, 310):
        order = sorted((bin((codes[query] ^ c) & (1 << 64) - 1).count("1"), c, i) for i, c in enumerate(codes))[:7]
        assert [(r.distance, r.id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [(d, i) for d, _, i in order]


def test_probability_counts_and_sums(docs):
    rows = score_probability(docs.withColumns({"learned": F.coalesce(F.col("doc_id") != 3, F.lit(False)), "kind": F.col("lang"), "score": F.lit(0)})).collect()
    texts = {r.doc_id: re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "") for r in docs.collect()}
    learned = [w for r in rows if r.learned for w in [*WORD.findall(texts[r.doc_id]), "\n"]]
    counts = Counter(learned)
    assert len(rows) == docs.count()
    for row in rows:
        tokens = [*WORD.findall(texts[row.doc_id]), "\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), len(learned))
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (len(learned) + len(counts) + 1)) for t in tokens))
        assert row.score < 0


def coded_bytes(text):
    """Each coded byte of a text after its context, nearest byte first. Written for the test, from the description of the model."""
    last = b""
    for word in [*WORD.findall(text.lower()), "\n"]:
        word = word.encode() + b" " * (word != "\n")
        for i, byte in enumerate(word):
            before = word[:i][::-1] + b" " + (last[::-1][:3] if i < 2 else b"")
            yield before.ljust(6, b"\0")[:6], byte
        last = word[:-1]


def tree_score(learned, text):
    """Log10 probability of a text under one tree that weighs all contexts, by recursion over them."""
    def bits(texts):
        for context, byte in (pair for t in texts for pair in coded_bytes(t)):
            for k in range(7, -1, -1):
                yield context, (1 << 7 - k | byte >> k + 1), byte >> k & 1
    counts, longer = Counter(), {}
    for context, place, bit in bits(learned):
        for n in range(7):
            counts[context[:n], place, bit] += 1
            if n < 6:
                longer.setdefault((context[:n], place), set()).add(context[:n + 1])

    def estimate(context, place):
        zeros, ones = counts[context, place, 0], counts[context, place, 1]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def weighed(context, place):
        own = estimate(context, place)
        return own if len(context) == 6 else np.logaddexp(own, below(context, place)) - math.log(2)

    def below(context, place):
        return sum(weighed(c, place) for c in longer.get((context, place), ()))

    score = 0
    for context, place, bit in bits([text]):
        chance = 0
        for n in range(6, -1, -1):
            key = context[:n], place
            own = 1 if n == 6 else 1 / (1 + math.exp(below(*key) - estimate(*key)))
            chance = own * (counts[*key, bit] + 0.5) / (counts[*key, 0] + counts[*key, 1] + 1) + (1 - own) * chance
        score += math.log10(chance)
    return score


def test_probability_equals_brute_force_and_knows_the_order_of_words(spark):
    # All texts are made up for the test.
    learned = {"en": ["red foxes can run a mile  and red foxes\ncan rest"] * 5 + ["A fox", ""], "de": ["rote Füchse können laufen", "rote F"]}
    asked = ["red foxes can run a mile", "mile run red a can foxes", "", "füchse 漢字 x", "a"]
    rows = [(t, True, kind) for kind, texts in learned.items() for t in texts] + [(t, False, None) for t in asked]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, learned boolean, kind string").checkpoint()
    found = {r.doc_id: r for r in score_probability(docs).collect()}
    for n, (text, _, _) in enumerate(rows):
        total = sum((len(texts) + 0.5) / (9 + 1) * 10 ** tree_score(texts, text) for texts in learned.values())
        assert found[n].score == pytest.approx(math.log10(total), rel=1e-4)
        assert found[n].bits_per_byte == pytest.approx(-found[n].score * math.log2(10) / len(list(coded_bytes(text))))
    assert found[9].score > found[10].score + 1 and found[9].base_score == pytest.approx(found[10].base_score)


def test_small_and_empty_tables_have_defined_results(docs):
    none = docs.withColumn("label", F.lit(None).cast("int"))
    assert {r.toxicity for r in score_toxicity(docs, none).collect()} == {0.0}
    assert all(r.quality.kept for r in score_quality(docs, none).collect())
    found = {r.doc_id: r.languages.main for r in identify_languages(docs, docs.select("text", "lang")).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[5] == "en"
    assert group_similar(docs.limit(0)).count() == 0
    assert identify_languages(docs, docs.select("text", "lang").limit(0)).where("languages.main != 'und'").count() == 0


def test_quality_sees_words_and_repetition(spark):
    # All texts are made up for the test. Their words have the same length and kinds of letters.
    draw = np.random.default_rng(5)
    fine, junk = ("river stone cloud bread chair house green light table water plant music".split(), "cheap pills click prize bonus crypt lucky spins loans rolex debts shops".split())
    text = {"fine": lambda: " ".join(draw.choice(fine, 60)), "junk": lambda: " ".join(draw.choice(junk, 60)), "same": lambda: " ".join([*draw.choice(fine, 3)] * 20)}
    rows = [(n, text[kind](), "web", "en", 359, kind) for n, kind in enumerate(["fine", "fine", "junk", "same"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, kind string")
    labelled = docs.where("doc_id < 300").withColumn("label", (F.col("kind") == "fine").cast("int")).drop("kind")
    found = score_quality(docs, labelled).where("doc_id >= 300").groupBy("kind").agg(F.avg(F.col("quality.kept").cast("int"))).collect()
    assert {kind: round(share, 1) for kind, share in found} == {"fine": 1, "junk": 0, "same": 0}


def test_memory_of_text_views_does_not_grow_with_the_batch():
    # The texts are made up for the test.
    draw, common = np.random.default_rng(6), np.zeros(1 << COMMON_BITS, dtype=bool)
    texts = pa.array([" ".join(map(str, draw.integers(0, 5_000, 400))) for _ in range(2_000)])
    vectors, most = _text_vectors(common).func, []
    for batch in (texts[:500], texts):
        tracemalloc.start()
        rows = sum(len(part) for part in vectors(iter([batch])))
        most.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert rows == len(batch)
    assert most[1] < 1.5 * most[0]
    alone = [part[0].as_py() for one in (0, 999, 1_999) for part in vectors(iter([texts[one:one + 1]]))]
    together = pa.concat_arrays(list(vectors(iter([texts]))))
    assert alone == [together[one].as_py() for one in (0, 999, 1_999)]


def test_quality_learns_from_every_unlabelled_document(spark):
    # All texts are made up for the test. No document of the source "spam" is labelled.
    text = F.when(F.col("good"), "river stone cloud bread chair house").otherwise("cheap pills click prize bonus crypt")
    docs = spark.range(30_000).withColumn("source", F.when(F.xxhash64("id") > F.lit(-2**63 + 2**64 // 4 * 3), "spam").otherwise("web"))
    docs = docs.withColumn("good", (F.col("source") == "web") & (F.col("id") % 4 > 0)).select(F.col("id").alias("doc_id"), text.alias("text"), "source", F.lit("en").alias("lang"), F.lit(35).alias("n_chars"), "good")
    labelled = docs.where("source = 'web' AND doc_id < 600").withColumn("label", F.col("good").cast("int")).drop("good")
    scores = dict(score_quality(docs, labelled).groupBy("source").agg(F.avg("quality.metadata_score")).collect())
    assert scores["spam"] < 0.1 and scores["web"] > 0.6


def test_learned_scores_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels, lang = spark.read.parquet(f"{root}/labels.parquet"), spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = jobs.identify_corpus_languages(spark, root).where("held_out").join(lang, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    toxic = jobs.score_corpus_toxicity(spark, root).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0]
    assert toxic > 0.9
    better = jobs.score_corpus_probability(spark, root).where("held_out").agg(F.sum("score") - F.sum("base_score")).first()[0]
    assert better > 0
    good = jobs.classify_corpus_quality(spark, root).join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("kept").cast("int")).cast("int"))).first()[0]
    assert good > 0.95
