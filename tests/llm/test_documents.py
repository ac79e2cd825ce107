import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlake.llm.language import fit_language_model, language_of
from auditlake.llm.mixing import MOST_REPEATS, mixed
from auditlake.llm.ngram_join import candidate_tiles, choose_bands, one_of_each_class, similar_documents
from auditlake.llm.packing import Tokenizer, packed, planned
from auditlake.llm.toxicity import _labelled_sample, fit_toxicity_model, with_toxicity
from corpus_pipeline import keep_known_languages


def made_up_text(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(made_up_text(rng, "abcdef", 30), "x") for _ in range(60)] + [(made_up_text(rng, "efghij", 30), "y") for _ in range(60)]
    model = fit_language_model(spark.createDataFrame(rows + [(None, "x"), ("abc", None)], "text string, lang string"))
    asked = [(made_up_text(rng, "abcdef", 20),), (made_up_text(rng, "efghij", 20),), (None,), ("",), ("12 ?!",), ("жук",)]
    got = [r.f for r in spark.createDataFrame(asked, "text string").select(language_of(model, "text").alias("f")).collect()]
    assert [r.lang_pred for r in got] == ["x", "y", "und", "und", "und", "x"]
    assert all(0 <= r.score <= 1 for r in got) and got[0].score > 0.9


def test_no_labelled_text_gives_undetermined(spark):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert model.languages == []
    got = spark.createDataFrame([("abc",)], "text string").select(language_of(model, "text").alias("f")).first().f
    assert (got.lang_pred, got.score) == ("und", 0.0)


def test_rare_language_is_learned(spark):
    rng = random.Random(9)
    rows = [(made_up_text(rng, "abcdef", 10), "common") for _ in range(3000)] + [(made_up_text(rng, "uvwxyz", 10), "rare") for _ in range(3)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_documents=20)
    assert model.languages == ["common", "rare"]


def test_documents_in_unlearned_languages_are_dropped(spark):
    rng = random.Random(10)
    rows = [(made_up_text(rng, "abcd", 30), "x") for _ in range(200)] + [(made_up_text(rng, "efgh", 30), "y") for _ in range(200)]
    asked = [made_up_text(rng, "abcd", 30), made_up_text(rng, "efgh", 30), made_up_text(rng, "abcdefghijklmnop", 30), "12 ?!", None]
    docs = spark.createDataFrame(rows + [(t, None) for t in asked], "text string, lang string")
    kept = keep_known_languages(spark, docs, "").collect()
    assert len(kept) == 402 and [r.text for r in kept if r.lang is None] == asked[:2]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(spark, unlabelled, "").count() == 405


def brute_force_classes(rows):
    """Class and links of every row by comparing all pairs."""
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for _, t in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    low = [r[0] for r in rows]
    for _ in rows:
        low = [min([low[i], *(low[j] for j in links[i])]) for i in range(len(rows))]
    return sorted((r[0], low[i], len(links[i])) for i, r in enumerate(rows))


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for family in range(12):
        words = made_up_text(rng, "abcdefgh", 80).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(80)] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " "), (1003, "one two"), (1004, "one  two"), (1005, "one"), (3, rows[3][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("class_id", F.lit("clash"))
    # Parts of 4 rows, so that groups are spread over several tiles.
    got = sorted(tuple(r) for r in similar_documents(df, tile_rows=4).collect())
    assert got == brute_force_classes(rows)
    assert similar_documents(df.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    words = made_up_text(random.Random(11), "abcdefgh", 80).split()
    text, near, lone = " ".join(words), " ".join(words[:-1] + ["changed"]), made_up_text(random.Random(12), "ijkl", 40)
    rows = [(None, text), (4, text), (3, near), (3, lone), (None, near + " end"), (None, None), (7, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.n_links for r in similar_documents(df).collect()) == [0, 0, 0, 3, 3, 3, 3]
    kept = [tuple(r) for r in one_of_each_class(df).collect()]
    assert len(kept) == 4 and set(kept) == {(3, near), (3, lone), (None, None), (7, "")}
    unnamed = df.withColumn("doc_id", F.lit(None).cast("long"))
    assert one_of_each_class(unnamed).count() == 4
    # Of rows that are the same altogether one stays, but every wordless one.
    assert one_of_each_class(df.unionByName(df)).count() == 6


def test_texts_of_a_loose_chain_meet_few_parts(spark):
    # Each class shares one band hash with the next, the last ten share one.
    rows = [(i, i, i, 1, [i, i + 1] + ([900] if i >= 190 else [])) for i in range(200)]
    classes = spark.createDataFrame(rows, "class_hash long, doc_id long, text_hash long, copies long, bands array<long>")
    got = {r.class_hash: r for r in candidate_tiles(classes, tile_rows=4).collect()}
    part = {i: r.part for i, r in got.items()}
    assert len(got) == 200 and len(set(part.values())) > 40
    for i, r in got.items():
        met = {part[j] for j in range(200) if set(rows[i][4]) & set(rows[j][4])}
        assert set(r.others) == met
    assert sum(len(r.others) for r in got.values()) < 800


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 256


def test_mixture_reaches_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["a", "b", "c", "c", "c", None])) for i in range(3000)]
    rows += [(9001, None, "a"), (9002, "", "empty"), (9003, "x y", "tiny"), (9003, "x y", "tiny")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    out = mixed(df).withColumn("taken", F.col("size") * F.col("copies"))
    got = {r.source: r for r in out.groupBy("source").agg(
        F.sum("size").alias("own"), F.max("source_size").alias("size"), F.max("target").alias("target"),
        F.sum("taken").alias("taken"), F.max("copies").alias("copies")).collect()}
    total = sum(r.own for r in got.values())
    assert abs(sum(r.target for r in got.values()) - total) < 1e-6 * total
    for r in got.values():
        assert r.own == r.size and r.copies <= MOST_REPEATS and r.target <= MOST_REPEATS * r.size + 1e-6
        assert abs(r.taken - r.target) <= 3
    # a, b, c weigh 1, 2, 3; the others too, but stop at three times their size.
    assert got["tiny"].target == 12 and got["empty"].target == 0 and got["b"].target == pytest.approx(2 * got["a"].target)
    assert sorted(out.select("doc_id", "copies").collect()) == sorted(mixed(df).select("doc_id", "copies").collect())
    assert mixed(df.limit(0)).count() == 0


def test_a_very_long_document_leaves_no_gap(spark):
    # One document holds half of its source; the source gives about a third or two thirds of its words.
    rows = [(i, "w " * (2000 if i % 201 == 0 else 10), "abc"[i // 201]) for i in range(603)]
    out = mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in out.groupBy("source").agg(F.max("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 10


# Made-up insults for the test: one word, and one beginning with many endings.
def test_toxicity_learns_words_and_beginnings(spark):
    rng = random.Random(4)

    def document(toxic):
        words = made_up_text(rng, "abcdef", 60).split()
        if toxic:
            words[rng.randrange(60)] = rng.choice(["zork", "quagg" + made_up_text(rng, "ab", 1)])
        return " ".join(words)

    train = [(document(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    model = fit_toxicity_model(spark.createDataFrame(train + [(None, 1), ("a", None)], "text string, toxic int"))
    asked = [(i, document(i % 2), i % 2) for i in range(100)] + [(200, None, 0), (201, "", 0), (202, "fine " * 100_000, 0)]
    df = spark.createDataFrame(asked, "doc_id long, text string, truth int").withColumn("score", F.lit("clash"))
    got = with_toxicity(df, model).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == len(asked)
    assert sum((r.score >= 0.5) == bool(r.truth) for r in got) >= 0.97 * len(got)
    one_class = fit_toxicity_model(spark.createDataFrame([("a", 0)], "text string, toxic int"))
    assert with_toxicity(df, one_class).first().score == 0.0


def test_labels_join_only_the_texts_of_the_sample(spark):
    docs = spark.range(1000).selectExpr("id doc_id", "concat('text ', id) text")
    labels = spark.range(0, 1000, 2).selectExpr("id doc_id", "cast(id % 10 = 0 as int) toxic")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as if the labels were many
    whole, part = (_labelled_sample(docs, labels, "doc_id", n) for n in (1000, 100))
    joined = {(r.text, r.toxic) for r in docs.join(labels, "doc_id").collect()}
    assert sorted(map(tuple, whole.collect())) == sorted(joined)
    assert {tuple(r) for r in part.collect()} < joined
    steps = part._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(name, before)
    assert steps.index("BroadcastHashJoin") < steps.index("SortMergeJoin")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fast_and_exact_tokenizers_agree(spark, data_dir, vocabulary):
    ids_of = Tokenizer(vocabulary)
    texts = [r.text or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").limit(300).collect()]
    texts += ["", " ", "a\n\n  b\t c ", "don't  you'll", "x<|endoftext|>y", "naïve — “quoted”… 12½ €5", "日本語\u3000テスト", "\x1c\x85 \xa0x"]
    for text in texts:
        assert ids_of(text).tolist() == ids_of.exact.encode(text, add_special_tokens=False).ids


def test_plan_fills_every_sequence():
    rng = random.Random(5)
    lengths = [rng.choice([1, 2, 7, 100, 2048, 2049, 5000, rng.randint(1, 3000)]) for _ in range(400)]
    seen = [np.zeros(n, int) for n in lengths]
    for pieces, length in planned(lengths):
        assert sum(n for _, _, n in pieces) == length and length & (length - 1) == 0 and length <= 2048
        for i, start, n in pieces:
            seen[i][start:start + n] += 1
    assert all((s == 1).all() for s in seen)
    assert list(planned([])) == []


def test_each_tier_has_sequences_of_its_own_length():
    rng = random.Random(8)
    lengths = [rng.randint(low + 1, 2 * low) for low in (128, 256, 512, 1024) for _ in range(600)]
    plan = list(planned(lengths))
    for tier in (256, 512, 1024, 2048):
        own = [pieces for pieces, length in plan if length == tier]
        assert len(own) >= 64
        # A document of the tier opens each, and none of a longer tier is in it.
        assert all(pieces[0][2] > tier // 2 and all(lengths[i] <= tier for i, _, _ in pieces) for pieces in own)


def test_packed_pieces_give_back_every_document(spark, vocabulary):
    rows = [(1, "some text"), (2, None), (3, ""), (4, "word " * 30_000), (5, "same"), (5, "same"), (None, "no id")]
    got = packed(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, chunk_tokens=20_000).toPandas()
    assert got["length"].sum() == sum(len(Tokenizer(vocabulary)(t or "")) + 1 for _, t in rows)
    own = got[got["doc_id"] == 4].sort_values("start")
    assert (own["start"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() == own["doc_tokens"].iloc[0]
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert (s["offset"] == s["length"].cumsum() - s["length"]).all() and s["length"].sum() == s["sequence_length"].iloc[0]
