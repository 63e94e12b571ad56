"""Fitted models, near-duplicate groups and vector search on small made-up rows and held-out documents."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pickwise.llm import context_tree, language, minhash, queries, toxicity, vector_search
from pickwise.llm.components import connected_components
from pickwise.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from pickwise.llm.scoring import Lookup, score_texts
from pickwise.sources.tables import read_table

DOCS = "doc_id long, text string"


def test_components_join_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_signatures_estimate_the_exact_similarity():
    rng = np.random.default_rng(4)
    a = np.sort(rng.choice(1 << 39, 300, replace=False)).astype(np.uint64)
    b = np.sort(np.concatenate([a[:250], rng.choice(1 << 39, 60).astype(np.uint64)]))
    wa, wb = rng.integers(1, 4, len(a)).astype(float), np.ones(len(b))
    signed = minhash.signatures(np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]), np.concatenate([wa, wb]), 2, 20_000)
    assert abs((signed[0] == signed[1]).mean() - minhash.similarity(a, wa, b, wb)) < 0.02
    plain = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert minhash.similarity(a, np.ones(len(a)), b, wb) == pytest.approx(plain)


def test_near_duplicates(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10_000)}" for _ in range(n)]
    base, other = words(200), words(200)
    changed = base[:100] + ["new"] + base[101:]
    rows = [(1, " ".join(base)), (2, " ".join(changed)), (3, " ".join(other)), (4, None), (5, ""), (6, "!!"), (7, "a b"), (8, "A, b."), (3, " ".join(other)), (None, " ".join(base))]
    docs = spark.createDataFrame(rows, DOCS).withColumn("node", F.lit("kept"))
    found = sorted(near_duplicate_classes(docs).collect(), key=lambda r: (r.doc_id or 0, r.class_id))
    assert [tuple(r) for r in found] == [(None, 1), (1, 1), (2, 1), (3, 3), (3, 3), (4, 4), (5, 4), (6, 6), (7, 7), (8, 7)]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 5
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_context_tree_sums_to_one_and_learns():
    data = np.frombuffer(b"\0" * context_tree.DEPTH + b"abracadabra " * 50, np.uint8)
    grams, counts = np.unique(context_tree.text_grams(data), return_counts=True)
    context = grams[0] >> np.uint64(8) << np.uint64(8)
    every = np.union1d(grams, context | np.arange(256, dtype=np.uint64))
    seen = np.zeros(len(every))
    seen[np.searchsorted(every, grams)] = counts
    levels, weighted, _ = context_tree.lower_levels(every, seen)
    top = levels[0]
    node, of = np.unique(top.keys >> np.uint64(16) << np.uint64(8) | top.keys & np.uint64(255), return_inverse=True)
    upper = context_tree.Upper(node, *(np.bincount(of, x) for x in (top.zeros, top.ones, weighted[0])))
    scores = context_tree.gram_scores(every, seen, upper)
    assert (10 ** scores[every >> np.uint64(8) << np.uint64(8) == context]).sum() == pytest.approx(1)
    assert (scores[np.searchsorted(every, grams)] * counts).sum() / counts.sum() > -0.1


def test_lookup_finds_every_key():
    keys = np.unique(np.random.default_rng(6).integers(0, 1 << 62, 5000)).astype(np.uint64)
    assert (Lookup(keys, np.arange(len(keys)))[keys[::-1]] == np.arange(len(keys))[::-1]).all()


def test_scores_count_tokens(spark):
    rows = [(1, "a b A"), (2, "a zz"), (3, None), (None, "b"), (2, "a zz")]
    out = score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") != 2).collect()
    got = sorted((r.doc_id or 0, r.learned, r.n_tokens, r.n_known, r.train_tokens) for r in out)
    assert got == [(0, False, 2, 2, 5), (1, True, 4, 4, 5), (2, False, 3, 2, 5), (2, False, 3, 2, 5), (3, True, 1, 1, 5)]
    assert all(r.score < 0 for r in out) and score_texts(spark.createDataFrame([], DOCS), F.lit(True)).count() == 0


def test_nearest_vectors_match_all_distances(spark):
    rng = np.random.default_rng(7)
    vectors = np.round(rng.standard_normal((600, 16)), 3)
    vectors[300:330] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [None] * 16), (1300, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        nearest = [k for k in np.lexsort((np.arange(600), distance)) if k != query][:10]
        own = own.sort_values("rank")
        hits += len(set(nearest) & set(own["vec_id"]))
        assert np.allclose(own["score"], distance[own["vec_id"]], rtol=1e-12)
    assert sorted(found["query_id"].unique()) == [0, 100, 200, 300, 400, 500] and hits >= 54
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_language_of_held_out_documents(spark, sf001):
    out = queries.document_languages(spark, sf001).join(read_table(spark, sf001, "documents"), "doc_id").where("held_out")
    assert out.where("lang_pred = lang").count() >= 0.95 * out.count() > 0


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(k, "some plain words", "en") for k in range(5)], "doc_id long, text string, lang string")
    pieces = language.Pieces.load(queries.piece_file())
    model = language.fit_languages(docs, queries.piece_file())
    found, scores = model.predict(pieces, ["words", None, "", "12 _ ½ ²!", "ж"])
    assert found.tolist() == ["en", "und", "und", "und", "en"] and scores.tolist() == [1, 0, 0, 0, 1]


def test_pipeline_drops_texts_without_letters_when_no_language_is_given(spark):
    rows = [(1, "words", None), (2, None, None), (3, "", None), (4, "12 _ ½ ²!", None), (5, "ж", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 5]


def test_languages_sum_over_all_segmentations():
    """Against an enumeration of every way to cut a word, and for words of any length against the usual pass."""
    pieces = language.Pieces(["a", "b", "ab", "ba", "aba", language.WORD_START, language.WORD_START + "a"])
    probability = np.random.default_rng(2).random((pieces.count + 1, 2)) / 3
    model = language.LanguageModel(["x", "y"], probability)
    names = {n: k for k, n in enumerate(["a", "b", "ab", "ba", "aba", language.WORD_START, language.WORD_START + "a"])}

    def every(word):
        if not word:
            return np.ones(2)
        ways = [probability[names[word[:k]]] * every(word[k:]) for k in range(1, len(word) + 1) if word[:k] in names]
        return sum(ways) + (probability[-1] * every(word[1:]) if word[0] not in names else 0)

    for word in ("abab", "aabbaba", "caba", "b"):
        marked = language.WORD_START + word
        expected = np.log(every(marked))
        assert np.allclose(model.word_scores(pieces, np.array([marked], object))[0], expected)
        for block in (3, 4096):
            assert np.allclose(model.long_word_score(pieces, marked, block), expected)
    long = language.WORD_START + "aba" * 40
    assert np.allclose(model.word_scores(pieces, np.array([long], object))[0], np.log(every_prefix(long, names, probability)))
    assert np.isfinite(model.long_word_score(pieces, "ab" * 50_000)).all()


def every_prefix(word, names, probability):
    sums = [np.ones(2)]
    for end in range(1, len(word) + 1):
        sums.append(sum(sums[k] * probability[names[word[k:end]]] for k in range(end) if word[k:end] in names))
    return sums[-1]


def test_pipeline_names_languages(spark):
    rows = [(k, f"the cat number {k} sat", "en") for k in range(30)] + [(k + 100, f"die katze nummer {k} sass", "de") for k in range(30)]
    rows += [(200, "the cat sat", None), (201, "die katze sass", None), (202, "12 34", "en"), (203, None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("found", F.lit(1))
    kept = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert len(kept) == 62 and kept[200] == "en" and kept[201] == "de"
    assert corpus_pipeline.identify_language(spark, docs, "").columns == docs.columns


def test_toxicity_of_documents(spark, tmp_path):
    """Labelled texts with one insult each; every fifth is held out."""
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(300)}"
    texts = [(k, " ".join([word() for _ in range(40)] + (["numbskull"] if k % 4 == 0 else []))) for k in range(600)]
    spark.createDataFrame([*texts, (900, None), (901, "")], DOCS).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    labels = [(k, int(k % 4 == 0)) for k, _ in texts]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    out = {r.doc_id: r for r in queries.toxic_documents(spark, str(tmp_path)).collect()}
    held_out = [k for k, _ in texts if out[k].held_out]
    assert sum(out[k].predicted == int(k % 4 == 0) for k in held_out) >= 0.95 * len(held_out) > 0
    assert 0 <= out[900].score == out[901].score < 0.5


def test_toxicity_keeps_the_share_of_toxic_documents(spark):
    """One in eight is toxic and the texts do not tell which, however few of them the fit uses."""
    docs = spark.range(6400).select(F.col("id").alias("doc_id"), F.lit("the same words").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic"))
    for most in (400, 6400):
        assert 0.05 < toxicity.fit_toxicity(docs, labels, most).score(["the same words"])[0] < 0.25


def test_whole_pipeline(spark, sf0001):
    """Every document that packing gets is whole there: its pieces follow each other, and sequences have no gaps."""
    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    documents = read_table(spark, sf0001, "documents").count()
    assert 0.5 * documents < packed["doc_id"].nunique() <= documents
    for _, own in packed.sort_values("piece").groupby("doc_id"):
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 1024
