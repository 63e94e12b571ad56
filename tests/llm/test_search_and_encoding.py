"""Ranked search, word pieces and whitening against brute force, a public tokenizer and NumPy.

All texts and vectors are made up for these tests.
"""

import random
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickwise.llm import queries, ranked_search, word_tokens
from pickwise.llm.eigen import leading_components
from pickwise.llm.whitening import whitened_vectors
from pickwise.llm.words import split_words
from pickwise.sources.tables import read_table

DOCS = "doc_id long, text string"


def brute_ranking(docs, items, k=10):
    terms = [(i, Counter(split_words(t)), len(split_words(t))) for i, t in docs]
    n_docs, total = sum(n > 0 for *_, n in terms), sum(n for *_, n in terms)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, counts, n in terms:
            score = 0
            for word in split_words(text):
                df = sum(word in c for _, c, _ in terms)
                if counts[word]:
                    w = floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))
                    m = 25 + 75 * n * n_docs // total
                    score += w * (1_000_000_000 * counts[word] // (1000 * counts[word] + 8 * m))
            if score:
                scores.append((-score, doc_id))
        found |= {(item_id, rank + 1, doc_id, -minus) for rank, (minus, doc_id) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("block_bytes", [ranked_search.BLOCK_BYTES, 300])
def test_ranking_matches_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(n))
    docs = [(k, text(rng.randrange(1, 60))) for k in range(400)]
    docs += [(1000 + k, docs[7][1]) for k in range(30)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "W1 " * 5000)]
    items = [(k, text(12)) for k in range(20)] + [(20, docs[7][1]), (21, "nowhere"), (22, None), (23, "W5, w5; w5")]
    table = spark.createDataFrame(docs, DOCS).withColumn("score", F.lit("kept apart")).repartition(3)
    found = ranked_search.rank_documents(table, spark.createDataFrame(items + items[:1], "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == brute_ranking(docs, items) and len(found) == len(set(found))


def test_ranking_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (3, "c")], DOCS)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in ranked_search.rank_documents(docs, items).orderBy("rank").collect()] == [(1, 5), (2, None)]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_word_pieces_equal_those_of_the_library():
    library, own = Tokenizer.from_file(queries.word_file()), word_tokens.WordEncoder(queries.word_file())
    rng = random.Random(4)
    parts = ["a", "B", " ", "\n", "\x1c", "\x85", "\xa0", "é", "é", "Σ", "İ", "'s", "'LL", "12", "½", "中", "😀", "<|endoftext|>", "<|STARTOFTEXT|>", "<|", "!", "ing", "the", "aa"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    texts += [None, "the " * 5000, "a" * 100_000, "ab" * 50_000 + "abc", "=" * 30_000, "Unhappiness, unhappily; UNHAPPY."]
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_encoded_documents_are_those_of_the_library(spark, odd_dir):
    library = Tokenizer.from_file(queries.word_file())
    docs = read_table(spark, odd_dir, "documents").select("doc_id", "text")
    out = docs.withColumn("ids", word_tokens.encode(F.col("text"), queries.word_file()))
    for r in out.withColumn("decoded", word_tokens.decode(F.col("ids"), queries.word_file())).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert queries.encoded_documents(spark, odd_dir).count() == docs.count()


def test_encoding_and_decoding_together_take_one_worker(spark):
    docs = spark.createDataFrame([(k, f"Made-up text {k}, " * (k % 50)) for k in range(300)] + [(300, None)] + [(k, "é 中 " * 250_000) for k in range(301, 306)], DOCS)
    both = docs.select("doc_id", word_tokens.encode_and_decode(F.col("text"), queries.word_file()).alias("found")).select("doc_id", "found.*")
    ids = docs.withColumn("ids", word_tokens.encode(F.col("text"), queries.word_file()))
    single = ids.select("doc_id", "ids", word_tokens.decode(F.col("ids"), queries.word_file()).alias("decoded"))
    digests = ("doc_id", F.sha2("ids", 256), F.sha2(F.col("decoded").cast("binary"), 256))
    assert sorted(both.select(*digests).collect()) == sorted(single.select(*digests).collect())
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


@pytest.mark.parametrize("kind", ["noise", "repeated", "constant", "single"])
def test_components_match_numpy(kind):
    rng = np.random.default_rng(5)
    rows = {"noise": rng.standard_normal((300, 40)), "repeated": np.repeat(rng.standard_normal((300, 10)), 4, axis=1)}
    rows |= {"constant": np.hstack([rng.standard_normal((50, 5)), np.ones((50, 4))]), "single": rng.standard_normal((9, 1))}
    matrix = np.cov(rows[kind].T, bias=True).reshape(rows[kind].shape[1], -1)
    values, vectors = leading_components(matrix, 32)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(6)
    mixed = np.round(rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)), 3)
    broken = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(mixed)] + broken + [(None, mixed[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("component", F.lit("x"))
    out = whitened_vectors(table).toPandas()
    x = np.floor(64 * np.vstack([mixed, mixed[:1]])).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = centred @ vectors / np.sqrt(values)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(out) == n * 6 and (out["n"] == n).all() and out["identity_error"].max() < 1e-9
    for component, own in out.dropna().groupby("component"):
        own = own.sort_values("vec_id")
        sign = np.sign(own["whitened"].iloc[0] * expected[0, component - 1])
        assert np.allclose(own["whitened"], sign * expected[:-1, component - 1], atol=1e-8)
        assert own["deviation"].tolist() == deviation[:-1].tolist()
        assert own["explained"].iloc[0] == pytest.approx(values[component - 1] / values.sum())
    assert whitened_vectors(table.limit(0)).count() == 0
    assert whitened_vectors(table.limit(1)).count() == 0  # one vector has no variance
    huge = spark.createDataFrame([(1, [1e300]), (2, [-1e300])], "vec_id long, embedding array<double>")
    assert [abs(r.whitened) for r in whitened_vectors(huge).collect()] == [1, 1]
