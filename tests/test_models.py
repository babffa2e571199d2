import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from starling.operators import als, lda, topics
from starling.plans import search_jobs

VOCABS = [[f"{p}{i}" for i in range(10)] for p in ("pasta", "sushi", "taco")]


def planted_docs(n=60, length=40, seed=3):
    rng = random.Random(seed)
    return [(f"r{i:03d}", i % 3, [rng.choice(VOCABS[i % 3]) for _ in range(length)]) for i in range(n)]


def test_als_beats_user_mean_on_planted_data(spark):
    rng = np.random.default_rng(0)
    u, v = rng.random((40, 2)) * 2, rng.random((30, 2)) * 2
    truth = u @ v.T + 1
    cells = [(i, j) for i in range(40) for j in range(30)]
    rng.shuffle(cells)
    train_cells, test_cells = cells[:900], cells[900:]
    make = lambda cs: spark.createDataFrame([(i, j, float(truth[i, j])) for i, j in cs],
                                            "user_code int, business_code int, rating double")
    model = als.fit_als(make(train_cells), rank=2, iterations=20, reg=0.01, seed=0)
    pred = model.transform(make(test_cells)).toPandas()
    means = make(train_cells).groupBy("user_code").agg(F.avg("rating").alias("m")).toPandas().set_index("user_code")["m"]
    als_err = np.abs(pred["prediction"] - pred["rating"]).mean()
    mean_err = np.abs(pred["user_code"].map(means) - pred["rating"]).mean()
    assert als_err < 0.5 * mean_err


def planted_lists(spark):
    docs = planted_docs()
    bow = spark.createDataFrame([(r, w) for r, _, ws in docs for w in ws], "review_id string, term string").groupBy(
        "review_id", "term").agg(F.count(F.lit(1)).alias("count"))
    terms = lda.number_terms(bow)
    return docs, bow, terms, lda.term_lists(bow, terms).checkpoint()


def test_lda_recovers_planted_vocabularies(spark):
    docs, _, terms, lists = planted_lists(spark)
    weights = lda.fit_lda(lists, terms.count(), k=25, passes=20, seed=0)
    index = {r["term"]: r["code"] for r in terms.collect()}
    assert sorted(index, key=index.get) == sorted(index) and (weights > 0).all()
    dominant = [{int(np.argmax(weights[index[w]])) for w in vocab} for vocab in VOCABS]
    assert all(len(d) == 1 for d in dominant)
    reviews = spark.createDataFrame([(r,) for r, _, _ in docs] + [("empty",)], "review_id string")
    theta = {r["review_id"]: r["topics"] for r in topics.review_topics(weights, lists, reviews).collect()}
    assert theta["empty"] == [1 / 25] * 25
    for r, g, _ in docs:
        assert abs(sum(theta[r]) - 1) < 1e-6
        assert int(np.argmax(theta[r])) == next(iter(dominant[g]))
    table = lda.weight_table(weights, terms)
    assert table.count() == weights.size and np.array_equal(lda.stored_weights(table, terms), weights)


def test_lda_reads_every_review_once_per_pass(spark):
    _, bow, terms, lists = planted_lists(spark)
    weights = np.random.default_rng(1).gamma(100, 0.01, (terms.count(), 7))
    found = {r[0]: sum(r[1:]) / lda.UNITS for r in lda.topic_counts(lists, weights, 1 / 7).collect()}
    want = {r["code"]: r["n"] for r in bow.join(terms, "term").groupBy("code").agg(F.sum("count").alias("n")).collect()}
    assert found.keys() == want.keys() and all(abs(found[c] - want[c]) < 1e-3 for c in want)


def test_lda_does_not_depend_on_partitioning(spark):
    _, _, terms, lists = planted_lists(spark)
    one, two = (lda.fit_lda(lists.repartition(n), terms.count(), k=5, passes=3, seed=2) for n in (1, 6))
    assert np.array_equal(one, two)
    assert lda.fit_lda(lists.limit(0), 0).shape == (0, 25)


def test_digamma():
    got = lda.digamma(np.array([0.04, 0.5, 1.0, 30.0]))
    assert np.allclose(got, [-25.51327488, -1.9635100260, -0.5772156649, 3.3844381326], atol=1e-8, rtol=1e-8)


def test_stored_topics_are_found_again(spark, monkeypatch):
    docs = [(f"r{k}", "b", "Pizza, Restaurants", " ".join(ws)) for k, _, ws in planted_docs(20, 10)]
    reviews = spark.createDataFrame(docs, "review_id string, business_id string, categories string, text string")
    lexicon = spark.createDataFrame([("unheard", "x")], "word string, lemma string")
    first = search_jobs.fit_topics(spark, reviews, lexicon, k=3, passes=2, seed=11)
    vectors = search_jobs.fit_vectors(spark, first)
    monkeypatch.setattr(lda, "fit_lda", lambda *_: pytest.fail("fitted again"))
    monkeypatch.setattr(topics, "word_vectors", lambda *_: pytest.fail("trained again"))
    again = search_jobs.fit_topics(spark, reviews.repartition(3), lexicon, k=3, passes=2, seed=11)
    assert again.topic_terms.exceptAll(first.topic_terms).count() == 0 and again.review_topics.count() == 20
    assert search_jobs.fit_vectors(spark, again).count() == vectors.count()
    with pytest.raises(pytest.fail.Exception):
        search_jobs.fit_topics(spark, reviews.limit(19), lexicon, k=3, passes=2, seed=11)


def test_word_vectors_cluster_by_vocabulary(spark):
    sentences = spark.createDataFrame([(r, ws) for r, _, ws in planted_docs(300, 30)], "review_id string, tokens array<string>")
    vecs = {r["term"]: np.asarray(r["vector"]) for r in topics.word_vectors(sentences, size=20, window=5, iterations=5).collect()}
    group = {w: g for g, v in enumerate(VOCABS) for w in v}
    hits = 0
    for w, v in vecs.items():
        others = [(float(v @ u / np.linalg.norm(v) / np.linalg.norm(u)), o) for o, u in vecs.items() if o != w]
        hits += group[max(others)[1]] == group[w]
    assert hits >= 0.8 * len(vecs)
