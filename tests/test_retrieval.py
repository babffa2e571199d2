import math

import numpy as np

from starling.operators import classify, topics


def test_semantic_score_example(spark):
    weights = spark.createDataFrame([("q", i, float(w)) for i, w in enumerate([.9, 0, .5, .7])], "query string, topic int, weight double")
    reviews = spark.createDataFrame(
        [("r1", [1.0, 0.0, 0.0, 0.0]), ("r2", [0.0, 1.0, 0.0, 0.0]), ("r3", [.25] * 4)], "review_id string, topics array<double>"
    )
    got = {r["review_id"]: (round(r["raw"], 6), round(r["score"], 6)) for r in topics.score_reviews(weights, reviews).collect()}
    assert got == {"r1": (0.722897, 0.857143), "r2": (0.0, 0.0), "r3": (0.84338, 1.0)}


def test_top_three_topics(spark):
    scored = spark.createDataFrame([("q", i, s) for i, s in enumerate([.9, .1, .5, .7])], "query string, topic int, similarity double")
    got = {r["topic"]: (r["weight"], r["kept"]) for r in topics.keep_top_topics(scored, "similarity").collect()}
    assert got == {0: (.9, True), 1: (0.0, False), 2: (.5, True), 3: (.7, True)}


def test_top_three_ties_go_to_smaller_topic(spark):
    scored = spark.createDataFrame([("q", i, .5) for i in range(5)], "query string, topic int, similarity double")
    kept = sorted(r["topic"] for r in topics.keep_top_topics(scored, "similarity").collect() if r["kept"])
    assert kept == [0, 1, 2]


def test_topic_top_words_order(spark):
    terms = spark.createDataFrame([(0, "b", 1.0), (0, "a", 1.0), (0, "c", 2.0), (1, "z", 0.5)], "topic int, term string, weight double")
    got = [(r["topic"], r["rank"], r["term"]) for r in topics.topic_top_words(terms, 2).orderBy("topic", "rank").collect()]
    assert got == [(0, 1, "c"), (0, 2, "a"), (1, 1, "z")]


def test_naive_bayes_matches_direct_formula(spark):
    # Made-up presence data: four reviews over a four-term vocabulary ("w3" never occurs).
    vocab_terms = ["w0", "w1", "w2", "w3"]
    present = {"r0": {"w0", "w1"}, "r1": {"w1"}, "r2": {"w2"}, "r3": {"w0", "w2"}}
    labels = {"r0": 1, "r1": 1, "r2": 0, "r3": 0}
    presence = spark.createDataFrame([(r, t) for r, ts in present.items() for t in ts], "review_id string, term string")
    labelled = spark.createDataFrame([(r, "L", y) for r, y in labels.items()], "review_id string, label string, y int")
    vocab = spark.createDataFrame([(t,) for t in vocab_terms], "term string")
    got = {r["review_id"]: r["probability"] for r in classify.bernoulli_nb_scores(presence, labelled, vocab).collect()}
    x = np.array([[t in present[r] for t in vocab_terms] for r in sorted(present)], dtype=float)
    y = np.array([labels[r] for r in sorted(present)])
    scores = []
    for c in (0, 1):
        nc = (y == c).sum()
        p = (x[y == c].sum(axis=0) + 1) / (nc + 2)
        scores.append(np.log(nc / len(y)) + (x * np.log(p) + (1 - x) * np.log(1 - p)).sum(axis=1))
    expected = np.exp(scores[1]) / (np.exp(scores[0]) + np.exp(scores[1]))
    for r, e in zip(sorted(present), expected):
        assert math.isclose(got[r], e, rel_tol=1e-9)


def test_naive_bayes_single_class(spark):
    presence = spark.createDataFrame([("r0", "a")], "review_id string, term string")
    labelled = spark.createDataFrame([("r0", "L", 0), ("r1", "L", 0)], "review_id string, label string, y int")
    vocab = spark.createDataFrame([("a",)], "term string")
    assert {r["probability"] for r in classify.bernoulli_nb_scores(presence, labelled, vocab).collect()} == {0.0}


def test_many_queries_equal_separate_runs(spark):
    rng = np.random.default_rng(4)
    topic_vectors = spark.createDataFrame(
        [(k, rng.normal(size=6).tolist()) for k in range(5)], "topic int, vector array<double>")
    words = spark.createDataFrame(
        [(w, rng.normal(size=6).tolist()) for w in ("pizza", "show", "beer")], "term string, vector array<double>")
    theta = rng.dirichlet(np.ones(5), size=20)
    reviews = spark.createDataFrame([(f"r{i}", t.tolist()) for i, t in enumerate(theta)], "review_id string, topics array<double>")
    queries = [topics.query_vector(words, w) for w in ("pizza", "show", "beer")]
    stacked = queries[0].unionByName(queries[1]).unionByName(queries[2])
    together = {(r["query"], r["review_id"]): (r["raw"], r["score"])
                for r in topics.score_reviews(topics.query_topics(topic_vectors, stacked), reviews).collect()}
    for q in queries:
        alone = topics.score_reviews(topics.query_topics(topic_vectors, q), reviews).collect()
        for r in alone:
            raw, score = together[(r["query"], r["review_id"])]
            assert math.isclose(raw, r["raw"], rel_tol=1e-12) and math.isclose(score, r["score"], rel_tol=1e-12)


def test_unknown_query_word_is_an_error(spark):
    words = spark.createDataFrame([("pizza", [1.0, 0.0])], "term string, vector array<double>")
    try:
        topics.query_vector(words, "entertainment")
    except topics.UnknownQueryWord:
        return
    raise AssertionError("expected an error for a word without a vector")
