from pyspark.sql import functions as F

from starling.functions import text
from starling.operators import corpus


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).first()["o"]


def test_normalise_replaces_punctuation_and_line_breaks(spark):
    assert one(spark, "Great, Café!\nYes_2", text.normalise) == "great  café  yes_2"
    assert one(spark, None, text.normalise) is None
    assert one(spark, "   ", text.normalise) == "   "


def test_normalise_is_idempotent_and_lower_case(spark):
    once = one(spark, "ÀB-c d'E\r\nf", text.normalise)
    assert once == once.lower()
    assert one(spark, once, text.normalise) == once


def test_word_tokens_runs_of_two_or_more(spark):
    assert one(spark, "Don't stop! a 2x école_1 😀ok", text.word_tokens) == ["don", "stop", "2x", "école_1", "ok"]
    assert one(spark, None, text.word_tokens) == []


def test_review_tokens_forms_and_law(spark):
    sample = "Don’t GO!! http://x.y/z @Bob #Tag ... é 😀 can't a.b"
    tokens = one(spark, sample, text.review_tokens)
    assert tokens == ["don’t", "go", "!", "!", "http://x.y/z", "@bob", "#tag", "...", "é", "😀", "can't", "a", ".", "b"]
    assert "".join(tokens) == "".join(sample.lower().split())


def test_drop_single_punctuation(spark):
    df = spark.createDataFrame([(["!", "...", "a", "2", "😀", "ok"],)], "t array<string>")
    assert df.select(text.drop_single_punctuation(F.col("t"))).first()[0] == ["...", "a", "2", "ok"]


def test_word_count_boundary(spark):
    fifty = " ".join(["w"] * 50)
    assert one(spark, fifty, text.word_count) == 50
    assert one(spark, fifty + " x", text.word_count) == 51
    assert one(spark, None, text.word_count) == 0


def test_contains_any_is_case_sensitive_and_null_safe(spark):
    df = spark.createDataFrame([("Pop-Up Restaurants",), ("restaurants",), (None,)], "c string")
    got = [r[0] for r in df.select(text.contains_any(F.col("c"), ["Restaurants"])).collect()]
    assert got == [True, False, False]


def test_lemmatise(spark):
    lexicon = spark.createDataFrame([("pizzas", "pizza"), ("glass", "glass")], "word string, lemma string")
    tokens = spark.createDataFrame([("r1", ["pizzas", "glass", "unknown", "pizzas"]), ("r2", [])], "review_id string, tokens array<string>")
    got = {r["review_id"]: r["lemmas"] for r in corpus.lemmatise(tokens, lexicon).collect()}
    assert got == {"r1": ["pizza", "glass", "unknown", "pizza"], "r2": []}


def test_category_labels(spark):
    business = spark.createDataFrame(
        [("b1", "Sushi Bars, Restaurants"), ("b2", None), ("b3", "Arts & Entertainment, Pizza")],
        "business_id string, categories string",
    )
    got = {r["business_id"]: r.asDict() for r in corpus.category_labels(business).collect()}
    assert (got["b1"]["beer"], got["b1"]["beverage"], got["b1"]["show"]) == (1, 1, 0)
    assert all(got["b2"][k] == 0 for k in corpus.LABEL_NAMES)
    assert (got["b3"]["show"], got["b3"]["Pizza_Italian"]) == (1, 1)


def test_distinct_terms_equal_those_of_the_bag_of_words(spark):
    reviews = spark.createDataFrame(
        [("a", "Pizzas, pizza & the PIZZAS' glasses!"), ("b", None), ("c", "..."), ("d", "good-looking cafés http://x.y/pizzas ... good")],
        "review_id string, text string",
    )
    lexicon = spark.createDataFrame([("pizzas", "pizza"), ("glasses", "glass"), ("cafés", "café au lait"), ("good", None)], "word string, lemma string")
    clean = corpus.clean_tokens(corpus.lemmatise(corpus.tokenise_reviews(reviews), lexicon))
    expected = {(r.review_id, r.term) for r in corpus.bag_of_words(clean, corpus.vocabulary(clean, lexicon).unionByName(
        spark.createDataFrame([("au", 1, 1), ("lait", 1, 1), ("café", 1, 1), ("looking", 1, 1), ("http", 1, 1), ("pizzas", 1, 1)], "term string, reviews long, occurrences long"))).collect()}
    for rows in (lexicon, lexicon.union(lexicon)):
        got = [tuple(r) for r in corpus.distinct_terms(reviews, rows).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
