import math

from pyspark.sql import functions as F

from starling.functions.text import word_tokens
from starling.operators.tfidf import tfidf


def vectors(spark, docs, **kw):
    df = spark.createDataFrame(list(docs.items()), "user_id string, text string")
    tokens = df.select("user_id", F.explode(word_tokens(F.col("text"))).alias("term"))
    out = tfidf(tokens, len(docs), **kw).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r["user_id"], {})[r["term"]] = (r["weight"], r["df"])
    return by_user


def test_hand_case(spark):
    got = vectors(spark, {"d1": "pizza pizza wine", "d2": "pizza beer", "d3": "wine"}, min_df=1, max_df=1.0)
    assert math.isclose(got["d1"]["pizza"][0], 0.894427, abs_tol=1e-6)
    assert math.isclose(got["d1"]["wine"][0], 0.447214, abs_tol=1e-6)
    assert math.isclose(got["d2"]["pizza"][0], 0.605349, abs_tol=1e-6)
    assert math.isclose(got["d2"]["beer"][0], 0.795961, abs_tol=1e-6)
    cos12 = sum(got["d1"][t][0] * got["d2"].get(t, (0,))[0] for t in got["d1"])
    cos13 = sum(got["d1"][t][0] * got["d3"].get(t, (0,))[0] for t in got["d1"])
    assert math.isclose(cos12, 0.541440, abs_tol=1e-6)
    assert math.isclose(cos13, 0.447214, abs_tol=1e-6)


def test_document_frequency_bounds_and_unit_norm(spark):
    # Term tN occurs in the first N of ten documents.
    docs = {f"d{i}": " ".join(t for t, n in (("four", 4), ("five", 5), ("eight", 8), ("nine", 9)) if i < n) + " base"
            for i in range(10)}
    got = vectors(spark, docs)
    terms = {t for v in got.values() for t in v}
    assert terms == {"five", "eight"}
    for v in got.values():
        assert math.isclose(sum(w * w for w, _ in v.values()), 1.0, abs_tol=1e-9)


def test_case_does_not_matter(spark):
    lower = vectors(spark, {"a": "x y", "b": "x z"}, min_df=1, max_df=1.0)
    upper = vectors(spark, {"a": "X Y", "b": "x Z"}, min_df=1, max_df=1.0)
    assert lower == upper
