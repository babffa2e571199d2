import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starling.operators import neighbours, prepare, snapshot
from starling.operators.metrics import rating_errors


def scored_case(spark, sims):
    """Target u (mean 3) at business b; five candidates rated 1..5 with means 2, 2, 3, 3, 4."""
    rows = [("u", "b", f"v{i}", 1, i + 1, float(s)) for i, s in enumerate(sims)]
    scored = spark.createDataFrame(
        rows, "user_id string, business_id string, other_user_id string, multiplicity bigint, first_stars int, similarity double"
    )
    means = spark.createDataFrame(
        [("T", "u", 3.0)] + [("T", f"v{i}", m) for i, m in enumerate([2.0, 2.0, 3.0, 3.0, 4.0])],
        "city string, user_id string, mean_stars double",
    )
    return scored, means


@pytest.mark.parametrize(
    "sims, kept, pct, r2, r3",
    [
        ([.1, .2, .3, .4, .5], ["v4"], [.2, .4, .6, .8, 1.0], 4.0, 3.533333),
        ([.1, .2, .3, .9, .9], ["v3", "v4"], [.2, .4, .6, .9, .9], 4.0, 3.708333),
        ([0, 0, 0, 0, 0], [], [.6] * 5, 3.0, 3.0),
    ],
)
def test_percentile_and_weighted_hand_cases(spark, sims, kept, pct, r2, r3):
    scored, means = scored_case(spark, sims)
    ranks = {r["other_user_id"]: r["pct"] for r in neighbours.percentile_ranks(scored).collect()}
    assert [round(ranks[f"v{i}"], 6) for i in range(5)] == pct
    assert sorted(v for v, p in ranks.items() if p > 0.8) == kept
    warm = scored.sparkSession.createDataFrame(
        [("r", "T", "u", "b", 4)], "review_id string, city string, user_id string, business_id string, stars_review int"
    )
    p = neighbours.predict_ratings(warm, means, neighbours.percentile_shift_by_target(scored, means)).first()
    w = neighbours.predict_ratings(warm, means, neighbours.weighted_shift_by_target(scored, means)).first()
    assert math.isclose(p["prediction"], r2, abs_tol=1e-6)
    assert math.isclose(w["prediction"], r3, abs_tol=1e-6)
    assert p["n_neighbours"] == len(kept)


def test_multiplicity_equals_expanded_rows(spark):
    # v0 reviewed b twice: two candidate rows tied at 0.5, plus v1 at 0.9.
    weighted, means = scored_case(spark, [0.5, 0.9])
    weighted = weighted.filter("other_user_id in ('v0', 'v1')").withColumn(
        "multiplicity", (weighted.other_user_id == "v0").cast("long") + 1
    )
    ranks = {r["other_user_id"]: r["pct"] for r in neighbours.percentile_ranks(weighted).collect()}
    # Expanded: 0.5, 0.5, 0.9 -> ranks 1.5, 1.5, 3 over n = 3.
    assert math.isclose(ranks["v0"], 0.5) and math.isclose(ranks["v1"], 1.0)


def test_cap_has_no_lower_bound(spark):
    warm = spark.createDataFrame(
        [("a", "T", "u", "b", 5), ("c", "T", "w", "b", 1)],
        "review_id string, city string, user_id string, business_id string, stars_review int",
    )
    means = spark.createDataFrame([("T", "u", 4.9), ("T", "w", 1.0)], "city string, user_id string, mean_stars double")
    shifts = spark.createDataFrame([("u", "b", 0.5, 1), ("w", "b", -0.7, 1)], "user_id string, business_id string, shift double, n_neighbours bigint")
    got = {r["review_id"]: r["prediction"] for r in neighbours.predict_ratings(warm, means, shifts).collect()}
    assert got["a"] == 5.0 and math.isclose(got["c"], 0.3)


def test_rating_errors_example(spark):
    df = spark.createDataFrame([(4, 3.0, 3.0), (2, 2.0, 2.0), (5, 4.0, 4.0), (1, 4.0, 4.0)], "stars int, prediction double, baseline double")
    row = rating_errors(df).filter("method = 'model'").first()
    assert (round(row["mape"], 6), round(row["mae"], 6), round(row["root_mae"], 6), round(row["rmse"], 6)) == (
        0.8625, 1.25, 1.118034, 1.658312)


def _review(rid, uid, bid, stars, date, text="t", loaded=dt.datetime(2019, 1, 1)):
    return (rid, uid, bid, stars, 0, 0, 0, text, date, loaded)


REVIEW_DDL = ("review_id string, user_id string, business_id string, stars bigint, useful bigint, funny bigint, "
              "cool bigint, text string, date string, loaded_at timestamp")


def test_preparation_boundaries(spark):
    business = spark.createDataFrame(
        [("b1", "Toronto", "Restaurants, Pizza"), ("b2", "Toronto", "restaurants"), ("b3", "Toronto", None),
         ("b4", "Toronto", "Pop-Up Restaurants"), ("b5", "Toronto ", "Restaurants")],
        "business_id string, city string, categories string",
    )
    reviewer = spark.createDataFrame([("u19",), ("u20",)], "user_id string")
    rows = []
    for uid, n in (("u19", 19), ("u20", 20)):
        for i in range(n):
            rows.append(_review(f"{uid}-{i}", uid, "b1" if i % 2 else "b4", 4, f"201{i % 10}-06-01 10:00:00"))
    rows += [_review("x1", "u20", "b2", 4, "2014-01-01 00:00:00"), _review("x2", "u20", "b3", 4, "2014-01-01 00:00:00"),
             _review("x3", "u20", "b5", 4, "2014-01-01 00:00:00")]
    rows += [_review(f"d{i}", "u20", "b1", 3, d) for i, d in enumerate(
        ["2014-12-31 23:59:59", "2015-01-01 00:00:00", "2015-12-31 23:59:59", "2016-01-01 00:00:00"])]
    snap = snapshot.review_snapshot(spark.createDataFrame(rows, REVIEW_DDL))
    prepared = {r["review_id"]: r for r in prepare.prepare_reviews(snap, business, reviewer, ["Toronto"]).collect()}
    assert all(r["user_id"] == "u20" for r in prepared.values())
    assert not {"x1", "x2", "x3"} & set(prepared)
    assert [prepared[f"d{i}"]["split"] for i in range(4)] == ["train", "validation", "validation", "test"]
    assert prepared["d0"]["counts"] == 24


def test_warm_start_drops_unseen_users_and_businesses(spark):
    prepared = spark.createDataFrame(
        [("t1", "T", "train", "u1", "b1", 4), ("t2", "T", "train", "u2", "b2", 3),
         ("h1", "T", "test", "u1", "b2", 5), ("h2", "T", "test", "u3", "b1", 2), ("h3", "T", "test", "u1", "b9", 2)],
        "review_id string, city string, split string, user_id string, business_id string, stars_review int",
    ).withColumn("date", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(dt.date(2016, 1, 1)))
    got = [r["review_id"] for r in neighbours.warm_start_rows(prepared, "T", "test").collect()]
    assert got == ["h1"]


def test_snapshot_rules(spark):
    t0, t1, t2 = dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1), dt.datetime(2019, 3, 1)
    rows = [
        _review("a", "u", "b", 4, "2014-01-01 10:00:00", loaded=t0),
        _review("a", "u", "b", 4, "2014-01-01 10:00:00", loaded=t0),  # exact copy
        _review("a", "u", "b", 2, "2014-01-01 10:00:00", "t (update)", loaded=t1),  # edit
        _review("b", "u", "b", 4, "2014-01-01 10:00:00", loaded=t0),
        _review("b", "u", "b", 9, "2014-01-01 10:00:00", loaded=t1),  # current version invalid
        _review("c", "u", "b", 3, "03/04/2012", loaded=t2),  # legacy date
        _review("d", "u", "b", None, "2014-01-01 10:00:00", loaded=t2),
        _review("e", "u", "b", 3, "not a date", loaded=t2),
    ]
    review = spark.createDataFrame(rows, REVIEW_DDL)
    snap = {r["review_id"]: r for r in snapshot.review_snapshot(review).collect()}
    assert set(snap) == {"a", "c"}
    assert (snap["a"]["stars"], snap["a"]["versions"], snap["a"]["text"]) == (2, 2, "t (update)")
    assert snap["c"]["review_date"] == dt.date(2012, 3, 4)
    reasons = {r["review_id"]: r["reason"] for r in snapshot.review_quarantine(review).collect()}
    assert reasons == {"b": "bad stars", "d": "bad stars", "e": "bad date"}


def test_exclude_self_drops_the_targets_own_rows(spark):
    warm = spark.createDataFrame([("h", "T", "u", "b", 4)], "review_id string, city string, user_id string, business_id string, stars_review int")
    train = spark.createDataFrame(
        [("t1", "T", "u", "b", 5, dt.date(2010, 1, 1)), ("t2", "T", "v", "b", 3, dt.date(2010, 1, 2))],
        "review_id string, city string, user_id string, business_id string, stars_review int, date date",
    )
    kept = {r["other_user_id"] for r in neighbours.target_candidates(warm, train).collect()}
    dropped = {r["other_user_id"] for r in neighbours.target_candidates(warm, train, exclude_self=True).collect()}
    assert kept == {"u", "v"} and dropped == {"v"}


def test_pair_similarity_moves_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "USERS_TOGETHER", 2)
    entries = [("a", "x", 0.6), ("a", "y", 0.8), ("b", "y", 1.0), ("c", "z", 1.0), ("d", "x", 1.0)]
    packed = neighbours.pack_vectors(spark.createDataFrame(entries, "user_id string, term string, weight double"))
    users = spark.createDataFrame([(u,) for u in "abcde"], "user_id string")  # e has no vector
    pairs = users.crossJoin(users.withColumnRenamed("user_id", "other_user_id")).checkpoint()
    scored = neighbours.sparse_pair_similarity(pairs, packed)
    got = {(r.user_id, r.other_user_id): r.similarity for r in scored.collect()}
    known = {("a", "b"): 0.8, ("a", "d"): 0.6} | {(u, u): 1.0 for u in "abcd"}
    assert got == {(u, v): known.get((min(u, v), max(u, v)), 0.0) for u in "abcde" for v in "abcde"}
    assert "Join" not in scored._jdf.queryExecution().executedPlan().toString()


def test_candidates_of_one_business_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TARGETS_TOGETHER", 10, raising=False)
    monkeypatch.setattr(neighbours, "CANDIDATES_TOGETHER", 5, raising=False)
    warm = spark.createDataFrame([(f"t{k}", f"u{k % 7}", "b" if k else "c") for k in range(40)], "review_id string, user_id string, business_id string")
    train = spark.createDataFrame(
        [(f"r{k}", f"v{k % 9}", "b" if k else "c", k % 5 + 1) for k in range(30)] + [("r1", "v1", "b", 2), ("r30", "v1", "d", 2)],
        "review_id string, user_id string, business_id string, stars_review int",
    )
    rows = neighbours.neighbour_candidates(warm, train).withColumn("task", F.spark_partition_id()).collect()
    expected = [(t.review_id, t.user_id, t.business_id, r.review_id, r.user_id, r.stars_review)
                for t in warm.collect() for r in train.collect() if t.business_id == r.business_id]
    assert sorted(tuple(r)[:-1] for r in rows) == sorted(expected)
    assert len({r.task for r in rows}) > 3


def test_texts_of_other_businesses_are_left_out(spark):
    review = spark.createDataFrame(
        [_review("r1", "u", "b1", 4, "2014-01-01 00:00:00"), _review("r1", "u", "b2", 4, "2014-01-01 00:00:00", "moved", dt.datetime(2019, 2, 1)),
         _review("r2", "u", "b1", 4, "2014-01-01 00:00:00"), _review("r3", "u", None, 4, "2014-01-01 00:00:00")], REVIEW_DDL)
    listed = spark.createDataFrame([("b2",), ("b2",), (None,)], "business_id string")
    rows = snapshot.review_snapshot(snapshot.with_texts_of(review, listed)).collect()
    assert {(r.review_id, r.business_id, r.text, r.versions) for r in rows} == {
        ("r1", "b2", "moved", 2), ("r2", "b1", None, 1), ("r3", None, None, 1)}


def test_dense_similarity_keeps_candidate_columns(spark):
    vectors = spark.createDataFrame([("a", [3.0, 4.0]), ("b", [4.0, 3.0]), ("c", [0.0, 0.0]), ("d", None)], "user_id string, vector array<double>")
    rows = [("a", "b", "x", 1), ("a", "b", "y", 2), ("b", "a", "x", 3), ("a", "a", "x", 1), ("a", "c", "x", 1), ("d", "a", "x", 1), ("e", "a", "x", 1)]
    candidates = spark.createDataFrame(rows, "user_id string, other_user_id string, business_id string, multiplicity bigint")
    scored = neighbours.sparse_pair_similarity(candidates, neighbours.pack_dense_vectors(vectors))
    assert sorted(map(tuple, scored.collect())) == sorted(
        (*row, similarity) for row, similarity in zip(rows, [0.96, 0.96, 0.96, 1.0, 0.0, 0.0, 0.0], strict=True))
