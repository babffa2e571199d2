import math
import re
from collections import Counter, defaultdict

from testdata_paths import tables

from starling.operators import recommend as operator
from starling.operators.prepare import DEFAULT_CITIES
from starling.plans.common import prepared_from_tables
from starling.plans.recommend_jobs import cf_item_based, recommend_restaurants
from starling.sources.tables import read_table


def unit_vectors(documents, min_df=5, max_df=0.8):
    """TF-IDF of {key: text} in plain Python."""
    counts = {key: Counter(re.findall(r"\w{2,}", text.lower())) for key, text in documents.items()}
    holding = Counter(t for own in counts.values() for t in own)
    n = len(documents)
    kept = {t: math.log((1 + n) / (1 + df)) + 1 for t, df in holding.items() if min_df <= df <= max_df * n}
    out = {}
    for key, own in counts.items():
        raw = {t: c * kept[t] for t, c in own.items() if t in kept}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        out[key] = {t: v / norm for t, v in raw.items()}
    return out


def cosine(a, b):
    return sum(v * b[t] for t, v in a.items() if t in b)


def ratings_of(rows):
    """Mean rating of each user, and first rating of each user and business."""
    stars, first = defaultdict(list), {}
    for r in sorted(rows, key=lambda r: (r.date, r.review_id)):
        stars[r.user_id].append(r.stars_review)
        first.setdefault((r.user_id, r.business_id), r.stars_review)
    return {u: sum(x) / len(x) for u, x in stars.items()}, first


def test_recommendations_equal_comparing_all_reviewers(spark, monkeypatch):
    monkeypatch.setattr(operator, "REVIEWERS_TOGETHER", 3)  # several blocks on each side
    monkeypatch.setattr(operator, "RESTAURANTS_TOGETHER", 40)
    monkeypatch.setattr(operator, "TERMS_TOGETHER", 50)
    got = defaultdict(list)
    for r in recommend_restaurants(spark, tables("sf0.1")).collect():
        got[r.city, r.user_id].append(r)
    places = {r.business_id: r for r in read_table(spark, tables("sf0.1"), "business").collect()}
    prepared = prepared_from_tables(spark, tables("sf0.1")).collect()
    assert got
    for city in DEFAULT_CITIES:
        rows = [r for r in prepared if r.city == city]
        means, first = ratings_of(rows)
        vectors = unit_vectors({u: " ".join(r.text for r in rows if r.user_id == u) for u in means})
        authors = defaultdict(list)
        for r in rows:
            authors[r.business_id].append(r.user_id)
        for user in means:
            near = {v: cosine(vectors[user], vectors[v]) for v in means}
            want = []
            for business, own in authors.items():
                s = [near[v] for v in own]
                if places[business].is_open == 1 and user not in own and sum(s) > 0:
                    dev = sum(x * (first[v, business] - means[v]) for x, v in zip(s, own, strict=True))
                    want.append((-round(means[user] + dev / sum(s), 6), business, len(own)))
            found = sorted(got.pop((city, user), []), key=lambda r: r.rank)
            assert [r.rank for r in found] == list(range(1, min(10, len(want)) + 1))
            # Predictions that differ in the last decimal only may change places.
            for r, (prediction, _, _) in zip(found, sorted(want), strict=False):
                assert abs(r.prediction + prediction) < 2e-6
                assert any(b == r.business_id and n == r.n_neighbours and abs(p + r.prediction) < 2e-6 for p, b, n in want)
                assert r.name == places[r.business_id].name
    assert not got


def test_item_based_predictions_equal_plain_ones(spark):
    got = {r.review_id: r for r in cf_item_based(spark, tables("sf0.1")).collect()}
    rows = prepared_from_tables(spark, tables("sf0.1"), ["Toronto"]).drop("text").collect()
    train = [r for r in rows if r.split == "train"]
    means, first = ratings_of(train)
    vectors = unit_vectors({r.business_id: r.categories for r in train})
    want = [r for r in rows if r.split == "test" and r.user_id in means and r.business_id in vectors]
    assert len(got) == len(want) > 100
    for r in want:
        near = [(cosine(vectors[r.business_id], vectors[c]), stars - means[u]) for (u, c), stars in first.items() if u == r.user_id]
        near = [(s, dev) for s, dev in near if s > 0]
        shift = sum(s * dev for s, dev in near) / sum(s for s, _ in near) if near else 0
        found = got[r.review_id]
        assert found.n_neighbours == len(near) and found.stars == r.stars_review
        assert abs(found.prediction - min(5, means[r.user_id] + shift)) < 1e-9 and abs(found.baseline - means[r.user_id]) < 1e-12


def test_no_active_reviewers(spark):
    assert recommend_restaurants(spark, tables("sf0.001")).count() == 0
    assert cf_item_based(spark, tables("sf0.001")).count() == 0
