import random

from starling.operators.approx_neighbours import approx_similar_users


def test_approximate_neighbours_are_exact_scores_with_high_recall(spark):
    rng = random.Random(5)
    groups = [[f"g{g}t{i}" for i in range(15)] for g in range(4)]
    rows, dense = [], {}
    for u in range(80):
        g = u % 4
        weights = {t: rng.random() for t in rng.sample(groups[g], 8)}
        weights[f"noise{u}"] = 0.3
        norm = sum(w * w for w in weights.values()) ** 0.5
        dense[f"u{u:02d}"] = {t: w / norm for t, w in weights.items()}
        rows += [(f"u{u:02d}", t, w / norm) for t, w in weights.items()]
    vectors = spark.createDataFrame(rows, "user_id string, term string, weight double")
    got = approx_similar_users(vectors, k=5, window=6, orders=6).collect()

    def cos(a, b):
        return sum(w * dense[b].get(t, 0.0) for t, w in dense[a].items())

    for r in got:
        assert abs(r["similarity"] - round(cos(r["user_id"], r["other_user_id"]), 9)) < 1e-9
    found = {}
    for r in got:
        found.setdefault(r["user_id"], set()).add(r["other_user_id"])
    hits = 0
    for u in dense:
        best = max((v for v in dense if v != u), key=lambda v: cos(u, v))
        hits += best in found.get(u, set())
    assert hits >= 0.7 * len(dense)
    assert all(len(v) <= 5 for v in found.values())
