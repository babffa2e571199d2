"""Shifts of targets whose pairs are made in blocks, against the shifts of listed pairs."""

import random

import pytest
from pyspark.sql import functions as F

from starling.operators import neighbours


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("exclude_self", [False, True])
def test_blocks_give_the_shifts_of_all_pairs(spark, monkeypatch, dense, exclude_self):
    monkeypatch.setattr(neighbours, "TARGETS_TOGETHER", 4)
    monkeypatch.setattr(neighbours, "AUTHORS_TOGETHER", 5)
    draw = random.Random(7)
    users = [f"u{k:02}" for k in range(40)]
    rows = [(f"r{n}", "C", u, b, draw.randint(1, 5), n) for n, (u, b) in enumerate(
        [(u, "popular") for u in users] + [(draw.choice(users), f"b{draw.randint(0, 9)}") for _ in range(150)])]
    train = spark.createDataFrame(rows, "review_id string, city string, user_id string, business_id string, stars_review int, date int")
    train = train.withColumn("split", F.lit("train"))
    warm = train.where("date % 3 = 0 or business_id = 'popular'").select("user_id", "business_id")
    means = neighbours.user_means(train, None)
    if dense:
        vectors = [(u, [draw.choice((-1.0, 0.5, 2.0)) for _ in range(3)]) for u in users[:-4]]
        packed = neighbours.pack_dense_vectors(spark.createDataFrame(vectors, "user_id string, vector array<double>"))
    else:
        entries = [(u, f"t{t}", 0.5) for u in users[:-4] for t in draw.sample(range(6), 3)]
        packed = neighbours.pack_vectors(spark.createDataFrame(entries, "user_id string, term string, weight double"))
    scored = neighbours.sparse_pair_similarity(neighbours.target_candidates(warm, train, exclude_self), packed)
    for method, by_pairs in (("percentile", neighbours.percentile_shift_by_target), ("weighted", neighbours.weighted_shift_by_target)):
        want = {(r.user_id, r.business_id): (r.shift, r.n_neighbours) for r in by_pairs(scored, means).collect()}
        got = {(r.user_id, r.business_id): (r.shift, r.n_neighbours)
               for r in neighbours.target_shifts(warm, train, means, packed, method, exclude_self).collect()}
        assert got.keys() == want.keys() and len(got) > 60
        for key, (shift, n) in want.items():
            assert got[key][1] == n and got[key][0] == pytest.approx(shift, abs=1e-9)
