from collections import defaultdict
from datetime import timedelta

from test_recommend import cosine, ratings_of, unit_vectors
from testdata_paths import tables

from starling.operators import neighbours
from starling.plans.common import prepared_from_tables
from starling.sources.tables import read_table
from starling.streaming import feed
from starling.streaming.monitor import feed_rating_monitor


def test_blocks_of_users_give_every_similarity(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "USERS_TOGETHER", 3)
    users = {f"u{k}": {f"t{j}": 0.1 * (k + j + 1) for j in range(k, k + 4)} for k in range(10)}
    rows = [(u, t, w) for u, own in users.items() for t, w in own.items()]
    packed = neighbours.pack_vectors(spark.createDataFrame(rows, "user_id string, term string, weight double"))
    assert packed.blocks == 4
    names = [*users, "without terms"]
    pairs = spark.createDataFrame([(a, b) for a in names for b in names], "user_id string, other_user_id string")
    got = {(r.user_id, r.other_user_id): r.similarity for r in neighbours.sparse_pair_similarity(pairs, packed).collect()}
    assert len(got) == 121
    for (a, b), value in got.items():
        assert abs(value - cosine(users.get(a, {}), users.get(b, {}))) < 1e-8


def percentile_prediction(user, business, rows, means, first, near):
    """Author mean plus the mean deviation of candidates above the 80th percentile of similarity."""
    own = [(round(near[user, r.user_id], 9), first[r.user_id, business] - means[r.user_id]) for r in rows[business]]
    kept = []
    for s, dev in own:
        rank = sum(x < s for x, _ in own) + (sum(x == s for x, _ in own) + 1) / 2
        if rank / len(own) > 0.8:
            kept.append(dev)
    return min(5, means[user] + (sum(kept) / len(kept) if kept else 0))


def test_monitor_equals_scoring_everything_at_the_end(spark, scratch):
    root = tables("sf0.1")
    for name in ("business", "reviewer", "review"):
        read_table(spark, root, name).write.parquet(f"{scratch}/{name}.parquet")
    messages = read_table(spark, root, "review_feed")
    # The later half arrives first, and the monitor stops in between.
    middle = messages.approxQuantile("feed_offset", [0.5], 0.01)[0]
    for part in (f"feed_offset > {middle}", f"feed_offset <= {middle}"):
        messages.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/review_feed.parquet")
        got = feed_rating_monitor(spark, scratch, f"{scratch}/state")
    got = {(r.city, r.week_start): r for r in got.collect()}

    old = {r.review_id for r in read_table(spark, root, "review").select("review_id").distinct().collect()}
    arrived = [r for r in feed.shown_reviews(feed.review_table(spark, f"{scratch}/state/feed")).where("source = 'feed'").drop("text").collect()
               if r.review_id not in old]
    errors = defaultdict(list)
    prepared = prepared_from_tables(spark, root).collect()
    for city in ("Phoenix", "Toronto"):
        history = [r for r in prepared if r.city == city]
        means, first = ratings_of(history)
        vectors = unit_vectors({u: " ".join(r.text for r in history if r.user_id == u) for u in means})
        near = {(a, b): cosine(vectors[a], vectors[b]) for a in means for b in means}
        rows = defaultdict(list)
        for r in history:
            rows[r.business_id].append(r)
        for r in arrived:
            if r.user_id in means and r.business_id in rows:
                p = percentile_prediction(r.user_id, r.business_id, rows, means, first, near)
                week = r.review_date - timedelta(days=r.review_date.weekday())
                errors[city, week].append((abs(p - r.stars) / r.stars, abs(means[r.user_id] - r.stars) / r.stars))
    assert got.keys() == errors.keys() and len(got) > 10
    for key, own in errors.items():
        model, baseline = (sum(x) / len(own) for x in zip(*own, strict=True))
        assert got[key].rows == len(own) and abs(got[key].baseline_mape - baseline) < 1e-9
        assert abs(got[key].model_mape - model) < 1e-6
