import json
import os
import shutil
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from testdata_paths import tables
from starling.operators.prepare import prepare_reviews
from starling.operators.snapshot import current_versions, review_snapshot
from starling.sources.schemas import RAW_TABLES
from starling.sources.tables import read_table
from starling.streaming import feed
from starling.streaming.activity import activity_from_rows, current_activity, run_activity_stream
from starling.streaming.commit_log import commit_batch, committed_batches, is_committed, read_committed
from starling.streaming.refresh import refresh_prepared

FEED_DDL = "feed_offset bigint, feed_partition int, arrived_at timestamp, payload string"


def test_parse_feed_cases(spark):
    good = {"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 4, "text": "café", "date": "2019-01-02 03:04:05"}
    # Made-up feed messages, including deliberately broken ones.
    payloads = [
        json.dumps(good),
        json.dumps(good, ensure_ascii=False),
        json.dumps({**good, "stars": "4"}),
        json.dumps({**good, "stars": 7}),
        json.dumps({**good, "stars": None}),
        json.dumps({k: v for k, v in good.items() if k != "user_id"}),
        json.dumps({**good, "date": "02/01/2019"}),
        json.dumps({**good, "extra": [1, 2]}),
        json.dumps(good)[:30],
    ]
    df = spark.createDataFrame([(i, 0, None, p) for i, p in enumerate(payloads)], FEED_DDL)
    got = {r["feed_offset"]: r for r in feed.parse_feed(df).collect()}
    assert [got[i]["reason"] for i in range(9)] == [
        None, None, "bad stars", "bad stars", "bad stars", "bad user_id", "bad date", None, "not a JSON object"]
    assert got[0]["text"] == got[1]["text"] == "café"
    assert (got[7]["useful"], got[7]["stars"]) == (0, 4)


def brute_force_feed(review_rows, feed_rows):
    """Plain-Python statement of the ingest result, for small tables."""
    def valid(payload):
        try:
            obj = json.loads(payload)
        except ValueError:
            return None
        if not isinstance(obj, dict):
            return None
        for key in ("review_id", "user_id", "business_id"):
            if not isinstance(obj.get(key), str) or obj[key] == "":
                return None
        stars = obj.get("stars")
        if not isinstance(stars, int) or isinstance(stars, bool) or not 1 <= stars <= 5:
            return None
        import datetime as dt
        try:
            dt.datetime.strptime(obj.get("date") if isinstance(obj.get("date"), str) else "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return obj

    first_offset = {}
    for off, payload in sorted(feed_rows):
        first_offset.setdefault(payload, off)
    winners, counts = {}, {}
    for payload, off in first_offset.items():
        obj = valid(payload)
        if obj is None:
            continue
        rid = obj["review_id"]
        counts[rid] = counts.get(rid, 0) + 1
        if rid not in winners or winners[rid][0] < off:
            winners[rid] = (off, obj)
    return winners, counts


def test_ingest_matches_brute_force_and_survives_restart(spark, scratch):
    root = tables("sf0.001")
    state = f"{scratch}/feed"
    feed.run_feed_ingest(spark, root, state)
    first = {r["review_id"]: r for r in feed.current_reviews(spark, root, state).collect()}
    feed.run_feed_ingest(spark, root, state)  # restart: nothing new, nothing applied twice
    again = {r["review_id"]: r for r in feed.current_reviews(spark, root, state).collect()}
    assert first == again

    msgs = [(r["feed_offset"], r["payload"]) for r in read_table(spark, root, "review_feed").collect()]
    review = read_table(spark, root, "review")
    winners, counts = brute_force_feed(None, msgs)
    snap = {r["review_id"]: r for r in review_snapshot(review).collect()}
    raw_versions = {r["review_id"]: r["versions"] for r in current_versions(review).collect()}
    assert set(first) == set(snap) | set(winners)
    for rid, row in first.items():
        if rid in winners:
            off, obj = winners[rid]
            assert (row["source"], row["feed_offset"], row["stars"], row["text"]) == ("feed", off, obj["stars"], obj.get("text"))
            assert row["versions"] == raw_versions.get(rid, 0) + counts[rid]
        else:
            assert (row["source"], row["feed_offset"], row["versions"]) == ("snapshot", None, snap[rid]["versions"])


def test_activity_stream_equals_batch_and_restarts(spark, scratch):
    root = tables("sf0.001")
    state = f"{scratch}/activity"
    run_activity_stream(spark, root, state)
    run_activity_stream(spark, root, state)
    streamed = {r["user_id"]: r.asDict() for r in current_activity(spark, state).collect()}
    batch = {r["user_id"]: r.asDict() for r in activity_from_rows(read_table(spark, root, "review")).collect()}
    assert streamed == batch


def test_activity_stream_is_order_independent(spark, scratch):
    root = tables("sf0.001")
    review = read_table(spark, root, "review")
    cut = review.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    staged = f"{scratch}/staged"
    # The later-loaded half lands first, as its own micro-batch.
    review.filter(F.col("loaded_at") > cut).coalesce(1).write.parquet(f"{scratch}/a")
    review.filter(F.col("loaded_at") <= cut).coalesce(1).write.parquet(f"{scratch}/b")
    os.makedirs(staged)
    for part, name in (("a", "part-1.parquet"), ("b", "part-2.parquet")):
        produced = [f for f in os.listdir(f"{scratch}/{part}") if f.endswith(".parquet")][0]
        shutil.copy(f"{scratch}/{part}/{produced}", f"{staged}/{name}")
    run_activity_stream(spark, staged, f"{scratch}/state", file_pattern="part-*.parquet")
    streamed = {r["user_id"]: r.asDict() for r in current_activity(spark, f"{scratch}/state").collect()}
    batch = {r["user_id"]: r.asDict() for r in activity_from_rows(review).collect()}
    assert streamed == batch


def test_a_prolific_reviewer_is_spread_over_tasks(spark, scratch):
    """One made-up reviewer with 300 reviews, each delivered twice, in two batches."""
    first = datetime(2014, 5, 1)
    for batch, hours in enumerate((5, 0)):  # the earlier deliveries land last
        rows = [(f"r{i:03d}", "u", "b", 4, 0, 0, 0, "good", "2014-05-01", first + timedelta(days=i, hours=hours)) for i in range(300)]
        spark.createDataFrame(rows, RAW_TABLES["review"]).coalesce(1).write.mode("append").parquet(f"{scratch}/raw/review.parquet")
        run_activity_stream(spark, f"{scratch}/raw", f"{scratch}/state")
    [row] = current_activity(spark, f"{scratch}/state").collect()
    assert tuple(row) == ("u", 300, first, first + timedelta(days=299, hours=5), first + timedelta(days=19))
    log = spark.read.parquet(*[folder for _, folder in committed_batches(spark, f"{scratch}/state/activity")])
    assert log.select(F.input_file_name()).distinct().count() > 2


def test_refresh_equals_prepare_from_scratch(spark, scratch):
    root = tables("sf0.01")
    state = f"{scratch}/feed"
    feed.run_feed_ingest(spark, root, state)
    table_dir = f"{scratch}/prepared"
    refreshed = refresh_prepared(spark, root, state, table_dir)
    merged = feed.current_reviews(spark, root, state)
    expected = prepare_reviews(merged, read_table(spark, root, "business"), read_table(spark, root, "reviewer"))
    cols = refreshed.columns
    assert refreshed.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(refreshed.select(*cols)).count() == 0
    before = sorted(os.listdir(table_dir))
    refresh_prepared(spark, root, state, table_dir)  # no new feed batches: nothing written
    assert sorted(os.listdir(table_dir)) == before


def _same_rows(a, b):
    return a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


def test_half_written_batch_does_not_block_the_next_attempt(spark, scratch):
    table, rows = f"{scratch}/log", spark.createDataFrame([(1,)], "x int")
    os.makedirs(f"{table}/data/batch-000000000000-0stopped")  # what a stop in the middle of a write leaves
    assert not is_committed(spark, table, 0)
    assert commit_batch(rows, table, 0) and not commit_batch(rows, table, 0)
    assert [r["x"] for r in read_committed(spark, table, rows.schema).collect()] == [1]


def test_refresh_follows_a_review_to_another_author(spark, scratch):
    """Two feed batches; the second gives a review of the first to another author. All rows are made up."""
    root, state, table_dir = f"{scratch}/raw", f"{scratch}/feed", f"{scratch}/prepared"
    when = datetime(2014, 5, 1)
    reviews = [(f"r{u}{i}", u, "b", 4, 0, 0, 0, "good", "2014-05-01 00:00:00", when) for u in "ac" for i in range(2)]
    spark.createDataFrame(reviews, RAW_TABLES["review"]).write.parquet(f"{root}/review.parquet")
    for name, values in (
        ("business", {"business_id": "b", "city": "Las Vegas", "categories": "Restaurants"}),
        ("reviewer", {"user_id": "a"}), ("reviewer", {"user_id": "c"}),
    ):
        row = tuple(values.get(field) for field in RAW_TABLES[name].names)
        spark.createDataFrame([row], RAW_TABLES[name]).write.mode("append").parquet(f"{root}/{name}.parquet")
    os.makedirs(f"{table_dir}/v000000-stopped")
    os.makedirs(f"{table_dir}/manifest-v000000-stopped")
    for batch, author in enumerate("ac"):
        change = (f"h{batch}", batch, 0, "new", author, "b", 5, 0, 0, 0, "fine", when, when.date())
        commit_batch(spark.createDataFrame([change], feed.CHANGE_SCHEMA), f"{state}/changes", batch)
        refreshed = refresh_prepared(spark, root, state, table_dir, ["Las Vegas"], 2)
        expected = prepare_reviews(feed.current_reviews(spark, root, state), read_table(spark, root, "business"),
                                   read_table(spark, root, "reviewer"), ["Las Vegas"], 2)
        assert refreshed.count() == 5
        assert _same_rows(refreshed, expected)
