import json

import pytest
from pyspark.sql import functions as F
from testdata_paths import tables

from starling.plans import preparation
from starling.sources import versioned
from starling.sources.schemas import REVIEW_FEED
from starling.sources.tables import read_table
from starling.sources.versioned import KeyedTable, VersionedTable, shared_table
from starling.streaming import feed


def test_rerun_replaces_and_a_stop_changes_nothing(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 1, 3)], "city string, part int, value int")
    table = VersionedTable(spark, f"{scratch}/t", rows.schema, ["city", "part"])
    assert table.read().count() == 0
    table.write(rows)
    table.write(rows)
    assert sorted(r.value for r in table.read().collect()) == [1, 2, 3]
    table.write(rows.where("value = 1").withColumn("value", F.lit(9)), lambda part: part[0] == "a")
    assert sorted(r.value for r in table.read().collect()) == [3, 9]
    with monkeypatch.context() as stopped:
        stopped.setattr(versioned, "write_json_record", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            table.write(rows)
    assert sorted(r.value for r in table.read().collect()) == [3, 9]
    table.write(rows.limit(0))
    assert table.read().count() == 0


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    rows = spark.createDataFrame([(f"k{k}", k) for k in range(200)], "key string, value int")
    table = KeyedTable(spark, f"{scratch}/k", rows.schema, "key")
    table.replace(rows, 16)
    before = {part: folder for part, folder in table.table.record()["parts"]}
    changes = spark.createDataFrame([("k7", -7), ("new", -1)], rows.schema)
    table.upsert(changes, lambda old, new: old.join(new, "key", "left_anti").unionByName(new), "second")
    after = {part: folder for part, folder in table.table.record()["parts"]}
    assert len(before) == 16 and 1 <= sum(before[part] != after[part] for part in after) <= 2
    assert {r.key: r.value for r in table.read().collect()} == {f"k{k}": k for k in range(200)} | {"k7": -7, "new": -1}
    assert table.note() == "second"


def test_rerun_of_the_jobs_replaces_their_tables(spark):
    root = tables("sf0.001")
    first = preparation.review_snapshot_job(spark, root).count()
    assert preparation.review_snapshot_job(spark, root).count() == first > 0
    path = shared_table(spark, "review_snapshot", root)
    table = VersionedTable(spark, path, spark.createDataFrame([], "review_id string, usable boolean").schema, ["usable"])
    ids = read_table(spark, root, "review").select("review_id").distinct().count()
    assert table.read().count() == ids and table.record()["version"] >= 1


def test_feed_in_any_order_and_batches_gives_one_table(spark, scratch):
    # Made-up messages: a retry, corrections, and a retry of an old version after the newest one.
    say = lambda key, stars: json.dumps({"review_id": key, "user_id": "u", "business_id": "b", "stars": stars, "date": "2019-01-02 03:04:05"})
    messages = [(1, say("x", 1)), (2, say("x", 2)), (3, say("x", 1)), (4, say("y", 3)), (5, say("y", 3)), (6, say("y", 9)), (7, "{")]
    review = read_table(spark, tables("sf0.001"), "review").limit(5)
    results = []
    for order in (range(7), range(6, -1, -1)):
        root = f"{scratch}/{order[0]}"
        review.write.parquet(f"{root}/review.parquet")
        for k in order:  # every message is a file and a batch of its own
            row = spark.createDataFrame([(messages[k][0], 0, None, messages[k][1])], REVIEW_FEED)
            row.coalesce(1).write.mode("append").parquet(f"{root}/review_feed.parquet")
            if k == 3:
                feed.ingest_review_feed(spark, root, f"{root}/state", max_files_per_trigger=1)
        table = feed.ingest_review_feed(spark, root, f"{root}/state", max_files_per_trigger=1)
        assert feed.current_reviews(spark, root, f"{root}/state").select(table.columns).exceptAll(table).count() == 0
        results.append({r.review_id: r for r in table.collect()})
    assert results[0] == results[1]
    x, y = results[0]["x"], results[0]["y"]
    assert (x.stars, x.feed_offset, x.versions) == (2, 2, 2) and (y.stars, y.feed_offset, y.versions) == (3, 4, 1)
