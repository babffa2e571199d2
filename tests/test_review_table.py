"""What an update of the review table writes."""

import glob
import json
from datetime import datetime

from starling.sources.schemas import REVIEW, REVIEW_FEED
from starling.streaming.feed import ingest_review_feed


def test_messages_do_not_write_loaded_reviews_again(spark, scratch):
    # Reviews and messages made up for this test.
    at = datetime(2020, 1, 1)
    review = {"user_id": "u", "business_id": "b", "stars": 4, "useful": 0, "funny": 0, "cool": 0, "date": "2019-05-01 10:00:00"}
    loaded = [review | {"review_id": f"r{k}", "text": f"loaded {k}", "loaded_at": at, "stars": 9 if k == 2 else 4} for k in range(4)]
    messages = [
        {"feed_offset": k, "feed_partition": 0, "arrived_at": at, "payload": json.dumps(review | {"review_id": name, "text": f"message {k}"})}
        for k, name in enumerate(("r1", "r2", "new", "r1"))
    ]
    for name, rows, schema in (("review", loaded, REVIEW), ("review_feed", messages, REVIEW_FEED)):
        values = [tuple(row.get(field) for field in schema.names) for row in rows]
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    got = {r.review_id: (r.text, r.source, r.versions) for r in ingest_review_feed(spark, scratch, f"{scratch}/state").collect()}
    assert got == {
        "r0": ("loaded 0", "snapshot", 1), "r1": ("message 3", "feed", 3), "r2": ("message 1", "feed", 2),
        "r3": ("loaded 3", "snapshot", 1), "new": ("message 2", "feed", 1),
    }
    assert len(glob.glob(f"{scratch}/state/reviews/rows-*")) == 1
