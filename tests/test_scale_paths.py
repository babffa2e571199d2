"""The plans that large tables take, forced on small ones."""

import random

from testdata_paths import tables

from starling.operators import checks, metrics
from starling.plans import neighbour_jobs
from starling.sources.tables import read_table
from starling.streaming.feed import feed_stream


def test_ranking_metrics_over_several_ranges(spark):
    draw = random.Random(3)
    rows = [("m", draw.randint(0, 400) / 400, int(draw.random() < 0.3)) for _ in range(3000)]
    scored = spark.createDataFrame(rows, "method string, score double, y int").repartition(6)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the small ranges apart
    try:
        got = metrics.ranking_metrics(scored, group_by=["method"]).first()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    positives = [s for _, s, y in rows if y]
    negatives = [s for _, s, y in rows if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    precision = {t: sum(p >= t for p in positives) / sum(r[1] >= t for r in rows) for t in set(positives)}
    assert abs(got.roc_auc - wins / len(positives) / len(negatives)) < 1e-9
    assert abs(got.average_precision - sum(precision[p] for p in positives) / len(positives)) < 1e-9


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    feed = read_table(spark, tables("sf0.001"), "review_feed")
    feed.repartition(3).write.parquet(f"{scratch}/review_feed.parquet")
    counts = []
    for k, folder in enumerate((tables("sf0.001"), scratch)):
        query = feed_stream(spark, folder).writeStream.format("memory").queryName(f"feed_{k}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.table(f"feed_{k}").count())
    assert counts[0] == counts[1] == feed.count() > 0


def test_every_city_can_be_asked_for(spark):
    assert neighbour_jobs.user_means_report(spark, tables("sf0.1"), "Las Vegas").count() > 0
    business = spark.createDataFrame([("b1", "A"), ("b2", "B"), ("b3", None)], "business_id string, city string")
    review = spark.createDataFrame([("b1", "u1"), ("b1", "u2"), ("b3", "u1")], "business_id string, user_id string")
    got = {tuple(r) for r in checks.approx_distinct_reviewers(business, review).collect()}
    assert got == {("A", 2, 1, 2), ("B", 0, 0, 0)}
