import hashlib
import math

from pyspark.sql import functions as F

from starling.operators import sampling


def test_row_index_ignores_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), F.col("id").cast("string").alias("review_id"))
    a = {r["review_id"]: r["row_index"] for r in sampling.row_index(df.repartition(1), order_by=("k", "review_id")).collect()}
    b = {r["review_id"]: r["row_index"] for r in sampling.row_index(df.repartition(7), order_by=("k", "review_id"),
                                                                          rows_per_range=60).collect()}
    assert a == b and sorted(a.values()) == list(range(500))


def test_row_index_tag(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1)], "review_id string, k int")
    got = {r["review_id"]: r["tag"] for r in sampling.row_index(df, order_by=("k", "review_id"), prefix="test").collect()}
    assert got == {"a": "test_0", "b": "test_1"}


def test_bootstrap_draws_are_portable(spark):
    n, m = 37, math.ceil(0.8 * 37)
    got = {(r["replicate"], r["draw"]): r["row_index"] for r in sampling.bootstrap_draws(spark, n, 3, None, 0).collect()}
    assert len(got) == 3 * m
    for (rep, draw), idx in got.items():
        digest = hashlib.md5(f"0:{rep}:{draw}".encode()).hexdigest()
        assert idx == int(digest[:12], 16) % n
