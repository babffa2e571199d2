from collections import Counter

import corpus_pipeline


def test_rows_that_share_an_id(spark, scratch):
    # Made-up rows: one loaded three times, and an id shared by a copy and by a text of its own.
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(1, text("a")), (1, text("a")), (1, text("a")), (2, text("b")), (2, text("c")), (3, text("b")), (None, text("d"))]
    docs = spark.createDataFrame([(*row, "web") for row in rows], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage-{number}")
        docs = spark.read.parquet(f"{scratch}/stage-{number}")
        if number == 2:
            assert sorted(row.text for row in docs.collect()) == [text(name) for name in "abcd"]
    used = Counter(row.text.split()[0] for row in docs.collect())
    assert set(used) == {"a0", "b0", "c0", "d0"} and max(used.values()) <= 2
    assert docs.columns == ["doc_id", "text", "source"]
