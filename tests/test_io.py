import datetime as dt

from starling.sources.csv_io import csv_round_trip
from starling.sources.schemas import SNAPSHOT


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    ts = dt.datetime(2019, 1, 2, 3, 4, 5, 123456)
    # Made-up review texts covering delimiters, quotes, line breaks and blanks.
    texts = ['a, "quoted" word', "line one\nline two\r\nthree", "   ", "", None, "café 😀 über", ' lead and trail ', '\\"back']
    rows = [(f"r{i}", "u", "b", 4, 1, 0, 2, t, ts, dt.date(2019, 1, 2), ts, 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SNAPSHOT)
    back = {r["review_id"]: r for r in csv_round_trip(df, f"{scratch}/csv").collect()}
    for i, t in enumerate(texts):
        assert back[f"r{i}"]["text"] == t
        assert back[f"r{i}"]["review_ts"] == ts
    assert back["r3"]["text"] == "" and back["r4"]["text"] is None


def test_one_large_csv_file_is_read_by_many_tasks(spark, scratch):
    import random

    from starling.sources.csv_io import read_csv, write_csv

    # Made-up texts: many lines, quotes and separators, so that parts of the file begin within quotes.
    draw = random.Random(5)
    part = lambda: draw.choice(["word", '"said"', "\n", "\r\n", ",", '"', "é 😀", "", " "])
    rows = [(k, draw.choice([None, "", "".join(part() for _ in range(draw.randint(1, 60)))]), k / 7) for k in range(3000)]
    rows.append((3000, "line\n" * 20_000, None))  # longer than several parts
    df = spark.createDataFrame(rows, "id long, text string, share double").coalesce(1)
    path = write_csv(df, f"{scratch}/one-file")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 8
        got = read_csv(spark, path, df.schema, split_files=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    whole = read_csv(spark, path, df.schema).collect()
    assert sorted(got, key=lambda r: r.id) == sorted(whole, key=lambda r: r.id) == rows


def test_csv_latin9_is_read_with_its_own_characters(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType

    from starling.sources.csv_io import read_csv

    path = f"{scratch}/latin9"
    import os

    os.makedirs(path)
    # Made-up two-line export in ISO-8859-15: the euro sign and oe ligature are single bytes there.
    with open(f"{path}/part.csv", "wb") as fh:
        fh.write("name,text\n".encode("iso-8859-15") + '"Café","5 €, œuf"\n'.encode("iso-8859-15"))
    schema = StructType([StructField("name", StringType()), StructField("text", StringType())])
    row = read_csv(spark, path, schema, encoding="ISO-8859-15").first()
    assert (row["name"], row["text"]) == ("Café", "5 €, œuf")
    assert read_csv(spark, path, schema, encoding="ISO-8859-15", split_files=True).collect() == [row]
    latin1 = read_csv(spark, path, schema, encoding="ISO-8859-1").first()
    assert latin1["name"] == "Café"


def test_json_lines_to_table(spark, scratch):
    import os

    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from starling.sources.json_io import json_to_table

    os.makedirs(f"{scratch}/json")
    # Made-up export lines: a good one, one with an extra field, one missing a field, one broken.
    with open(f"{scratch}/json/part.json", "w", encoding="utf-8") as fh:
        fh.write('{"business_id": "b1", "review_count": 3}\n')
        fh.write('{"business_id": "b2", "review_count": 4, "extra": true}\n')
        fh.write('{"business_id": "b3"}\n')
        fh.write('{"business_id": "b4", "review_c\n')
    schema = StructType([StructField("business_id", StringType()), StructField("review_count", LongType())])
    table = json_to_table(spark, f"{scratch}/json", schema, f"{scratch}/table", f"{scratch}/rejects")
    got = {r["business_id"]: r["review_count"] for r in table.collect()}
    assert got == {"b1": 3, "b2": 4, "b3": None}
    assert spark.read.parquet(f"{scratch}/rejects").count() == 1
