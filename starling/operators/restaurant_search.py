"""Searching restaurants by the words of all their reviews.

A restaurant's document is every text written about it. Terms weigh more the oftener they
occur in it and the fewer restaurants have them; the score is the cosine of query and
document. Only the query's terms are read from the weighted documents, which are kept
sorted by term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.text import word_tokens
from starling.sources.tables import write_parquet

RESTAURANT_SEARCH_SQL = r"""
place AS (
  SELECT DISTINCT business_id, name, city FROM business WHERE is_open = 1 AND contains(categories, 'Restaurants')
),
written AS (SELECT business_id, text FROM snapshot JOIN place USING (business_id) WHERE text IS NOT NULL),
total AS (SELECT count(DISTINCT business_id) AS n FROM written),
counted AS (
  SELECT business_id, term, count(*) AS times FROM (
    SELECT business_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM written
  ) GROUP BY ALL
),
weight AS (SELECT term, ln((1 + n) / (1 + count(*))) AS idf FROM counted, total GROUP BY term, n),
document AS (SELECT business_id, term, times * idf AS w FROM counted JOIN weight USING (term)),
norm AS (SELECT business_id, sqrt(sum(w * w)) AS size FROM document GROUP BY business_id),
asked AS (
  SELECT query, term, count(*) * any_value(idf) AS q FROM (
    SELECT query, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}_]{2,}')) AS term
    FROM (SELECT unnest(['entertainment', 'pizza and wine', 'vegan brunch patio', 'Gelato, coffee', 'café']) AS query)
  ) JOIN weight USING (term) GROUP BY query, term
),
query_norm AS (SELECT query, sqrt(sum(q * q)) AS query_size FROM asked GROUP BY query),
scored AS (
  SELECT query, business_id, round(sum(q * w) / (any_value(query_size) * any_value(size)), 9) AS score
  FROM asked JOIN query_norm USING (query) JOIN document USING (term) JOIN norm USING (business_id)
  WHERE query_size > 0 AND size > 0 GROUP BY query, business_id
)
"""


def write_documents(texts: DataFrame, path: str) -> None:
    """Weigh the terms of every restaurant's texts and write them to the folder ``path``.

    ``texts`` has ``business_id`` and ``text``, which isn't null. ``terms`` holds each term
    with its weight, ``postings`` each restaurant's terms with their share of the unit vector,
    sorted by term.
    """
    spark = texts.sparkSession
    total = texts.select("business_id").distinct().count()
    tokens = texts.select("business_id", F.explode(word_tokens(F.col("text"))).alias("term"))
    counted = tokens.groupBy("business_id", "term").agg(F.count("*").alias("times"))
    counted = spark.read.parquet(write_parquet(counted, f"{path}/counts"))
    held = counted.groupBy("term").agg(F.count("*").alias("documents"))
    terms = held.select("term", F.log((1.0 + total) / (1 + F.col("documents"))).alias("weight")).where("weight > 0")
    terms = spark.read.parquet(write_parquet(terms, f"{path}/terms"))
    weighted = counted.join(terms, "term").select("business_id", "term", (F.col("times") * F.col("weight")).alias("weight"))
    sizes = weighted.groupBy("business_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    postings = weighted.join(sizes, "business_id").select("term", "business_id", (F.col("weight") / F.col("size")).alias("share"))
    write_parquet(postings.repartitionByRange("term", "business_id").sortWithinPartitions("term", "business_id"), f"{path}/postings")


def search(documents: str, places: DataFrame, queries: Sequence[str], count: int = 10) -> DataFrame:
    """The ``count`` best restaurants of every city for each query.

    ``documents`` is the folder that :func:`write_documents` filled; ``places`` has one row
    for each ``business_id``, with ``name`` and ``city``. Case and word order of a query don't
    matter, words in no document are ignored, and a query given twice counts once. Scores are
    rounded to nine decimals; those above zero are ranked, ties by ``business_id``.
    """
    spark = places.sparkSession
    asked = spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(word_tokens(F.col("query"))).alias("term")).groupBy("query", "term").agg(F.count("*").alias("times"))
    wanted = [row.term for row in asked.select("term").distinct().collect()]  # the queries' own words
    known = spark.read.parquet(f"{documents}/terms").where(F.col("term").isin(wanted))
    asked = asked.join(known, "term").withColumn("asked", F.col("times") * F.col("weight"))
    sizes = asked.groupBy("query").agg(F.sqrt(F.sum(F.col("asked") ** 2)).alias("size"))
    asked = asked.join(sizes, "query").select("query", "term", (F.col("asked") / F.col("size")).alias("asked"))
    postings = spark.read.parquet(f"{documents}/postings").where(F.col("term").isin(wanted))
    scores = postings.join(asked, "term").groupBy("query", "business_id").agg(F.round(F.sum(F.col("asked") * F.col("share")), 9).alias("score"))
    best = Window.partitionBy("query", "city").orderBy(F.desc("score"), "business_id")
    ranked = scores.where("score > 0").join(places, "business_id").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= count).select("query", "city", "rank", "business_id", "name", "score")
