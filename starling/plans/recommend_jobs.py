"""Restaurant recommendations, and predictions from a reviewer's ratings of similar restaurants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import word_tokens
from starling.operators import items, neighbours
from starling.operators.prepare import DEFAULT_CITIES
from starling.operators.recommend import recommend
from starling.operators.tfidf import grouped_tfidf, tfidf
from starling.plans.common import materialise_prepared, read_prepared
from starling.plans.neighbour_jobs import bootstrap_errors
from starling.sources.tables import ensure_checkpoint_dir, read_table, write_parquet


def recommend_restaurants(spark: SparkSession, tables_dir: str, cities: Sequence[str] = DEFAULT_CITIES, count: int = 10) -> DataFrame:
    """Whole job: the open restaurants that each active reviewer of each city would rate highest.

    All prepared reviews are the history, whatever their year. The table is written and read back.
    """
    ensure_checkpoint_dir(spark)
    run_dir, prepared_path = materialise_prepared(spark, tables_dir, "recommend_restaurants", cities)
    history = read_prepared(spark, prepared_path)
    tokens = history.select("city", "user_id", F.explode(word_tokens(F.col("text"))).alias("term"))
    vectors = grouped_tfidf(tokens, history.select("city", "user_id").distinct())
    vectors = spark.read.parquet(write_parquet(vectors, f"{run_dir}/vectors"))
    places = read_table(spark, tables_dir, "business").select("business_id", "name", "is_open").dropDuplicates(["business_id"])
    best = recommend(history, vectors, places.where("is_open = 1"), count).join(places.select("business_id", "name"), "business_id")
    columns = ("city", "user_id", "rank", "business_id", "name", "prediction", "n_neighbours")
    return spark.read.parquet(write_parquet(best.select(*columns), f"{run_dir}/recommendations"))


def cf_item_based(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test",
                  replicates: int = 10, seed: int = 0) -> DataFrame:
    """Whole job: held-out ratings predicted from the author's own ratings of similar restaurants.

    Writes the prediction table, which is returned, and model and baseline errors of each
    bootstrap replicate.
    """
    ensure_checkpoint_dir(spark)
    run_dir, prepared_path = materialise_prepared(spark, tables_dir, "cf_item_based", [city])
    prepared = read_prepared(spark, prepared_path, city)
    train = neighbours.train_rows(prepared, city)
    warm = neighbours.warm_start_rows(prepared, city, split)
    documents = train.select("business_id", "categories").dropDuplicates(["business_id"])
    tokens = documents.select("business_id", F.explode(word_tokens(F.col("categories"))).alias("term"))
    vectors = tfidf(tokens, documents.count(), "business_id")
    predictions = items.predict_from_own_ratings(warm, train, vectors)
    predictions = spark.read.parquet(write_parquet(predictions, f"{run_dir}/predictions"))
    dated = predictions.join(warm.select("review_id", "date"), "review_id")
    write_parquet(bootstrap_errors(dated, replicates, seed, None), f"{run_dir}/replicate_errors")
    return predictions
