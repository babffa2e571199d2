"""How well rating predictions hold on newly arriving reviews, by city and week.

The feed is ingested as a stream into the review table. Every new review of a known author
and business is then scored once, and its errors are kept under its review_id with the
message they belong to. A correction is a new message, so the review is scored again and
its old errors are replaced, also when it moves to another week or city. The result
therefore depends neither on the order of messages nor on batches or restarts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.neighbours import pack_vectors
from starling.operators.prepare import DEFAULT_CITIES
from starling.plans.common import prepared_from_tables, read_prepared, write_prepared
from starling.plans.neighbour_jobs import neighbour_predictions, text_tfidf_vectors
from starling.sources.stored import fingerprint, stored_model
from starling.sources.tables import ensure_checkpoint_dir, new_run_dir, read_table, write_parquet
from starling.sources.versioned import KeyedTable
from starling.streaming.feed import ingest_review_feed

SCORES = "review_id string, feed_offset bigint, city string, week_start date, model_error double, baseline_error double"


def _history(spark: SparkSession, tables_dir: str, cities: Sequence[str]) -> str:
    """Folder with the prepared reviews of all years and each city's profile vectors, made once."""
    names = ("review", "business", "reviewer")
    settings = {name: fingerprint(read_table(spark, tables_dir, name)) for name in names} | {"cities": list(cities)}

    def build(folder: str) -> None:
        write_prepared(prepared_from_tables(spark, tables_dir, cities), f"{folder}/prepared")
        for number, city in enumerate(cities):
            write_parquet(text_tfidf_vectors(read_prepared(spark, f"{folder}/prepared", city)), f"{folder}/vectors-{number}")

    return stored_model(spark, "rating_history", settings, build)


def score_reviews(reviews: DataFrame, history: DataFrame, vectors: DataFrame, city: str) -> DataFrame:
    """(review_id, city, week_start, model_error, baseline_error) of reviews whose author and business are in the city's history."""
    history = history.withColumn("split", F.lit("train"))  # all its years count
    known = reviews.join(history.select("user_id").distinct(), "user_id", "left_semi").join(
        history.select("business_id").distinct(), "business_id", "left_semi"
    )
    warm = known.select("review_id", F.lit(city).alias("city"), "user_id", "business_id", F.col("stars").alias("stars_review"))
    predicted = neighbour_predictions(history, warm, pack_vectors(vectors))
    error = lambda name: F.abs((F.col(name) - F.col("stars")) / F.col("stars"))
    return predicted.join(reviews.select("review_id", "review_date"), "review_id").select(
        "review_id", F.lit(city).alias("city"), F.trunc("review_date", "week").alias("week_start"),
        error("prediction").alias("model_error"), error("baseline").alias("baseline_error"),
    )


def feed_rating_monitor(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        cities: Sequence[str] = DEFAULT_CITIES, max_files_per_trigger: int = 100) -> DataFrame:
    """Entry point: start (new ``state_dir``) or resume the monitor, then return the errors of every city and week."""
    ensure_checkpoint_dir(spark)
    state = state_dir or new_run_dir(spark, "feed_rating_monitor")
    current = ingest_review_feed(spark, tables_dir, f"{state}/feed", max_files_per_trigger).where("source = 'feed'")
    old_ids = read_table(spark, tables_dir, "review").select("review_id")
    current = current.join(old_ids, "review_id", "left_anti").select(
        "review_id", "feed_offset", "user_id", "business_id", "stars", "review_date"
    )
    schema = spark.createDataFrame([], SCORES).schema
    scores = KeyedTable(spark, f"{state}/scores", schema, "review_id")
    if not scores.exists():
        scores.replace(spark.createDataFrame([], schema), 64)
    fresh = current.join(scores.read().select("review_id", "feed_offset"), ["review_id", "feed_offset"], "left_anti").checkpoint()
    if not fresh.isEmpty():
        folder = _history(spark, tables_dir, cities)
        scored = reduce(DataFrame.unionByName, [
            score_reviews(fresh, read_prepared(spark, f"{folder}/prepared", city), spark.read.parquet(f"{folder}/vectors-{number}"), city)
            for number, city in enumerate(cities)
        ])
        # Reviews that can't be scored are kept too, without a city: a correction may have taken them out of one.
        scored = fresh.select("review_id", "feed_offset").join(scored, "review_id", "left")
        scores.upsert(scored, lambda rows, new: rows.join(new.select("review_id"), "review_id", "left_anti").unionByName(new))
    return scores.read().where("city is not null").groupBy("city", "week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("model_error").alias("model_mape"), F.avg("baseline_error").alias("baseline_mape")
    )
