"""Jobs over the restaurants of all cities: search by words, and ratings free of leniency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.fair_ratings import fit_effects
from starling.operators.restaurant_search import search, write_documents
from starling.plans.common import snapshot_from_tables
from starling.sources.stored import fingerprint, stored_model
from starling.sources.tables import new_run_dir, read_table, write_parquet

QUERIES = ("entertainment", "pizza and wine", "vegan brunch patio", "Gelato, coffee", "café")


def _restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every restaurant once, whatever its city."""
    places = read_table(spark, tables_dir, "business").where(F.col("categories").contains("Restaurants"))
    return places.select("business_id", "name", "city", "is_open").dropDuplicates(["business_id"])


def search_restaurants(spark: SparkSession, tables_dir: str, queries: Sequence[str] = QUERIES, count: int = 10) -> DataFrame:
    """Whole job: in every city the open restaurants whose reviews fit each query best.

    The weighted documents are stored; further queries over the same reviews reuse them.
    """
    places = _restaurants(spark, tables_dir).where("is_open = 1").drop("is_open")
    texts = snapshot_from_tables(spark, tables_dir).where("text IS NOT NULL").select("business_id", "text")
    texts = texts.join(places.select("business_id"), "business_id")
    documents = stored_model(
        spark, "restaurant_documents", {"texts": fingerprint(texts)}, lambda folder: write_documents(texts, folder)
    )
    return search(documents, places, queries, count)


def fair_ratings(spark: SparkSession, tables_dir: str, penalty: float = 5.0) -> DataFrame:
    """Whole job: every restaurant's rating as if all reviewers were equally lenient.

    Writes the restaurants' ratings, which are returned, and every reviewer's effect.
    """
    run_dir = new_run_dir(spark, "fair_ratings")
    places = _restaurants(spark, tables_dir)
    ratings = snapshot_from_tables(spark, tables_dir).select("business_id", "user_id", "stars").join(places.select("business_id"), "business_id")
    mean, effects, _ = fit_effects(ratings, f"{run_dir}/fit", penalty)
    rated = effects.join(places, "business_id").select(
        "business_id", "name", "city", "reviews", "mean_stars", (F.col("effect") + mean).alias("fair_stars")
    )
    return spark.read.parquet(write_parquet(rated, f"{run_dir}/ratings"))
