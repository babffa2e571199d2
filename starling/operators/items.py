"""Item-based rating prediction: a restaurant is rated like similar ones the author has rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.neighbours import first_rating, user_means


def own_neighbours(targets: DataFrame, train: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per (user_id, business_id) target, the similarity-weighted mean deviation of the author's ratings.

    ``vectors`` has unit-length (business_id, term, weight). A restaurant's terms are few, so
    each travels with its rating as one map, and the dot product is taken in the row. Returns
    (user_id, business_id, shift, n_neighbours); shift is 0 without similar restaurants.
    """
    packed = vectors.groupBy("business_id").agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("terms"))
    means = user_means(train, None).select("user_id", "mean_stars")
    rated = first_rating(train).join(means, "user_id").select(
        "user_id", F.col("business_id").alias("other"), (F.col("first_stars") - F.col("mean_stars")).alias("dev")
    )
    rated = rated.join(packed.select(F.col("business_id").alias("other"), F.col("terms").alias("other_terms")), "other")
    pairs = targets.select("user_id", "business_id").distinct().join(packed, "business_id").join(rated, "user_id")
    terms = F.array_sort(F.map_keys("terms"))  # in a fixed order, so that equal vectors give equal sums
    similarity = F.aggregate(
        terms, F.lit(0.0), lambda total, t: total + F.coalesce(F.element_at("terms", t) * F.element_at("other_terms", t), F.lit(0.0))
    )
    pairs = pairs.withColumn("s", similarity).where("s > 0")
    return pairs.groupBy("user_id", "business_id").agg(
        (F.sum(F.col("s") * F.col("dev")) / F.sum("s")).alias("shift"), F.count(F.lit(1)).alias("n_neighbours")
    )


def predict_from_own_ratings(warm: DataFrame, train: DataFrame, vectors: DataFrame) -> DataFrame:
    """Author mean plus :func:`own_neighbours` shift, capped above at 5 stars, for every warm-start row."""
    means = user_means(train, None).select("user_id", F.col("mean_stars").alias("baseline"))
    joined = warm.join(means, "user_id").join(own_neighbours(warm, train, vectors), ["user_id", "business_id"], "left")
    return joined.select(
        "review_id", "user_id", "business_id", F.col("stars_review").alias("stars"), "baseline",
        F.coalesce("n_neighbours", F.lit(0).cast("long")).alias("n_neighbours"),
        F.least(F.col("baseline") + F.coalesce("shift", F.lit(0.0)), F.lit(5.0)).alias("prediction"),
    )
