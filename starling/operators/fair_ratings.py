"""Restaurant ratings without their reviewers' leniency.

A rating is taken as the mean of all, plus an effect of the restaurant, plus one of the
reviewer. The effects are those of least squared error with a penalty on their size. The
reviewers' effects follow from the restaurants', which leaves one linear system with a
row for each restaurant. Conjugate gradients solve it: each step passes values from
restaurants to reviewers and back over the distinct pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.sources.tables import write_parquet


def fit_effects(
    ratings: DataFrame, folder: str, penalty: float = 5.0, tolerance: float = 1e-10, max_steps: int = 200
) -> tuple[float, DataFrame, DataFrame]:
    """The mean of ``stars``, the effect of every ``business_id`` and that of every ``user_id``.

    Repeated ratings count each; rows without stars are left out. Both tables have ``effect``,
    ``reviews`` and ``mean_stars``. Steps are written to ``folder``, so that lost executors
    cost one step at most. Raises an error if ``max_steps`` don't reach the tolerance, the
    largest error left in any restaurant's equation.
    """
    spark = ratings.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(df, f"{folder}/{name}"))

    pairs = ratings.where("stars IS NOT NULL").groupBy("business_id", "user_id").agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
    pairs = stored(pairs, "pairs")
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0
    excess = F.sum("stars") - F.sum("n") * F.lit(mean)
    places = stored(pairs.groupBy("business_id").agg(F.sum("n").alias("reviews"), F.sum("stars").alias("stars"), excess.alias("excess")), "places")
    authors = stored(pairs.groupBy("user_id").agg(F.sum("n").alias("reviews"), F.sum("stars").alias("stars"), excess.alias("excess")), "authors")

    def through_authors(values: DataFrame, column: str) -> DataFrame:
        """What restaurants' values amount to at each restaurant after passing all its reviewers."""
        at_author = pairs.join(values, "business_id").groupBy("user_id").agg(F.sum(F.col("n") * F.col(column)).alias("passed"))
        shares = at_author.join(authors, "user_id").select("user_id", (F.col("passed") / (F.col("reviews") + penalty)).alias("passed"))
        return pairs.join(shares, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("passed")).alias("back"))

    own = authors.select("user_id", (F.col("excess") / (F.col("reviews") + penalty)).alias("own"))
    lenient = pairs.join(own, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("own")).alias("lenient"))
    start = F.col("excess") - F.col("lenient")
    scale = F.col("reviews") + penalty  # of a restaurant's own equation
    state = places.join(lenient, "business_id").select(
        "business_id", "reviews", F.lit(0.0).alias("effect"), start.alias("error"), (start / scale).alias("step")
    )
    state = stored(state, "step-0")
    worst, size = state.agg(F.max(F.abs("error")), F.sum(F.col("error") ** 2 / scale)).first()
    number = 0
    while worst and worst > tolerance:
        number += 1
        if number > max_steps:
            raise RuntimeError(f"effects are still off by {worst} after {max_steps} steps")
        moved = state.join(through_authors(state.select("business_id", "step"), "step"), "business_id")
        moved = stored(moved.withColumn("moved", scale * F.col("step") - F.col("back")).drop("back"), f"moved-{number}")
        length = size / moved.agg(F.sum(F.col("step") * F.col("moved"))).first()[0]
        error = F.col("error") - length * F.col("moved")
        worst, after = moved.agg(F.max(F.abs(error)), F.sum(error**2 / scale)).first()
        state = moved.select(
            "business_id", "reviews", (F.col("effect") + length * F.col("step")).alias("effect"), error.alias("error"),
            (error / scale + (after / size) * F.col("step")).alias("step"),
        )
        size = after
    mean_stars = (F.col("stars") / F.col("reviews")).alias("mean_stars")
    places = stored(places.join(state.select("business_id", "effect"), "business_id").select("business_id", "effect", "reviews", mean_stars), "place_effects")
    given = pairs.join(places.select("business_id", "effect"), "business_id").groupBy("user_id").agg(F.sum(F.col("n") * F.col("effect")).alias("given"))
    effect = ((F.col("excess") - F.col("given")) / scale).alias("effect")
    return mean, places, stored(authors.join(given, "user_id").select("user_id", effect, "reviews", mean_stars), "author_effects")
