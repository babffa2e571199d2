"""The restaurants that each reviewer would rate highest, without comparing reviewers in pairs.

A prediction averages how the authors of a restaurant's reviews rate it against their own
mean, weighted by their similarity to the reviewer. The similarity is a dot product of
profile vectors, so both sums over the authors are dot products as well: of the reviewer's
vector with the restaurant's weighted sums of its authors' vectors. These two sums are
computed once per restaurant. Predictions are then a matrix product, computed block by
block; each block passes on only the best of every reviewer.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.sampling import row_index

REVIEWERS_TOGETHER, RESTAURANTS_TOGETHER = 2000, 2000
TERMS_TOGETHER = 2048
DECIMALS = 6


def restaurant_vectors(history: DataFrame, vectors: DataFrame) -> DataFrame:
    """(city, business_id, term, above, weight): summed author vectors, with and without their deviations.

    ``history`` has (city, user_id, business_id, stars_review, date, review_id), ``vectors``
    the reviewers' (city, user_id, term, weight). An author who reviewed a restaurant
    several times counts as often, each time with the first rating.
    """
    means = history.groupBy("city", "user_id").agg(F.avg(F.col("stars_review").cast("double")).alias("mean_stars"))
    ratings = history.groupBy("city", "user_id", "business_id").agg(
        F.min_by("stars_review", F.struct("date", "review_id")).alias("first_stars"), F.count(F.lit(1)).alias("rows")
    )
    weighted = ratings.join(means, ["city", "user_id"]).select(
        "city", "user_id", "business_id", "rows", (F.col("rows") * (F.col("first_stars") - F.col("mean_stars"))).alias("dev")
    )
    return weighted.join(vectors.select("city", "user_id", "term", "weight"), ["city", "user_id"]).groupBy(
        "city", "business_id", "term"
    ).agg(F.sum(F.col("dev") * F.col("weight")).alias("above"), F.sum(F.col("rows") * F.col("weight")).alias("weight"))


def _packed(rows: DataFrame, codes: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per (city, key) with its term codes and, in the same order, the values."""
    entry = F.struct("code", *values)
    grouped = rows.join(codes, "term").groupBy("city", key).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return grouped.select("city", key, *[F.col(f"_e.{name}").alias(f"{name}s") for name in ("code", *values)])


def _dense(codes: pd.Series, values: pd.Series, start: int, end: int) -> np.ndarray:
    """The part of sparse rows with codes from ``start`` up to ``end``, as a full matrix."""
    out = np.zeros((len(codes), end - start))
    for row, (own, value) in enumerate(zip(codes, values, strict=True)):
        a, b = np.searchsorted(own, (start, end))
        out[row, own[a:b] - start] = value[a:b]
    return out


def recommend(history: DataFrame, vectors: DataFrame, offered: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best predictions of every reviewer for offered restaurants not reviewed yet.

    ``offered`` lists the (business_id) that may be recommended; only those with reviews in
    the reviewer's city are. Restaurants whose authors share no term with the reviewer are
    left out. Returns (city, user_id, rank, business_id, prediction, n_neighbours).
    """
    codes = row_index(vectors.select("term").distinct(), order_by=("term",)).select("term", F.col("row_index").alias("code")).checkpoint()
    counts = history.groupBy("city", "business_id").agg(F.count(F.lit(1)).alias("n_neighbours"))
    restaurants = _packed(restaurant_vectors(history, vectors), codes, "business_id", ["above", "weight"])
    restaurants = restaurants.join(counts, ["city", "business_id"]).join(offered.select("business_id").distinct(), "business_id", "left_semi").checkpoint()
    reviewers = history.groupBy("city", "user_id").agg(
        F.avg(F.col("stars_review").cast("double")).alias("mean_stars"), F.collect_set("business_id").alias("reviewed")
    )
    reviewers = reviewers.join(_packed(vectors, codes, "user_id", ["weight"]), ["city", "user_id"]).checkpoint()
    rows, columns = (
        max(1, math.ceil(table.count() / size)) for table, size in ((reviewers, REVIEWERS_TOGETHER), (restaurants, RESTAURANTS_TOGETHER))
    )
    terms = codes.count()

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right.sort_values("business_id", ignore_index=True)  # of equal predictions, the smaller id comes first
        above, weight = np.zeros((2, len(left), len(right)))
        for start in range(0, terms, TERMS_TOGETHER):
            end = min(start + TERMS_TOGETHER, terms)
            own = _dense(left.codes, left.weights, start, end)
            above += own @ _dense(right.codes, right.aboves, start, end).T
            weight += own @ _dense(right.codes, right.weights, start, end).T
        place = {business: k for k, business in enumerate(right.business_id)}
        found = []
        for k, (user, mean, reviewed) in enumerate(zip(left.user_id, left.mean_stars, left.reviewed, strict=True)):
            weight[k, [place[b] for b in reviewed if b in place]] = 0
            open_to = np.flatnonzero(weight[k] > 0)
            prediction = np.round(mean + above[k, open_to] / weight[k, open_to], DECIMALS)
            for n in np.argsort(-prediction, kind="stable")[:count]:
                row = open_to[n]
                found.append((user, right.business_id[row], float(prediction[n]), int(right.n_neighbours[row])))
        out = pd.DataFrame(found, columns=["user_id", "business_id", "prediction", "n_neighbours"])
        return out.assign(city=left.city.iloc[0] if len(left) else "")

    def dealt(table: DataFrame, key: str, parts: int, other: str, copies: int) -> DataFrame:
        """The table in parts, each of them once for every part of the other side."""
        part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
        return table.withColumn(f"{key}_part", part).withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    keys = ["city", "user_id_part", "business_id_part"]
    pairs = dealt(reviewers, "user_id", rows, "business_id", columns).groupBy(*keys).cogroup(
        dealt(restaurants, "business_id", columns, "user_id", rows).groupBy(*keys)
    )
    scored = pairs.applyInPandas(best, "user_id string, business_id string, prediction double, n_neighbours long, city string")
    order = Window.partitionBy("city", "user_id").orderBy(F.desc("prediction"), F.asc("business_id"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("city", "user_id", "rank", "business_id", "prediction", "n_neighbours")
