"""Explicit-feedback matrix factorisation with Spark ML's ALS.

Ids are encoded as dense integer codes in code-point order, numbered without
collecting them to the driver. Regularisation follows ALS-WR: each user's and
business's penalty is scaled by its number of ratings.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.sampling import row_index


def encode_ids(train: DataFrame) -> DataFrame:
    """(kind, id, code): distinct user and business ids numbered 0..n-1 by code point, per kind."""
    parts = []
    for kind, key in (("user", "user_id"), ("business", "business_id")):
        ids = train.select(F.col(key).alias("id")).distinct()
        parts.append(
            row_index(ids, order_by=("id",)).select(
                F.lit(kind).alias("kind"), "id", F.col("row_index").cast("int").alias("code")
            )
        )
    return parts[0].unionByName(parts[1])


def encoded(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach user_code and business_code; rows with an id absent from the codes drop."""
    users = codes.filter(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("code").alias("user_code"))
    items = codes.filter(F.col("kind") == "business").select(
        F.col("id").alias("business_id"), F.col("code").alias("business_code")
    )
    return rows.join(users, "user_id").join(items, "business_id")


def fit_als(ratings: DataFrame, rank: int = 5, iterations: int = 20, reg: float = 0.01, seed: int = 0) -> ALSModel | None:
    """Fit on (user_code, business_code, rating) rows; every row counts. Without rows there is no model."""
    if ratings.isEmpty():
        return None
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        seed=seed,
        userCol="user_code",
        itemCol="business_code",
        ratingCol="rating",
        coldStartStrategy="drop",
        implicitPrefs=False,
        nonnegative=False,
    )
    return als.fit(ratings)


def rating_rows(rows: DataFrame, codes: DataFrame) -> DataFrame:
    return encoded(rows, codes).withColumn("rating", F.col("stars_review").cast("double"))


def factor_table(model: ALSModel | None, codes: DataFrame) -> DataFrame:
    """(kind, code, id, factors) for every fitted user and business."""
    if model is None:
        return codes.sparkSession.createDataFrame([], "kind string, code int, id string, factors array<double>")

    def side(kind: str, factors: DataFrame) -> DataFrame:
        ids = codes.filter(F.col("kind") == kind).select("code", "id")
        return factors.select(F.col("id").alias("code"), F.col("features").cast("array<double>").alias("factors")).join(
            ids, "code"
        ).select(F.lit(kind).alias("kind"), "code", "id", "factors")

    return side("user", model.userFactors).unionByName(side("business", model.itemFactors))


def predict(model: ALSModel | None, rows: DataFrame, codes: DataFrame) -> DataFrame:
    """One uncapped prediction per input row; rows with unknown codes drop, without a model all do."""
    if model is None:
        return rating_rows(rows, codes).withColumn("prediction", F.lit(None).cast("double")).limit(0)
    return model.transform(rating_rows(rows, codes)).withColumn("prediction", F.col("prediction").cast("double"))


def split_errors(scored: DataFrame, split: str) -> DataFrame:
    err = F.col("prediction") - F.col("rating")
    mae = F.avg(F.abs(err))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(mae).alias("root_mae"),
        mae.alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    ).select(F.lit(split).alias("split"), "rows", "root_mae", "mae", "rmse")
