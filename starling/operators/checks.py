"""Data checks and sizing aggregates over the business and review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSINESS_VALUE_COLUMNS = (
    "name",
    "address",
    "city",
    "state",
    "postal_code",
    "latitude",
    "longitude",
    "stars",
    "review_count",
    "is_open",
    "categories",
)


def city_counts(business: DataFrame) -> DataFrame:
    """Distinct businesses per non-null city, largest first, then city by code point."""
    return (
        business.filter(F.col("city").isNotNull())
        .select("city", "business_id")
        .distinct()
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("businesses"))
        .orderBy(F.col("businesses").desc(), F.col("city").asc())
    )


def non_null_counts(business: DataFrame, city: str = "Toronto") -> DataFrame:
    """Rows and non-null values per column for each business of ``city``."""
    return (
        business.filter(F.col("city") == city)
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(F.col(c)).alias(c) for c in BUSINESS_VALUE_COLUMNS],
        )
    )


def duplicate_business_ids(business: DataFrame, city: str = "Toronto") -> DataFrame:
    """Business ids of ``city`` on two or more rows, and whether the rows are identical."""
    whole_row = F.struct(*[F.col(c) for c in business.columns])
    return (
        business.filter(F.col("city") == city)
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.size(F.collect_set(whole_row)) == 1).alias("identical"),
        )
        .filter(F.col("copies") >= 2)
    )


def approx_distinct_reviewers(business: DataFrame, review: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct reviewers and businesses per city, and exact review rows.

    A city whose businesses have no reviews has zeros.

    HyperLogLog++ sketches merge map-side, so a city holding most of the rows
    costs one small sketch per task, not a distinct set.
    """
    cities = business.filter(F.col("city").isNotNull()).select("business_id", "city").distinct()
    return (
        cities.join(review.select("business_id", "user_id"), "business_id", "left")
        .groupBy("city")
        .agg(
            F.approx_count_distinct("user_id", relative_error).alias("reviewers"),
            F.approx_count_distinct(F.when(F.col("user_id").isNotNull(), F.col("business_id")), relative_error).alias("businesses"),
            F.count("user_id").alias("review_rows"),
        )
    )


CITY_COUNTS_SQL = """
SELECT city, count(DISTINCT business_id) AS businesses FROM business
WHERE city IS NOT NULL GROUP BY city ORDER BY businesses DESC, city
"""

NON_NULL_COUNTS_SQL = """
SELECT business_id, count(*) AS rows, count(name) AS name, count(address) AS address, count(city) AS city,
       count(state) AS state, count(postal_code) AS postal_code, count(latitude) AS latitude,
       count(longitude) AS longitude, count(stars) AS stars, count(review_count) AS review_count,
       count(is_open) AS is_open, count(categories) AS categories
FROM business WHERE city = 'Toronto' GROUP BY business_id
"""

DUPLICATE_BUSINESS_IDS_SQL = """
SELECT business_id, count(*) AS copies,
       count(DISTINCT (name, address, city, state, postal_code, latitude, longitude, stars, review_count,
                       is_open, categories)) = 1 AS identical
FROM business WHERE city = 'Toronto' GROUP BY business_id HAVING count(*) >= 2
"""
