"""Per-city restaurant review table of active reviewers, split by year.

All cities are prepared in one pass. The activity count (reviews of a user in
a city over all years) is a grouped count joined back on (city, user_id)
rather than a window, so a prolific reviewer is handled by partial
aggregation and adaptive skew-join splitting instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.text import contains_any
from starling.sources.schemas import PREPARED_COLUMNS

DEFAULT_CITIES = ("Phoenix", "Toronto")
RESTAURANT_MARKER = "Restaurants"


def restaurant_businesses(business: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Distinct (business_id, city, categories) of restaurants in the listed cities.

    Cities match exactly, case and blanks included; null categories never match.
    """
    return (
        business.filter(F.col("city").isin(list(cities)) & contains_any(F.col("categories"), [RESTAURANT_MARKER]))
        .select("business_id", "city", "categories")
        .distinct()
    )


def split_of(date: F.Column, validation_year: int = 2015, test_year: int = 2016) -> F.Column:
    year = F.year(date)
    return (
        F.when(year < validation_year, F.lit("train"))
        .when(year < test_year, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def city_restaurant_reviews(
    snapshot: DataFrame,
    business: DataFrame,
    reviewer: DataFrame,
    cities: Sequence[str] = DEFAULT_CITIES,
) -> DataFrame:
    """Snapshot reviews with text, of restaurants in ``cities``, by known reviewers."""
    reviews = snapshot.filter("has_text" if "has_text" in snapshot.columns else F.col("text").isNotNull()).select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "review_date"
    )
    known_users = reviewer.select("user_id")
    return reviews.join(restaurant_businesses(business, cities), "business_id").join(
        known_users, "user_id", "left_semi"
    )


def prepare_reviews(
    snapshot: DataFrame,
    business: DataFrame,
    reviewer: DataFrame,
    cities: Sequence[str] = DEFAULT_CITIES,
    min_reviews: int = 20,
    validation_year: int = 2015,
    test_year: int = 2016,
) -> DataFrame:
    """Restaurant reviews of reviewers with ``min_reviews`` or more in a city."""
    rows = city_restaurant_reviews(snapshot, business, reviewer, cities)
    counts = rows.groupBy("city", "user_id").agg(F.count(F.lit(1)).alias("counts"))
    active = counts.filter(F.col("counts") >= min_reviews)
    return rows.join(active, ["city", "user_id"]).select(
        "review_id",
        "city",
        split_of(F.col("review_date"), validation_year, test_year).alias("split"),
        "user_id",
        "business_id",
        "categories",
        F.col("stars").alias("stars_review"),
        F.col("review_date").alias("date"),
        "text",
        F.col("useful").alias("useful_review"),
        F.col("funny").alias("funny_review"),
        F.col("cool").alias("cool_review"),
        "counts",
    ).select(*PREPARED_COLUMNS)


def active_users(
    snapshot: DataFrame,
    business: DataFrame,
    reviewer: DataFrame,
    cities: Sequence[str] = DEFAULT_CITIES,
    min_reviews: int = 20,
    validation_year: int = 2015,
    test_year: int = 2016,
) -> DataFrame:
    """(city, user_id) with at least ``min_reviews`` restaurant reviews, split by year."""
    rows = city_restaurant_reviews(snapshot, business, reviewer, cities)
    split = split_of(F.col("review_date"), validation_year, test_year)
    return (
        rows.groupBy("city", "user_id")
        .agg(
            F.count(F.lit(1)).alias("counts"),
            F.count_if(split == "train").alias("train_rows"),
            F.count_if(split == "validation").alias("validation_rows"),
            F.count_if(split == "test").alias("test_rows"),
        )
        .filter(F.col("counts") >= min_reviews)
    )


def city_extract(snapshot: DataFrame, business: DataFrame, reviewer: DataFrame, city: str = "Toronto") -> DataFrame:
    """One city's joined business, review and reviewer rows, fourteen columns plus review_id."""
    biz = (
        business.filter(F.col("city") == city)
        .select(
            "business_id",
            F.col("name").alias("name_x"),
            F.col("stars").alias("stars_x"),
            F.col("review_count").alias("review_count_x"),
            "categories",
        )
        .distinct()
    )
    users = reviewer.select("user_id", F.col("name").alias("name_y"), "friends")
    return (
        snapshot.join(biz, "business_id")
        .join(users, "user_id")
        .select(
            "review_id",
            "business_id",
            "name_x",
            "user_id",
            "name_y",
            "stars_x",
            "review_count_x",
            "categories",
            F.col("stars").alias("stars_y"),
            F.col("review_date").alias("date"),
            "text",
            F.col("useful").alias("useful_x"),
            F.col("funny").alias("funny_x"),
            F.col("cool").alias("cool_x"),
            "friends",
        )
    )


# Reference SQL (DuckDB): prepared rows over views business, reviewer and a
# CTE named snapshot.
PREPARED_SQL_BODY = """
rest AS (
  SELECT DISTINCT business_id, city, categories FROM business
  WHERE city IN ('Phoenix', 'Toronto') AND categories LIKE '%Restaurants%'
), rows AS (
  SELECT s.*, r.city, r.categories FROM snapshot s JOIN rest r USING (business_id)
  WHERE s.text IS NOT NULL AND s.user_id IN (SELECT user_id FROM reviewer)
), cnt AS (
  SELECT city, user_id, count(*) AS counts FROM rows GROUP BY ALL HAVING count(*) >= 20
), prepared AS (
  SELECT review_id, city,
         CASE WHEN year(review_date) < 2015 THEN 'train' WHEN year(review_date) < 2016 THEN 'validation' ELSE 'test' END AS split,
         user_id, business_id, categories, stars AS stars_review, review_date AS date, text,
         useful AS useful_review, funny AS funny_review, cool AS cool_review, counts
  FROM rows JOIN cnt USING (city, user_id)
)
"""
