"""Current valid version of every review.

The loader delivers some rows twice and stores edits as new rows with a later
``loaded_at``. The snapshot keeps, per review_id, the row with the greatest
``loaded_at`` and parses its date. A review whose current version has a bad
rating or date goes to quarantine only; its earlier versions never resurface.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STANDARD_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
LEGACY_DATE_FORMAT = "MM/dd/yyyy"
MOST_BUSINESSES = 500_000  # whose ids are sent to every task


def parse_review_time(date_column: str) -> tuple[F.Column, F.Column]:
    """(instant, calendar day) of a review date string, both null if unparseable.

    The standard form is a UTC time of day; the legacy form means midnight UTC.
    The instant is built with an explicit offset, so it does not depend on the
    session time zone.
    """
    date = F.col(date_column)
    utc = F.concat(date, F.lit(" +0000"))
    standard = F.try_to_timestamp(utc, F.lit(f"{STANDARD_DATE_FORMAT} Z"))
    legacy = F.try_to_timestamp(utc, F.lit(f"{LEGACY_DATE_FORMAT} Z"))
    instant = F.coalesce(standard, legacy)
    standard_day = F.try_to_timestamp(F.substring(date, 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    legacy_day = F.try_to_timestamp(date, F.lit(LEGACY_DATE_FORMAT)).cast("date")
    day = F.when(standard.isNotNull(), standard_day).otherwise(legacy_day)
    return instant, F.when(instant.isNotNull(), day)


def current_versions(review: DataFrame) -> DataFrame:
    """One row per review_id: the latest delivered version and the version count.

    A single aggregation keyed by review_id, so copies and edits collapse in
    one shuffle with map-side partial aggregation. Each column is an aggregate of
    its own, so columns that a query does not use, such as the text, are neither
    read nor shuffled.
    """
    columns = ("user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date")
    return review.withColumn("has_text", F.col("text").isNotNull()).groupBy("review_id").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in (*columns, "has_text")],
        F.max("loaded_at").alias("loaded_at"),
        F.size(F.collect_set("loaded_at")).cast("long").alias("versions"),
    )


def with_texts_of(review: DataFrame, businesses: DataFrame) -> DataFrame:
    """The review versions without the texts of other businesses than those in ``businesses``.

    For readers that drop the reviews of other businesses anyway: grouping the versions
    then moves only the texts they use. With very many businesses all texts stay.
    """
    ids = businesses.select("business_id").where("business_id is not null").distinct()
    if ids.count() > MOST_BUSINESSES:
        return review
    listed = F.broadcast(ids.withColumn("_listed", F.lit(True)))
    return review.join(listed, "business_id", "left").withColumn("text", F.when(F.col("_listed"), F.col("text"))).select(*review.columns)


def _with_validity(current: DataFrame) -> DataFrame:
    review_ts, review_date = parse_review_time("date")
    return current.withColumn("review_ts", review_ts).withColumn("review_date", review_date).withColumn(
        "reason",
        F.when(F.col("stars").isNull() | ~F.col("stars").between(1, 5), F.lit("bad stars"))
        .when(F.col("review_ts").isNull(), F.lit("bad date")),
    )


SNAPSHOT_COLUMNS = (
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "review_ts", "review_date",
    "loaded_at", "versions",
)


def checked_versions(review: DataFrame) -> DataFrame:
    """Current versions in the snapshot's columns, with ``has_text`` and the ``reason`` of unusable ones."""
    return _with_validity(current_versions(review)).withColumn("stars", F.col("stars").cast("int")).select(
        *SNAPSHOT_COLUMNS, "has_text", "reason"
    )


def review_snapshot(review: DataFrame) -> DataFrame:
    """Valid current versions, with parsed ``review_ts`` and ``review_date``.

    ``has_text`` lets a reader skip reviews without text and yet not read the text.
    """
    return checked_versions(review).filter(F.col("reason").isNull()).drop("reason")


def review_quarantine(review: DataFrame) -> DataFrame:
    """Review ids whose current version is unusable, with the reason."""
    return checked_versions(review).filter(F.col("reason").isNotNull()).select("review_id", "loaded_at", "reason")


# Reference SQL (DuckDB) for the snapshot over a view named ``review``.
REVIEW_SNAPSHOT_SQL = """
WITH dedup AS (
  SELECT DISTINCT * FROM review
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn,
         count(*) OVER (PARTITION BY review_id) AS versions
  FROM dedup
), cur AS (
  SELECT *,
    coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%m/%d/%Y')) AS ts
  FROM ranked WHERE rn = 1
)
SELECT review_id, user_id, business_id, CAST(stars AS INTEGER) AS stars, useful, funny, cool, text,
       ts AS review_ts, CAST(ts AS DATE) AS review_date, loaded_at, versions
FROM cur
WHERE stars BETWEEN 1 AND 5 AND ts IS NOT NULL
  AND (regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') OR regexp_full_match(date, '\\d{2}/\\d{2}/\\d{4}'))
"""
