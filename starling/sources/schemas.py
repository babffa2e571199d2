"""Declared schemas of the raw tables.

Every job reads its inputs with one of these schemas instead of inferring
types, so a column that changes type upstream fails at read time.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BUSINESS = _struct(
    ("business_id", StringType()),
    ("name", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("stars", DoubleType()),
    ("review_count", LongType()),
    ("is_open", LongType()),
    ("categories", StringType()),
)

REVIEWER = _struct(
    ("user_id", StringType()),
    ("name", StringType()),
    ("review_count", LongType()),
    ("member_since", StringType()),
    ("useful", LongType()),
    ("funny", LongType()),
    ("cool", LongType()),
    ("fans", LongType()),
    ("average_stars", DoubleType()),
    ("elite", StringType()),
    ("friends", StringType()),
)

REVIEW = _struct(
    ("review_id", StringType()),
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("stars", LongType()),
    ("useful", LongType()),
    ("funny", LongType()),
    ("cool", LongType()),
    ("text", StringType()),
    ("date", StringType()),
    ("loaded_at", TimestampType()),
)

REVIEW_FEED = _struct(
    ("feed_offset", LongType()),
    ("feed_partition", IntegerType()),
    ("arrived_at", TimestampType()),
    ("payload", StringType()),
)

LEXICON = _struct(
    ("word", StringType()),
    ("lemma", StringType()),
)

RAW_TABLES = {
    "business": BUSINESS,
    "reviewer": REVIEWER,
    "review": REVIEW,
    "review_feed": REVIEW_FEED,
    "lexicon": LEXICON,
}

# Current version of each review after collapsing deliveries and edits.
SNAPSHOT = _struct(
    ("review_id", StringType()),
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("stars", IntegerType()),
    ("useful", LongType()),
    ("funny", LongType()),
    ("cool", LongType()),
    ("text", StringType()),
    ("review_ts", TimestampType()),
    ("review_date", DateType()),
    ("loaded_at", TimestampType()),
    ("versions", LongType()),
)

# Per-city restaurant reviews of active reviewers, split by year.
PREPARED = _struct(
    ("review_id", StringType()),
    ("city", StringType()),
    ("split", StringType()),
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("categories", StringType()),
    ("stars_review", IntegerType()),
    ("date", DateType()),
    ("text", StringType()),
    ("useful_review", LongType()),
    ("funny_review", LongType()),
    ("cool_review", LongType()),
    ("counts", LongType()),
)

PREPARED_COLUMNS = [f.name for f in PREPARED.fields]

# Joined business, review and reviewer rows of one city for retrieval.
CITY_EXTRACT = _struct(
    ("review_id", StringType()),
    ("business_id", StringType()),
    ("name_x", StringType()),
    ("user_id", StringType()),
    ("name_y", StringType()),
    ("stars_x", DoubleType()),
    ("review_count_x", LongType()),
    ("categories", StringType()),
    ("stars_y", IntegerType()),
    ("date", DateType()),
    ("text", StringType()),
    ("useful_x", LongType()),
    ("funny_x", LongType()),
    ("cool_x", LongType()),
    ("friends", StringType()),
)
