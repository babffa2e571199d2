"""Preparation jobs and data checks over the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import normalise, word_tokens
from starling.operators import checks, prepare, snapshot
from starling.plans.common import prepared_from_tables, snapshot_from_tables
from starling.sources.json_io import json_to_table
from starling.sources.schemas import CITY_EXTRACT, PREPARED, PREPARED_COLUMNS, RAW_TABLES
from starling.sources.tables import new_run_dir, read_table, write_parquet
from starling.sources.versioned import VersionedTable, shared_table

EXPORTED_TABLES = ("business", "reviewer", "review")


def written_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot, from a table that holds usable and quarantined reviews in two parts.

    A rerun over the same folder replaces what the table's readers see.
    """
    checked = snapshot.checked_versions(read_table(spark, tables_dir, "review")).drop("has_text")
    checked = checked.withColumn("usable", F.col("reason").isNull())
    table = VersionedTable(spark, shared_table(spark, "review_snapshot", tables_dir), checked.schema, ["usable"])
    table.write(checked)
    return table.read(lambda part: part[0]).select(*snapshot.SNAPSHOT_COLUMNS)


def review_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid review versions, written keyed by review_id and read back."""
    return written_snapshot(spark, tables_dir)


def ingest_json_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Turn the JSON exports in ``exports_dir`` into typed tables; return each review version once.

    Reads ``business.json``, ``reviewer.json`` and ``review.json``, one object per line,
    and writes the three tables and the lines that could not be read into a new run
    folder. The result has the review columns, the city and categories of the business
    and the author's average rating, null where there is no such business or author.
    """
    run_dir = new_run_dir(spark, "json_ingest")
    business, reviewer, review = (
        json_to_table(spark, f"{exports_dir}/{name}.json", RAW_TABLES[name], f"{run_dir}/{name}.parquet",
                      f"{run_dir}/rejected-{name}")
        for name in EXPORTED_TABLES
    )
    places = business.select("business_id", "city", "categories").dropDuplicates(["business_id"])
    authors = reviewer.select("user_id", "average_stars").dropDuplicates(["user_id"])
    versions = review.dropDuplicates(["review_id", "loaded_at"])
    joined = versions.join(places, "business_id", "left").join(authors, "user_id", "left").select(
        "review_id", "loaded_at", *[c for c in review.columns if c not in ("review_id", "loaded_at")],
        "city", "categories", "average_stars",
    )
    return spark.read.parquet(write_parquet(joined, f"{run_dir}/review_versions"))


def prepare_reviews_job(
    spark: SparkSession,
    tables_dir: str,
    cities: Sequence[str] = prepare.DEFAULT_CITIES,
    min_reviews: int = 20,
    validation_year: int = 2015,
    test_year: int = 2016,
) -> DataFrame:
    """Prepared city splits, in a table with a part for each city and split.

    A rerun replaces the parts of its cities and leaves other cities as they are.
    """
    prepared = prepared_from_tables(spark, tables_dir, cities, min_reviews, validation_year, test_year)
    table = VersionedTable(spark, shared_table(spark, "prepared_reviews", tables_dir), PREPARED, ["city", "split"])
    table.write(prepared, lambda part: part[0] in cities)
    return table.read(lambda part: part[0] in cities).select(*PREPARED_COLUMNS)


def city_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.city_counts(read_table(spark, tables_dir, "business"))


def non_null_counts_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    return checks.non_null_counts(read_table(spark, tables_dir, "business"), city)


def duplicate_business_ids_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    return checks.duplicate_business_ids(read_table(spark, tables_dir, "business"), city)


def active_users_report(spark: SparkSession, tables_dir: str, cities: Sequence[str] = prepare.DEFAULT_CITIES,
                        min_reviews: int = 20) -> DataFrame:
    return prepare.active_users(
        snapshot_from_tables(spark, tables_dir),
        read_table(spark, tables_dir, "business"),
        read_table(spark, tables_dir, "reviewer"),
        cities,
        min_reviews,
    )


def city_extract_job(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    """One city's joined rows, written as a table and read back with its schema."""
    run_dir = new_run_dir(spark, "city_extract")
    extract = prepare.city_extract(
        snapshot_from_tables(spark, tables_dir),
        read_table(spark, tables_dir, "business"),
        read_table(spark, tables_dir, "reviewer"),
        city,
    )
    path = write_parquet(extract, f"{run_dir}/extract")
    return spark.read.schema(CITY_EXTRACT).parquet(path)


def approx_distinct_reviewers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.approx_distinct_reviewers(
        read_table(spark, tables_dir, "business"), read_table(spark, tables_dir, "review")
    )


def normalise_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_from_tables(spark, tables_dir).select("review_id", normalise(F.col("text")).alias("clean"))


def word_tokens_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = word_tokens(F.col("text"))
    return snapshot_from_tables(spark, tables_dir).select(
        "review_id", tokens.alias("tokens"), F.size(tokens).cast("long").alias("n_tokens")
    )


def csv_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review snapshot exported as CSV with a header and read back unchanged."""
    from starling.sources.csv_io import csv_round_trip

    snap = written_snapshot(spark, tables_dir)
    run_dir = new_run_dir(spark, "csv_round_trip")
    return csv_round_trip(snap, f"{run_dir}/csv")
