"""Shared steps of the jobs: raw inputs, the snapshot and the prepared table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.prepare import DEFAULT_CITIES, prepare_reviews, restaurant_businesses
from starling.operators.snapshot import review_snapshot, with_texts_of
from starling.sources.schemas import PREPARED, PREPARED_COLUMNS
from starling.sources.tables import new_run_dir, read_table, write_parquet


def snapshot_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_snapshot(read_table(spark, tables_dir, "review"))


def prepared_from_tables(
    spark: SparkSession,
    tables_dir: str,
    cities: Sequence[str] = DEFAULT_CITIES,
    min_reviews: int = 20,
    validation_year: int = 2015,
    test_year: int = 2016,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """The prepared table as a lazy plan over the raw tables."""
    business = read_table(spark, tables_dir, "business")
    if snapshot is None:
        snapshot = review_snapshot(with_texts_of(read_table(spark, tables_dir, "review"), restaurant_businesses(business, cities)))
    return prepare_reviews(
        snapshot,
        business,
        read_table(spark, tables_dir, "reviewer"),
        cities,
        min_reviews,
        validation_year,
        test_year,
    )


def write_prepared(prepared: DataFrame, path: str) -> str:
    """Write the prepared table partitioned by city and split."""
    return write_parquet(prepared.select(*PREPARED_COLUMNS), path, ["city", "split"])


def read_prepared(spark: SparkSession, path: str, city: str | None = None, splits: Sequence[str] | None = None) -> DataFrame:
    """Read prepared partitions with the declared schema; filters prune partitions."""
    df = spark.read.schema(PREPARED).parquet(path)
    if city is not None:
        df = df.filter(F.col("city") == city)
    if splits is not None:
        df = df.filter(F.col("split").isin(list(splits)))
    return df.select(*PREPARED_COLUMNS)


def materialise_prepared(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    cities: Sequence[str] = DEFAULT_CITIES,
    min_reviews: int = 20,
    validation_year: int = 2015,
    test_year: int = 2016,
) -> tuple[str, str]:
    """Write the prepared table into a new run folder of ``job``; return (run_dir, table path)."""
    run_dir = new_run_dir(spark, job)
    path = write_prepared(
        prepared_from_tables(spark, tables_dir, cities, min_reviews, validation_year, test_year),
        f"{run_dir}/prepared",
    )
    return run_dir, path
