"""Keep the prepared city splits current as feed changes are merged.

Only reviewers touched by new feed changes can change the prepared table: a
new or corrected review may lift a reviewer over the activity threshold or
change rows. Their prepared rows are recomputed from all of their reviews;
everyone else's rows are kept. A (city, split) partition is rewritten only
when the fingerprint (row count and sum of row hashes) of its touched rows
differs before and after. A manifest per version maps each partition to the
folder that holds its current rows and records the last feed batch applied,
so a rerun without new feed batches writes nothing.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.prepare import DEFAULT_CITIES, prepare_reviews, restaurant_businesses
from starling.operators.snapshot import review_snapshot, with_texts_of
from starling.sources.schemas import PREPARED, PREPARED_COLUMNS
from starling.sources.tables import complete_folders, read_table, write_json_record, write_parquet
from starling.streaming.commit_log import committed_batches, read_committed
from starling.streaming.feed import CHANGE_SCHEMA, merge_changes

PARTITION_KEYS = ("city", "split")


def _fingerprint(rows: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in PREPARED_COLUMNS])
    return rows.groupBy(*PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("h")
    )


def _latest_manifest(spark: SparkSession, table_dir: str) -> dict | None:
    complete = complete_folders(spark, table_dir, "manifest-v")
    return json.loads(spark.read.text(f"{table_dir}/{complete[-1]}").first()[0]) if complete else None


def _write_manifest(spark: SparkSession, table_dir: str, manifest: dict) -> None:
    write_json_record(spark, f"{table_dir}/manifest-v{manifest['version']:06d}-{uuid.uuid4().hex[:8]}", manifest)


def _write_partitions(rows: DataFrame, table_dir: str, version: int) -> list[list[str]]:
    """Write rows partitioned by (city, split); return [city, split, folder] of each partition."""
    spark = rows.sparkSession
    folder = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
    write_parquet(rows.select(*PREPARED_COLUMNS), f"{table_dir}/{folder}", list(PARTITION_KEYS))
    written = spark.read.schema(PREPARED).parquet(f"{table_dir}/{folder}").select(*PARTITION_KEYS).distinct()
    return sorted([r["city"], r["split"], folder] for r in written.collect())


def read_manifest_table(spark: SparkSession, table_dir: str, manifest: dict) -> DataFrame:
    """The current rows: from each folder, only the partitions that the manifest takes from it."""
    out = spark.createDataFrame([], PREPARED)
    for folder in sorted({f for _, _, f in manifest["partitions"]}):
        current = [(F.col("city") == c) & (F.col("split") == s) for c, s, f in manifest["partitions"] if f == folder]
        rows = spark.read.schema(PREPARED).parquet(f"{table_dir}/{folder}").where(reduce(or_, current))
        out = out.unionByName(rows)
    return out.select(*PREPARED_COLUMNS)


def refresh_prepared(spark: SparkSession, tables_dir: str, feed_state_dir: str, table_dir: str,
                     cities=DEFAULT_CITIES, min_reviews: int = 20) -> DataFrame:
    """Bring the prepared table in ``table_dir`` up to date with the committed feed changes."""
    business = read_table(spark, tables_dir, "business")
    reviewer = read_table(spark, tables_dir, "reviewer")
    review = with_texts_of(read_table(spark, tables_dir, "review"), restaurant_businesses(business, cities))
    change_schema = spark.createDataFrame([], CHANGE_SCHEMA).schema
    manifest = _latest_manifest(spark, table_dir)
    if manifest is None:
        base = prepare_reviews(review_snapshot(review), business, reviewer, cities, min_reviews)
        manifest = {"version": 0, "applied_batch": -1, "partitions": _write_partitions(base, table_dir, 0)}
        _write_manifest(spark, table_dir, manifest)
    batches = committed_batches(spark, f"{feed_state_dir}/changes")
    last_batch = max((b for b, _ in batches), default=-1)
    if last_batch <= manifest["applied_batch"]:
        return read_manifest_table(spark, table_dir, manifest)

    all_changes = read_committed(spark, f"{feed_state_dir}/changes", change_schema)
    new_changes = read_committed(spark, f"{feed_state_dir}/changes", change_schema, manifest["applied_batch"])
    merged = merge_changes(review, all_changes)
    touched_ids = new_changes.select("review_id").distinct()
    touched_users = (
        review.join(touched_ids, "review_id", "left_semi").select("user_id")
        # Also the authors that earlier messages gave to these reviews: they may lose them now.
        .unionByName(all_changes.join(touched_ids, "review_id", "left_semi").select("user_id"))
        .distinct()
    )
    current = read_manifest_table(spark, table_dir, manifest)
    old_rows = current.join(touched_users, "user_id", "left_semi")
    new_rows = prepare_reviews(
        merged.join(touched_users, "user_id", "left_semi"), business, reviewer, cities, min_reviews
    ).select(*PREPARED_COLUMNS)
    new_rows = new_rows.checkpoint()
    before = _fingerprint(old_rows).withColumnRenamed("n", "n0").withColumnRenamed("h", "h0")
    after = _fingerprint(new_rows).withColumnRenamed("n", "n1").withColumnRenamed("h", "h1")
    diff = before.join(after, list(PARTITION_KEYS), "full").filter(
        ~(F.col("n0").eqNullSafe(F.col("n1")) & F.col("h0").eqNullSafe(F.col("h1")))
    )
    changed = [(r["city"], r["split"]) for r in diff.select(*PARTITION_KEYS).collect()]
    version = manifest["version"] + 1
    partitions = manifest["partitions"]
    if changed:
        changed_df = spark.createDataFrame(changed, "city string, split string")
        rewritten = current.join(touched_users, "user_id", "left_anti").unionByName(new_rows).join(
            changed_df, list(PARTITION_KEYS), "left_semi"
        )
        partitions = [p for p in partitions if (p[0], p[1]) not in changed]
        partitions += _write_partitions(rewritten, table_dir, version)
    manifest = {"version": version, "applied_batch": last_batch, "partitions": partitions,
                "rewritten": sorted(changed)}
    _write_manifest(spark, table_dir, manifest)
    return read_manifest_table(spark, table_dir, manifest)
