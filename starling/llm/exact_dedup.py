"""Exact de-duplication with an extendible-hash index kept in shared files.

Every text gets a 63-bit key. Keys that occur more than once are filed in buckets,
which a directory addresses by the leading bits of the key. The directory doubles
until no bucket is overfull, and neighbouring buckets that still fit into one stay
one. Buckets are written to shared files; each task owns a range of them. Texts of
one key form a chain, in which they are told apart by comparing their bytes.

Equal texts are counted before they are moved, so a text that makes up much of the
corpus is one entry from each task that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.sources.tables import new_run_dir, write_parquet

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEY_BITS, BUCKET_KEYS = 63, 50_000


def fold_case(text: Column) -> Column:
    """Lower-case the letters A-Z and nothing else; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _directory(keys: DataFrame, bucket_keys: int) -> tuple[DataFrame, int]:
    """Slots of the directory with the bucket each belongs to, and the directory's depth."""
    depth = 1
    while True:
        slots = keys.groupBy(F.shiftright("key", KEY_BITS - depth).alias("slot")).agg(F.count("*").alias("load"))
        fullest = slots.agg(F.max("load")).first()[0] or 0
        if fullest <= bucket_keys:
            break
        depth += max(1, (fullest // bucket_keys).bit_length() - 1)  # double as often as the fullest bucket needs
    bucket = F.col("slot")
    for shift in range(1, min(depth, 4) + 1):
        block = F.shiftright("slot", shift)
        whole = F.sum("load").over(Window.partitionBy(block)) <= bucket_keys
        bucket = F.when(whole, F.shiftleft(block, shift)).otherwise(bucket)
    return slots.select("slot", bucket.alias("bucket")), depth


def mark_exact_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Say for every document which one of its equals stays: the one with the largest id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are equal
    when they are identical after lower-casing A-Z; null counts as the empty text.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``. Rows that repeat an id and its text are counted each and
    marked alike. A row without an id stays only if none of its equals has one.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "exact-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), fold_case(F.col("text")).alias("body"))
    texts = texts.withColumn("key", F.shiftrightunsigned(F.xxhash64("body"), 1))
    entries = texts.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"))
    entries = spark.read.parquet(write_parquet(entries, f"{folder}/entries"))
    repeated = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    repeated = spark.read.parquet(write_parquet(repeated, f"{folder}/keys"))
    directory, depth = _directory(repeated, bucket_keys)
    filed = repeated.withColumn("slot", F.shiftright("key", KEY_BITS - depth)).join(directory, "slot").select("key", "bucket")
    filed = spark.read.parquet(write_parquet(filed, f"{folder}/filed"))
    chains = (
        texts.join(filed, "key")
        .groupBy("bucket", "key", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    index = chains.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key")
    index = spark.read.parquet(write_parquet(index, f"{folder}/index")).drop("bucket")
    return entries.join(index, ["key", "text_sha256"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
