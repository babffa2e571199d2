"""Streaming ingest of the raw review feed into the review table.

Messages are parsed as JSON variants, so a JSON integer rating can be told
apart from a quoted one. Invalid messages go to a quarantine table with the
reason. Valid messages are appended, per micro-batch and exactly once, to a
change log, and upserted into the review table. That has two parts in buckets of
review_id: the loaded reviews, which are written once, and the messages, so an
update doesn't write loaded texts again. A review keeps the distinct messages that named it; the one of the
largest feed offset is its current version. Producer retries carry
byte-identical payloads and count with the smallest offset of each payload, so
the result depends neither on arrival order nor on batch boundaries.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.snapshot import STANDARD_DATE_FORMAT, checked_versions, current_versions, review_snapshot
from starling.sources.schemas import REVIEW_FEED
from starling.sources.tables import ensure_checkpoint_dir, new_run_dir, read_table, stream_source
from starling.sources.versioned import KeyedTable
from starling.streaming.commit_log import commit_batch, read_committed

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

CHANGE_SCHEMA = (
    "payload_hash string, feed_offset bigint, feed_partition int, review_id string, user_id string, "
    "business_id string, stars int, useful bigint, funny bigint, cool bigint, text string, "
    "review_ts timestamp, review_date date"
)
CHANGE_COLUMNS = [part.split(" ")[0] for part in CHANGE_SCHEMA.split(", ")]
REVIEW_COLUMNS = ["user_id", "business_id", "stars", "useful", "funny", "cool", "text", "review_ts", "review_date"]
REVIEW_TYPES = (
    "user_id string, business_id string, stars int, useful bigint, funny bigint, cool bigint, text string, "
    "review_ts timestamp, review_date date"
)
MESSAGES = f"array<struct<feed_offset bigint, payload_hash string, {REVIEW_TYPES}>>"
REVIEWS_PER_BUCKET, MOST_BUCKETS = 500_000, 20_000
QUARANTINE_SCHEMA = "feed_offset bigint, feed_partition int, payload string, reason string"


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _field(v: F.Column, name: str) -> F.Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _kind(v: F.Column, name: str) -> F.Column:
    return F.schema_of_variant(_field(v, name))


def parse_feed(messages: DataFrame) -> DataFrame:
    """Parse and validate feed messages; ``reason`` is null for valid ones."""
    v = F.try_parse_json(F.col("payload"))
    date_text = F.try_variant_get(v, "$.date", "string")
    utc = F.concat(date_text, F.lit(" +0000"))
    review_ts = F.when(_kind(v, "date") == "STRING", F.try_to_timestamp(utc, F.lit(f"{STANDARD_DATE_FORMAT} Z")))
    stars = F.try_variant_get(v, "$.stars", "int")

    def id_ok(name: str) -> F.Column:
        value = F.try_variant_get(v, f"$.{name}", "string")
        return F.coalesce((_kind(v, name) == "STRING") & (value != ""), F.lit(False))

    reason = (
        F.when(v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not a JSON object"))
        .when(~id_ok("review_id"), F.lit("bad review_id"))
        .when(~id_ok("user_id"), F.lit("bad user_id"))
        .when(~id_ok("business_id"), F.lit("bad business_id"))
        .when(~F.coalesce(_kind(v, "stars").isin(*_INTEGER_TYPES) & stars.between(1, 5), F.lit(False)), F.lit("bad stars"))
        .when(review_ts.isNull(), F.lit("bad date"))
    )
    vote = lambda name: F.coalesce(F.try_variant_get(v, f"$.{name}", "bigint"), F.lit(0)).alias(name)
    return messages.select(
        "feed_offset",
        "feed_partition",
        "payload",
        reason.alias("reason"),
        F.sha2(F.col("payload"), 256).alias("payload_hash"),
        F.try_variant_get(v, "$.review_id", "string").alias("review_id"),
        F.try_variant_get(v, "$.user_id", "string").alias("user_id"),
        F.try_variant_get(v, "$.business_id", "string").alias("business_id"),
        stars.alias("stars"),
        vote("useful"),
        vote("funny"),
        vote("cool"),
        F.try_variant_get(v, "$.text", "string").alias("text"),
        review_ts.alias("review_ts"),
        F.try_to_timestamp(F.substring(date_text, 1, 10), F.lit("yyyy-MM-dd")).cast("date").alias("review_date"),
    )


def distinct_payloads(changes: DataFrame) -> DataFrame:
    """Drop producer retries: one row per payload, the one with the smallest offset."""
    return changes.groupBy("payload_hash").agg(
        F.min_by(F.struct(*[c for c in changes.columns if c != "payload_hash"]), F.col("feed_offset")).alias("m")
    ).select("payload_hash", "m.*")


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per review_id, the distinct valid payload with the largest offset and the payload count."""
    deduped = distinct_payloads(changes)
    cols = [c for c in deduped.columns if c not in ("review_id", "payload_hash")]
    return deduped.groupBy("review_id").agg(
        F.max_by(F.struct(*cols), F.col("feed_offset")).alias("w"),
        F.count(F.lit(1)).alias("payloads"),
    ).select("review_id", "w.*", "payloads")


def merge_changes(review: DataFrame, changes: DataFrame) -> DataFrame:
    """The review table after the feed: snapshot rows, replaced or added by feed winners."""
    snap = review_snapshot(review)
    winners = winning_changes(changes)
    raw_versions = current_versions(review).select("review_id", F.col("versions").alias("_raw_versions"))
    kept = snap.join(winners.select("review_id"), "review_id", "left_anti").select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "review_ts", "review_date",
        F.lit("snapshot").alias("source"), F.lit(None).cast("bigint").alias("feed_offset"), "versions",
    )
    applied = winners.join(raw_versions, "review_id", "left").select(
        "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "review_ts", "review_date",
        F.lit("feed").alias("source"), "feed_offset",
        (F.coalesce("_raw_versions", F.lit(0)) + F.col("payloads")).cast("bigint").alias("versions"),
    )
    return kept.unionByName(applied)


class ReviewTable(NamedTuple):
    """Loaded reviews, and the feed messages by the review they name."""

    loaded: KeyedTable
    messages: KeyedTable


def review_table(spark: SparkSession, state_dir: str) -> ReviewTable:
    """The review table under ``state_dir``.

    ``hidden`` reviews have no usable loaded version and show only once a message names them.
    """
    loaded = _schema(spark, f"review_id string, {REVIEW_TYPES}, versions bigint, hidden boolean")
    messages = _schema(spark, f"review_id string, messages {MESSAGES}")
    return ReviewTable(
        KeyedTable(spark, f"{state_dir}/reviews", loaded, "review_id"), KeyedTable(spark, f"{state_dir}/messages", messages, "review_id")
    )


def start_review_table(table: ReviewTable, review: DataFrame) -> None:
    """Fill a new review table with the loaded reviews."""
    rows = checked_versions(review).select("review_id", *REVIEW_COLUMNS, "versions", F.col("reason").isNotNull().alias("hidden"))
    buckets = min(max(8, review.count() // REVIEWS_PER_BUCKET), MOST_BUCKETS)
    table.loaded.replace(rows, buckets)
    # Written last: a table without it is filled again.
    table.messages.replace(review.sparkSession.createDataFrame([], table.messages.schema), buckets, {"batch": -1})


def add_messages(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows with new messages; repeated payloads keep their smallest offset."""
    message = F.struct("feed_offset", "payload_hash", *REVIEW_COLUMNS)
    new = changes.groupBy("review_id").agg(F.collect_list(message).cast(MESSAGES).alias("_new"))
    none = F.array().cast(MESSAGES)
    joined = rows.join(new, "review_id", "full").withColumn(
        "_all", F.array_distinct(F.concat(F.coalesce("messages", none), F.coalesce("_new", none)))
    )
    earlier = lambda m: F.exists("_all", lambda o: (o["payload_hash"] == m["payload_hash"]) & (o["feed_offset"] < m["feed_offset"]))
    return joined.select("review_id", F.filter("_all", lambda m: ~earlier(m)).alias("messages"))


def shown_reviews(table: ReviewTable) -> DataFrame:
    """The current version of every review in the table."""
    last = table.messages.read().select("review_id", F.array_max("messages").alias("_last"), F.size("messages").alias("_messages"))
    rows = table.loaded.read().join(last, "review_id", "full")
    fed = F.col("_last").isNotNull()
    return rows.where(fed | ~F.col("hidden")).select(
        "review_id", *[F.when(fed, F.col(f"_last.{name}")).otherwise(F.col(name)).alias(name) for name in REVIEW_COLUMNS],
        F.when(fed, "feed").otherwise("snapshot").alias("source"), F.col("_last.feed_offset").alias("feed_offset"),
        (F.coalesce("versions", F.lit(0)) + F.coalesce("_messages", F.lit(0))).cast("bigint").alias("versions"),
    )


def feed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    folder, pattern = stream_source(spark, tables_dir, "review_feed")
    return (
        spark.readStream.schema(REVIEW_FEED)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def run_feed_ingest(spark: SparkSession, tables_dir: str, state_dir: str, table: ReviewTable | None = None,
                    max_files_per_trigger: int = 100) -> None:
    """Start or resume the feed stream over ``state_dir`` and process all available messages.

    They are also upserted into ``table``, if given.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch.orderBy("feed_offset")).persist()
        commit_batch(
            parsed.filter(F.col("reason").isNotNull()).select("feed_offset", "feed_partition", "payload", "reason"),
            f"{state_dir}/quarantine",
            batch_id,
        )
        valid = parsed.filter(F.col("reason").isNull()).drop("reason", "payload")
        commit_batch(distinct_payloads(valid).select(*CHANGE_COLUMNS), f"{state_dir}/changes", batch_id)
        if table and table.messages.note()["batch"] < batch_id:  # a replayed batch is not applied again
            table.messages.upsert(distinct_payloads(valid), add_messages, {"batch": batch_id})
        parsed.unpersist()

    query = (
        feed_stream(spark, tables_dir, max_files_per_trigger)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{state_dir}/stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_reviews(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """The review table with every committed feed change applied."""
    changes = read_committed(spark, f"{state_dir}/changes", _schema(spark, CHANGE_SCHEMA))
    return merge_changes(read_table(spark, tables_dir, "review"), changes)


def quarantined_messages(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_committed(spark, f"{state_dir}/quarantine", _schema(spark, QUARANTINE_SCHEMA))


def ingest_review_feed(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                       max_files_per_trigger: int = 100) -> DataFrame:
    """Entry point: start (new ``state_dir``) or resume the feed ingest, then return the review table."""
    ensure_checkpoint_dir(spark)
    state = state_dir or new_run_dir(spark, "ingest_review_feed")
    table = review_table(spark, state)
    if not table.messages.exists():
        start_review_table(table, read_table(spark, tables_dir, "review"))
    run_feed_ingest(spark, tables_dir, state, table, max_files_per_trigger)
    return shown_reviews(table)
