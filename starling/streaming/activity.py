"""Per-reviewer activity kept current as review rows land.

The review table is read as a stream. For every reviewer, the RocksDB state store
keeps the earliest and the latest load time of each of their reviews, so repeated
deliveries and edits count once, and a late row can only widen that span. The state
is keyed by reviewer and review: a prolific reviewer's reviews lie in many partitions,
and no task holds all of them.

Each batch emits the reviews it touched; the sink appends them exactly once per
batch. The current table sums them up per reviewer, who becomes active at the 20th
of their reviews, whatever the order in which rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.sources.schemas import REVIEW
from starling.sources.tables import ensure_checkpoint_dir, new_run_dir, stream_source
from starling.streaming.commit_log import commit_batch, read_committed

ACTIVE_AT = 20
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SPAN_SCHEMA = "user_id string, review_id string, first_loaded timestamp, last_loaded timestamp"


def review_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 1,
                  file_pattern: str = "review.parquet") -> DataFrame:
    """Review rows as a stream of the files in ``tables_dir`` matching ``file_pattern``."""
    folder = tables_dir
    if file_pattern == "review.parquet":
        folder, file_pattern = stream_source(spark, tables_dir, "review")
    return (
        spark.readStream.schema(REVIEW)
        .option("pathGlobFilter", file_pattern)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def load_spans(rows: DataFrame) -> DataFrame:
    """Earliest and latest load time of each reviewer's reviews."""
    return rows.groupBy("user_id", "review_id").agg(
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")
    )


def run_activity_stream(spark: SparkSession, tables_dir: str, state_dir: str, file_pattern: str = "review.parquet",
                        max_files_per_trigger: int = 1) -> None:
    """Start or resume the activity stream over ``state_dir`` and process all available rows."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    updates = load_spans(review_stream(spark, tables_dir, max_files_per_trigger, file_pattern))

    def sink(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, f"{state_dir}/activity", batch_id)

    query = (
        updates.writeStream.foreachBatch(sink)
        .outputMode("update")
        .option("checkpointLocation", f"{state_dir}/stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def activity_of_spans(spans: DataFrame, active_at: int = ACTIVE_AT) -> DataFrame:
    """One row per reviewer from one row per review.

    The earliest ``active_at`` reviews are selected with a row-number filter, which
    Spark applies map-side before shuffling.
    """
    users = spans.groupBy("user_id").agg(
        F.count("review_id").alias("reviews"), F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
    order = Window.partitionBy("user_id").orderBy("first_loaded", "review_id")
    earliest = spans.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= active_at)
    nth = earliest.groupBy("user_id").agg(
        F.when(F.count(F.lit(1)) >= active_at, F.max("first_loaded")).alias("active_since")
    )
    return users.join(nth, "user_id", "left")


def current_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    """The activity of every reviewer seen so far."""
    log = read_committed(spark, f"{state_dir}/activity", spark.createDataFrame([], SPAN_SCHEMA).schema)
    # Later batches repeat the reviews they touched, with spans that hold the earlier ones.
    return activity_of_spans(log.groupBy("user_id", "review_id").agg(
        F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded")
    ))


def user_activity_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int = 100) -> DataFrame:
    """Entry point: start or resume the activity stream, then return the current table."""
    ensure_checkpoint_dir(spark)
    state = state_dir or new_run_dir(spark, "user_activity_stream")
    run_activity_stream(spark, tables_dir, state, max_files_per_trigger=max_files_per_trigger)
    return current_activity(spark, state)


def activity_from_rows(review: DataFrame, active_at: int = ACTIVE_AT) -> DataFrame:
    """The same table computed in batch from all rows, for checking the stream."""
    return activity_of_spans(load_spans(review), active_at)
