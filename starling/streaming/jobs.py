"""Entry points of the streaming jobs over a raw-table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.sources.tables import ensure_checkpoint_dir, new_run_dir
from starling.streaming.activity import user_activity_stream
from starling.streaming.feed import ingest_review_feed, run_feed_ingest
from starling.streaming.monitor import feed_rating_monitor
from starling.streaming.refresh import refresh_prepared


def refresh_prepared_reviews(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest the feed (start or resume), then refresh the prepared splits it changes."""
    ensure_checkpoint_dir(spark)
    state = state_dir or new_run_dir(spark, "refresh_prepared_reviews")
    run_feed_ingest(spark, tables_dir, f"{state}/feed")
    return refresh_prepared(spark, tables_dir, f"{state}/feed", f"{state}/prepared")


__all__ = ["feed_rating_monitor", "ingest_review_feed", "refresh_prepared_reviews", "user_activity_stream"]
