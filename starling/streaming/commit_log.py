"""Exactly-once table appends from streaming micro-batches.

Every attempt at a micro-batch writes a folder of its own. The attempt counts once
Spark has marked the folder as complete, so nothing that a stop leaves half-written
is ever read or stands in the way of the next attempt. A batch with a complete
attempt is skipped: a restarted stream replays a batch with the same id and rows,
as Spark's offset log guarantees, and never appends twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starling.sources.tables import complete_folders


def _batch_prefix(batch_id: int) -> str:
    return f"batch-{batch_id:012d}-"


def is_committed(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    return bool(complete_folders(spark, f"{table_dir}/data", _batch_prefix(batch_id)))


def commit_batch(df: DataFrame, table_dir: str, batch_id: int) -> bool:
    """Append ``df`` as batch ``batch_id`` unless already committed; True if written."""
    if is_committed(df.sparkSession, table_dir, batch_id):
        return False
    attempt = f"{table_dir}/data/{_batch_prefix(batch_id)}{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(attempt)
    return True


def committed_batches(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """(batch id, attempt folder) of every committed batch, in batch order."""
    first = {}
    for name in complete_folders(spark, f"{table_dir}/data", "batch-"):
        first.setdefault(int(name.split("-")[1]), f"{table_dir}/data/{name}")
    return sorted(first.items())


def read_committed(spark: SparkSession, table_dir: str, schema: StructType, after_batch: int = -1) -> DataFrame:
    """All committed rows (optionally only of batches after ``after_batch``)."""
    paths = [p for b, p in committed_batches(spark, table_dir) if b > after_batch]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
