"""Global row numbering and portable, seeded bootstrap replicates.

Rows are numbered in a global order without moving them to one partition:
they are range-partitioned and sorted on the order key, each row's position
inside its partition is read from ``monotonically_increasing_id``, and each
partition is offset by the row total of the partitions before it (a table
with one row per partition). The range-partitioned rows are checkpointed
first, so the numbering is fixed even if a task is retried.

A bootstrap draw j of replicate r picks row ``h mod N`` where h is the first
12 hex digits of md5('seed:r:j') as an integer, so any engine reproduces the
same samples.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.sources.tables import ensure_checkpoint_dir

ROWS_PER_RANGE = 2_000_000
_LOCAL_BITS = (1 << 33) - 1


def row_index(
    rows: DataFrame,
    order_by: tuple[str, ...] = ("date", "review_id"),
    prefix: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Number ``rows`` 0..N-1 by ``order_by`` (a unique order); add ``tag`` when a prefix is given."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    n = rows.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    ranged = (
        rows.repartitionByRange(ranges, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
        .checkpoint()
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition, so this window's single partition is tiny.
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = ranged.join(F.broadcast(offsets), "_range").withColumn(
        "row_index", (F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_range", "_local", "_offset")
    if prefix is not None:
        out = out.withColumn("tag", F.concat_ws("_", F.lit(prefix), F.col("row_index").cast("string")))
    return out


def draw_index(seed: F.Column, replicate: F.Column, draw: F.Column, n: int) -> F.Column:
    digest = F.md5(F.concat_ws(":", seed.cast("string"), replicate.cast("string"), draw.cast("string")))
    value = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
    return F.pmod(value, F.lit(n))


def bootstrap_draws(spark: SparkSession, n: int, replicates: int = 10, draws: int | None = None, seed: int = 0) -> DataFrame:
    """(replicate 1..B, draw 0..m-1, row_index) with m = ceil(0.8 N) unless given."""
    m = draws if draws is not None else math.ceil(0.8 * n)
    ids = spark.range(0, replicates * m)
    replicate = (F.col("id") / F.lit(m)).cast("long") + 1
    draw = F.col("id") % F.lit(m)
    return ids.select(
        replicate.cast("int").alias("replicate"),
        draw.cast("long").alias("draw"),
        draw_index(F.lit(seed), replicate, draw, n).alias("row_index"),
    )


def bootstrap_samples(indexed: DataFrame, replicates: int = 10, draws: int | None = None, seed: int = 0,
                      key: str = "review_id") -> DataFrame:
    """Replicates drawn with replacement from rows numbered by :func:`row_index`."""
    n = indexed.count()
    if n == 0:
        return indexed.sparkSession.createDataFrame([], f"replicate int, draw bigint, {key} string")
    picks = bootstrap_draws(indexed.sparkSession, n, replicates, draws, seed)
    return picks.join(indexed.select("row_index", key), "row_index").select("replicate", "draw", key)


def sample_size(n: int, draws: int | None) -> int:
    return draws if draws is not None else math.ceil(0.8 * n)
