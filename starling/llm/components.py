"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.sources.tables import new_run_dir, write_parquet


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """For every node the smallest node among itself and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has long columns ``a`` and ``b``; repeated edges and loops are
    allowed, rows with a null end are ignored. Returns (node, component), nodes
    of loops included. Each round hooks every node's label to the smallest label
    around it and then follows labels one step further, so chains shorten by more
    than half a round. Rounds are written to shared storage, which cuts the lineage
    and lets a lost executor reread them. Raises if labels still move after
    ``max_rounds``.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b").distinct()
    edges = spark.read.parquet(write_parquet(edges, f"{folder}/edges"))
    labels = spark.read.parquet(
        write_parquet(_lowest_neighbour(edges).select(F.col("a").alias("node"), F.col("low").alias("component")), f"{folder}/labels-0")
    )
    for step in range(1, max_rounds + 1):
        named = (
            edges.join(labels.select(F.col("node").alias("a"), F.col("component").alias("la")), "a")
            .join(labels.select(F.col("node").alias("b"), F.col("component").alias("lb")), "b")
            .where("la <> lb")
            .select(F.greatest("la", "lb").alias("a"), F.least("la", "lb").alias("b"))
        )
        hooks = spark.read.parquet(
            write_parquet(named.groupBy("a").agg(F.min("b").alias("b")), f"{folder}/hooks-{step}")
        )
        if hooks.isEmpty():
            return labels
        # A label's own hook may point at a label that is hooked as well: follow it once more.
        further = hooks.join(hooks.select(F.col("a").alias("b"), F.col("b").alias("c")), "b", "left").select(
            F.col("a").alias("component"), F.coalesce("c", "b").alias("lower")
        )
        moved = labels.join(further, "component", "left").select(
            "node", F.coalesce("lower", "component").alias("component")
        )
        labels = spark.read.parquet(write_parquet(moved, f"{folder}/labels-{step}"))
    raise RuntimeError(f"component labels still move after {max_rounds} rounds")
