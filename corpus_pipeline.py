"""From raw documents to training sequences: filter, de-duplicate, mix and pack.

Every stage takes the session, the documents its predecessor kept and the folder of
the tables, and returns what it keeps. Ids of documents may repeat, so the first stage
gives every row a key of its own, by which the later ones choose and join rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.exact_dedup import mark_exact_copies
from starling.llm.jaccard_join import similarity_components
from starling.llm.jobs import repeating_weights
from starling.llm.mixing import apply_mix, mix_sources
from starling.llm.packing import pack_documents
from starling.llm.quality import score_quality, train_quality_network
from starling.sources.tables import new_run_dir, table_path, write_parquet


ROW_KEY = "_row_key"


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with their rows' keys as ids."""
    return docs.withColumn("doc_id", F.col(ROW_KEY))


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """Leave out the rows whose keys are the ids in ``dropped``, written first so that its size is known."""
    spark = docs.sparkSession
    dropped = dropped.select(F.col("doc_id").alias(ROW_KEY))
    dropped = spark.read.parquet(write_parquet(dropped, f"{new_run_dir(spark, name)}/dropped"))
    return docs.join(dropped, ROW_KEY, "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely poor than good, and give the others' rows their keys.

    The keys hold once the result is written.
    """
    network = train_quality_network(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    good = score_quality(docs, network, "_quality").where("_quality >= 0.5").select(docs.columns)
    return good.withColumn(ROW_KEY, F.monotonically_increasing_id())


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the row with the largest key of each group of equal texts."""
    return _without(docs, mark_exact_copies(_by_row(docs)).where("not kept"), "equal-documents")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the row with the smallest key of each group connected by 80 % similarity."""
    return _without(docs, similarity_components(_by_row(docs)).where("component_id <> doc_id"), "similar-documents")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their weights.

    Documents stay whole unless that would miss a source's target by over 0.2 %.
    """
    rows = _by_row(docs.withColumn("_doc_id", F.col("doc_id")))
    mixed = apply_mix(rows, mix_sources(rows.withColumn("sources", F.array("source")), repeating_weights, slack=0.002))
    return mixed.withColumn("doc_id", F.col("_doc_id")).drop("_doc_id", ROW_KEY)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_of_equal),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and reread."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = spark.read.parquet(write_parquet(stage(spark, docs, tables_dir), f"{folder}/stage-{number}"))
    return docs
