"""Whole jobs over the corpus tables: each takes the session and the tables' folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.collocations import mine_collocations
from starling.llm.exact_dedup import mark_exact_copies
from starling.llm.jaccard_join import similarity_components
from starling.llm.language import identify_language, language_profiles
from starling.llm.licenses import find_licenses
from starling.llm.main_text import extract_main_text
from starling.llm.mixing import mix_sources
from starling.llm.nearest import nearest_neighbours
from starling.llm.packing import pack_documents
from starling.llm.quality import score_quality, train_quality_network
from starling.llm.ranked_search import rank_documents
from starling.llm.secrets_scan import example_findings, find_secrets, train_secret_model
from starling.llm.sharding import assign_shards
from starling.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined at 85 % similarity of their four-word shingles."""
    return similarity_components(_table(spark, tables_dir, "documents"), width=4, percent=85)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return mark_exact_copies(_table(spark, tables_dir, "documents"))


def _remainder(divisor: int) -> Column:
    """A fixed split of documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the documents is held out of training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    network = train_quality_network(docs, _table(spark, tables_dir, "labels"), _remainder(4) != 2)
    return score_quality(docs, network).select(
        "doc_id",
        (_remainder(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of the profiles."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    profiles = language_profiles(docs.where(_remainder(3) != 1))
    return identify_language(docs, profiles).select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def repeating_weights(names: Sequence[str | None]) -> dict[str | None, float]:
    """Weights 5, 2 and 1 in turn."""
    return {name: (5.0, 2.0, 1.0)[k % 3] for k, name in enumerate(names)}


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document for a weighted mix of one and a half times the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    return mix_sources(docs, repeating_weights).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(_table(spark, tables_dir, "documents"), train_secret_model(example_findings()))
    fixed = F.filter("spans", lambda span: span["kind"] != "model")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return find_licenses(_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return mine_collocations(_table(spark, tables_dir, "documents"))


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a shuffle over 24 shards with equally many rows."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, ["doc_id", "size", "text_crc32"], shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
