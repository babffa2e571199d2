"""Unit-length TF-IDF vectors as a long (doc, term, weight) table.

Term counts are summed per document straight from exploded tokens, so a
document that is the concatenation of many reviews (a reviewer profile) never
has to exist as one string. Idf uses the smoothed form
``ln((1 + N) / (1 + df)) + 1`` and each document is scaled to unit L2 norm
after document-frequency pruning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tfidf(
    tokens: DataFrame,
    n_documents: int,
    doc_col: str = "user_id",
    min_df: int = 5,
    max_df: float = 0.8,
    stop_words: Iterable[str] = (),
) -> DataFrame:
    """TF-IDF from ``tokens`` rows of (doc_col, term), one row per occurrence.

    ``n_documents`` counts every document, including those left with no
    terms. Returns (doc_col, term, weight, df) for kept terms.
    """
    stop = list(stop_words)
    occurrences = tokens if not stop else tokens.filter(~F.col("term").isin(stop))
    counts = occurrences.groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    doc_freq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    kept = doc_freq.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_documents)))
    raw = counts.join(kept, "term").withColumn(
        "raw",
        F.col("tf") * (F.log((1.0 + n_documents) / (1.0 + F.col("df"))) + 1.0),
    )
    per_doc = Window.partitionBy(doc_col)
    return raw.select(
        doc_col,
        "term",
        (F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(per_doc))).alias("weight"),
        "df",
    ).filter(F.col("weight") > 0)


def grouped_tfidf(
    tokens: DataFrame,
    documents: DataFrame,
    group: str = "city",
    doc_col: str = "user_id",
    min_df: int = 5,
    max_df: float = 0.8,
    stop_words: Iterable[str] = (),
) -> DataFrame:
    """TF-IDF of several collections in one plan, each with its own document frequencies.

    ``tokens`` has a row per occurrence with (group, doc_col, term), ``documents`` the
    distinct (group, doc_col) of every document, those without terms included. Returns
    (group, doc_col, term, weight, df) as :func:`tfidf` does for a single collection.
    """
    stop = list(stop_words)
    occurrences = tokens if not stop else tokens.filter(~F.col("term").isin(stop))
    counts = occurrences.groupBy(group, doc_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    totals = documents.groupBy(group).agg(F.count(F.lit(1)).alias("_documents"))
    kept = (
        counts.groupBy(group, "term").agg(F.count(F.lit(1)).alias("df")).join(totals, group)
        .filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * F.col("_documents")))
    )
    raw = counts.join(kept, [group, "term"]).withColumn(
        "raw", F.col("tf") * (F.log((1.0 + F.col("_documents")) / (1.0 + F.col("df"))) + 1.0)
    )
    norms = raw.groupBy(group, doc_col).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("_norm"))
    return raw.join(norms, [group, doc_col]).select(group, doc_col, "term", (F.col("raw") / F.col("_norm")).alias("weight"), "df")
