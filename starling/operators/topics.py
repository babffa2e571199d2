"""Topic model, word vectors and topic-based retrieval scores.

The word vectors are those of Spark ML's Word2Vec, which keeps them on the
driver by design, so the vocabulary bounds the driver's memory. Everything that grows
with the number of reviews (term counts, review topics, scores) stays in
DataFrames. A retrieval query is a handful of topic weights broadcast against
one scan of the review-topic table, so many queries share that scan.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.vectors import cosine
from starling.operators import lda
from starling.operators.embeddings import train_word2vec
from starling.operators.metrics import minmax_scale

N_TOPICS = 25
TOP_TOPICS = 3


class UnknownQueryWord(ValueError):
    """The query word has no vector or no topic weight."""


def review_topics(weights: np.ndarray, lists: DataFrame, reviews: DataFrame) -> DataFrame:
    """Topic distribution per review; reviews without counted terms get the uniform one."""
    k = weights.shape[1]
    inferred = lda.infer_topics(lists, weights)
    uniform = F.array_repeat(F.lit(1.0 / k), k)
    return reviews.select("review_id").join(inferred, "review_id", "left").select(
        "review_id", F.coalesce("topics", uniform).alias("topics")
    )


def topic_top_words(topic_terms: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` heaviest terms per topic, ties by term; a per-topic limit applied map-side."""
    ranked = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    return topic_terms.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= n).select(
        "topic", F.col("rank").cast("int"), "term", "weight"
    )


def word_vectors(sentences: DataFrame, size: int = 100, window: int = 5, min_count: int = 1, seed: int = 1,
                 iterations: int = 1, partitions: int | None = None, column: str = "tokens") -> DataFrame:
    """(term, vector) learned by Spark ML Word2Vec from token-list sentences, one per review_id."""
    model = train_word2vec(
        sentences, ["review_id"], column, partitions,
        vectorSize=size, windowSize=window, minCount=min_count, seed=seed, maxIter=iterations,
    )
    return model.getVectors().select(F.col("word").alias("term"), vector_to_array("vector").alias("vector"))


def topic_embeddings(topic_terms: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per topic, the topic-weighted mean of the word vectors of all its terms.

    A weighted ``Summarizer.mean`` per topic: partial sums are merged map-side
    and no topic's terms are gathered in one place.
    """
    joined = topic_terms.join(vectors, "term").select("topic", "weight", array_to_vector("vector").alias("vec"))
    return joined.groupBy("topic").agg(Summarizer.mean(F.col("vec"), F.col("weight")).alias("mean")).select(
        "topic", vector_to_array("mean").alias("vector")
    )


def query_vector(vectors: DataFrame, word: str) -> DataFrame:
    """One-row (query, vector) table; raises when the word has no vector."""
    found = vectors.filter(F.col("term") == word).select(F.lit(word).alias("query"), "vector")
    if found.limit(1).count() == 0:
        raise UnknownQueryWord(f"query word {word!r} has no vector")
    return found


def query_topics(topic_vectors: DataFrame, query: DataFrame) -> DataFrame:
    """Per (query, topic): cosine with the query word, weight kept for the top three topics."""
    scored = query.crossJoin(F.broadcast(topic_vectors.withColumnRenamed("vector", "topic_vector"))).select(
        "query", "topic", cosine(F.col("vector"), F.col("topic_vector")).alias("similarity")
    )
    return keep_top_topics(scored, "similarity")


def keep_top_topics(scored: DataFrame, value: str, top: int = TOP_TOPICS) -> DataFrame:
    """weight = value for the ``top`` largest values per query (ties to smaller topic), else 0."""
    order = Window.partitionBy("query").orderBy(F.col(value).desc(), F.col("topic").asc())
    ranked = scored.withColumn("_r", F.row_number().over(order))
    kept = F.col("_r") <= top
    return ranked.select(
        "query", "topic", value, F.when(kept, F.col(value)).otherwise(F.lit(0.0)).alias("weight"), kept.alias("kept")
    )


def weight_arrays(weights: DataFrame, k: int = N_TOPICS) -> DataFrame:
    """(query, q) with q the weight array indexed by topic."""
    return weights.groupBy("query").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("topic", "weight"))), lambda s: s["weight"]).alias("q")
    )


def score_reviews(weights: DataFrame, topics: DataFrame) -> DataFrame:
    """(query, review_id, raw, score): cosine of q with each review's topics, min-max scaled per query.

    The query arrays are few (one per query word) and broadcast; the review
    topic table is scanned once for all queries.
    """
    q = weight_arrays(weights)
    raw = topics.crossJoin(F.broadcast(q)).select("query", "review_id", cosine(F.col("q"), F.col("topics")).alias("raw"))
    return minmax_scale(raw, "raw", "score", ["query"])


def topic_word_weights(topic_terms: DataFrame, word: str) -> DataFrame:
    """(query, topic, value) of the word's own unnormalised topic weights; error if absent."""
    found = topic_terms.filter(F.col("term") == word).select(F.lit(word).alias("query"), "topic", F.col("weight").alias("value"))
    if found.limit(1).count() == 0:
        raise UnknownQueryWord(f"query word {word!r} is not a vocabulary term")
    return found


def query_vectors(vectors: DataFrame, words: Sequence[str]) -> DataFrame:
    """(query, vector) of all words that have a vector; a warning names the others."""
    wanted = vectors.sparkSession.createDataFrame([(w,) for w in dict.fromkeys(words)], "query string")
    found = vectors.select(F.col("term").alias("query"), "vector").join(F.broadcast(wanted), "query")
    missing = sorted(r["query"] for r in wanted.join(found, "query", "left_anti").collect())
    if missing:
        warnings.warn(f"query words without a vector are left out: {', '.join(missing)}", stacklevel=2)
    return found


def known_words(vocab: DataFrame, words: Sequence[str]) -> list[str]:
    """The words, lower-cased, that are vocabulary terms."""
    wanted = list({w.lower() for w in words})
    return sorted(r["term"] for r in vocab.where(F.col("term").isin(wanted)).select("term").collect())
