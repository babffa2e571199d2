"""Retrieval corpus and its token pipeline.

Review text is tokenised, mapped to dictionary forms with a word-form
lexicon, stripped of single punctuation marks, and counted over a vocabulary.
All of it runs as column expressions or joins; the lexicon is broadcast only
after its row count is checked against a limit, with a shuffle join beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.text import (
    contains_any,
    drop_single_punctuation,
    review_tokens,
    word_count,
    word_tokens,
)


# Category substrings behind each 0/1 label (case-sensitive).
CATEGORY_LABELS = {
    "Pizza_Italian": ["Pizza", "Italian"],
    "beverage": [
        "Tea Rooms", "Wineries", "Wine Bars", "Wine & Spirits", "Pubs", "Juice Bars & Smoothies", "Bars",
        "Coffee & Tea", "Beer", "Beer Bar", "Bubble Tea", "Cafes", "Cocktail Bars", "Gastropubs",
    ],
    "beer": ["Wineries", "Wine Bars", "Wine & Spirits", "Pubs", "Bars", "Beer", "Beer Bar", "Cocktail Bars", "Gastropubs"],
    "sweet": ["Waffles", "Ice Cream & Frozen Yogurt", "Gelato", "Desserts", "Creperies"],
    "show": ["Wedding Planning", "Venues & Event Spaces", "Event Planning & Services", "Arts & Entertainment"],
}
LABEL_NAMES = list(CATEGORY_LABELS)
MOST_WORDS = 100_000  # of a lexicon that is sent to every task


def retrieval_corpus(extract: DataFrame, max_businesses: int = 1200, min_words: int = 50) -> DataFrame:
    """Long restaurant reviews of the ``max_businesses`` smallest business ids."""
    long_reviews = extract.filter(
        contains_any(F.col("categories"), ["Restaurants"]) & (word_count(F.col("text")) > min_words)
    )
    first_ids = long_reviews.select("business_id").distinct().orderBy("business_id").limit(max_businesses)
    # At most ``max_businesses`` ids, so the broadcast size is bounded by the parameter.
    return long_reviews.join(F.broadcast(first_ids), "business_id", "left_semi").select(
        "review_id", "business_id", "user_id", "categories", "stars_y", "date", "text"
    )


def tokenise_reviews(corpus: DataFrame) -> DataFrame:
    return corpus.select("review_id", review_tokens(F.col("text")).alias("tokens"))


def lemmatise(tokens: DataFrame, lexicon: DataFrame, column: str = "tokens", out: str = "lemmas") -> DataFrame:
    """Replace each token found in the lexicon by its lemma; order and length are kept."""
    positioned = tokens.select("review_id", F.posexplode(column).alias("pos", "token"))
    mapped = positioned.join(lexicon.withColumnRenamed("word", "token"), "token", "left").select(
        "review_id", "pos", F.coalesce("lemma", "token").alias("token")
    )
    regrouped = mapped.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("_t"))
    missing = tokens.join(regrouped, "review_id", "left_anti").select(
        "review_id", F.array().cast("array<string>").alias(out)
    )
    return regrouped.select("review_id", F.transform("_t", lambda s: s["token"]).alias(out)).unionByName(missing)


def clean_tokens(lemmas: DataFrame, column: str = "lemmas") -> DataFrame:
    return lemmas.select("review_id", drop_single_punctuation(F.col(column)).alias("tokens"))


def mapped_stop_words(stop_words: Sequence[str], lexicon: DataFrame) -> DataFrame:
    """The stop list mapped through the lexicon, as a one-column table."""
    spark = lexicon.sparkSession
    stops = spark.createDataFrame([(w,) for w in stop_words], "word string")
    return stops.join(lexicon, "word", "left").select(F.coalesce("lemma", "word").alias("term")).distinct()


def vocabulary(clean: DataFrame, lexicon: DataFrame, stop_words: Sequence[str] = ()) -> DataFrame:
    """(term, reviews, occurrences) of every cleaned token not in the mapped stop list."""
    per_review = clean.select("review_id", F.explode("tokens").alias("term")).groupBy("review_id", "term").agg(
        F.count(F.lit(1)).alias("n")
    )
    vocab = per_review.groupBy("term").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("n").alias("occurrences")
    )
    if stop_words:
        vocab = vocab.join(mapped_stop_words(stop_words, lexicon), "term", "left_anti")
    return vocab


def bag_of_words(clean: DataFrame, vocab: DataFrame) -> DataFrame:
    """(review_id, term, count) of vocabulary terms re-tokenised from the space-joined tokens."""
    words = clean.select(
        "review_id", F.explode(word_tokens(F.array_join(F.col("tokens"), " "))).alias("term")
    )
    # Counted before the join, so that a frequent term moves once for each review.
    counts = words.groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(vocab.select("term"), "term", "left_semi").select("review_id", "term", "count")


def distinct_terms(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(review_id, term) of the terms that ``bag_of_words`` finds in cleaned ``reviews``, once for each row.

    The words of a review stay in its row until they are distinct, so they don't move for
    the lexicon. A lexicon with repeated words, or too large to send to every task, is joined.
    """
    rows = lexicon.select("word", F.coalesce("lemma", "word").alias("lemma")).where("word is not null").limit(MOST_WORDS + 1).collect()
    tokens = tokenise_reviews(reviews)
    if len(rows) > MOST_WORDS or len({row.word for row in rows}) < len(rows):
        clean = clean_tokens(lemmatise(tokens, lexicon))
    else:
        clean = clean_tokens(tokens.mapInArrow(_lemmas_in_place(rows), "review_id string, lemmas array<string>"))
    return clean.select("review_id", F.explode(F.array_distinct(word_tokens(F.array_join("tokens", " ")))).alias("term"))


def _lemmas_in_place(lexicon: list):
    words, lemmas = (pa.array([row[k] for row in lexicon], "string") for k in (0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"]
            flat = tokens.flatten().cast("string")
            found = pc.coalesce(lemmas.take(pc.index_in(flat, words)), flat)
            sizes = pc.list_value_length(tokens).to_numpy(zero_copy_only=False)
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), "int32")
            yield pa.RecordBatch.from_arrays([batch["review_id"], pa.ListArray.from_arrays(ends, found)], ["review_id", "lemmas"])

    return run


def category_labels(business: DataFrame) -> DataFrame:
    """Five 0/1 labels per distinct business from category substrings."""
    return business.select("business_id", "categories").dropDuplicates(["business_id"]).select(
        "business_id",
        *[contains_any(F.col("categories"), needles).cast("int").alias(name) for name, needles in CATEGORY_LABELS.items()],
    )
