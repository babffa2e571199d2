"""Bernoulli Naive Bayes on word presence, as joins and grouped sums.

For class c with N_c reviews and term w present in n_cw of them,
p(w|c) = (n_cw + 1) / (N_c + 2) and the prior is N_c / N. A review's
log-score is ln prior + sum over all vocabulary terms of ln(1 - p(w|c)),
plus ln(p / (1 - p)) for each term it contains, so only present terms are
ever joined; absent terms enter through one per-class constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train_bernoulli_nb(presence: DataFrame, labelled: DataFrame, vocab: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The classifier as two tables: its terms (label, term, d1, d0) and its classes, one row per label.

    ``presence`` is (review_id, term), one row per term a review contains;
    ``labelled`` is (review_id, label, y) with y in {0, 1}; ``vocab`` lists
    every vocabulary term. ``d1`` and ``d0`` are what a term adds to the log-scores.
    """
    classes = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").cast("double").alias("n1")
    ).withColumn("n0", F.col("n") - F.col("n1"))
    term_counts = (
        presence.join(labelled, "review_id")
        .groupBy("label", "term")
        .agg(F.sum("y").cast("double").alias("c1"), F.count(F.lit(1)).cast("double").alias("c"))
        .withColumn("c0", F.col("c") - F.col("c1"))
    )
    all_terms = vocab.select("term").crossJoin(F.broadcast(classes.select("label", "n1", "n0")))
    probs = all_terms.join(term_counts.select("label", "term", "c1", "c0"), ["label", "term"], "left").select(
        "label",
        "term",
        ((F.coalesce("c1", F.lit(0.0)) + 1) / (F.col("n1") + 2)).alias("p1"),
        ((F.coalesce("c0", F.lit(0.0)) + 1) / (F.col("n0") + 2)).alias("p0"),
    )
    base = probs.groupBy("label").agg(
        F.sum(F.log(1 - F.col("p1"))).alias("base1"), F.sum(F.log(1 - F.col("p0"))).alias("base0")
    )
    terms = probs.select(
        "label",
        "term",
        (F.log("p1") - F.log(1 - F.col("p1"))).alias("d1"),
        (F.log("p0") - F.log(1 - F.col("p0"))).alias("d0"),
    )
    return terms, classes.join(base, "label", "left").fillna(0.0, ["base1", "base0"])


def apply_bernoulli_nb(terms: DataFrame, classes: DataFrame, presence: DataFrame, reviews: DataFrame) -> DataFrame:
    """(review_id, label, y, probability) of ``reviews`` (review_id, label, y) under a trained classifier.

    Terms that the classifier doesn't know are ignored, and a review without any known term
    is scored as having none. ``y`` is passed on and may be null.
    """
    per_review = presence.join(terms, "term").groupBy("review_id", "label").agg(F.sum("d1").alias("d1"), F.sum("d0").alias("d0"))
    scored = reviews.join(per_review, ["review_id", "label"], "left").join(F.broadcast(classes), "label")  # one row per label
    s1 = F.log(F.col("n1") / F.col("n")) + F.col("base1") + F.coalesce("d1", F.lit(0.0))
    s0 = F.log(F.col("n0") / F.col("n")) + F.col("base0") + F.coalesce("d0", F.lit(0.0))
    probability = (
        F.when(F.col("n1") == 0, F.lit(0.0))
        .when(F.col("n0") == 0, F.lit(1.0))
        .otherwise(1.0 / (1.0 + F.exp(s0 - s1)))
    )
    return scored.select("review_id", "label", F.col("y").cast("int").alias("y"), probability.alias("probability"))


def bernoulli_nb_scores(presence: DataFrame, labelled: DataFrame, vocab: DataFrame) -> DataFrame:
    """(review_id, label, y, probability) for every labelled review, trained on the same reviews."""
    terms, classes = train_bernoulli_nb(presence, labelled, vocab)
    return apply_bernoulli_nb(terms, classes, presence, labelled)
