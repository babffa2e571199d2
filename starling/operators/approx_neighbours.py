"""Approximate most-similar reviewers by sorted random-hyperplane signatures.

Each unit-length TF-IDF profile gets a signature of random-hyperplane bits
(SimHash): bit b is the sign of the profile's dot product with a pseudo-random
+-1 vector keyed by (seed, b, term), computed per user inside one JVM
expression. Users are then ordered by the signature read in several bit
orders; in each order a user is compared only with the next ``window`` users,
so candidate pairs grow linearly with the number of users, never with the
square of a bucket. Candidates are scored exactly and the ``k`` best kept.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.neighbours import pack_vectors, sparse_pair_similarity
from starling.operators.sampling import row_index

SIGNATURE_BITS = 62


def signatures(vectors: DataFrame, bits: int = SIGNATURE_BITS, seed: int = 0) -> DataFrame:
    """(user_id, bits array<boolean>) from (user_id, term, weight)."""
    per_user = vectors.groupBy("user_id").agg(F.collect_list(F.struct("term", "weight")).alias("_e"))

    def bit(b):
        sign = lambda e: F.when(F.xxhash64(F.lit(seed), b, e["term"]) % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        return F.aggregate("_e", F.lit(0.0), lambda acc, e: acc + e["weight"] * sign(e)) >= 0

    return per_user.select("user_id", F.transform(F.sequence(F.lit(0), F.lit(bits - 1)), bit).alias("bits"))


def _key(order: list[int]) -> F.Column:
    """The signature bits read in ``order`` as one non-negative long."""
    key = F.lit(0).cast("long")
    for b in order:
        key = key * 2 + F.col("bits")[b].cast("long")
    return key


def approx_similar_users(vectors: DataFrame, k: int = 10, window: int = 8, orders: int = 4,
                         bits: int = SIGNATURE_BITS, seed: int = 0) -> DataFrame:
    """(user_id, other_user_id, similarity, rank) of each user's ``k`` best candidates.

    All bit orders are numbered in one global pass (ordered by order id, then
    key), and each user meets the next ``window`` users of the same order
    through one equi-join on (order, position).
    """
    sig = signatures(vectors, bits, seed).checkpoint()
    rng = random.Random(seed)
    keyed = None
    for order_id in range(orders):
        order = list(range(bits))
        rng.shuffle(order)
        part = sig.select(F.lit(order_id).alias("_order"), "user_id", _key(order).alias("_key"))
        keyed = part if keyed is None else keyed.unionByName(part)
    ranked = row_index(keyed, order_by=("_order", "_key", "user_id"))
    left = ranked.select("_order", "row_index", "user_id")
    right = ranked.select(
        "_order",
        F.col("user_id").alias("other_user_id"),
        F.col("row_index").alias("_position"),
        F.explode(F.sequence(F.lit(1), F.lit(window))).alias("_offset"),
    ).select("_order", "other_user_id", (F.col("_position") - F.col("_offset")).alias("row_index"))
    found = left.join(right, ["_order", "row_index"]).select("user_id", "other_user_id")
    both = found.unionByName(found.select(F.col("other_user_id").alias("user_id"), F.col("user_id").alias("other_user_id")))
    candidates = both.distinct()
    scored = sparse_pair_similarity(candidates, pack_vectors(vectors))
    best = Window.partitionBy("user_id").orderBy(F.col("similarity").desc(), F.col("other_user_id").asc())
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "user_id", "other_user_id", "similarity", F.col("rank").cast("int")
    )
