"""Latent Dirichlet allocation by online variational updates.

Every pass reads every review exactly once. Tasks infer the topics of their reviews under
the current topic weights and say how many occurrences of each term belong to each topic.
These counts are added up on Spark and move the weights a step, which gets smaller from
pass to pass. The counts are whole numbers of ``1 / UNITS`` occurrences, so their sum, and
with it the fitted model, does not depend on how reviews are dealt to tasks.

The weights (terms x topics) are held on Spark's driver and sent to every task. Their size
is bounded by the vocabulary, not by the number of reviews.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.sampling import row_index

UNITS = 1 << 20
ENTRIES_TOGETHER = 1 << 13
TOLERANCE = 1e-3
FIT_STEPS, INFER_STEPS = 20, 200  # at most; while the weights still move, topics need not settle in full


def number_terms(bow: DataFrame) -> DataFrame:
    """(code, term) of every counted term, in code-point order from 0."""
    numbered = row_index(bow.select("term").distinct(), order_by=("term",))
    return numbered.select(F.col("row_index").cast("int").alias("code"), "term")


def term_lists(bow: DataFrame, terms: DataFrame) -> DataFrame:
    """(review_id, codes, counts): one row per review with counted terms; terms without a code are left out."""
    entry = F.struct("code", F.col("count").cast("long").alias("count"))
    grouped = bow.join(terms, "term").groupBy("review_id").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    return grouped.select("review_id", F.col("_entries.code").alias("codes"), F.col("_entries.count").alias("counts"))


def digamma(x: np.ndarray) -> np.ndarray:
    """Derivative of the logarithm of the gamma function, for positive values."""
    below = np.zeros_like(x)
    for _ in range(6):  # the series needs values of 6 and more
        below += 1 / x
        x = x + 1
    s = 1 / (x * x)
    return np.log(x) - 0.5 / x - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s * (1 / 240 - s / 132)))) - below


def _expected(weights: np.ndarray, axis: int) -> np.ndarray:
    """Exponential of the expected logarithm of Dirichlet variables."""
    return np.exp(digamma(weights) - digamma(weights.sum(axis=axis, keepdims=True)))


def _infer(codes: np.ndarray, counts: np.ndarray, lengths: np.ndarray, beta: np.ndarray, prior: float,
           steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Topic weights of each review, and how many occurrences of each entry belong to each topic.

    Every review is followed until it settles, whatever others are at hand, so reviews with
    equal counts get equal topics.
    """
    terms, counts = beta[codes].astype(np.float32), counts.astype(np.float32)  # half the memory traffic; gamma stays exact
    gamma = np.ones((len(lengths), beta.shape[1]))
    moving, size, own, times = np.arange(len(lengths)), lengths, terms, counts
    now = gamma
    for _ in range(steps):
        theta = _expected(now, 1)
        share = times / np.einsum("ij,ij->i", own, np.repeat(theta.astype(np.float32), size, axis=0))
        new = prior + theta * np.add.reduceat(own * share[:, None], np.cumsum(size) - size, axis=0)
        still = np.abs(new - now).mean(axis=1) > TOLERANCE
        gamma[moving[~still]] = new[~still]
        now = new
        if not still.all():
            kept = np.repeat(still, size)
            moving, size, own, times, now = moving[still], size[still], own[kept], times[kept], new[still]
        if not len(moving):
            break
    gamma[moving] = now
    review = np.repeat(np.arange(len(lengths)), lengths)
    parts = beta[codes] * _expected(gamma, 1)[review]
    return gamma, parts * (counts / parts.sum(axis=1))[:, None]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Reviews with the codes, counts and numbers of their entries, a bounded number of entries at a time."""
    for batch in batches:
        lengths = batch.column("codes").value_lengths().to_numpy()
        group = np.cumsum(lengths) // ENTRIES_TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end > start:
                part = batch.slice(start, end - start)
                codes, counts = (part.column(name).flatten().to_numpy() for name in ("codes", "counts"))
                yield part, codes, counts.astype(np.float64), lengths[start:end]


def topic_counts(lists: DataFrame, weights: np.ndarray, prior: float) -> DataFrame:
    """Occurrences of every term by topic, in ``1 / UNITS``, as (code, t0, t1, ...); one pass over the reviews."""
    beta, topics = _expected(weights, 0), range(weights.shape[1])
    names = [f"t{k}" for k in topics]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(beta.shape, np.int64)
        for _, codes, counts, lengths in _groups(batches):
            units = np.rint(_infer(codes, counts, lengths, beta, prior, FIT_STEPS)[1] * UNITS).astype(np.int64)
            order = np.argsort(codes)
            first = np.flatnonzero(np.diff(codes[order], prepend=-1))
            total[codes[order][first]] += np.add.reduceat(units[order], first, axis=0)
        used = np.flatnonzero(total.any(axis=1))
        for start in range(0, len(used), 10_000):
            rows = used[start : start + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), *(pa.array(total[rows, k]) for k in topics)], ["code", *names])

    found = lists.select("codes", "counts").mapInArrow(run, "code int, " + ", ".join(f"{name} long" for name in names))
    return found.groupBy("code").agg(*[F.sum(name).alias(name) for name in names])


def fit_lda(lists: DataFrame, terms: int, k: int = 25, passes: int = 20, seed: int = 0, learning_offset: float = 50.0,
            learning_decay: float = 0.7) -> np.ndarray:
    """Unnormalised topic weights of ``terms`` terms, as a matrix of terms x ``k``.

    ``lists`` comes from :func:`term_lists` and should be stored, as every pass reads it.
    Both priors are 1 / ``k``. The same seed and reviews give the same weights.
    """
    weights = np.random.default_rng(seed).gamma(100.0, 0.01, (terms, k))
    for step in range(1, passes + 1 if terms else 0):
        found = topic_counts(lists, weights, 1 / k).toArrow()
        counts = np.zeros((terms, k))
        counts[found["code"].to_numpy()] = np.column_stack([found[f"t{t}"].to_numpy() for t in range(k)]) / UNITS
        pace = (learning_offset + step) ** -learning_decay
        weights = (1 - pace) * weights + pace * (1 / k + counts)
    return weights


def infer_topics(lists: DataFrame, weights: np.ndarray, key: str = "review_id") -> DataFrame:
    """(key, topics): the topic distribution of every review under fitted weights."""
    beta, k = _expected(weights, 0), weights.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, codes, counts, lengths in _groups(batches):
            gamma = _infer(codes, counts, lengths, beta, 1 / k, INFER_STEPS)[0]
            topics = (gamma / gamma.sum(axis=1, keepdims=True)).ravel()
            offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * k)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, pa.array(topics))], [key, "topics"])

    return lists.select(key, "codes", "counts").mapInArrow(run, f"{key} string, topics array<double>")


def weight_table(weights: np.ndarray, terms: DataFrame) -> DataFrame:
    """(topic, term, weight) of fitted weights."""
    rows = pa.table({"code": pa.array(np.arange(len(weights), dtype=np.int32)), "weights": pa.array(list(weights), pa.list_(pa.float64()))})
    rows = terms.sparkSession.createDataFrame(rows).join(terms, "code")
    return rows.select(F.posexplode("weights").alias("topic", "weight"), "term").select("topic", "term", "weight")


def stored_weights(topic_terms: DataFrame, terms: DataFrame) -> np.ndarray:
    """The matrix behind a table made by :func:`weight_table`."""
    rows = topic_terms.join(terms, "term").select("code", "topic", "weight").toArrow()
    code, topic = rows["code"].to_numpy(), rows["topic"].to_numpy()
    weights = np.zeros((code.max(initial=-1) + 1, topic.max(initial=-1) + 1))
    weights[code, topic] = rows["weight"].to_numpy()
    return weights
