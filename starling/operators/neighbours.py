"""Neighbour-based rating prediction over a prepared city split.

A held-out review (user u, business b) is predicted from the training rows of
b: each row's author v is a candidate, scored by the similarity of the u and v
profile vectors. All held-out rows with the same (u, b) share candidates and
similarities, so the work is done once per distinct (u, b) target and per
distinct candidate author (with the author's row multiplicity), and only
joined back to review rows at the end.

The candidate fan-out of a popular business is inherent in the method (every
training row of the business is a candidate); no candidate is ever capped or
sampled. ``target_shifts`` therefore moves targets and authors with their vectors
in blocks and makes the pairs within tasks, so pairs are neither shuffled nor stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starling.functions.text import normalise
from starling.functions.vectors import norm, scale
from starling.operators.sampling import row_index
from starling.sources.tables import ensure_checkpoint_dir

SIMILARITY_DECIMALS = 9
PERCENTILE = 0.8
USERS_TOGETHER = 1000
TARGETS_TOGETHER, CANDIDATES_TOGETHER = 4000, 1000
AUTHORS_TOGETHER = 2000


def train_rows(prepared: DataFrame, city: str) -> DataFrame:
    return prepared.filter((F.col("city") == city) & (F.col("split") == "train"))


def held_out_rows(prepared: DataFrame, city: str, split: str) -> DataFrame:
    return prepared.filter((F.col("city") == city) & (F.col("split") == split))


def warm_start_rows(prepared: DataFrame, city: str = "Toronto", split: str = "test") -> DataFrame:
    """Held-out rows whose user and whose business both occur in training rows."""
    train = train_rows(prepared, city)
    return (
        held_out_rows(prepared, city, split)
        .join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(train.select("business_id").distinct(), "business_id", "left_semi")
        .select("review_id", "city", "split", "user_id", "business_id", "stars_review", "date")
    )


def shared_keys(prepared: DataFrame, city: str = "Toronto", split: str = "test") -> DataFrame:
    """Reviewer and business ids present in both train and the held-out split."""
    train = train_rows(prepared, city)
    held = held_out_rows(prepared, city, split)
    parts = []
    for kind, key in (("user", "user_id"), ("business", "business_id")):
        left = train.groupBy(key).agg(F.count(F.lit(1)).alias("train_rows"))
        right = held.groupBy(key).agg(F.count(F.lit(1)).alias("held_out_rows"))
        parts.append(
            left.join(right, key).select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "train_rows", "held_out_rows")
        )
    return parts[0].unionByName(parts[1])


def user_means(prepared: DataFrame, city: str | None = "Toronto") -> DataFrame:
    """Mean training rating per (city, user); all cities when ``city`` is None."""
    train = prepared.filter(F.col("split") == "train")
    if city is not None:
        train = train.filter(F.col("city") == city)
    return train.groupBy("city", "user_id").agg(
        F.avg(F.col("stars_review").cast("double")).alias("mean_stars"),
        F.count(F.lit(1)).alias("train_rows"),
    )


def baseline_ratings(warm: DataFrame, means: DataFrame) -> DataFrame:
    """Each warm-start row predicted as its author's training mean."""
    return warm.join(means.select("city", "user_id", "mean_stars"), ["city", "user_id"]).select(
        "review_id",
        "user_id",
        "business_id",
        F.col("stars_review").alias("stars"),
        F.col("mean_stars").alias("prediction"),
    )


def _ordered_join(rows: DataFrame, value: str, out: str, count_name: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("date", "review_id", F.col(value).alias("v"))))
    return rows.groupBy("user_id").agg(
        F.array_join(F.transform(ordered, lambda s: s["v"]), " ").alias(out),
        F.count(F.lit(1)).alias(count_name),
    )


def text_profiles(train: DataFrame) -> DataFrame:
    """One cleaned document per training reviewer: texts by (date, review_id), space-joined."""
    joined = _ordered_join(train, "text", "raw", "reviews")
    return joined.select("user_id", normalise(F.col("raw")).alias("profile"), "reviews")


def dedup_categories(prepared_city: DataFrame) -> DataFrame:
    """First row by (date, review_id) of each distinct categories string within each split.

    An aggregation with ``min_by`` rather than a window, so a very common
    categories string is reduced map-side instead of in one task.
    """
    row = F.struct("review_id", "city", "user_id", "business_id", "stars_review")
    return (
        prepared_city.groupBy("split", "categories")
        .agg(F.min_by(F.struct(row.alias("row"), F.col("date")), F.struct("date", "review_id")).alias("first"))
        .select(
            F.col("first.row.review_id").alias("review_id"),
            F.col("first.row.city").alias("city"),
            "split",
            F.col("first.row.user_id").alias("user_id"),
            F.col("first.row.business_id").alias("business_id"),
            "categories",
            F.col("first.row.stars_review").alias("stars_review"),
            F.col("first.date").alias("date"),
        )
    )


def category_profiles(train: DataFrame) -> DataFrame:
    """One document per training reviewer: category strings by (date, review_id), space-joined."""
    return _ordered_join(train, "categories", "profile", "rows")


def first_rating(train: DataFrame) -> DataFrame:
    """First rating by (date, review_id) and row count of each training (user, business) pair."""
    return train.groupBy("user_id", "business_id").agg(
        F.min_by("stars_review", F.struct("date", "review_id")).alias("first_stars"),
        F.count(F.lit(1)).alias("rows"),
    )


def target_candidates(warm: DataFrame, train: DataFrame, exclude_self: bool = False) -> DataFrame:
    """Distinct (target user, business) joined to each distinct candidate author.

    Returns (user_id, business_id, other_user_id, multiplicity, first_stars):
    a candidate author with k training rows of the business stands for k
    candidate rows that all carry the first rating. The target's own training
    rows of the business are candidates unless ``exclude_self`` is set.
    """
    targets = warm.select("user_id", "business_id").distinct()
    authors = first_rating(train).select(
        "business_id",
        F.col("user_id").alias("other_user_id"),
        F.col("rows").alias("multiplicity"),
        "first_stars",
    )
    pairs = targets.join(authors, "business_id")
    return pairs.filter(F.col("user_id") != F.col("other_user_id")) if exclude_self else pairs


def neighbour_candidates(warm: DataFrame, train: DataFrame) -> DataFrame:
    """Every (held-out target row, training row of the same business).

    Both sides of a business are dealt to blocks, and the pairs of two blocks are made in
    one task. So a popular business is spread over many tasks, and a task repeats few
    different ids, which column files store in little space.
    """
    targets = warm.select(F.col("review_id").alias("target_review_id"), F.col("user_id").alias("target_user_id"), "business_id")
    candidates = train.select(
        "business_id",
        F.col("review_id").alias("candidate_review_id"),
        F.col("user_id").alias("candidate_user_id"),
        F.col("stars_review").alias("candidate_stars"),
    )
    sizes = targets.groupBy("business_id").agg(F.count(F.lit(1)).alias("_m")).join(
        candidates.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n")), "business_id"
    )
    pairs = sizes.agg(F.sum(F.col("_m") * F.col("_n"))).first()[0] or 0
    blocks = sizes.select(
        "business_id", F.ceil(F.col("_m") / TARGETS_TOGETHER).cast("int").alias("_m"), F.ceil(F.col("_n") / CANDIDATES_TOGETHER).cast("int").alias("_n")
    )
    tasks = max(1, math.ceil(pairs / (TARGETS_TOGETHER * CANDIDATES_TOGETHER)))

    def dealt(rows: DataFrame, review_id: str, own: str, other: str) -> DataFrame:
        """Each row in a block of its own side, once for every block of the other side."""
        return rows.join(blocks, "business_id").select(
            *rows.columns, F.pmod(F.xxhash64(review_id), F.col(own)).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block"),
        ).repartition(tasks, *keys)

    keys = ["business_id", "_m_block", "_n_block"]
    # A merge join runs through the candidates of one target after the other.
    return dealt(targets, "target_review_id", "_m", "_n").hint("merge").join(dealt(candidates, "candidate_review_id", "_n", "_m"), keys).select(
        "target_review_id", "target_user_id", "business_id", "candidate_review_id", "candidate_user_id", "candidate_stars"
    )


def user_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select("user_id", "other_user_id").distinct()


class PackedVectors(NamedTuple):
    """One row per user with integer term codes and their weights; the number of terms and of blocks of users."""

    users: DataFrame
    terms: int
    blocks: int


def pack_vectors(vectors: DataFrame) -> PackedVectors:
    """Pack sparse (user_id, term, weight) vectors, to be used for any number of similarities."""
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select("user_id", "term", "weight").checkpoint()
    codes = row_index(vectors.select("term").distinct(), order_by=("term",)).select("term", F.col("row_index").alias("code"))
    packed = vectors.join(codes, "term").groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("code", "weight"))).alias("_e"))
    packed = packed.select("user_id", F.col("_e.code").alias("codes"), F.col("_e.weight").alias("weights")).checkpoint()
    return PackedVectors(packed, codes.count(), max(1, math.ceil(packed.count() / USERS_TOGETHER)))


def sparse_pair_similarity(pairs: DataFrame, vectors: PackedVectors) -> DataFrame:
    """Cosine of unit-length sparse vectors for each row's pair of users (user_id, other_user_id).

    Further columns of ``pairs`` are passed on, so candidates needn't be joined with their
    similarities afterwards.

    Users are dealt to blocks, and the pairs of two blocks meet the packed vectors of
    both, so a vector moves once for each block and not for each pair or term, and a pair
    moves once. Tasks keep ids in Arrow columns and find users by number. A pair and its
    mirror image get the same value; pairs sharing no term get 0. Rounded to 9 places.
    """
    packed, terms, blocks = vectors
    block = lambda user: F.coalesce(F.pmod(F.xxhash64(user), F.lit(blocks)), F.lit(0)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    one = packed.select("*", block("user_id").alias("_i"), every.alias("_j"))
    other = packed.select("*", every.alias("_i"), block("user_id").alias("_j")).where("_i <> _j")
    both = one.unionByName(other)

    further = [field for field in pairs.schema.fields if field.name not in ("user_id", "other_user_id")]
    rest = [field.name for field in further]
    schema = StructType([StructField("user_id", StringType()), StructField("other_user_id", StringType()), *further, StructField("dot", DoubleType())])
    empty = packed.sparkSession.createDataFrame([], schema).toArrow()

    def dots(pairs: pa.Table, users: pa.Table) -> pa.Table:
        if not len(pairs):  # a side without rows has no columns
            return empty
        found = np.zeros(len(pairs))
        if len(users):
            users = users.sort_by("user_id").combine_chunks()
            ids = users["user_id"].combine_chunks()
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(users["codes"]).to_numpy())])
            codes, weights = (pc.list_flatten(users[name]).to_numpy() for name in ("codes", "weights"))
            places = [pc.fill_null(pc.index_in(pairs[name], ids), -1).to_numpy() for name in ("_a", "_b")]
            low, high = np.minimum(*places), np.maximum(*places)
            order = np.lexsort((high, low))
            order = order[np.searchsorted(low[order], 0):]  # pairs of two users with vectors
            dense, last = np.zeros(terms), slice(0)
            for n, k in enumerate(order):
                if n == 0 or low[k] != low[order[n - 1]]:
                    dense[codes[last]] = 0
                    last = slice(ends[low[k]], ends[low[k] + 1])
                    dense[codes[last]] = weights[last]
                elif high[k] == high[order[n - 1]]:
                    found[k] = found[order[n - 1]]
                    continue
                own = slice(ends[high[k]], ends[high[k] + 1])
                found[k] = dense[codes[own]] @ weights[own]
        return pairs.select(["_a", "_b", *rest]).rename_columns(["user_id", "other_user_id", *rest]).append_column("dot", pa.array(found))

    names = F.col("user_id").alias("_a"), F.col("other_user_id").alias("_b")
    dealt = pairs.select(*names, *rest, block("user_id").alias("_i"), block("other_user_id").alias("_j"))
    scored = dealt.groupBy("_i", "_j").cogroup(both.groupBy("_i", "_j")).applyInArrow(dots, schema)
    return scored.select("user_id", "other_user_id", *rest, F.round("dot", SIMILARITY_DECIMALS).alias("similarity"))


def pack_dense_vectors(vectors: DataFrame, vector_col: str = "vector") -> PackedVectors:
    """Pack dense (user_id, vector) rows; users whose vector is missing or zero are left out and have similarity 0."""
    ensure_checkpoint_dir(vectors.sparkSession)
    vector, length = F.col(vector_col), norm(F.col(vector_col))
    packed = vectors.where(length > 0).select(
        "user_id", F.sequence(F.lit(0), F.size(vector) - 1).cast("array<bigint>").alias("codes"), scale(vector, 1 / length).alias("weights")
    ).checkpoint()
    users, terms = packed.agg(F.count(F.lit(1)), F.max(F.size("codes"))).first()
    return PackedVectors(packed, terms or 0, max(1, math.ceil(users / USERS_TOGETHER)))


def percentile_ranks(scored: DataFrame) -> DataFrame:
    """Average ascending rank of each candidate's similarity over its target's rows.

    Works on weighted candidate authors: ``multiplicity`` rows share a value,
    so rank = (rows strictly below) + (tied rows + 1) / 2 and pct = rank / n,
    exactly the tie-averaged rank over the expanded candidate rows.
    """
    target = Window.partitionBy("user_id", "business_id")
    upto = target.orderBy("similarity").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tie = Window.partitionBy("user_id", "business_id", "similarity")
    at_or_below = F.sum("multiplicity").over(upto)
    ties = F.sum("multiplicity").over(tie)
    n = F.sum("multiplicity").over(target)
    rank = (at_or_below - ties) + (ties + 1) / 2.0
    return scored.withColumn("pct", rank / n)


def percentile_shift_by_target(scored: DataFrame, means: DataFrame) -> DataFrame:
    """Mean deviation of kept neighbours per (user_id, business_id); null if none kept."""
    ranked = percentile_ranks(scored)
    dev = _with_deviation(ranked, means)
    kept = F.col("pct") > PERCENTILE
    return dev.groupBy("user_id", "business_id").agg(
        (
            F.sum(F.when(kept, F.col("multiplicity") * F.col("dev")))
            / F.sum(F.when(kept, F.col("multiplicity")))
        ).alias("shift"),
        F.coalesce(F.sum(F.when(kept, F.col("multiplicity"))), F.lit(0)).cast("long").alias("n_neighbours"),
    )


def weighted_shift_by_target(scored: DataFrame, means: DataFrame) -> DataFrame:
    """Similarity-weighted deviation over all candidates per (user_id, business_id)."""
    dev = _with_deviation(scored, means)
    weight = F.col("multiplicity") * F.col("similarity")
    denominator = F.sum(F.col("multiplicity") * F.abs(F.col("similarity")))
    return dev.groupBy("user_id", "business_id").agg(
        F.when(denominator != 0, F.sum(weight * F.col("dev")) / denominator).alias("shift"),
        F.sum("multiplicity").cast("long").alias("n_neighbours"),
    )


def _nearest_part(similarity: np.ndarray, rows: np.ndarray, total: int) -> np.ndarray:
    """Places of the candidates that may lie above the percentile among ``total`` rows, given only these ones."""
    order = np.argsort(-similarity, kind="stable")
    last = np.searchsorted(np.cumsum(rows[order]), (1 - PERCENTILE) * total + 1)
    return np.flatnonzero(similarity >= similarity[order[min(last, len(order) - 1)]])


def _percentile_shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shift and number of neighbours of each target from the nearest candidates of all its blocks."""
    for batch in batches:
        shifts, counts = [], []
        for total, *lists in zip(*(batch[name] for name in ("total", "near", "dev", "rows")), strict=True):
            near, dev, rows = (values.values.to_numpy() for values in lists)
            _, place = np.unique(-near, return_inverse=True)
            ties = np.bincount(place, weights=rows)
            rank = total.as_py() - (np.cumsum(ties) - ties) - (ties - 1) / 2
            kept = (rank / total.as_py() > PERCENTILE)[place]
            counts.append(int(rows[kept].sum()))
            shifts.append(float((rows * dev)[kept].sum() / counts[-1]) if counts[-1] else None)
        yield pa.RecordBatch.from_arrays(
            [batch["user_id"], batch["business_id"], pa.array(shifts, pa.float64()), pa.array(counts, pa.int64())],
            names=["user_id", "business_id", "shift", "n_neighbours"],
        )


def target_shifts(warm: DataFrame, train: DataFrame, means: DataFrame, vectors: PackedVectors, method: str = "percentile",
                  exclude_self: bool = False) -> DataFrame:
    """(user_id, business_id, shift, n_neighbours) of every target, as the shifts by target give them for its scored candidates.

    The targets and the authors of a business are dealt to blocks, and two blocks meet in one
    task with their vectors. A block passes on sums, or for the percentile method those
    candidates that can still be kept once the other blocks are known.
    """
    if method not in ("percentile", "weighted"):
        raise ValueError(f"unknown shift method {method!r}")
    percentile = method == "percentile"
    targets = warm.select("user_id", "business_id").distinct()
    authors = first_rating(train).join(means.select("user_id", "mean_stars"), "user_id").select(
        "user_id", "business_id", (F.col("first_stars") - F.col("mean_stars")).alias("dev"), "rows"
    )
    blocks = targets.groupBy("business_id").agg(F.ceil(F.count(F.lit(1)) / TARGETS_TOGETHER).cast("int").alias("_m")).join(
        authors.groupBy("business_id").agg(F.ceil(F.count(F.lit(1)) / AUTHORS_TOGETHER).cast("int").alias("_n"), F.sum("rows").alias("total")),
        "business_id",
    )
    packed = vectors.users.select("user_id", F.col("codes").cast("array<int>").alias("codes"), "weights")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows with their vectors in a cell for every block of the other side; small cells share a task."""
        number = {own: F.pmod(F.xxhash64("user_id"), F.col(own)), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        placed = rows.join(blocks, "business_id").join(packed, "user_id", "left")
        # Both sides come from the same rows; new names for their columns keep them apart.
        kept = [F.col(name).alias(name) for name in (*rows.columns, "total", "codes", "weights")]
        placed = placed.select(*kept, number["_m"].alias("_i"), number["_n"].alias("_j"))
        return placed.withColumn("cell", F.concat_ws(":", "_i", "_j", "business_id")).drop("_i", "_j").withColumn(
            "task", F.pmod(F.xxhash64("cell"), F.lit(16 * vectors.blocks))
        )

    schema = "user_id string, business_id string, total bigint, "
    fields = [("user_id", pa.string()), ("business_id", pa.string()), ("total", pa.int64())]
    if percentile:
        schema += "near array<double>, dev array<double>, rows array<bigint>"
        fields += [("near", pa.list_(pa.float64())), ("dev", pa.list_(pa.float64())), ("rows", pa.list_(pa.int64()))]
    else:
        schema += "weighted double, weight double"
        fields += [("weighted", pa.float64()), ("weight", pa.float64())]
    empty, terms = pa.schema(fields).empty_table(), vectors.terms

    def flat(users: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = pc.fill_null(pc.list_value_length(users["codes"]), 0).to_numpy()
        return np.concatenate([[0], np.cumsum(lengths)]), *(pc.list_flatten(users[name]).to_numpy() for name in ("codes", "weights"))

    def score(targets: pa.Table, authors: pa.Table) -> pa.Table:
        if not len(targets) or not len(authors):
            return empty
        authors = authors.sort_by([("cell", "ascending"), ("user_id", "ascending")])
        runs = pc.run_end_encode(authors["cell"].combine_chunks())
        cells, cell_ends = runs.values, np.concatenate([[0], runs.run_ends.to_numpy()])
        ends, codes, weights = flat(authors)
        owner = np.repeat(np.arange(len(authors)), np.diff(ends))
        dev, rows = authors["dev"].to_numpy(), authors["rows"].to_numpy()
        own_ends, own_codes, own_weights = flat(targets)
        itself = pc.index_in(authors["user_id"], targets["user_id"].unique()).to_numpy() if exclude_self else None
        target_user = pc.index_in(targets["user_id"], targets["user_id"].unique()).to_numpy()
        totals, dense, out = targets["total"].to_numpy(), np.zeros(terms), []
        for k, cell in enumerate(pc.index_in(targets["cell"], cells).to_numpy()):
            low, high = cell_ends[int(cell)], cell_ends[int(cell) + 1]
            own, all_of = slice(own_ends[k], own_ends[k + 1]), slice(ends[low], ends[high])
            dense[own_codes[own]] = own_weights[own]
            if terms and all_of.stop - all_of.start == (high - low) * terms:  # no author lacks a term
                near = weights[all_of].reshape(-1, terms) @ dense
            else:
                near = np.bincount(owner[all_of] - low, dense[codes[all_of]] * weights[all_of], high - low)
            dense[own_codes[own]] = 0
            near, own_dev, own_rows = near.round(SIMILARITY_DECIMALS), dev[low:high], rows[low:high]
            if exclude_self:
                others = itself[low:high] != target_user[k]
                near, own_dev, own_rows = near[others], own_dev[others], own_rows[others]
            if not len(near):
                out.append((0, [], [], []) if percentile else (0, 0.0, 0.0))
            elif percentile:
                part = _nearest_part(near, own_rows, totals[k])
                out.append((own_rows.sum(), near[part], own_dev[part], own_rows[part]))
            else:
                out.append((own_rows.sum(), (own_rows * near * own_dev).sum(), (own_rows * np.abs(near)).sum()))
        columns = [pa.array(values, empty.schema.field(n + 2).type) for n, values in enumerate(zip(*out, strict=True))]
        return pa.table([targets["user_id"], targets["business_id"], *columns], names=empty.schema.names)

    scored = dealt(targets, "_m", "_n").groupBy("task").cogroup(dealt(authors, "_n", "_m").groupBy("task")).applyInArrow(score, schema)
    by_target = scored.groupBy("user_id", "business_id")
    if not percentile:
        weight = F.sum("weight")
        shift = F.when(weight != 0, F.sum("weighted") / weight).alias("shift")
        return by_target.agg(shift, F.sum("total").alias("n_neighbours")).where("n_neighbours > 0")
    parts = by_target.agg(F.sum("total").alias("total"), F.collect_list(F.struct("near", "dev", "rows")).alias("_parts")).where("total > 0")
    return parts.select("user_id", "business_id", "total", *[F.flatten(f"_parts.{name}").alias(name) for name in ("near", "dev", "rows")]).mapInArrow(
        _percentile_shifts, "user_id string, business_id string, shift double, n_neighbours bigint"
    )


def _with_deviation(candidates: DataFrame, means: DataFrame) -> DataFrame:
    other_means = means.select(F.col("user_id").alias("other_user_id"), F.col("mean_stars").alias("other_mean"))
    return candidates.join(other_means, "other_user_id").withColumn(
        "dev", F.col("first_stars") - F.col("other_mean")
    )


def predict_ratings(warm: DataFrame, means: DataFrame, shifts: DataFrame) -> DataFrame:
    """Author mean plus neighbour shift (0 when null), capped above at 5 stars."""
    base = warm.join(means.select("city", "user_id", F.col("mean_stars").alias("baseline")), ["city", "user_id"])
    joined = base.join(shifts, ["user_id", "business_id"], "left")
    raw = F.col("baseline") + F.coalesce(F.col("shift"), F.lit(0.0))
    return joined.select(
        "review_id",
        "user_id",
        "business_id",
        F.col("stars_review").alias("stars"),
        "baseline",
        F.coalesce(F.col("shift"), F.lit(0.0)).alias("shift"),
        F.coalesce(F.col("n_neighbours"), F.lit(0)).cast("long").alias("n_neighbours"),
        F.when(raw > 5, F.lit(5.0)).otherwise(raw).alias("prediction"),
    )


def expand_to_rows(warm: DataFrame, by_target: DataFrame) -> DataFrame:
    """Attach per-(user, business) results to each warm-start review id."""
    return warm.select(F.col("review_id").alias("target_review_id"), "user_id", "business_id").join(
        by_target, ["user_id", "business_id"]
    )


# Reference SQL (DuckDB), as CTEs over a CTE of city rows: the TF-IDF
# neighbour chain, from warm-start rows to predictions and bootstrap draws.
# {rows} names the city rows, {tokens} the text column, {draws} the draws per
# replicate (an SQL expression over the warm-start row count n).
NEIGHBOUR_CHAIN_TEMPLATE = r"""

train AS (SELECT * FROM {rows} WHERE split = 'train'),
held AS (SELECT * FROM {rows} WHERE split = '{split}'),
warm AS (
  SELECT review_id, city, split, user_id, business_id, stars_review, date FROM held
  WHERE user_id IN (SELECT user_id FROM train) AND business_id IN (SELECT business_id FROM train)
),
means AS (SELECT city, user_id, avg(stars_review) AS mean_stars, count(*) AS train_rows FROM train GROUP BY ALL),
ndocs AS (SELECT count(DISTINCT user_id) AS n FROM train),
tok AS (SELECT user_id, unnest(regexp_extract_all(lower({tokens}), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term FROM train),
tf AS (SELECT user_id, term, count(*) AS tf FROM tok GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
kept AS (SELECT term, df FROM dfs, ndocs WHERE df >= 5 AND df <= 0.8 * ndocs.n),
raw AS (
  SELECT user_id, term, df, tf * (ln((1 + ndocs.n) / (1 + df)) + 1) AS raw
  FROM tf JOIN kept USING (term), ndocs
),
tfidf AS (SELECT user_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY user_id)) AS weight, df FROM raw),
cand AS (
  SELECT w.review_id AS target_review_id, w.user_id AS target_user_id, business_id,
         t.review_id AS candidate_review_id, t.user_id AS candidate_user_id, t.stars_review AS candidate_stars
  FROM warm w JOIN train t USING (business_id)
),
pairs AS (SELECT DISTINCT target_user_id AS user_id, candidate_user_id AS other_user_id FROM cand),
sim AS (
  SELECT p.user_id, p.other_user_id, round(coalesce(sum(a.weight * b.weight), 0), 9) AS similarity
  FROM pairs p LEFT JOIN tfidf a ON a.user_id = p.user_id
  LEFT JOIN tfidf b ON b.user_id = p.other_user_id AND b.term = a.term
  GROUP BY p.user_id, p.other_user_id
),
firsts AS (
  SELECT user_id, business_id, first(stars_review ORDER BY date, review_id) AS first_stars, count(*) AS rows
  FROM train GROUP BY ALL
),
ranked AS (
  SELECT c.*, s.similarity,
         (rank() OVER (PARTITION BY target_review_id ORDER BY s.similarity)
          + (count(*) OVER (PARTITION BY target_review_id, s.similarity) - 1) / 2.0)
         / count(*) OVER (PARTITION BY target_review_id) AS pct
  FROM cand c JOIN sim s ON s.user_id = c.target_user_id AND s.other_user_id = c.candidate_user_id
),
devs AS (
  SELECT r.*, f.first_stars - m.mean_stars AS dev
  FROM ranked r JOIN firsts f ON f.user_id = r.candidate_user_id AND f.business_id = r.business_id
  JOIN means m ON m.user_id = r.candidate_user_id
),
pshift AS (
  SELECT target_review_id, avg(dev) FILTER (WHERE pct > 0.8) AS shift,
         count(*) FILTER (WHERE pct > 0.8) AS n_neighbours
  FROM devs GROUP BY target_review_id
),
wshift AS (
  SELECT target_review_id,
         CASE WHEN sum(abs(similarity)) <> 0 THEN sum(similarity * dev) / sum(abs(similarity)) END AS shift,
         count(*) AS n_candidates
  FROM devs GROUP BY target_review_id
),
pred AS (
  SELECT w.review_id, w.user_id, w.business_id, w.stars_review AS stars, m.mean_stars AS baseline,
         coalesce(s.shift, 0) AS shift, coalesce(s.n_neighbours, 0) AS n_neighbours,
         CASE WHEN m.mean_stars + coalesce(s.shift, 0) > 5 THEN 5.0 ELSE m.mean_stars + coalesce(s.shift, 0) END
           AS prediction
  FROM warm w JOIN means m USING (user_id) LEFT JOIN pshift s ON s.target_review_id = w.review_id
),
idx AS (SELECT review_id, row_number() OVER (ORDER BY date, review_id) - 1 AS row_index FROM warm),
nrows AS (SELECT count(*) AS n, CAST({draws} AS BIGINT) AS m FROM warm),
draws AS (
  SELECT replicate, draw,
         CAST(('0x' || substr(md5(concat_ws(':', 0, replicate, draw)), 1, 12)) AS BIGINT) % nrows.n AS row_index
  FROM (SELECT r.r AS replicate, unnest(range(0, nrows.m)) AS draw FROM nrows, range(1, 11) r(r)) d, nrows
)
"""

TORONTO_ROWS_SQL = "toronto AS (SELECT * FROM prepared WHERE city = 'Toronto')"

NEIGHBOUR_CHAIN_SQL = TORONTO_ROWS_SQL + ",\n" + NEIGHBOUR_CHAIN_TEMPLATE.format(
    rows="toronto", split="test", tokens="text", draws="ceil(0.8 * count(*))"
).strip()
