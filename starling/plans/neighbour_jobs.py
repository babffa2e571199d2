"""Neighbour rating prediction jobs: profiles, vectors, similarities, predictions.

The six variants of the method are one chain with three choices: the profile
(review text or business categories), the vector space (TF-IDF, NMF factors
or learned embeddings) and the shift rule (percentile or weighted).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import word_tokens
from starling.operators import metrics, neighbours, sampling
from starling.operators.tfidf import tfidf
from starling.plans.common import materialise_prepared, prepared_from_tables, read_prepared
from starling.sources.tables import ensure_checkpoint_dir, write_json_record, write_parquet

SimilarityFn = Callable[[DataFrame], DataFrame]


def text_tfidf_vectors(train: DataFrame, min_df: int = 5, max_df: float = 0.8, stop_words: Sequence[str] = ()) -> DataFrame:
    """TF-IDF of each training reviewer's text profile, from per-review tokens."""
    n = train.select("user_id").distinct().count()
    tokens = train.select("user_id", F.explode(word_tokens(F.col("text"))).alias("term"))
    return tfidf(tokens, n, "user_id", min_df, max_df, stop_words)


def category_tfidf_vectors(train: DataFrame, min_df: int = 5, max_df: float = 0.8, stop_words: Sequence[str] = ()) -> DataFrame:
    """TF-IDF of each training reviewer's category profile, from per-row category strings."""
    n = train.select("user_id").distinct().count()
    tokens = train.select("user_id", F.explode(word_tokens(F.col("categories"))).alias("term"))
    return tfidf(tokens, n, "user_id", min_df, max_df, stop_words)


def sparse_similarity(vectors: DataFrame) -> SimilarityFn:
    packed = neighbours.pack_vectors(vectors)
    return lambda pairs: neighbours.sparse_pair_similarity(pairs, packed)


def city_rows(prepared: DataFrame, city: str, split: str, dedup: bool) -> tuple[DataFrame, DataFrame]:
    """(training rows, warm-start rows) of a city, optionally after category dedup."""
    rows = prepared.filter(F.col("city") == city)
    if dedup:
        rows = neighbours.dedup_categories(rows)
    train = rows.filter(F.col("split") == "train")
    warm = neighbours.warm_start_rows(rows, city, split)
    return train, warm


def neighbour_predictions(
    train: DataFrame,
    warm: DataFrame,
    vectors: neighbours.PackedVectors,
    method: str = "percentile",
    exclude_self: bool = False,
) -> DataFrame:
    """Prediction table (review_id, user_id, business_id, stars, baseline, shift, n_neighbours, prediction)."""
    means = neighbours.user_means(train, city=None)
    shifts = neighbours.target_shifts(warm, train, means, vectors, method, exclude_self)
    return neighbours.predict_ratings(warm, means, shifts)


def bootstrap_errors(predictions: DataFrame, replicates: int, seed: int, draws: int | None) -> DataFrame:
    """Per-replicate MAPE of model and baseline over portable bootstrap draws."""
    indexed = sampling.row_index(predictions.select("review_id", "date"))
    n = indexed.count()
    m = sampling.sample_size(n, draws)
    samples = sampling.bootstrap_samples(indexed, replicates, m, seed)
    return metrics.replicate_errors(predictions, samples, m)


def run_neighbour_job(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    vectors_for: Callable[[DataFrame, str, DataFrame], neighbours.PackedVectors],
    city: str = "Toronto",
    split: str = "test",
    replicates: int = 10,
    seed: int = 0,
    draws: int | None = None,
    dedup: bool = False,
    method: str = "percentile",
) -> DataFrame:
    """Whole job: prepare, predict held-out ratings, score bootstrap replicates.

    Writes the prepared partitions, the prediction table, the per-replicate
    errors and the parameters into one run folder, and returns the errors.
    ``vectors_for(train, run_dir, city_prepared)`` builds the profile
    vectors; it may tune on the city's validation rows.
    """
    ensure_checkpoint_dir(spark)
    run_dir, prepared_path = materialise_prepared(spark, tables_dir, job, [city])
    prepared = read_prepared(spark, prepared_path, city)
    train, warm = city_rows(prepared, city, split, dedup)
    vectors = vectors_for(train, run_dir, prepared)
    predictions = neighbour_predictions(train, warm, vectors, method).join(
        warm.select("review_id", "date"), "review_id"
    )
    write_parquet(predictions, f"{run_dir}/predictions")
    stored = spark.read.parquet(f"{run_dir}/predictions")
    errors = bootstrap_errors(stored, replicates, seed, draws)
    write_parquet(errors, f"{run_dir}/replicate_errors")
    write_json_record(
        spark,
        f"{run_dir}/parameters",
        {"job": job, "city": city, "split": split, "replicates": replicates, "seed": seed, "draws": draws,
         "dedup": dedup, "method": method},
    )
    return spark.read.parquet(f"{run_dir}/replicate_errors").select(
        F.col("replicate").cast("int"), "rows", "model_mape", "baseline_mape"
    )


def cf_text_tfidf(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test",
                  replicates: int = 10, seed: int = 0) -> DataFrame:
    """Text-profile TF-IDF neighbours, percentile rule, ceil(0.8 N) draws per replicate."""
    return run_neighbour_job(
        spark, tables_dir, "cf_text_tfidf",
        lambda train, run_dir, _: neighbours.pack_vectors(persisted(text_tfidf_vectors(train), f"{run_dir}/vectors")),
        city, split, replicates, seed,
    )


def cf_category_tfidf(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test",
                      replicates: int = 10, seed: int = 0, draws: int = 100) -> DataFrame:
    """Category-profile TF-IDF neighbours after category dedup, 100 draws per replicate."""
    return run_neighbour_job(
        spark, tables_dir, "cf_category_tfidf",
        lambda train, run_dir, _: neighbours.pack_vectors(persisted(category_tfidf_vectors(train), f"{run_dir}/vectors")),
        city, split, replicates, seed, draws, dedup=True,
    )


def persisted(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (a folder of this run) and read it back, cutting lineage."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


# ---- single-step reports over the raw tables -------------------------------------------


def _city_frames(spark: SparkSession, tables_dir: str, city: str, split: str, dedup: bool = False):
    prepared = prepared_from_tables(spark, tables_dir, [city])
    return city_rows(prepared, city, split, dedup)


def warm_start_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test") -> DataFrame:
    return neighbours.warm_start_rows(prepared_from_tables(spark, tables_dir, [city]), city, split)


def shared_keys_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test") -> DataFrame:
    return neighbours.shared_keys(prepared_from_tables(spark, tables_dir, [city]), city, split)


def user_means_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    return neighbours.user_means(prepared_from_tables(spark, tables_dir, [city]), city)


def baseline_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test") -> DataFrame:
    prepared = prepared_from_tables(spark, tables_dir, [city])
    return neighbours.baseline_ratings(
        neighbours.warm_start_rows(prepared, city, split), neighbours.user_means(prepared, city)
    )


def text_profiles_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    train, _ = _city_frames(spark, tables_dir, city, "test")
    return neighbours.text_profiles(train)


def dedup_categories_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    prepared = prepared_from_tables(spark, tables_dir, [city]).filter(F.col("city") == city)
    return neighbours.dedup_categories(prepared)


def category_profiles_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", dedup: bool = True) -> DataFrame:
    train, _ = _city_frames(spark, tables_dir, city, "test", dedup)
    return neighbours.category_profiles(train)


def text_tfidf_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", stop_words: Sequence[str] = ()) -> DataFrame:
    train, _ = _city_frames(spark, tables_dir, city, "test")
    return text_tfidf_vectors(train, stop_words=stop_words)


def category_tfidf_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", stop_words: Sequence[str] = ()) -> DataFrame:
    train, _ = _city_frames(spark, tables_dir, city, "test", dedup=True)
    return category_tfidf_vectors(train, stop_words=stop_words)


def first_rating_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    train, _ = _city_frames(spark, tables_dir, city, "test")
    return neighbours.first_rating(train)


def neighbour_candidates_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test") -> DataFrame:
    ensure_checkpoint_dir(spark)
    prepared = prepared_from_tables(spark, tables_dir, [city]).select(
        "review_id", "city", "split", "user_id", "business_id", "stars_review", "date"
    ).checkpoint()
    train, warm = city_rows(prepared, city, split, False)
    return neighbours.neighbour_candidates(warm, train)


def user_pair_similarity_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test") -> DataFrame:
    train, warm = _city_frames(spark, tables_dir, city, split)
    pairs = neighbours.user_pairs(neighbours.target_candidates(warm, train))
    return sparse_similarity(text_tfidf_vectors(train))(pairs)


def _scored_candidates(spark, tables_dir, city, split):
    train, warm = _city_frames(spark, tables_dir, city, split)
    candidates = neighbours.target_candidates(warm, train)
    return train, warm, sparse_similarity(text_tfidf_vectors(train))(candidates)


def percentile_neighbours_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test") -> DataFrame:
    """Kept candidate rows per target review, with similarity and percentile rank."""
    train, warm, scored = _scored_candidates(spark, tables_dir, city, split)
    kept = neighbours.percentile_ranks(scored).filter(F.col("pct") > neighbours.PERCENTILE)
    rows = neighbours.expand_to_rows(warm, kept.drop("multiplicity", "first_stars"))
    candidates = train.select(
        "business_id", F.col("user_id").alias("other_user_id"), F.col("review_id").alias("candidate_review_id")
    )
    return rows.join(candidates, ["business_id", "other_user_id"]).select(
        "target_review_id",
        "candidate_review_id",
        F.col("other_user_id").alias("candidate_user_id"),
        "similarity",
        "pct",
    )


def percentile_shift_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test") -> DataFrame:
    train, warm, scored = _scored_candidates(spark, tables_dir, city, split)
    shifts = neighbours.percentile_shift_by_target(scored, neighbours.user_means(train, None))
    return neighbours.expand_to_rows(warm, shifts).select("target_review_id", "shift", "n_neighbours")


def weighted_shift_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test") -> DataFrame:
    train, warm, scored = _scored_candidates(spark, tables_dir, city, split)
    shifts = neighbours.weighted_shift_by_target(scored, neighbours.user_means(train, None))
    return neighbours.expand_to_rows(warm, shifts).select(
        "target_review_id", "shift", F.col("n_neighbours").alias("n_candidates")
    )


def predict_ratings_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test",
                           method: str = "percentile") -> DataFrame:
    train, warm = _city_frames(spark, tables_dir, city, split)
    return neighbour_predictions(train, warm, neighbours.pack_vectors(text_tfidf_vectors(train)), method)


def rating_errors_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test") -> DataFrame:
    return metrics.rating_errors(predict_ratings_report(spark, tables_dir, city, split))


def city_method_errors(spark: SparkSession, tables_dir: str, cities: Sequence[str] = ("Phoenix", "Toronto"),
                       splits: Sequence[str] = ("validation", "test")) -> DataFrame:
    """Model and baseline errors of every (city, held-out split), scored in one aggregation."""
    ensure_checkpoint_dir(spark)
    run_dir, prepared_path = materialise_prepared(spark, tables_dir, "city_method_errors", cities)
    parts = []
    for city in cities:
        prepared = read_prepared(spark, prepared_path, city)
        train = prepared.filter(F.col("split") == "train")
        vectors = neighbours.pack_vectors(persisted(text_tfidf_vectors(train), f"{run_dir}/vectors/{_safe(city)}"))
        for split in splits:
            warm = neighbours.warm_start_rows(prepared, city, split)
            parts.append(
                neighbour_predictions(train, warm, vectors).select(
                    F.lit(city).alias("city"), F.lit(split).alias("split"), "stars", "prediction", "baseline"
                )
            )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return metrics.rating_errors(union, ["city", "split"])


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name)


def row_index_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test", prefix: str = "test") -> DataFrame:
    _, warm = _city_frames(spark, tables_dir, city, split)
    return sampling.row_index(warm, prefix=prefix).select("review_id", "row_index", "tag")


def bootstrap_samples_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test",
                             replicates: int = 10, seed: int = 0, draws: int | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    _, warm = _city_frames(spark, tables_dir, city, split)
    indexed = sampling.row_index(warm)
    return sampling.bootstrap_samples(indexed, replicates, draws, seed)


def bootstrap_compare_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.bootstrap_compare(cf_text_tfidf(spark, tables_dir))


def approx_similar_users_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", k: int = 10) -> DataFrame:
    """Each training reviewer's approximate ``k`` most similar reviewers by text TF-IDF."""
    from starling.operators.approx_neighbours import approx_similar_users

    ensure_checkpoint_dir(spark)
    train, _ = _city_frames(spark, tables_dir, city, "test")
    return approx_similar_users(text_tfidf_vectors(train).checkpoint(), k)
