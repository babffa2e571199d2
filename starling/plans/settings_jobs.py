"""Choosing the settings of the text neighbour method on validation reviews."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators import neighbours
from starling.operators.prepare import DEFAULT_CITIES
from starling.plans.common import materialise_prepared, read_prepared
from starling.plans.neighbour_jobs import persisted, sparse_similarity, text_tfidf_vectors
from starling.sources.tables import ensure_checkpoint_dir, write_parquet

STOP_WORDS = ("the", "and", "to", "was", "of", "for", "with", "very", "not", "show")
SETTING = ["city", "method", "exclude_self", "stop_words"]
SHIFTS = {"percentile": neighbours.percentile_shift_by_target, "weighted": neighbours.weighted_shift_by_target}


def _predictions(rows: DataFrame, city: str, stop_words: Sequence[str], folder: str) -> DataFrame:
    """Predictions of both held-out splits under every setting of one city.

    Similarities depend on the stop words only, so they are computed once for each choice of them.
    """
    train = neighbours.train_rows(rows, city)
    warm = neighbours.warm_start_rows(rows, city, "validation").unionByName(neighbours.warm_start_rows(rows, city, "test"))
    warm = persisted(warm, f"{folder}/warm")
    means = neighbours.user_means(train, None)
    candidates = neighbours.target_candidates(warm, train)
    parts = []
    for stopped in (False, True):
        vectors = persisted(text_tfidf_vectors(train, stop_words=stop_words if stopped else ()), f"{folder}/vectors-{stopped}")
        scored = sparse_similarity(vectors)(candidates)
        scored = persisted(scored, f"{folder}/scored-{stopped}")
        for exclude, (method, shift) in product((False, True), SHIFTS.items()):
            kept = scored.where("user_id <> other_user_id") if exclude else scored
            predicted = neighbours.predict_ratings(warm, means, shift(kept, means)).join(warm.select("review_id", "split"), "review_id")
            parts.append(predicted.select(
                F.lit(city).alias("city"), F.lit(method).alias("method"), F.lit(exclude).alias("exclude_self"), F.lit(stopped).alias("stop_words"),
                "split", "review_id", "stars", "baseline", "prediction",
            ))
    return reduce(DataFrame.unionByName, parts)


def neighbour_settings(spark: SparkSession, tables_dir: str, cities: Sequence[str] = DEFAULT_CITIES,
                       stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Whole job: validation and test error of every setting, with the best one of each city marked.

    Settings are the shift rule, whether authors count as their own neighbours, and whether
    the stop words are left out. Writes the settings table, which is returned, and the test
    predictions of each city's best setting.
    """
    ensure_checkpoint_dir(spark)
    run_dir, prepared_path = materialise_prepared(spark, tables_dir, "neighbour_settings", cities)
    parts = [
        _predictions(read_prepared(spark, prepared_path, city), city, stop_words, f"{run_dir}/city-{number}") for number, city in enumerate(cities)
    ]
    predictions = persisted(reduce(DataFrame.unionByName, parts), f"{run_dir}/all_predictions")
    error = F.abs((F.col("prediction") - F.col("stars")) / F.col("stars"))
    errors = predictions.groupBy(*SETTING).agg(*[
        column for split in ("validation", "test") for column in (
            F.count_if(F.col("split") == split).alias(f"{split}_rows"),
            F.avg(F.when(F.col("split") == split, error)).alias(f"{split}_mape"),
        )
    ])
    settings = spark.createDataFrame(list(product(cities, SHIFTS, (False, True), (False, True))), "city string, method string, exclude_self boolean, stop_words boolean")
    order = Window.partitionBy("city").orderBy(F.round("validation_mape", 9).asc_nulls_last(), "method", "exclude_self", "stop_words")
    zero = F.lit(0).cast("long")
    table = settings.join(errors, SETTING, "left").select(
        *SETTING, F.coalesce("validation_rows", zero).alias("validation_rows"), "validation_mape",
        F.coalesce("test_rows", zero).alias("test_rows"), "test_mape", (F.row_number().over(order) == 1).alias("best"),
    )
    table = persisted(table, f"{run_dir}/settings")
    best = predictions.where("split = 'test'").join(F.broadcast(table.where("best").select(*SETTING)), SETTING, "left_semi")  # one row per city
    write_parquet(best, f"{run_dir}/best_predictions")
    return table
