"""Matrix-factorisation jobs: fit on a city's training ratings, score held-out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import als, neighbours, sampling
from starling.plans.common import materialise_prepared, prepared_from_tables, read_prepared
from starling.sources.tables import ensure_checkpoint_dir, write_parquet


def _city(spark: SparkSession, tables_dir: str, city: str):
    prepared = prepared_from_tables(spark, tables_dir, [city]).filter(F.col("city") == city)
    return prepared, neighbours.train_rows(prepared, city)


def encode_ids_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    _, train = _city(spark, tables_dir, city)
    return als.encode_ids(train)


def _fit(train: DataFrame, codes: DataFrame, rank: int, iterations: int, reg: float, seed: int):
    return als.fit_als(als.rating_rows(train, codes), rank, iterations, reg, seed)


def als_factors_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", rank: int = 5,
                       iterations: int = 20, reg: float = 0.01, seed: int = 0) -> DataFrame:
    ensure_checkpoint_dir(spark)
    _, train = _city(spark, tables_dir, city)
    codes = als.encode_ids(train).checkpoint()
    return als.factor_table(_fit(train, codes, rank, iterations, reg, seed), codes)


def als_predict_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", split: str = "test",
                       rank: int = 5, iterations: int = 20, reg: float = 0.01, seed: int = 0) -> DataFrame:
    ensure_checkpoint_dir(spark)
    prepared, train = _city(spark, tables_dir, city)
    codes = als.encode_ids(train).checkpoint()
    model = _fit(train, codes, rank, iterations, reg, seed)
    warm = neighbours.warm_start_rows(prepared, city, split)
    return als.predict(model, warm, codes).select(
        "review_id", "user_code", "business_code", F.col("stars_review").alias("stars"), "prediction"
    )


def _evaluate(train: DataFrame, held: DataFrame, codes: DataFrame, held_split: str, rank: int, iterations: int,
              reg: float, seed: int, model_path: str | None = None) -> DataFrame:
    model = _fit(train, codes, rank, iterations, reg, seed)
    if model and model_path:
        model.save(model_path)
    return als.split_errors(als.predict(model, train, codes), "train").unionByName(
        als.split_errors(als.predict(model, held, codes), held_split)
    )


def _test_sample(warm: DataFrame, seed: int) -> DataFrame:
    indexed = sampling.row_index(warm)
    samples = sampling.bootstrap_samples(indexed, replicates=1, seed=seed).filter(F.col("replicate") == 1)
    return samples.join(warm, "review_id").drop("replicate", "draw")


def als_validate_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", rank: int = 5,
                        iterations: int = 20, reg: float = 0.01, seed: int = 0) -> DataFrame:
    ensure_checkpoint_dir(spark)
    prepared, train = _city(spark, tables_dir, city)
    codes = als.encode_ids(train).checkpoint()
    warm = neighbours.warm_start_rows(prepared, city, "validation")
    return _evaluate(train, warm, codes, "validation", rank, iterations, reg, seed)


def als_test_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", rank: int = 5,
                    iterations: int = 20, reg: float = 0.01, seed: int = 0) -> DataFrame:
    ensure_checkpoint_dir(spark)
    prepared, train = _city(spark, tables_dir, city)
    codes = als.encode_ids(train).checkpoint()
    warm = neighbours.warm_start_rows(prepared, city, "test")
    return _evaluate(train, _test_sample(warm, seed), codes, "test", rank, iterations, reg, seed)


def als_evaluation(spark: SparkSession, tables_dir: str, city: str = "Toronto",
                   validate_settings: tuple[int, int, float] = (10, 10, 0.001),
                   test_settings: tuple[int, int, float] = (15, 10, 0.5), seed: int = 0) -> DataFrame:
    """Whole job: validate and test ALS with two settings; models and errors are written."""
    ensure_checkpoint_dir(spark)
    run_dir, prepared_path = materialise_prepared(spark, tables_dir, "als_evaluation", [city])
    prepared = read_prepared(spark, prepared_path, city)
    train = prepared.filter(F.col("split") == "train")
    codes_path = write_parquet(als.encode_ids(train), f"{run_dir}/codes")
    codes = spark.read.parquet(codes_path)
    parts = []
    for stage, held_split, (rank, iterations, reg) in (
        ("validate", "validation", validate_settings),
        ("test", "test", test_settings),
    ):
        warm = neighbours.warm_start_rows(prepared, city, held_split)
        held = warm if stage == "validate" else _test_sample(warm, seed)
        errors = _evaluate(train, held, codes, held_split, rank, iterations, reg, seed, f"{run_dir}/model_{stage}")
        parts.append(
            errors.select(
                F.lit(stage).alias("stage"), "split", F.lit(rank).alias("rank"), F.lit(iterations).alias("iterations"),
                F.lit(float(reg)).alias("reg"), "rows", "root_mae", "mae", "rmse",
            )
        )
    path = write_parquet(parts[0].unionByName(parts[1]), f"{run_dir}/errors")
    return spark.read.parquet(path)
