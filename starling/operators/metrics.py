"""Error and ranking measures as grouped aggregations.

Every measure takes optional grouping columns so that cities, splits,
replicates and methods are scored in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.sources.tables import ensure_checkpoint_dir

LOG_LOSS_EPS = 1e-15


def rating_error_columns(prediction: F.Column, truth: F.Column) -> list[F.Column]:
    err = prediction - truth
    mae = F.avg(F.abs(err))
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.try_divide(err, truth))).alias("mape"),
        mae.alias("mae"),
        F.sqrt(mae).alias("root_mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    ]


def rating_errors(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """mape, mae, root_mae and rmse of model and baseline, per group and method.

    ``predictions`` needs stars, prediction and baseline. Both methods are
    scored in one aggregation over a two-row explode. Without groups there are always
    two rows, with zero ``rows`` and null errors when nothing was scored.
    """
    long = predictions.select(
        *group_by,
        F.col("stars").cast("double").alias("y"),
        F.explode(
            F.array(
                F.struct(F.lit("model").alias("method"), F.col("prediction").alias("p")),
                F.struct(F.lit("baseline").alias("method"), F.col("baseline").alias("p")),
            )
        ).alias("m"),
    ).select(*group_by, "y", "m.method", "m.p")
    errors = long.groupBy(*group_by, "method").agg(*rating_error_columns(F.col("p"), F.col("y")))
    if group_by:
        return errors
    methods = predictions.sparkSession.createDataFrame([("model",), ("baseline",)], "method string")
    return methods.join(errors, "method", "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")))


def replicate_errors(predictions: DataFrame, samples: DataFrame, draws: int) -> DataFrame:
    """Per-replicate MAPE of model and baseline; a row drawn k times counts k times."""
    joined = samples.join(predictions.select("review_id", "stars", "prediction", "baseline"), "review_id")
    y = F.col("stars").cast("double")
    return joined.groupBy("replicate").agg(
        F.lit(draws).cast("long").alias("rows"),
        F.avg(F.abs(F.try_divide(F.col("prediction") - y, y))).alias("model_mape"),
        F.avg(F.abs(F.try_divide(F.col("baseline") - y, y))).alias("baseline_mape"),
    ).select("replicate", "rows", "model_mape", "baseline_mape")


def bootstrap_compare(per_replicate: DataFrame) -> DataFrame:
    """Mean, sample deviation and wins of model and baseline MAPE across replicates."""
    long = per_replicate.select(
        F.explode(
            F.array(
                F.struct(F.lit("model").alias("method"), F.col("model_mape").alias("mape"), F.col("baseline_mape").alias("other")),
                F.struct(F.lit("baseline").alias("method"), F.col("baseline_mape").alias("mape"), F.col("model_mape").alias("other")),
            )
        ).alias("m")
    ).select("m.*")
    return long.groupBy("method").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("mape").alias("mean_mape"),
        F.stddev_samp("mape").alias("sd_mape"),
        F.count_if(F.col("mape") < F.col("other")).alias("wins"),
    )


def minmax_scale(scored: DataFrame, value: str = "raw", out: str = "score", group_by: Sequence[str] = ()) -> DataFrame:
    """(x - min) / (max - min) over the table or per group; null when max equals min.

    The bounds are a grouped aggregate (one row per group) joined back, so a
    large group is never gathered into one task as a window partition would be.
    """
    bounds = scored.groupBy(*group_by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    joined = scored.join(bounds, list(group_by)) if group_by else scored.crossJoin(F.broadcast(bounds))
    return joined.withColumn(
        out, F.when(F.col("_hi") > F.col("_lo"), (F.col(value) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    ).drop("_lo", "_hi")


def ranking_metrics(scored: DataFrame, score: str = "score", label: str = "y", group_by: Sequence[str] = ()) -> DataFrame:
    """Average precision, ROC AUC and log loss per group.

    Scores are collapsed to (group, distinct score, positives, rows) and dealt to
    tasks by ranges of descending score. Running sums are windows within a range,
    moved on by the totals of the ranges before it, so no task sees a whole group.
    """
    valid = scored.filter(F.col(score).isNotNull())
    ensure_checkpoint_dir(scored.sparkSession)
    by_score = (
        valid.groupBy(*group_by, score)
        .agg(F.sum(F.col(label).cast("long")).alias("_pos"), F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(*group_by, F.col(score).desc())
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    # One row for each group and range.
    sums = by_score.groupBy(*group_by, "_range").agg(F.sum("_pos").alias("_range_pos"), F.sum("_n").alias("_range_n"))
    g = Window.partitionBy(*group_by) if group_by else Window.partitionBy(F.lit(0))
    until = g.orderBy("_range")
    sums = sums.select(
        *group_by, "_range",
        (F.sum("_range_pos").over(until) - F.col("_range_pos")).alias("_pos_before"),
        (F.sum("_range_n").over(until) - F.col("_range_n")).alias("_n_before"),
        F.sum("_range_pos").over(g).alias("_all_pos"), F.sum("_range_n").over(g).alias("_all_n"),
    )
    by_score = by_score.join(sums, [*group_by, "_range"])
    within = Window.partitionBy(*group_by, "_range").orderBy(F.col(score).desc())
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tp = F.col("_pos_before") + F.sum("_pos").over(within)
    seen = F.col("_n_before") + F.sum("_n").over(within)
    total_pos, total = F.col("_all_pos"), F.col("_all_n")
    neg_here = F.col("_n") - F.col("_pos")
    neg_below = (total - seen) - (total_pos - tp)
    steps = by_score.select(
        *group_by,
        (F.col("_pos") * (tp / seen)).alias("_ap"),
        (F.col("_pos") * (neg_below + 0.5 * neg_here)).alias("_auc"),
        total_pos.alias("_P"),
        (total - total_pos).alias("_N"),
    )
    ranks = steps.groupBy(*group_by).agg(
        # Mathematically at most 1; the clamp only removes floating-point excess.
        F.when(F.first("_P") > 0, F.least(F.sum("_ap") / F.first("_P"), F.lit(1.0))).alias("average_precision"),
        F.when((F.first("_P") > 0) & (F.first("_N") > 0), F.sum("_auc") / (F.first("_P") * F.first("_N"))).alias("roc_auc"),
    )
    p = F.least(F.greatest(F.col(score), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    y = F.col(label).cast("double")
    losses = valid.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(label).cast("long")).alias("positives"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    )
    if group_by:
        return losses.join(ranks, list(group_by), "left")
    return losses.crossJoin(ranks)


def threshold_metrics(scored: DataFrame, threshold: float = 0.9999, score: str = "score", label: str = "y", group_by: Sequence[str] = ()) -> DataFrame:
    """Accuracy, precision and recall of ``score > threshold`` against the label."""
    valid = scored.filter(F.col(score).isNotNull())
    pred = F.col(score) > threshold
    actual = F.col(label) == 1
    agg = valid.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(pred == actual).alias("_correct"),
        F.count_if(pred & actual).alias("_tp"),
        F.count_if(pred).alias("predicted_positive"),
        F.count_if(actual).alias("actual_positive"),
    )
    return agg.select(
        *group_by,
        (F.col("_correct") / F.col("_n")).alias("accuracy"),
        F.when(F.col("predicted_positive") > 0, F.col("_tp") / F.col("predicted_positive")).otherwise(0.0).alias("precision"),
        F.when(F.col("actual_positive") > 0, F.col("_tp") / F.col("actual_positive")).otherwise(0.0).alias("recall"),
        "predicted_positive",
        "actual_positive",
    )
