import math

from starling.operators import metrics


def test_ranking_metrics_example(spark):
    df = spark.createDataFrame([(1, 1.0), (0, .75), (1, .75), (0, .25), (0, 0.0)], "y int, score double")
    r = metrics.ranking_metrics(df).first()
    assert (round(r["average_precision"], 6), round(r["roc_auc"], 6), round(r["log_loss"], 6)) == (0.833333, 0.916667, 0.392332)
    assert (r["rows"], r["positives"]) == (5, 2)


def test_ranking_metrics_without_positives(spark):
    df = spark.createDataFrame([(0, .5), (0, .2)], "y int, score double")
    r = metrics.ranking_metrics(df).first()
    assert r["average_precision"] is None and r["roc_auc"] is None


def test_threshold_metrics_example(spark):
    df = spark.createDataFrame([(1, 1.0), (0, .75), (1, .75), (0, .25), (0, 0.0), (1, None)], "y int, score double")
    r = metrics.threshold_metrics(df, 0.9999).first()
    assert (r["accuracy"], r["precision"], r["recall"], r["predicted_positive"], r["actual_positive"]) == (0.8, 1.0, 0.5, 1, 2)


def test_minmax_constant_gives_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "id string, raw double")
    assert [r["score"] for r in metrics.minmax_scale(df).collect()] == [None, None]


def test_bootstrap_compare(spark):
    df = spark.createDataFrame([(1, .2, .3), (2, .4, .3), (3, .3, .3)], "replicate int, model_mape double, baseline_mape double")
    got = {r["method"]: r for r in metrics.bootstrap_compare(df).collect()}
    assert got["model"]["wins"] == 1 and got["baseline"]["wins"] == 1
    assert math.isclose(got["model"]["mean_mape"], 0.3) and math.isclose(got["model"]["sd_mape"], 0.1)
