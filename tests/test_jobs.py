"""Laws of the whole jobs on the sf0.01 tables."""

import math

from starling.operators import neighbours
from starling.plans import als_jobs, search_jobs
from starling.plans.common import prepared_from_tables
from testdata_paths import tables


def test_review_search_metrics_are_bounded(spark):
    rows = search_jobs.review_search(spark, tables("sf0.01")).collect()
    assert {(r["method"], r["label"]) for r in rows} == {
        ("semantic", "show"), ("topic", "show"), ("nb", "beverage"), ("nb", "Pizza_Italian")}
    for r in rows:
        for name in ("average_precision", "roc_auc", "accuracy"):
            assert r[name] is None or 0.0 <= r[name] <= 1.0
        assert math.isfinite(r["log_loss"]) and r["log_loss"] >= 0


def test_als_evaluation_rows_and_identities(spark):
    root = tables("sf0.01")
    rows = {(r["stage"], r["split"]): r for r in als_jobs.als_evaluation(spark, root).collect()}
    prepared = prepared_from_tables(spark, root)
    n_train = neighbours.train_rows(prepared, "Toronto").count()
    n_valid = neighbours.warm_start_rows(prepared, "Toronto", "validation").count()
    n_test = neighbours.warm_start_rows(prepared, "Toronto", "test").count()
    assert rows[("validate", "train")]["rows"] == n_train == rows[("test", "train")]["rows"]
    assert rows[("validate", "validation")]["rows"] == n_valid
    assert rows[("test", "test")]["rows"] == math.ceil(0.8 * n_test)
    assert (rows[("test", "test")]["rank"], rows[("test", "test")]["reg"]) == (15, 0.5)
    for r in rows.values():
        assert math.isclose(r["root_mae"] ** 2, r["mae"], rel_tol=1e-9)
        assert r["rmse"] >= r["mae"] >= 0
