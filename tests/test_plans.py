import contextlib
import io

from testdata_paths import tables
from starling.plans import neighbour_jobs, preparation


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_neighbour_chain_stays_in_the_jvm(spark):
    plan = plan_text(neighbour_jobs.predict_ratings_report(spark, tables("sf0.01")))
    for banned in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_city_filter_and_columns_reach_the_scan(spark):
    plan = plan_text(preparation.city_counts_report(spark, tables("sf0.01")))
    assert "PushedFilters: [IsNotNull(city)]" in plan
    assert "ReadSchema: struct<business_id:string,city:string>" in plan
    prepared = plan_text(preparation.active_users_report(spark, tables("sf0.01")))
    assert "In(city, [Phoenix,Toronto])" in prepared
