from testdata_paths import tables

from starling.plans.neighbour_jobs import city_method_errors, text_tfidf_report
from starling.plans.settings_jobs import neighbour_settings


def test_settings_agree_with_the_plain_method(spark):
    root = tables("sf0.1")
    got = {(r.city, r.method, r.exclude_self, r.stop_words): r for r in neighbour_settings(spark, root).collect()}
    assert len(got) == 16
    for r in city_method_errors(spark, root).where("method = 'model'").collect():
        own = got[r.city, "percentile", False, False]
        assert own[f"{r.split}_rows"] == r.rows and abs(own[f"{r.split}_mape"] - r.mape) < 1e-9
    for city in ("Phoenix", "Toronto"):
        own = [r for key, r in got.items() if key[0] == city]
        best = [r for r in own if r.best]
        assert len(best) == 1 and best[0].validation_mape <= min(r.validation_mape for r in own) + 1e-9
        assert len({r.validation_mape for r in own}) > 2


def test_settings_without_active_reviewers(spark):
    got = neighbour_settings(spark, tables("sf0.001")).collect()
    assert len(got) == 16 and all(r.test_rows == r.validation_rows == 0 and r.test_mape is None for r in got)
    assert [(r.method, r.exclude_self, r.stop_words) for r in got if r.best] == [("percentile", False, False)] * 2


def test_stop_words_are_no_terms(spark):
    terms = lambda stop: {r.term for r in text_tfidf_report(spark, tables("sf0.1"), stop_words=stop).select("term").distinct().collect()}
    every, some = terms(()), terms(("pizza", "burger"))
    assert every - some == {"pizza", "burger"} & every and every > some
