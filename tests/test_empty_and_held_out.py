import math
import re

import pytest
from testdata_paths import tables

from starling.operators.corpus import CATEGORY_LABELS
from starling.plans import als_jobs, neighbour_jobs, search_jobs
from starling.plans.common import snapshot_from_tables
from starling.sources.json_io import CORRUPT, read_json_lines
from starling.sources.tables import read_table


@pytest.mark.parametrize("job, rows", [
    (als_jobs.als_factors_report, 0), (als_jobs.als_predict_report, 0), (als_jobs.als_validate_report, 2),
    (als_jobs.als_test_report, 2), (als_jobs.als_evaluation, 4), (neighbour_jobs.rating_errors_report, 2),
])
def test_city_without_active_reviewers(spark, job, rows):
    got = job(spark, tables("sf0.001")).collect()
    assert len(got) == rows and all(r.rows == 0 and r.rmse is None for r in got)


def test_only_lines_with_an_object_are_rows(spark, scratch):
    lines = ['{"a": 1}', '[{"a": 2}, {"a": 3}]', "5", "null", '"{"', '{"a": ', "", ' {"b": 0}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/lines")
    got = read_json_lines(spark, f"{scratch}/lines", spark.createDataFrame([], "a long").schema).collect()
    assert sorted(r[CORRUPT] for r in got if r[CORRUPT]) == sorted(lines[1:6])
    assert sorted(str(r.a) for r in got if not r[CORRUPT]) == ["1", "None"]


def test_held_out_classifier_equals_the_formula(spark):
    root = tables("sf0.001")
    got = {(r.review_id, r.label): r for r in search_jobs.nb_held_out(spark, root).collect()}
    lemmas = {r.word: r.lemma for r in read_table(spark, root, "lexicon").collect()}
    reviews = {r.review_id: r for r in search_jobs.corpus_from_tables(spark, root).collect()}
    vocab = {r.term for r in search_jobs.vocabulary_report(spark, root).collect()}
    known = {}
    for r in search_jobs.bag_of_words_report(spark, root).collect():
        known.setdefault(r.review_id, set()).add(r.term)
    others = [r for r in snapshot_from_tables(spark, root).collect() if r.text is not None and r.review_id not in reviews]
    assert len(got) == 2 * len(others) > 0
    categories = {r.business_id: r.categories or "" for r in read_table(spark, root, "business").collect()}
    for label in ("beverage", "Pizza_Italian"):
        y = {k: any(x in categories[r.business_id] for x in CATEGORY_LABELS[label]) for k, r in reviews.items()}
        chance = {}
        for c in (True, False):
            own = [known.get(k, set()) for k in reviews if y[k] is c]
            chance[c] = len(own) / len(reviews), {t: (sum(t in x for x in own) + 1) / (len(own) + 2) for t in vocab}
        for r in others[:40]:
            # Plain words are enough here: terms with other signs split into them again.
            words = {w for t in re.findall(r"[\w'’]+", r.text.lower()) for w in re.findall(r"\w{2,}", lemmas.get(t, t))}
            score = {c: math.log(prior) + sum(math.log(p if t in words else 1 - p) for t, p in own.items()) for c, (prior, own) in chance.items()}
            want = 1 / (1 + math.exp(score[False] - score[True]))
            assert abs(got[r.review_id, label].probability - want) < 1e-9
            assert got[r.review_id, label].y == any(x in categories[r.business_id] for x in CATEGORY_LABELS[label])
