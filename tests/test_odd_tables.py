"""Key uniqueness and basic laws on the small tables with nulls, repeats and repeated keys."""

import pytest
from pyspark.sql import functions as F

from testdata_paths import tables
from starling.plans import als_jobs, neighbour_jobs, preparation, search_jobs

KEYED = [
    (preparation.review_snapshot_job, ["review_id"]),
    (preparation.prepare_reviews_job, ["review_id"]),
    (preparation.city_counts_report, ["city"]),
    (preparation.non_null_counts_report, ["business_id"]),
    (preparation.active_users_report, ["city", "user_id"]),
    (preparation.city_extract_job, ["review_id"]),
    (preparation.approx_distinct_reviewers_report, ["city"]),
    (preparation.word_tokens_report, ["review_id"]),
    (neighbour_jobs.user_means_report, ["city", "user_id"]),
    (neighbour_jobs.dedup_categories_report, ["review_id"]),
    (neighbour_jobs.first_rating_report, ["user_id", "business_id"]),
    (neighbour_jobs.neighbour_candidates_report, ["target_review_id", "candidate_review_id"]),
    (neighbour_jobs.predict_ratings_report, ["review_id"]),
    (als_jobs.encode_ids_report, ["kind", "id"]),
    (search_jobs.retrieval_corpus_report, ["review_id"]),
    (search_jobs.category_labels_report, ["business_id"]),
    (search_jobs.bag_of_words_report, ["review_id", "term"]),
]


@pytest.mark.parametrize("query, key", KEYED, ids=[q.__name__ for q, _ in KEYED])
def test_unique_keys_on_odd_tables(spark, query, key):
    df = query(spark, tables("odd"))
    assert df.groupBy(*key).count().filter(F.col("count") > 1).count() == 0


def test_snapshot_laws_on_odd_tables(spark):
    snap = preparation.review_snapshot_job(spark, tables("odd"))
    bad = snap.filter(~F.col("stars").between(1, 5) | F.col("review_ts").isNull() | (F.col("versions") < 1))
    assert bad.count() == 0


def test_city_counts_order_on_odd_tables(spark):
    rows = preparation.city_counts_report(spark, tables("odd")).collect()
    keys = [(-r["businesses"], r["city"].encode("utf-8")) for r in rows]
    assert keys == sorted(keys)
