"""Spark results against the DuckDB reference SQL, on the sf0.01 tables."""

import duckdb
import pandas as pd
import pytest

from testdata_paths import tables
from starling import reference_sql
from starling.plans import als_jobs, neighbour_jobs, preparation, restaurant_jobs, search_jobs

QUERIES = {
    "review_snapshot": preparation.review_snapshot_job,
    "city_counts": preparation.city_counts_report,
    "non_null_counts": preparation.non_null_counts_report,
    "duplicate_business_ids": preparation.duplicate_business_ids_report,
    "prepare_reviews": preparation.prepare_reviews_job,
    "active_users": preparation.active_users_report,
    "city_extract": preparation.city_extract_job,
    "warm_start_rows": neighbour_jobs.warm_start_report,
    "shared_keys": neighbour_jobs.shared_keys_report,
    "user_means": neighbour_jobs.user_means_report,
    "baseline_ratings": neighbour_jobs.baseline_report,
    "text_profiles": neighbour_jobs.text_profiles_report,
    "dedup_categories": neighbour_jobs.dedup_categories_report,
    "category_profiles": neighbour_jobs.category_profiles_report,
    "text_tfidf": neighbour_jobs.text_tfidf_report,
    "first_rating": neighbour_jobs.first_rating_report,
    "neighbour_candidates": neighbour_jobs.neighbour_candidates_report,
    "user_pair_similarity": neighbour_jobs.user_pair_similarity_report,
    "percentile_neighbours": neighbour_jobs.percentile_neighbours_report,
    "percentile_shift": neighbour_jobs.percentile_shift_report,
    "weighted_shift": neighbour_jobs.weighted_shift_report,
    "predict_ratings": neighbour_jobs.predict_ratings_report,
    "rating_errors": neighbour_jobs.rating_errors_report,
    "row_index": neighbour_jobs.row_index_report,
    "bootstrap_samples": neighbour_jobs.bootstrap_samples_report,
    "cf_text_tfidf": neighbour_jobs.cf_text_tfidf,
    "encode_ids": als_jobs.encode_ids_report,
    "csv_round_trip": preparation.csv_round_trip_job,
    "normalise_text": preparation.normalise_text_report,
    "word_tokens": preparation.word_tokens_report,
    "search_restaurants": restaurant_jobs.search_restaurants,
    "category_labels": search_jobs.category_labels_report,
    "retrieval_corpus": search_jobs.retrieval_corpus_report,
    "category_tfidf": neighbour_jobs.category_tfidf_report,
    "cf_category_tfidf": neighbour_jobs.cf_category_tfidf,
    "bootstrap_compare": neighbour_jobs.bootstrap_compare_report,
    "city_method_errors": neighbour_jobs.city_method_errors,
    "review_tokens": search_jobs.review_tokens_report,
    "lemmatise": search_jobs.lemmatise_report,
    "clean_tokens": search_jobs.clean_tokens_report,
    "vocabulary": search_jobs.vocabulary_report,
    "bag_of_words": search_jobs.bag_of_words_report,
    "nb_scores": search_jobs.nb_scores_report,
    "nb_report": search_jobs.nb_report_report,
}

# The neighbour chain has reviewers enough for non-empty TF-IDF only at sf0.1.
LARGER = ["text_tfidf", "percentile_neighbours", "cf_text_tfidf", "cf_category_tfidf", "city_method_errors"]


def _connect(scale: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in ("business", "reviewer", "review", "review_feed", "lexicon"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables(scale)}/{name}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck():
    return _connect("sf0.01")


@pytest.fixture(scope="module")
def duck_larger():
    return _connect("sf0.1")


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c], utc=True).dt.tz_localize(None)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, tuple)) or hasattr(v, "tolist") else v)
    return df


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, duck, name):
    _compare(QUERIES[name](spark, tables("sf0.01")).toPandas(), duck.sql(reference_sql.queries()[name]).df())


@pytest.mark.parametrize("name", LARGER)
def test_matches_reference_sql_larger(spark, duck_larger, name):
    _compare(QUERIES[name](spark, tables("sf0.1")).toPandas(), duck_larger.sql(reference_sql.queries()[name]).df())


def _compare(got: pd.DataFrame, want: pd.DataFrame) -> None:
    got, want = _normal(got), _normal(want)
    assert list(want.columns) == list(got.columns)
    cols = list(got.columns)
    got = got.sort_values(cols).reset_index(drop=True)
    want = want[cols].sort_values(cols).reset_index(drop=True)
    assert len(got) == len(want)
    for c in cols:
        if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(want[c]):
            pd.testing.assert_series_equal(got[c].astype(float), want[c].astype(float), check_names=False, atol=1e-6, rtol=0)
        else:
            assert (got[c].isna() == want[c].isna()).all()
            assert (got[c][got[c].notna()] == want[c][want[c].notna()]).all(), c
