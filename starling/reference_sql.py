"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each statement runs over views named after the raw tables (business,
reviewer, review, review_feed, lexicon). The pieces live beside the operator
code they describe; this module assembles the full statements.
"""

from __future__ import annotations

from starling.operators.checks import CITY_COUNTS_SQL, DUPLICATE_BUSINESS_IDS_SQL, NON_NULL_COUNTS_SQL
from starling.operators.corpus import CATEGORY_LABELS
from starling.operators.neighbours import NEIGHBOUR_CHAIN_SQL, NEIGHBOUR_CHAIN_TEMPLATE
from starling.operators.prepare import PREPARED_SQL_BODY
from starling.operators.restaurant_search import RESTAURANT_SEARCH_SQL
from starling.operators.snapshot import REVIEW_SNAPSHOT_SQL


def _with_prepared(tail_ctes: str, select: str) -> str:
    ctes = f"snapshot AS ({REVIEW_SNAPSHOT_SQL}),\n{PREPARED_SQL_BODY.strip()}"
    if tail_ctes:
        ctes += ",\n" + tail_ctes.strip()
    return f"WITH {ctes}\n{select}"


def _chain(select: str) -> str:
    return _with_prepared(NEIGHBOUR_CHAIN_SQL, select)


ACTIVE_USERS_SQL = _with_prepared(
    "",
    """SELECT city, user_id, count(*) AS counts, count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'validation') AS validation_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows
FROM prepared GROUP BY city, user_id""",
)

CITY_EXTRACT_SQL = f"""
WITH snapshot AS ({REVIEW_SNAPSHOT_SQL}),
biz AS (SELECT DISTINCT business_id, name, stars, review_count, categories FROM business WHERE city = 'Toronto')
SELECT s.review_id, s.business_id, b.name AS name_x, s.user_id, u.name AS name_y, b.stars AS stars_x,
       b.review_count AS review_count_x, b.categories, s.stars AS stars_y, s.review_date AS date, s.text,
       s.useful AS useful_x, s.funny AS funny_x, s.cool AS cool_x, u.friends
FROM snapshot s JOIN biz b USING (business_id) JOIN reviewer u USING (user_id)
"""


TEXT_PROFILES_SELECT = r"""
SELECT user_id,
       lower(replace(replace(regexp_replace(string_agg(text, ' ' ORDER BY date, review_id),
                                            '[^\p{L}\p{N}_\s]', ' ', 'g'), chr(10), ' '), chr(13), ' ')) AS profile,
       count(*) AS reviews
FROM train GROUP BY user_id
"""

DEDUP_CTE = """
dedup AS (
  SELECT review_id, city, split, user_id, business_id, categories, stars_review, date FROM (
    SELECT *, row_number() OVER (PARTITION BY split, categories ORDER BY date, review_id) AS rn
    FROM prepared WHERE city = 'Toronto'
  ) WHERE rn = 1
)
"""


CATEGORY_CHAIN_SQL = DEDUP_CTE.strip() + ",\n" + NEIGHBOUR_CHAIN_TEMPLATE.format(
    rows="dedup", split="test", tokens="categories", draws="100"
).strip()

CF_REPLICATES_SELECT = (
    "SELECT replicate::INTEGER AS replicate, count(*) AS rows, "
    "avg(abs((prediction - stars) / stars)) AS model_mape, avg(abs((baseline - stars) / stars)) AS baseline_mape "
    "FROM draws JOIN idx USING (row_index) JOIN pred USING (review_id) GROUP BY replicate"
)


def _quoted(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


CATEGORY_LABELS_SQL = "SELECT business_id, " + ", ".join(
    "CAST(coalesce(" + " OR ".join(f"contains(categories, {_quoted(n)})" for n in needles) + f", false) AS INTEGER) AS {name}"
    for name, needles in CATEGORY_LABELS.items()
) + " FROM (SELECT DISTINCT business_id, categories FROM business)"

RETRIEVAL_CORPUS_SQL = f"""
WITH snapshot AS ({REVIEW_SNAPSHOT_SQL}),
biz AS (SELECT DISTINCT business_id, categories FROM business WHERE city = 'Toronto'),
ext AS (
  SELECT s.review_id, s.business_id, s.user_id, b.categories, s.stars AS stars_y, s.review_date AS date, s.text
  FROM snapshot s JOIN biz b USING (business_id) JOIN reviewer u USING (user_id)
), long AS (
  SELECT * FROM ext
  WHERE categories LIKE '%Restaurants%' AND text IS NOT NULL AND len(regexp_extract_all(text, '\\S+')) > 50
), first_ids AS (SELECT DISTINCT business_id FROM long ORDER BY business_id LIMIT 1200)
SELECT * FROM long WHERE business_id IN (SELECT business_id FROM first_ids)
"""

SEARCH_RESTAURANTS_SQL = f"""
WITH snapshot AS ({REVIEW_SNAPSHOT_SQL}),
{RESTAURANT_SEARCH_SQL.strip()}
SELECT query, city, row_number() OVER (PARTITION BY query, city ORDER BY score DESC, business_id) AS rank, business_id, name, score
FROM scored JOIN place USING (business_id) WHERE score > 0 QUALIFY rank <= 10
"""

WORD_TOKENS_SQL = f"""
WITH snapshot AS ({REVIEW_SNAPSHOT_SQL})
SELECT review_id, coalesce(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}'), []) AS tokens,
       len(coalesce(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}'), [])) AS n_tokens
FROM snapshot
"""

NORMALISE_TEXT_SQL = f"""
WITH snapshot AS ({REVIEW_SNAPSHOT_SQL})
SELECT review_id,
       lower(replace(replace(regexp_replace(text, '[^\\p{{L}}\\p{{N}}_\\s]', ' ', 'g'), chr(10), ' '), chr(13), ' ')) AS clean
FROM snapshot
"""


# The retrieval token pipeline over the corpus of RETRIEVAL_CORPUS_SQL.
TOKEN_PIPELINE_SQL = RETRIEVAL_CORPUS_SQL.replace(
    "SELECT * FROM long WHERE business_id IN (SELECT business_id FROM first_ids)",
    "corpus_rows AS (SELECT * FROM long WHERE business_id IN (SELECT business_id FROM first_ids)),",
).replace("first_ids AS (SELECT DISTINCT business_id FROM long ORDER BY business_id LIMIT 1200)",
          "first_ids AS (SELECT DISTINCT business_id FROM long ORDER BY business_id LIMIT 1200),") + r"""
tok AS (
  SELECT review_id, coalesce(regexp_extract_all(lower(text),
    'https?://\S+|@[\p{L}\p{N}_]+|#[\p{L}\p{N}_]+|[\p{L}\p{N}_]+(?:[''’][\p{L}\p{N}_]+)*|\.{2,}|\S'), []) AS tokens
  FROM corpus_rows
),
pos AS (SELECT review_id, i, tokens[i] AS token FROM (SELECT review_id, tokens, generate_subscripts(tokens, 1) AS i FROM tok)),
lem AS (
  SELECT t.review_id, coalesce(m.lemmas, []) AS lemmas FROM tok t LEFT JOIN (
    SELECT review_id, list(coalesce(l.lemma, p.token) ORDER BY i) AS lemmas
    FROM pos p LEFT JOIN lexicon l ON l.word = p.token GROUP BY review_id
  ) m USING (review_id)
),
clean AS (
  SELECT review_id, list_filter(lemmas, lambda x: NOT regexp_full_match(x, '[^\p{L}\p{N}_\s]')) AS tokens FROM lem
),
vocab AS (
  SELECT term, count(DISTINCT review_id) AS reviews, count(*) AS occurrences
  FROM (SELECT review_id, unnest(tokens) AS term FROM clean) GROUP BY term
),
bow AS (
  SELECT review_id, term, count(*) AS count
  FROM (SELECT review_id, unnest(regexp_extract_all(lower(array_to_string(tokens, ' ')), '[\p{L}\p{N}_]{2,}')) AS term FROM clean)
  WHERE term IN (SELECT term FROM vocab) GROUP BY ALL
)
"""


NB_SCORES_SQL = TOKEN_PIPELINE_SQL.rstrip().rstrip(",") + ",\n" + f"""labels AS ({CATEGORY_LABELS_SQL}),
lab AS (
  SELECT review_id, 'beverage' AS label, beverage AS y FROM corpus_rows JOIN labels USING (business_id)
  UNION ALL
  SELECT review_id, 'Pizza_Italian', Pizza_Italian FROM corpus_rows JOIN labels USING (business_id)
),
pres AS (SELECT DISTINCT review_id, term FROM bow),
cls AS (SELECT label, count(*)::DOUBLE AS n, sum(y)::DOUBLE AS n1, (count(*) - sum(y))::DOUBLE AS n0 FROM lab GROUP BY label),
tc AS (SELECT label, term, sum(y)::DOUBLE AS c1, (count(*) - sum(y))::DOUBLE AS c0 FROM pres JOIN lab USING (review_id) GROUP BY ALL),
probs AS (
  SELECT c.label, v.term, (coalesce(tc.c1, 0) + 1) / (c.n1 + 2) AS p1, (coalesce(tc.c0, 0) + 1) / (c.n0 + 2) AS p0
  FROM vocab v CROSS JOIN cls c LEFT JOIN tc ON tc.label = c.label AND tc.term = v.term
),
base AS (SELECT label, sum(ln(1 - p1)) AS b1, sum(ln(1 - p0)) AS b0 FROM probs GROUP BY label),
d AS (
  SELECT p.review_id, l.label, sum(ln(pr.p1) - ln(1 - pr.p1)) AS d1, sum(ln(pr.p0) - ln(1 - pr.p0)) AS d0
  FROM pres p JOIN lab l USING (review_id) JOIN probs pr ON pr.label = l.label AND pr.term = p.term GROUP BY ALL
)
SELECT l.review_id, l.label, CAST(l.y AS INTEGER) AS y,
       CASE WHEN c.n1 = 0 THEN 0.0 WHEN c.n0 = 0 THEN 1.0
            ELSE 1 / (1 + exp((ln(c.n0 / c.n) + b.b0 + coalesce(d.d0, 0)) - (ln(c.n1 / c.n) + b.b1 + coalesce(d.d1, 0))))
       END AS probability
FROM lab l JOIN cls c USING (label) JOIN base b USING (label) LEFT JOIN d USING (review_id, label)
"""


NB_REPORT_SQL = f"""
WITH scores AS ({NB_SCORES_SQL}),
by_score AS (
  SELECT label, probability, sum(y) AS pos, count(*) AS n FROM scores GROUP BY label, probability
),
steps AS (
  SELECT label, pos * (sum(pos) OVER w / sum(n) OVER w) AS ap_part, sum(pos) OVER (PARTITION BY label) AS p_total
  FROM by_score
  WINDOW w AS (PARTITION BY label ORDER BY probability DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ap AS (SELECT label, CASE WHEN max(p_total) > 0 THEN least(sum(ap_part) / max(p_total), 1.0) END AS average_precision
       FROM steps GROUP BY label)
SELECT label, count(*) AS rows, sum(y) AS positives,
       avg(CASE WHEN (CASE WHEN probability > 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy,
       max(ap.average_precision) AS average_precision,
       avg(-(y * ln(least(greatest(probability, 1e-15), 1 - 1e-15))
             + (1 - y) * ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15)))) AS log_loss
FROM scores JOIN ap USING (label) GROUP BY label
"""


def _city_split_errors(city: str, split: str) -> str:
    rows = f"city_rows AS (SELECT * FROM prepared WHERE city = {_quoted(city)})"
    chain = NEIGHBOUR_CHAIN_TEMPLATE.format(rows="city_rows", split=split, tokens="text", draws="ceil(0.8 * count(*))")
    return _with_prepared(
        rows + ",\n" + chain.strip(),
        f"SELECT {_quoted(city)} AS city, {_quoted(split)} AS split, method, count(*) AS rows, "
        "avg(abs((p - stars) / stars)) AS mape, avg(abs(p - stars)) AS mae, sqrt(avg(abs(p - stars))) AS root_mae, "
        "sqrt(avg((p - stars) * (p - stars))) AS rmse FROM ("
        "SELECT 'model' AS method, prediction AS p, stars FROM pred UNION ALL "
        "SELECT 'baseline', baseline, stars FROM pred) GROUP BY method",
    )


CITY_METHOD_ERRORS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_city_split_errors(city, split)})"
    for city in ("Phoenix", "Toronto") for split in ("validation", "test")
)


def queries() -> dict[str, str]:
    return {
        "review_tokens": TOKEN_PIPELINE_SQL + "SELECT * FROM tok",
        "lemmatise": TOKEN_PIPELINE_SQL + "SELECT * FROM lem",
        "clean_tokens": TOKEN_PIPELINE_SQL + "SELECT * FROM clean",
        "vocabulary": TOKEN_PIPELINE_SQL + "SELECT * FROM vocab",
        "bag_of_words": TOKEN_PIPELINE_SQL + "SELECT * FROM bow",
        "nb_scores": NB_SCORES_SQL,
        "nb_report": NB_REPORT_SQL,
        "city_method_errors": CITY_METHOD_ERRORS_SQL,
        "csv_round_trip": REVIEW_SNAPSHOT_SQL,
        "category_labels": CATEGORY_LABELS_SQL,
        "retrieval_corpus": RETRIEVAL_CORPUS_SQL,
        "word_tokens": WORD_TOKENS_SQL,
        "search_restaurants": SEARCH_RESTAURANTS_SQL,
        "normalise_text": NORMALISE_TEXT_SQL,
        "category_tfidf": _with_prepared(CATEGORY_CHAIN_SQL, "SELECT * FROM tfidf"),
        "cf_category_tfidf": _with_prepared(CATEGORY_CHAIN_SQL, CF_REPLICATES_SELECT),
        "bootstrap_compare": _chain(
            f"""SELECT method, count(*) AS replicates, avg(mape) AS mean_mape, stddev_samp(mape) AS sd_mape,
       count(*) FILTER (WHERE mape < other) AS wins
FROM (SELECT 'model' AS method, model_mape AS mape, baseline_mape AS other FROM ({CF_REPLICATES_SELECT})
      UNION ALL SELECT 'baseline', baseline_mape, model_mape FROM ({CF_REPLICATES_SELECT}))
GROUP BY method"""
        ),
        "text_profiles": _chain(TEXT_PROFILES_SELECT),
        "dedup_categories": _with_prepared(DEDUP_CTE, "SELECT * FROM dedup"),
        "category_profiles": _with_prepared(
            DEDUP_CTE,
            "SELECT user_id, string_agg(categories, ' ' ORDER BY date, review_id) AS profile, count(*) AS rows "
            "FROM dedup WHERE split = 'train' GROUP BY user_id",
        ),
        "shared_keys": _chain(
            "SELECT 'user' AS kind, user_id AS id, a.n AS train_rows, b.n AS held_out_rows FROM "
            "(SELECT user_id, count(*) AS n FROM train GROUP BY ALL) a JOIN "
            "(SELECT user_id, count(*) AS n FROM held GROUP BY ALL) b USING (user_id) UNION ALL "
            "SELECT 'business', business_id, a.n, b.n FROM "
            "(SELECT business_id, count(*) AS n FROM train GROUP BY ALL) a JOIN "
            "(SELECT business_id, count(*) AS n FROM held GROUP BY ALL) b USING (business_id)"
        ),
        "encode_ids": _chain(
            "SELECT kind, id, (row_number() OVER (PARTITION BY kind ORDER BY id) - 1)::INTEGER AS code FROM ("
            "SELECT DISTINCT 'user' AS kind, user_id AS id FROM train UNION ALL "
            "SELECT DISTINCT 'business', business_id FROM train)"
        ),
        "review_snapshot": REVIEW_SNAPSHOT_SQL,
        "city_counts": CITY_COUNTS_SQL,
        "non_null_counts": NON_NULL_COUNTS_SQL,
        "duplicate_business_ids": DUPLICATE_BUSINESS_IDS_SQL,
        "prepare_reviews": _with_prepared("", "SELECT * FROM prepared"),
        "active_users": ACTIVE_USERS_SQL,
        "city_extract": CITY_EXTRACT_SQL,
        "warm_start_rows": _chain("SELECT * FROM warm"),
        "user_means": _chain("SELECT * FROM means"),
        "baseline_ratings": _chain(
            "SELECT review_id, user_id, business_id, stars_review AS stars, mean_stars AS prediction "
            "FROM warm JOIN means USING (user_id)"
        ),
        "text_tfidf": _chain("SELECT * FROM tfidf"),
        "first_rating": _chain("SELECT * FROM firsts"),
        "neighbour_candidates": _chain("SELECT * FROM cand"),
        "user_pair_similarity": _chain("SELECT * FROM sim"),
        "percentile_neighbours": _chain(
            "SELECT target_review_id, candidate_review_id, candidate_user_id, similarity, pct FROM ranked WHERE pct > 0.8"
        ),
        "percentile_shift": _chain(
            "SELECT w.review_id AS target_review_id, s.shift, coalesce(s.n_neighbours, 0) AS n_neighbours "
            "FROM warm w LEFT JOIN pshift s ON s.target_review_id = w.review_id"
        ),
        "weighted_shift": _chain("SELECT * FROM wshift"),
        "predict_ratings": _chain("SELECT * FROM pred"),
        "rating_errors": _chain(
            "SELECT method, count(*) AS rows, avg(abs((p - stars) / stars)) AS mape, avg(abs(p - stars)) AS mae, "
            "sqrt(avg(abs(p - stars))) AS root_mae, sqrt(avg((p - stars) * (p - stars))) AS rmse FROM ("
            "SELECT 'model' AS method, prediction AS p, stars FROM pred UNION ALL "
            "SELECT 'baseline', baseline, stars FROM pred) GROUP BY method"
        ),
        "row_index": _chain("SELECT review_id, row_index, 'test_' || row_index AS tag FROM idx"),
        "bootstrap_samples": _chain(
            "SELECT replicate::INTEGER AS replicate, draw, review_id FROM draws JOIN idx USING (row_index)"
        ),
        "cf_text_tfidf": _chain(CF_REPLICATES_SELECT),
    }
