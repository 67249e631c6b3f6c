"""Reference SQL for :mod:`.evaluation`."""

from reelkin.plans.all_titles_sql import RECOMMEND_ALL, RECOMMEND_ALL_TFIDF
from reelkin.plans.inputs_sql import (
    REQUESTS_CTE,
    SCORING_CTES,
    cleaned_catalog_sql,
    percent_label,
    signature,
)

_RELEVANCE_CTES = f"""{SCORING_CTES},
marked AS (
    SELECT query_id, rank, score > 0 AS shared_term, coalesce(25 * dot2 >= 16 * norms2, false) AS "close",
        score > 0 AND {signature("q.genres")} = {signature("m.genres")} AS same_terms
    FROM lists l JOIN catalog q ON q.movie_id = l.query_id JOIN catalog m ON m.movie_id = l.movie_id)"""

RECOMMENDATION_HISTOGRAM = f"""
WITH {SCORING_CTES} SELECT query_id, genres, count(*) AS entries FROM lists JOIN catalog USING (movie_id) GROUP BY ALL"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {SCORING_CTES}
SELECT query_id, rank, movie_id, coalesce((
    SELECT list(term ORDER BY term) FROM counts q JOIN counts m USING (term)
    WHERE q.movie_id = l.query_id AND m.movie_id = l.movie_id), []) AS shared_terms
FROM lists l"""

PRECISION_FROM_COUNTS = f"""
SELECT tally_id, title, CASE WHEN usable THEN tp / (tp::HUGEINT + fp) END AS "precision",
    CASE WHEN usable THEN {percent_label("tp", "fp")} END AS label
FROM (SELECT *, tp >= 0 AND fp >= 0 AND (tp > 0 OR fp > 0) AS usable FROM relevance_tallies)"""

PRECISION_AT_K = f"""
WITH {_RELEVANCE_CTES}
SELECT query_id, count(*) FILTER (shared_term) AS tp, count(*) FILTER (NOT shared_term) AS fp,
    avg(shared_term::INT) AS "precision", avg(same_terms::INT) AS strict_precision
FROM marked GROUP BY query_id"""

PRECISION_BY_CUTOFF = f"""
WITH {_RELEVANCE_CTES},
marks AS (UNPIVOT marked ON shared_term, "close", same_terms INTO NAME rule VALUE met),
asked AS (SELECT unnest(['shared_term', 'close', 'same_terms']) AS rule, range::INT AS cutoff FROM range(1, 20))
SELECT asked.rule, cutoff, count(*) FILTER (met) AS tp, count(*) FILTER (NOT met) AS fp, avg(met::INT) AS "precision"
FROM asked LEFT JOIN marks ON marks.rule = asked.rule AND rank <= cutoff GROUP BY ALL"""

SELF_RECOMMENDATION_AUDIT = f"""
WITH {SCORING_CTES}
SELECT query_id, arg_min(movie_id, position) AS dropped_movie_id,
    (max(position - 1) FILTER (movie_id = query_id))::INT AS self_rank
FROM orderings WHERE position <= 20 GROUP BY query_id HAVING dropped_movie_id <> query_id"""

COMPARE_WEIGHTINGS = f"""
SELECT query_id, count(weighted.rank) AS shared_entries,
    count(*) FILTER (plain.rank = weighted.rank) AS same_rank_entries
FROM (SELECT movie_id AS query_id FROM ({cleaned_catalog_sql("movies")}))
LEFT JOIN ({RECOMMEND_ALL}) plain USING (query_id)
LEFT JOIN ({RECOMMEND_ALL_TFIDF}) weighted USING (query_id, movie_id) GROUP BY query_id"""

RECOMMENDATION_EXPOSURE = f"""
WITH {SCORING_CTES}, {REQUESTS_CTE},
served AS (SELECT movie_id AS query_id, request_id FROM requests JOIN catalog USING (title))
SELECT movie_id, count(DISTINCT query_id) AS list_count, min(rank) AS best_rank, count(request_id) AS served_count
FROM catalog LEFT JOIN lists USING (movie_id) LEFT JOIN served USING (query_id) GROUP BY movie_id"""

REQUEST_FOLLOW_THROUGH = f"""
WITH {SCORING_CTES}, {REQUESTS_CTE},
moves AS (
    SELECT lag(movie_id) OVER (PARTITION BY user_id ORDER BY requested_at, request_id) AS query_id, movie_id
    FROM requests JOIN catalog USING (title) WHERE user_id IS NOT NULL QUALIFY query_id IS NOT NULL)
SELECT ranks.rank::INT AS rank, count(movie_id) AS followed,
    count(movie_id) / nullif((SELECT count(*) FROM moves), 0) AS share
FROM range(1, 20) ranks(rank) LEFT JOIN (FROM moves JOIN lists USING (query_id, movie_id)) USING (rank) GROUP BY 1"""
