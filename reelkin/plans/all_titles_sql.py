"""Reference SQL for the exact results of :mod:`.all_titles`."""

from reelkin.plans.inputs_sql import (
    TERM_COUNT_CTES,
    NEIGHBOURS_EXCLUDING_SELF,
    SCORING_CTES,
    KEYWORD_SCORING_CTES,
    TFIDF_SCORING_CTES,
    cleaned_catalog_sql,
    scoring_ctes,
    terms,
)

_ENTRIES = "SELECT query_id, rank, movie_id, score FROM lists"

RECOMMEND_ALL = f"WITH {SCORING_CTES} {_ENTRIES}"
RECOMMEND_ALL_BINARY = (
    f"WITH {scoring_ctes(cleaned_catalog_sql('movies'), weight='1')} {_ENTRIES}"
)
RECOMMEND_ALL_TFIDF = f"WITH {TFIDF_SCORING_CTES} {_ENTRIES}"
RECOMMEND_BY_KEYWORDS = f"WITH {KEYWORD_SCORING_CTES} {_ENTRIES}"
RECOMMEND_ALL_EXCLUDE_SELF = f"WITH {SCORING_CTES} {NEIGHBOURS_EXCLUDING_SELF}"

RECOMMEND_NEW_MOVIES = f"""
WITH {TERM_COUNT_CTES},
newcomers AS (
    SELECT query_id, term, count(*) AS weight
    FROM (SELECT movie_id AS query_id, unnest({terms("genres")}) AS term
          FROM festival_movies ANTI JOIN movies USING (movie_id))
    WHERE term IN (SELECT term FROM counts) GROUP BY ALL),
dots AS (
    SELECT query_id, movie_id, sum(weight * term_count) AS dot FROM newcomers JOIN counts USING (term) GROUP BY ALL),
scores AS (
    SELECT query_id, movie_id, row_no, coalesce(sqrt(dot * dot / (query_norm2 * norm2)), 0) AS score
    FROM (SELECT query_id, sum(weight * weight) AS query_norm2 FROM newcomers GROUP BY ALL) JOIN catalog ON true
    LEFT JOIN (SELECT movie_id, sum(term_count * term_count) AS norm2 FROM counts GROUP BY ALL) USING (movie_id)
    LEFT JOIN dots USING (query_id, movie_id))
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, row_no))::INT AS rank, movie_id, score
FROM scores QUALIFY rank <= 19"""

RANK_SUPPLIED_SCORES = f"""
WITH catalog AS ({cleaned_catalog_sql("movies")}),
best AS (
    SELECT query_id, movie_id, max(score) AS score FROM supplied_scores
    WHERE NOT isnan(score) AND query_id IN (SELECT movie_id FROM catalog) GROUP BY ALL)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, row_no) - 1)::INT AS rank,
    movie_id, title, genres, score
FROM best JOIN catalog USING (movie_id) QUALIFY rank BETWEEN 1 AND 19"""
