"""SQL equivalent of the end-to-end job in :mod:`.serving`."""

from reelkin.plans.inputs_sql import REQUESTS_CTE, SCORING_CTES

SERVE_STORED_LISTS = f"""
WITH {SCORING_CTES}, {REQUESTS_CTE},
packed AS (
    SELECT query_id, list(title ORDER BY rank) AS titles, list(genres ORDER BY rank) AS genres
    FROM lists JOIN catalog USING (movie_id) GROUP BY query_id),
answers AS (
    SELECT title, movie_id AS query_id, q.genres AS query_genres,
        coalesce(titles, []) AS titles, coalesce(packed.genres, []) AS genres
    FROM catalog q LEFT JOIN packed ON packed.query_id = movie_id)
SELECT request_id, query_id, query_genres, titles, genres FROM requests LEFT JOIN answers USING (title)"""
