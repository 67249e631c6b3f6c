"""SQL equivalents of the jobs in :mod:`.requests`."""

from reelkin.plans.inputs_sql import (
    REQUESTS_CTE,
    SCORING_CTES,
    cleaned_catalog_sql,
    scoring_ctes,
)

RECOMMEND_REQUESTS = f"""
WITH {SCORING_CTES}, {REQUESTS_CTE}
SELECT request_id, rank, m.movie_id, m.title, m.genres, score
FROM requests JOIN catalog q USING (title)
JOIN lists l ON l.query_id = q.movie_id JOIN catalog m ON m.movie_id = l.movie_id"""

RECOMMEND_REQUESTS_RAW = f"""
WITH {scoring_ctes("SELECT * FROM movies")}, {REQUESTS_CTE},
meant AS (SELECT title, arg_min(movie_id, row_no) AS query_id FROM movies WHERE title <> '' GROUP BY title),
answers AS (SELECT query_id, list(title ORDER BY rank) AS titles FROM lists JOIN movies USING (movie_id) GROUP BY ALL)
SELECT request_id, coalesce(titles, []) AS titles
FROM requests JOIN meant USING (title) LEFT JOIN answers USING (query_id)"""

FILTER_REQUESTED_TITLES = """
SELECT movie_id, title, genres, row_no FROM movies WHERE title IN (SELECT title FROM title_requests)"""

RESOLVE_REQUESTS = f"""
WITH {REQUESTS_CTE}
SELECT request_id,
    CASE WHEN title IS NULL THEN 'no_title'
         WHEN movie_id IS NOT NULL THEN 'found'
         WHEN title IN (SELECT title FROM movies) THEN 'cleaned_away'
         ELSE 'unknown' END AS status,
    movie_id, genres
FROM requests LEFT JOIN ({cleaned_catalog_sql("movies")}) USING (title)"""

_TITLE_KEY_COLUMNS = r"""
    regexp_extract(title, '\(([0-9]{4})\) *\z', 1) AS released,
    regexp_replace(regexp_replace(lower(title), '\([0-9]{4}\) *\z', ''), '[^\p{L}\p{N}]', '', 'g') AS letters"""

SUGGEST_TITLES = f"""
WITH catalog AS (SELECT *, {_TITLE_KEY_COLUMNS} FROM ({cleaned_catalog_sql("movies")})),
asked AS (
    SELECT title, count(DISTINCT request_id) AS request_count, {_TITLE_KEY_COLUMNS}
    FROM title_requests ANTI JOIN catalog USING (title) GROUP BY title),
pairs AS (
    SELECT a.title AS asked_title, request_count, movie_id, c.title, row_no, a.letters AS x, c.letters AS y,
        unnest(range(length(x) + 1)) AS same
    FROM asked a JOIN catalog c ON a.released IN ('', c.released) AND abs(length(a.letters) - length(c.letters)) <= 1
    WHERE a.letters <> '' AND c.letters <> '')
SELECT asked_title, request_count, movie_id, title, (x <> y)::INT AS edits FROM pairs
WHERE left(x, same) = left(y, same)
    AND (x[same + 2:] IN (y[same + 1:], y[same + 2:]) OR x[same + 1:] = y[same + 2:])
QUALIFY row_number() OVER (PARTITION BY asked_title ORDER BY edits, row_no) = 1"""
