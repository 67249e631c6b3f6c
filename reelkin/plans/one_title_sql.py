"""SQL equivalents of the jobs in :mod:`.one_title`."""

from reelkin.plans.inputs import EXAMPLE_TITLE
from reelkin.plans.inputs_sql import (
    CLEANED_KEEPING_NULLS,
    cleaned_catalog_sql,
    percent_label,
    scoring_ctes,
)

_FIRST_ROW = "row_no = (SELECT min(row_no) FROM catalog)"
_FIRST_EXAMPLE = (
    f"row_no = (SELECT min(row_no) FROM catalog WHERE title = '{EXAMPLE_TITLE}')"
)

RECOMMEND = f"""
WITH {scoring_ctes(cleaned_catalog_sql("movies"), asking=_FIRST_ROW)}
SELECT rank, q.title AS query_title, q.genres AS query_genres, m.movie_id, m.title, m.genres, score
FROM lists l JOIN catalog q ON q.movie_id = l.query_id JOIN catalog m ON m.movie_id = l.movie_id"""

BATCH_ANALYSIS = f"""
WITH {scoring_ctes(CLEANED_KEEPING_NULLS, asking=_FIRST_EXAMPLE)},
tallied AS (
    SELECT genres, count(*) FILTER (score > 0) OVER () AS tp, count(*) FILTER (score = 0) OVER () AS fp
    FROM lists JOIN catalog USING (movie_id))
SELECT genres, count(*) AS entries, tp, fp, tp / (tp + fp) AS "precision", {percent_label("tp", "fp")} AS label
FROM tallied WHERE genres IS NOT NULL GROUP BY genres, tp, fp"""

RECOMMEND_TITLES_RAW = f"""
WITH {scoring_ctes("SELECT * FROM movies", asking=_FIRST_EXAMPLE)}
SELECT rank, title FROM lists JOIN catalog USING (movie_id)"""

RECOMMEND_TEXT = f"""
WITH {scoring_ctes("SELECT doc_id AS movie_id, doc_id AS row_no, text AS genres FROM documents", asking=_FIRST_ROW)}
SELECT rank, movie_id AS doc_id, score FROM lists"""
