"""SQL equivalents of the jobs in :mod:`.maintenance`."""

from reelkin.plans.all_titles_sql import RECOMMEND_ALL
from reelkin.plans.inputs_sql import cleaned_catalog_sql, scoring_ctes

CATALOG_UPSERT = """
WITH latest AS (
    SELECT * FROM movie_changes WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT movie_id, if(change_id IS NULL, m.title, c.title) AS title, if(change_id IS NULL, m.genres, c.genres) AS genres,
    CASE WHEN change_id IS NULL THEN 'unchanged' WHEN row_no IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
    row_number() OVER (ORDER BY row_no NULLS LAST, movie_id) - 1 AS position
FROM movies m FULL JOIN latest c USING (movie_id) WHERE change_kind IS DISTINCT FROM 'delete'"""

UPDATED_SCORING_CTES = scoring_ctes(
    cleaned_catalog_sql(f"(SELECT *, position AS row_no FROM ({CATALOG_UPSERT}))")
)

REFRESH_RECOMMENDATIONS = f"""
SELECT query_id, rank, earlier.movie_id AS old_movie_id, later.movie_id AS new_movie_id
FROM ({RECOMMEND_ALL}) earlier
FULL JOIN (WITH {UPDATED_SCORING_CTES} FROM lists) later
USING (query_id, rank)
WHERE earlier.movie_id IS DISTINCT FROM later.movie_id"""
