"""Reference SQL for the output of the :mod:`.catalog` jobs after all input is processed."""

from reelkin.plans.maintenance_sql import CATALOG_UPSERT

STREAM_CLEAN_CATALOG = """
SELECT title, arg_min(movie_id, row_no) AS movie_id, arg_min(genres, row_no) AS genres, min(row_no) AS row_no,
    count(*) AS row_count
FROM movies WHERE title IS NOT NULL AND genres <> '-' GROUP BY title"""

STREAM_GENRE_COUNTS = f"""
SELECT genres, count(*) AS movie_count FROM ({CATALOG_UPSERT}) WHERE genres IS NOT NULL GROUP BY genres"""
