"""SQL equivalents of the jobs in :mod:`.preparation`."""

from reelkin.plans.inputs_sql import CLEANED_KEEPING_NULLS, cleaned_catalog_sql

CLEAN_CATALOG = f"""
SELECT movie_id, row_number() OVER (ORDER BY row_no) - 1 AS position, title, genres FROM ({cleaned_catalog_sql("movies")})"""

CLEAN_CATALOG_KEEP_NULLS = f"""
SELECT row_number() OVER (ORDER BY row_no) - 1 AS position, title, genres AS genre FROM ({CLEANED_KEEPING_NULLS})"""

CLEANING_FUNNEL = f"""
WITH staged AS (
    SELECT 0 AS step, title, genres FROM movies
    UNION ALL SELECT 1, title, genres FROM movies WHERE title IS NOT NULL AND genres IS NOT NULL
    UNION ALL SELECT 2, title, genres FROM movies WHERE title IS NOT NULL AND genres <> '-'
    UNION ALL SELECT 3, title, genres FROM ({cleaned_catalog_sql("movies")})),
stages(number, stage) AS (VALUES (0, 'raw'), (1, 'no_nulls'), (2, 'no_placeholder'), (3, 'unique_titles'))
SELECT stage, count(step) AS row_count, coalesce(lag(count(step)) OVER (ORDER BY number) - count(step), 0) AS dropped,
    count(DISTINCT [title]) FILTER (step IS NOT NULL) AS distinct_titles,
    count(DISTINCT [genres]) FILTER (step IS NOT NULL) AS distinct_genres
FROM stages LEFT JOIN staged ON step = number GROUP BY number, stage"""

REPEATED_TITLES = f"""
SELECT m.movie_id, title, kept.movie_id AS kept_movie_id, m.genres = kept.genres AS same_genres
FROM movies m JOIN ({cleaned_catalog_sql("movies")}) kept USING (title)
WHERE m.genres <> '-' AND m.row_no > kept.row_no"""

TITLE_INDEX = """
SELECT title, min(position) AS position, arg_min(movie_id, position) AS movie_id, count(*) AS row_count
FROM (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS position FROM movies)
WHERE title IS NOT NULL GROUP BY title"""

CONCAT_CATALOGS = """
SELECT row_number() OVER (ORDER BY source <> 'movies', row_no) - 1 AS position,
    source, movie_id, title, genres, runtime_minutes
FROM (SELECT 'movies' AS source, * FROM movies
      UNION ALL BY NAME SELECT 'festival_movies' AS source, * FROM festival_movies)"""

SPLIT_CATALOG_RANGES = """
SELECT piece_no, count(*) AS row_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM (SELECT row_no, (ntile(4) OVER (ORDER BY row_no) - 1)::INT AS piece_no FROM movies) GROUP BY piece_no"""
