"""SQL equivalents of the exact (non-approximate) jobs in :mod:`.profiling`."""

from reelkin.plans.inputs_sql import cleaned_catalog_sql

_RATING_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_at": "bigint",
}
_VIEWER_COLUMNS = {
    "respondent_id": "bigint",
    "age": "bigint",
    "income": "bigint",
    "education_level": "string",
    "marital_status": "string",
    "purchased": "string",
}

CATALOG_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count({column}) AS non_null_count, count(*) - count({column}) AS null_count,
        count(DISTINCT [{column}]) AS distinct_count
    FROM movies"""
    for column, data_type in {
        "movie_id": "bigint",
        "title": "string",
        "genres": "string",
    }.items()
)

HEAD_ROWS = "SELECT row_no, movie_id, title, genres FROM movies ORDER BY row_no LIMIT 5"

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, '{column}' AS column_name, '{data_type}' AS data_type, count(x) AS present_count,
        count(*) - count(x) AS missing_count, count(DISTINCT [x]) AS distinct_count
    FROM (SELECT {f"if(isnan({column}), NULL, {column})" if data_type == "double" else column} AS x FROM {table})"""
    for table, columns in {
        "ratings": _RATING_COLUMNS,
        "viewer_survey": _VIEWER_COLUMNS,
    }.items()
    for column, data_type in columns.items()
)

DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{table}' AS source, '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean,
        stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS maximum
    FROM (SELECT {column}::DOUBLE AS x FROM {table}) WHERE isfinite(x)"""
    for table, columns in {
        "movies": ["movie_id"],
        "ratings": _RATING_COLUMNS,
        "viewer_survey": ["age", "income"],
    }.items()
    for column in columns
)

DISTINCT_GENRES_IN_ORDER = """
SELECT row_number() OVER (ORDER BY min(row_no)) - 1 AS position, genres, min(row_no) AS first_row_no
FROM movies GROUP BY genres"""

SORTED_DISTINCT_IDS = """
SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS position
FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM festival_movies)"""

GENRE_VALUE_COUNTS = """
SELECT genres, count(*) AS movie_count, row_number() OVER (ORDER BY count(*) DESC, genres) AS rank
FROM movies WHERE genres IS NOT NULL GROUP BY genres"""

GENRE_CLOUD_WEIGHTS = f"""
SELECT genres, movie_count, movie_count / max(movie_count) OVER () AS weight
FROM ({GENRE_VALUE_COUNTS}) WHERE rank <= 200"""

SINGLE_GENRE_COUNTS = f"""
WITH catalog AS ({cleaned_catalog_sql("movies")})
SELECT lower(trim(piece, ' ')) AS genre, count(DISTINCT movie_id) AS movie_count,
    count(DISTINCT movie_id) / (SELECT count(*) FROM catalog) AS share
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM catalog)
WHERE genre <> '' GROUP BY genre"""
