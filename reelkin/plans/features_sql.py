"""Reference SQL for :mod:`.features`."""

from reelkin.plans.inputs import CATALOGS
from reelkin.plans.inputs_sql import (
    TERM_COUNT_CTES,
    IDF,
    cleaned_catalog_sql,
    term_count_ctes,
    for_each,
    terms,
)

TOKENIZE_GENRES = f"SELECT movie_id, {terms('genres')} AS terms FROM movies"

VOCABULARY = for_each(
    CATALOGS,
    lambda table: f"""WITH {term_count_ctes(cleaned_catalog_sql(table))}
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, count(*) AS movie_count FROM counts GROUP BY term""",
)

TERM_COUNTS = for_each(
    CATALOGS,
    lambda table: f"""WITH {term_count_ctes(cleaned_catalog_sql(table))}
    SELECT movie_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_id, term_count FROM counts""",
)

MATRIX_SHAPES = for_each(
    CATALOGS,
    lambda table: f"""WITH {term_count_ctes(cleaned_catalog_sql(table))}
    SELECT count(*) AS movie_count, (SELECT count(DISTINCT term) FROM counts) AS vocabulary_size,
        (SELECT count(*) FROM counts) AS nonzero_cells, count(*) * count(*) AS similarity_cells
    FROM catalog""",
)

_CELLS = f"""{TERM_COUNT_CTES},
cells AS (
    SELECT movie_id, term, coalesce(term_count, 0) AS cell
    FROM (SELECT movie_id, unnest((SELECT list(DISTINCT term) FROM counts)) AS term FROM catalog)
    LEFT JOIN counts USING (movie_id, term))"""

DENSE_VECTORS = f"""
WITH {_CELLS}
SELECT movie_id, title, coalesce(list(cell ORDER BY term) FILTER (term IS NOT NULL), []) AS counts
FROM catalog LEFT JOIN cells USING (movie_id) GROUP BY movie_id, title"""

TERM_MATRIX_WIDE = f"""
WITH {_CELLS}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS column_no, sum(cell)::BIGINT AS total,
    max(cell) AS maximum, count(*) FILTER (cell = 0) AS zero_rows
FROM cells GROUP BY term"""

TFIDF_WEIGHTS = f"""
WITH {term_count_ctes(cleaned_catalog_sql("festival_movies"))}
SELECT *, count(*) OVER (PARTITION BY term) AS movie_count, term_count * {IDF} AS weight FROM counts"""
