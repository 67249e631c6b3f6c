"""Shared SQL fragments for catalog cleaning, term counts, similarity scores and recommendation lists."""

from collections.abc import Callable


def terms(column: str) -> str:
    return (
        rf"regexp_extract_all(lower(coalesce({column}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"
    )


def signature(column: str) -> str:
    return f"coalesce(array_to_string(list_sort({terms(column)}), ' '), '')"


def cleaned_catalog_sql(table: str) -> str:
    return f"""
        SELECT movie_id, title, genres, row_no FROM {table}
        WHERE title IS NOT NULL AND genres <> '-'
        QUALIFY row_number() OVER (PARTITION BY title ORDER BY row_no) = 1"""


def percent_label(tp: str, fp: str) -> str:
    return f"round_even(100 * {tp}::HUGEINT / ({tp}::HUGEINT + {fp}), 0)::INT || '%'"


CLEANED_KEEPING_NULLS = """
    SELECT * FROM movies WHERE genres IS DISTINCT FROM '-'
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY row_no) = 1"""

IDF = "(ln((1 + (SELECT count(*) FROM catalog)) / (1 + count(*) OVER (PARTITION BY term))) + 1)"


def term_count_ctes(catalog_sql: str) -> str:
    """Build the ``catalog`` CTE and the ``counts`` CTE of per-movie term counts."""
    return f"""
    catalog AS MATERIALIZED ({catalog_sql}),
    counts AS MATERIALIZED (
        SELECT movie_id, term, count(*) AS term_count
        FROM (SELECT movie_id, unnest({terms("genres")}) AS term FROM catalog) GROUP BY ALL)"""


def scoring_ctes(
    catalog_sql: str,
    weight: str = "term_count",
    order_by: str = "score",
    asking: str = "true",
) -> str:
    """Extend the term count CTEs with ``scores``, ``orderings`` and ``lists``.

    ``asking`` is a SQL predicate that selects the query movies, each of which is scored against the full catalog.
    """
    return f"""{term_count_ctes(catalog_sql)},
    weights AS MATERIALIZED (SELECT movie_id, term, ({weight})::DOUBLE AS weight FROM counts),
    norms AS MATERIALIZED (
        SELECT movie_id, row_no, ({asking}) AS asking,
            (SELECT sum(weight * weight) FROM weights w WHERE w.movie_id = c.movie_id) AS norm2
        FROM catalog c),
    dots AS (
        SELECT q.movie_id AS query_id, m.movie_id, sum(q.weight * m.weight) AS dot
        FROM weights q JOIN weights m USING (term)
        WHERE q.movie_id IN (SELECT movie_id FROM norms WHERE asking) GROUP BY ALL),
    scores AS (
        SELECT q.movie_id AS query_id, m.movie_id, q.row_no AS query_row_no, m.row_no,
            dot * dot AS dot2, q.norm2 * m.norm2 AS norms2, coalesce(sqrt(dot2 / norms2), 0) AS score
        FROM norms q JOIN norms m ON q.asking
        LEFT JOIN dots d ON d.query_id = q.movie_id AND d.movie_id = m.movie_id),
    orderings AS (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY {order_by} DESC, row_no) AS position FROM scores),
    lists AS (SELECT *, (position - 1)::INT AS rank FROM orderings WHERE position BETWEEN 2 AND 20)"""


def current_ratings(table: str) -> str:
    return f"""
        SELECT user_id, movie_id, rating, rated_at FROM {table}
        WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1"""


def for_each(tables: tuple[str, ...], build_query: Callable[[str], str]) -> str:
    """Build a ``UNION ALL`` of ``build_query(table)`` over all tables, adding a ``source`` column."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS source, * FROM ({build_query(table)})" for table in tables
    )


TERM_COUNT_CTES = term_count_ctes(cleaned_catalog_sql("movies"))
SCORING_CTES = scoring_ctes(cleaned_catalog_sql("movies"))
TFIDF_SCORING_CTES = scoring_ctes(
    cleaned_catalog_sql("movies"), f"term_count * {IDF}", "round(score, 9)"
)
KEYWORD_SCORING_CTES = scoring_ctes(cleaned_catalog_sql("festival_movies"))

REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM title_requests)"

NEIGHBOURS_EXCLUDING_SELF = """
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, row_no))::INT AS rank, movie_id, score
FROM scores WHERE movie_id <> query_id QUALIFY rank <= 19"""
