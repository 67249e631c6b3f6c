"""SQL equivalents of the table-based jobs in :mod:`.ingestion`."""

from reelkin.plans.inputs_sql import SCORING_CTES, for_each

_FIELD = r'("([^"]|"")*"|[^",\r\n]*)'


def records_sql(table: str) -> str:
    """Build a query that parses a table of raw CSV lines into ``fields``, skipping malformed lines."""
    return f"""
        SELECT file_id, line_no, list_transform(
            regexp_extract_all(line || ',', '{_FIELD},', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)) AS fields
        FROM (SELECT *, if(line_no = 1 AND starts_with(raw_line, chr(65279)), raw_line[2:], raw_line) AS line
              FROM {table})
        WHERE line <> '' AND regexp_full_match(line, '{_FIELD}(,{_FIELD})*')"""


def field(index: int | str) -> str:
    """Build an expression for the field at the 1-based ``index``, mapping missing-value markers to null."""
    return f"if(fields[{index}] IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'None'), NULL, fields[{index}])"


INFER_CSV_TYPES = for_each(
    ("movie_csv_lines", "rating_csv_lines"),
    lambda table: rf"""
    WITH records AS ({records_sql(table)}),
    headers AS (
        SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
            unnest(fields) AS column_name
        FROM records WHERE line_no = 1),
    cells AS (
        SELECT h.*, line_no, {field("column_no")} AS x
        FROM headers h LEFT JOIN records r ON r.file_id = h.file_id AND line_no > 1 AND len(fields) <= width)
    SELECT file_id, column_no, column_name,
        CASE WHEN bool_and(regexp_full_match(x, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
             WHEN bool_and(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
             ELSE 'string' END AS data_type,
        count(x) AS value_count, count(line_no) - count(x) AS missing_count
    FROM cells GROUP BY ALL""",
)

LOAD_AND_PROFILE_CSV = for_each(
    ("movie_csv_lines", "rating_csv_lines"),
    lambda table: rf"""
    WITH records AS ({records_sql(table)}),
    header AS (
        SELECT len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
        FROM (FROM records WHERE line_no = 1 ORDER BY file_id LIMIT 1)),
    cells AS (
        SELECT column_no, column_name, line_no, {field("column_no")} AS x,
            if(regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL) AS number
        FROM header LEFT JOIN records ON line_no > 1 AND len(fields) <= width),
    typed AS (
        SELECT *, count(number) OVER own * 100 >= greatest(count(x) OVER own * 95, 1) AS is_numeric,
            if(is_numeric, number, NULL) AS y
        FROM cells WINDOW own AS (PARTITION BY column_no))
    SELECT column_no, column_name,
        CASE WHEN NOT is_numeric THEN 'string'
             WHEN bool_and(y IS NULL OR regexp_full_match(x, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
             ELSE 'double' END AS data_type,
        if(is_numeric, count(y), count(x)) AS value_count, count(line_no) - value_count AS null_count,
        count(x) - value_count AS misfit_count, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS minimum,
        quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3, max(y) AS maximum
    FROM typed GROUP BY column_no, column_name, is_numeric""",
)

ENTRIES_WITH_TITLES = """
SELECT q.title AS query_title, rank, m.title, m.genres
FROM lists l JOIN catalog q ON q.movie_id = l.query_id JOIN catalog m ON m.movie_id = l.movie_id"""

EXPORT_RECOMMENDATIONS_CSV = f"WITH {SCORING_CTES} {ENTRIES_WITH_TITLES}"
