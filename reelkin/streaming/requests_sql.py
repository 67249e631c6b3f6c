"""Reference SQL for the output of the :mod:`.requests` jobs after all input is processed."""

from reelkin.plans.inputs_sql import REQUESTS_CTE, SCORING_CTES
from reelkin.plans.requests_sql import RECOMMEND_REQUESTS

RECOMMEND_STREAM = (
    f"SELECT request_id, rank, movie_id, title FROM ({RECOMMEND_REQUESTS})"
)

STREAM_DAILY_TITLE_DEMAND = """
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, title,
    count(DISTINCT request_id) AS request_count, count(DISTINCT user_id) AS user_count
FROM title_requests WHERE title IS NOT NULL GROUP BY ALL"""

STREAM_SERVED_PRECISION = f"""
WITH {SCORING_CTES}, {REQUESTS_CTE}
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
    count(DISTINCT request_id) AS request_count,
    count(DISTINCT request_id) FILTER (catalog.movie_id IS NOT NULL) AS answered_count,
    count(*) FILTER (score > 0) AS tp, count(*) FILTER (score = 0) AS fp, avg((score > 0)::INT) AS "precision"
FROM requests LEFT JOIN catalog USING (title) LEFT JOIN lists ON query_id = catalog.movie_id GROUP BY ALL"""
