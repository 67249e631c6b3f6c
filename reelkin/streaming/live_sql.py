"""Reference SQL for the output of the :mod:`.live` job, assuming no change arrives after a request."""

from reelkin.plans.inputs_sql import REQUESTS_CTE
from reelkin.plans.maintenance_sql import UPDATED_SCORING_CTES

STREAM_RECOMMEND_LIVE_CATALOG = f"""
WITH {UPDATED_SCORING_CTES}, {REQUESTS_CTE}
SELECT request_id, rank, m.movie_id, m.title
FROM requests JOIN catalog q USING (title)
JOIN lists l ON l.query_id = q.movie_id JOIN catalog m ON m.movie_id = l.movie_id"""
