"""SQL equivalents of the jobs in :mod:`.similarity`."""

from reelkin.plans.inputs import EXAMPLE_TITLE
from reelkin.plans.inputs_sql import (
    TERM_COUNT_CTES,
    SCORING_CTES,
    KEYWORD_SCORING_CTES,
    cleaned_catalog_sql,
    scoring_ctes,
    signature,
)

GENRE_SIMILARITY_MATRIX = f"""
WITH {SCORING_CTES},
signatures AS (
    SELECT {signature("genres")} AS signature, count(*) AS movies, min(movie_id) AS example FROM catalog GROUP BY ALL)
SELECT a.signature AS signature_a, b.signature AS signature_b, a.movies AS movies_a, b.movies AS movies_b, score
FROM scores JOIN signatures a ON a.example = query_id JOIN signatures b ON b.example = movie_id
WHERE score > 0 AND a.signature <= b.signature"""

SIMILARITY_ROW = f"""
WITH {scoring_ctes(cleaned_catalog_sql("movies"), asking=f"title = '{EXAMPLE_TITLE}'")}
SELECT movie_id, title, score, position FROM orderings JOIN catalog USING (movie_id)"""

SIMILARITY_HISTOGRAM = f"""
WITH {SCORING_CTES},
banded AS (
    SELECT coalesce(floor(sqrt(floor(100 * dot2 / norms2))), 0) AS band, count(*) AS pairs FROM scores GROUP BY 1)
SELECT bands.band::INT AS band, coalesce(pairs, 0) AS pair_count
FROM range(11) bands(band) LEFT JOIN banded USING (band)"""

TERM_COOCCURRENCE = f"""
WITH {TERM_COUNT_CTES}, present AS (SELECT *, count(*) OVER (PARTITION BY term) AS movies FROM counts)
SELECT a.term AS term_a, b.term AS term_b, a.movies AS movies_a, b.movies AS movies_b, count(*) AS movies_both,
    count(*) / sqrt(a.movies * b.movies) AS score
FROM present a JOIN present b USING (movie_id) WHERE a.term < b.term GROUP BY 1, 2, 3, 4"""

SIMILAR_TITLE_PAIRS = f"""
WITH {KEYWORD_SCORING_CTES}
SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, a.title AS title_a, b.title AS title_b, score
FROM scores s JOIN catalog a ON a.movie_id = s.query_id JOIN catalog b ON b.movie_id = s.movie_id
WHERE s.query_row_no < s.row_no AND 25 * dot2 >= 16 * norms2"""

SIMILARITY_FAMILIES = f"""
WITH RECURSIVE {KEYWORD_SCORING_CTES},
links AS MATERIALIZED (SELECT query_id, movie_id FROM scores WHERE 25 * dot2 >= 16 * norms2),
reached(origin, member) AS (
    SELECT movie_id, movie_id FROM catalog
    UNION SELECT origin, movie_id FROM reached JOIN links ON query_id = member)
SELECT origin AS movie_id, arg_min(member, row_no) AS family_id, count(*) AS family_size
FROM reached JOIN catalog ON catalog.movie_id = member GROUP BY origin"""

BROWSING_SHARE = f"""
WITH RECURSIVE {SCORING_CTES},
links AS MATERIALIZED (
    SELECT query_id, movie_id, 0.85::DOUBLE / count(*) OVER (PARTITION BY query_id) AS fraction FROM lists
    UNION ALL SELECT movie_id, movie_id, if(count(*) OVER () = 1, 0.85, 0) FROM catalog),
shares(step, holder, share) AS (
    SELECT 0, movie_id, 1 / count(*) OVER () FROM catalog
    UNION ALL SELECT step + 1, movie_id, sum(share * fraction) + 0.15::DOUBLE / (SELECT count(*) FROM catalog)
    FROM shares JOIN links ON query_id = holder WHERE step < 20 GROUP BY step, movie_id)
SELECT holder AS movie_id, share FROM shares WHERE step = 20"""
